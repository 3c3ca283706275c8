"""Queries that generate, replay and ingest sentence feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.plans.sql import split_sql
from earshot.sources.generator import SentenceFeed
from earshot.sources.replay import read_replay, write_replay
from earshot.sources.tables import Tables, read_stream
from earshot.storage.scratch import create_scratch_dir
from earshot.streaming.ingest import start_queue_ingest
from earshot.streaming.job import Job
from earshot.streaming.word_counts import start_replay_word_count, start_word_count


def random_sentences(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generate a reproducible feed of two possible sentences, with the same row count as the sentences table."""
    return SentenceFeed(seed).table(
        spark, Tables(spark, data_dir).read("sentences").count()
    )


def replay_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 3, cycles: int = 2
) -> DataFrame:
    """Split the sentences into small batches and repeat the sequence ``cycles`` times."""
    replay_df = _write_replay(
        spark,
        data_dir,
        f"{create_scratch_dir(spark, 'replay')}/batches",
        batch_size,
        cycles,
    )
    return replay_df.select("cycle", "pos", "replay_batch", "sentence_id", "sentence")


REPLAYED_BATCHES_SQL = """
SELECT cycle, pos, cycle * ((total + 2) // 3) + pos // 3 AS replay_batch, sentence_id, sentence
FROM (
    SELECT *, unnest([0, 1]) AS cycle FROM (
        SELECT *, row_number() OVER (ORDER BY batch_id, sentence_id) - 1 AS pos, count(*) OVER () AS total
        FROM sentences
    )
)
"""


def replay_word_count_stream(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = 3,
    cycles: int = 2,
    max_pending: int = 1_000_000,
) -> DataFrame:
    """Count words in the replayed sentences. Replay batches are tiny, so many are read at once by default."""
    job = Job.in_scratch(spark, "replay_word_count")
    _write_replay(spark, data_dir, job.path("replay"), batch_size, cycles)
    return start_replay_word_count(
        job, read_replay(spark, job.path("replay"), job, max_pending)
    ).result()


REPLAYED_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count, min(replay_batch) AS first_batch, max(replay_batch) AS last_batch
FROM (SELECT replay_batch, unnest({split_sql("sentence")}) AS word FROM ({REPLAYED_BATCHES_SQL})) GROUP BY word
"""


def queue_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated queue messages with their validation status and, if valid, their sentence."""
    messages_df = Tables(spark, data_dir).stream("queue_messages")
    return start_queue_ingest(
        Job.in_scratch(spark, "queue_ingest"), messages_df
    ).result()


VALIDATED_MESSAGES_SQL = """
SELECT message_id,
       CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN coalesce(json_type(body, '$.sentence'), 'NULL') = 'NULL' THEN 'no_sentence'
            WHEN json_type(body, '$.sentence') <> 'VARCHAR' THEN 'wrong_type' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN json_extract_string(body, '$.sentence') END AS sentence
FROM (SELECT DISTINCT message_id, CASE WHEN json_valid(payload) THEN payload END AS body FROM queue_messages)
"""


def queue_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words from the queue by streaming the ingest job's sentences table into the word count job."""
    ingest_job = Job.in_scratch(spark, "queue_ingest")
    start_queue_ingest(
        ingest_job, Tables(spark, data_dir).stream("queue_messages")
    ).wait()
    sentences_df = read_stream(spark, ingest_job.path("sentences"), "sentence string")
    return start_word_count(
        Job.in_scratch(spark, "queue_word_count"), sentences_df
    ).result()


QUEUE_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({split_sql("sentence")}) AS word FROM ({VALIDATED_MESSAGES_SQL})) GROUP BY word
"""


def _write_replay(
    spark: SparkSession, data_dir: str, path: str, batch_size: int, cycles: int
) -> DataFrame:
    sentences_df = (
        Tables(spark, data_dir)
        .read("sentences")
        .select("batch_id", "sentence_id", "sentence")
    )
    return write_replay(
        sentences_df, ["batch_id", "sentence_id"], path, batch_size, cycles
    )
