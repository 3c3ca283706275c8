"""Batch tokenization and word-count queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from earshot.analytics.words import (
    count_bigrams,
    count_words,
    get_top_words,
    vocabulary_by_batch,
)
from earshot.jobs.word_counts import merge_word_counts, store_word_counts
from earshot.operators import rows
from earshot.operators.sharding import shard_by_key
from earshot.plans.sql import COUNTS_CTE, OCCURRENCES_CTE, VERSIONS_CTE, split_sql
from earshot.sources.tables import Tables
from earshot.storage.scratch import create_scratch_dir
from earshot.streaming.word_counts import (
    add_versions,
    read_count_history,
    open_counts_table,
)


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize sentences into one row per word, with its position."""
    return rows.split_words(
        Tables(spark, data_dir).read("sentences"), "sentence", "sentence_id", "batch_id"
    )


SPLIT_WORDS_SQL = (
    f"WITH {OCCURRENCES_CTE} SELECT sentence_id, batch_id, pos, word FROM occurrences"
)


def partition_words(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Assign each word occurrence to a shard, using the word as the shard key."""
    sentences = Tables(spark, data_dir).read("sentences")
    return shard_by_key(
        rows.split_words(sentences, "sentence", "sentence_id").drop("pos"),
        ["word"],
        num_shards,
    )


def word_count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in the stored documents."""
    documents = Tables(spark, data_dir).read("documents")
    return store_word_counts(
        documents, "text", create_scratch_dir(spark, "document_counts")
    )


DOCUMENT_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({split_sql("text")}) AS word FROM documents) GROUP BY word
"""


def split_latest_batch(sentences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``sentences`` into two DataFrames: all earlier batches and the latest batch."""
    latest_batch_id = lit(sentences.agg(F.max("batch_id")).first()[0])
    return sentences.filter(col("batch_id") < latest_batch_id), sentences.filter(
        col("batch_id") == latest_batch_id
    )


def word_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest batch into the stored counts of earlier batches and return each word's outcome."""
    history, latest_batch = split_latest_batch(
        Tables(spark, data_dir).read("sentences")
    )
    output_path = create_scratch_dir(spark, "merged_counts")
    merge_word_counts(history, output_path)
    return merge_word_counts(latest_batch, output_path)


WORD_COUNT_MERGE_SQL = f"""
WITH {OCCURRENCES_CTE}
SELECT *, CASE WHEN old_count IS NULL THEN 'inserted' WHEN count > old_count THEN 'updated'
               ELSE 'unchanged' END AS outcome
FROM (
    SELECT word, nullif(count(*) FILTER (batch_id < (SELECT max(batch_id) FROM sentences)), 0) AS old_count,
           count(*) AS count
    FROM occurrences GROUP BY word
)
"""


def word_state_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all but the latest three versions into a snapshot and return the versioned counts."""
    counts_table = open_counts_table(
        spark, create_scratch_dir(spark, "compacted_counts")
    )
    add_versions(counts_table, Tables(spark, data_dir).read("sentences"), epoch=0)
    counts_table.compact(keep=3)
    return read_count_history(counts_table).drop("added")


COMPACTED_COUNTS_SQL = f"""
WITH {VERSIONS_CTE},
kept AS (SELECT DISTINCT batch_id FROM sentences ORDER BY batch_id DESC LIMIT 3)
SELECT greatest(batch_id, (SELECT min(batch_id) FROM kept)) AS batch_id, word, max(count) AS count
FROM versions GROUP BY 1, 2
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words with their share of all occurrences."""
    return get_top_words(
        count_words(Tables(spark, data_dir).read("sentences")), limit=100
    )


TOP_WORDS_SQL = f"""
WITH {COUNTS_CTE}
SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count,
       count / sum(count) OVER () AS share
FROM counts QUALIFY rank <= 100
"""


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bigram's count and its share of all bigrams with the same first word."""
    return count_bigrams(Tables(spark, data_dir).read("sentences"))


WORD_PAIR_COUNTS_SQL = f"""
SELECT first_word, second_word, count(*) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY first_word) AS share
FROM (
    SELECT unnest(pieces) AS first_word, unnest(pieces[2:]) AS second_word
    FROM (SELECT {split_sql("sentence")} AS pieces FROM sentences)
)
WHERE second_word IS NOT NULL GROUP BY first_word, second_word
"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each batch adds to the vocabulary held in the word-count state."""
    return vocabulary_by_batch(Tables(spark, data_dir).read("sentences"))


VOCABULARY_GROWTH_SQL = f"""
WITH {VERSIONS_CTE}
SELECT *, sum(new_words) OVER (ORDER BY batch_id)::BIGINT AS vocabulary
FROM (
    SELECT batch_id, coalesce(sum(added), 0)::BIGINT AS words_read, count(word) AS distinct_words,
           count(*) FILTER (added = count) AS new_words
    FROM (SELECT DISTINCT batch_id FROM sentences) LEFT JOIN versions USING (batch_id) GROUP BY batch_id
)
"""
