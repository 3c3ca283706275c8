"""Tests for the generated feed, replay sources and file streams."""

import math
import os
import time
from collections import Counter

import pytest

from earshot.plans.feeds import random_sentences
from earshot.sources.generator import OTHER_SENTENCE, TARGET_SENTENCE, SentenceFeed
from earshot.sources.replay import read_replay, write_replay
from earshot.sources.tables import read_stream
from earshot.streaming.job import Job, Running
from earshot.streaming.ordered_feed import OrderedFeed
from tests.sample_data import TABLES
from tests.support import StreamInputDir, bag


def collect_micro_batches(stream, output_dir) -> list[list]:
    batches = []
    Job("test", str(output_dir)).start(
        stream, lambda df, _: batches.append(df.collect())
    ).awaitTermination()
    return batches


def take_micro_batches(stream, output_dir, num_batches: int) -> list[list]:
    batches = []
    query = Job("test", str(output_dir), "0 seconds").start(
        stream, lambda df, _: batches.append(df.collect())
    )
    with Running([query], list):
        while len(batches) < num_batches and query.isActive:
            time.sleep(0.05)
    return batches[:num_batches]


@pytest.fixture
def letters(spark):
    return spark.createDataFrame([(letter,) for letter in "ecadb"], "letter string")


def test_feed_emits_target_sentence_at_ten_percent_rate(spark):
    rows = SentenceFeed().table(spark, 50_000).collect()
    target_counts = Counter(
        row.id % 10 for row in rows if row.sentence == TARGET_SENTENCE
    )

    assert {row.sentence for row in rows} == {TARGET_SENTENCE, OTHER_SENTENCE}
    assert abs(target_counts.total() - 5_000) <= 1.5 * math.sqrt(50_000)
    assert all(
        abs(target_counts[remainder] - 500) <= 1.5 * math.sqrt(5_000)
        for remainder in range(10)
    )


def test_feed_depends_only_on_seed_and_id(spark, sample_dir):
    size = len(TABLES["sentences"])
    prefix_df = SentenceFeed(seed=42).table(spark, 5 * size).filter(f"id < {size}")
    assert (
        bag(random_sentences(spark, sample_dir))
        == bag(prefix_df)
        != bag(random_sentences(spark, sample_dir, seed=1))
    )


def test_feed_batch_and_streaming_outputs_match(spark, tmp_path):
    batches = take_micro_batches(
        SentenceFeed().stream(spark, rows_per_batch=40), tmp_path, 3
    )
    assert bag(sum(batches, [])) == bag(SentenceFeed().table(spark, 120))


def test_replay_is_read_in_batch_order(spark, tmp_path, letters):
    path = str(tmp_path / "replay")
    write_replay(letters, ["letter"], path, batch_size=3, cycles=2, files=4)

    stream = read_replay(spark, path, Job("test", str(tmp_path / "job")), max_pending=1)
    batches = collect_micro_batches(
        stream.select("replay_batch", "letter"), tmp_path / "job"
    )
    assert batches == [
        [(n, letter) for letter in batch]
        for n, batch in enumerate(["abc", "de", "abc", "de"])
    ]


def test_replay_with_more_batches_than_files_reads_twenty_complete_batches_per_trigger(
    spark, tmp_path
):
    path = str(tmp_path / "replay")
    written = write_replay(spark.range(100), ["id"], path).collect()

    batches = collect_micro_batches(
        read_replay(spark, path, Job("test", str(tmp_path / "job"))), tmp_path / "job"
    )
    assert list(map(bag, batches)) == [
        bag(row for row in written if row.replay_batch // 20 == n) for n in range(4)
    ]


def test_endless_replay_loops_without_batches_spanning_cycles(spark, tmp_path, letters):
    path = str(tmp_path / "replay")
    job = Job("test", str(tmp_path / "job"), "0 seconds")
    write_replay(letters, ["letter"], path, batch_size=3, cycles=1)

    stream = read_replay(spark, path, job, max_pending=1, endless=True).select(
        "cycle", "replay_batch", "letter"
    )
    expected = [
        [(n // 2, n, letter) for letter in batch]
        for n, batch in enumerate(["abc", "de", "abc", "de", "abc"])
    ]
    assert take_micro_batches(stream, job.output, 5) == expected


def test_ordered_feed_delivers_complete_batches_in_order_up_to_max_pending(
    spark, tmp_path
):
    feed = OrderedFeed(
        spark.range(0, 70, 1, 5).selectExpr("id % 7 - 3 AS batch_id"), max_pending=3
    )
    batches = []

    def start(job, stream):
        return Running(
            [job.start(stream, lambda df, _: batches.append(df.collect()))], list
        )

    feed.run(Job("test", str(tmp_path)), start)
    row_counts = [Counter(row.batch_id for row in batch) for batch in batches]
    assert row_counts == [
        dict.fromkeys(batch_ids, 10) for batch_ids in ([-3, -2, -1], [0, 1, 2], [3])
    ]


def test_stream_reads_partition_columns(spark, tmp_path):
    spark.range(4).selectExpr("id", "id % 2 AS batch_id").write.partitionBy(
        "batch_id"
    ).parquet(str(tmp_path / "rows"))
    (batch,) = collect_micro_batches(
        read_stream(spark, str(tmp_path / "rows"), "batch_id long, id long"),
        tmp_path / "job",
    )
    assert sorted(batch) == [(0, 0), (0, 2), (1, 1), (1, 3)]


def test_stream_reads_new_file_with_old_modification_time(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path, "documents")
    input_dir.deliver([(1, "new")])
    assert collect_micro_batches(input_dir.stream, tmp_path / "job") == [[(1, "new")]]

    input_dir.deliver([(2, "restored from an archive")])
    last_year = time.time() - 365 * 24 * 3600
    os.utime(tmp_path / "inbox_documents" / "2.parquet", (last_year, last_year))
    assert collect_micro_batches(input_dir.stream, tmp_path / "job") == [
        [(2, "restored from an archive")]
    ]
