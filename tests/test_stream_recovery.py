"""Tests that streaming jobs match their batch results regardless of input splits or failure points."""

import random
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from earshot.cli import count_replayed_words
from earshot.extensions.examples import MATCH_GAPS, TEXT_LENGTHS
from earshot.jobs.word_counts import store_word_counts
from earshot.operators.rows import drop_nulls
from earshot.plans import (
    extensions,
    feeds,
    lookups,
    matches,
    postings,
    requests,
    word_streams,
)
from earshot.sources.generator import TARGET_SENTENCE
from earshot.sources.tables import Tables
from earshot.storage.paths import OwnedPath
from earshot.storage.state_table import StateTable
from earshot.streaming.custom_state import start_combiner, start_processor
from earshot.streaming.ingest import start_queue_ingest
from earshot.streaming.job import Job, Running
from earshot.streaming.matches import (
    start_match_count,
    start_match_log,
    start_match_rate_alerts,
    start_source_totals,
)
from earshot.streaming.postings import start_recent_posts, start_url_bursts
from earshot.streaming.reach import (
    start_follower_history,
    start_follower_merge,
    start_reach_service,
    start_running_reach,
)
from earshot.streaming.word_counts import (
    start_deduplicated_word_count,
    start_frequent_words,
    start_hourly_word_count,
    start_trending_words,
    start_versioned_word_count,
    start_word_count,
)
from earshot.streaming.word_sums import (
    WordSumService,
    start_latest_word_sum,
    start_standing_word_sums,
)
from tests.sample_data import TABLES
from tests.support import StreamInputDir, assert_matches_sql, bag, run_sql


def in_batch_order(rows: list) -> list[list]:
    return [
        [row for row in rows if first <= row.batch_id <= last]
        for first, last in [(-9, 0), (1, 2), (3, 99)]
    ]


def in_any_order(rows: list) -> list[list]:
    shuffled = random.Random(1).sample(rows, len(rows))
    return [shuffled[chunk_index::3] for chunk_index in range(3)]


@contextmanager
def crash_after_every_write():
    original_publish = OwnedPath.publish

    def publish_and_crash(self, name, target):
        original_publish(self, name, target)
        raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(OwnedPath, "publish", publish_and_crash)
        yield


@pytest.fixture
def job(tmp_path) -> Job:
    return Job("test", str(tmp_path / "output"))


@pytest.fixture
def run_roughly(spark, tmp_path, job):
    """Return a function that runs a job on three input chunks, crashing after every write during the second."""

    def run(start, **splitters):
        input_dirs = {
            table: StreamInputDir(spark, tmp_path, table) for table in splitters
        }

        def write_chunk(chunk_index: int) -> None:
            for table, splitter in splitters.items():
                input_dirs[table].deliver(splitter(TABLES[table])[chunk_index])

        def resume() -> Running:
            return start(job, *(input_dir.stream for input_dir in input_dirs.values()))

        def crashes_on_resume() -> bool:
            try:
                resume().wait()
            except StreamingQueryException as error:
                assert "simulated crash" in str(error)
                return True
            return False

        write_chunk(0)
        resume().wait()
        write_chunk(1)
        with crash_after_every_write():
            assert crashes_on_resume()
            assert not all(crashes_on_resume() for _ in range(10))
        write_chunk(2)
        return resume().result()

    return run


def start_lengths(job, sentences):
    return start_combiner(
        job, drop_nulls(sentences, "tweeter"), ["tweeter"], ["sentence"], TEXT_LENGTHS
    )


def start_gaps(job, sentences):
    flagged_df = drop_nulls(sentences, "tweeter").withColumn(
        "hit", col("sentence") == TARGET_SENTENCE
    )
    return start_processor(
        job, flagged_df, ["tweeter"], ["sentence_id"], ["hit"], MATCH_GAPS
    )


@pytest.mark.parametrize(
    ("start", "table", "cut", "statement"),
    [
        (start_match_count, "sentences", in_any_order, matches.MATCH_COUNT_SQL),
        (
            start_match_rate_alerts,
            "sentences",
            in_any_order,
            matches.MATCH_RATE_ALERTS_SQL,
        ),
        (start_source_totals, "sentences", in_any_order, extensions.SOURCE_TOTALS_SQL),
        (start_word_count, "sentences", in_any_order, word_streams.WORD_COUNTS_SQL),
        (
            start_versioned_word_count,
            "sentences",
            in_batch_order,
            word_streams.WORD_VERSIONS_SQL,
        ),
        (
            start_deduplicated_word_count,
            "sentences",
            in_any_order,
            word_streams.DEDUPLICATED_WORD_COUNTS_SQL,
        ),
        (
            start_trending_words,
            "sentences",
            in_batch_order,
            word_streams.TRENDING_WORDS_SQL,
        ),
        (start_url_bursts, "url_posts", in_any_order, postings.URL_BURSTS_SQL),
        (
            start_queue_ingest,
            "queue_messages",
            in_any_order,
            feeds.VALIDATED_MESSAGES_SQL,
        ),
        (start_lengths, "sentences", in_any_order, extensions.TWEETER_LENGTH_STATS_SQL),
        (start_gaps, "sentences", in_batch_order, extensions.MATCH_GAPS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_single_stream_job_matches_reference_sql(
    run_roughly, sample_dir, start, table, cut, statement
):
    assert_matches_sql(run_roughly(start, **{table: cut}), statement, sample_dir)


def test_match_log_writes_each_line_exactly_once(run_roughly, sample_dir, job):
    result_df = run_roughly(start_match_log, sentences=in_batch_order)

    assert_matches_sql(result_df, matches.MATCH_LOG_SQL, sample_dir)
    files = sorted(Path(job.path("log")).glob("*/*.txt"))
    logged_lines = [line for file in files for line in file.read_text().splitlines()]
    assert logged_lines == [row.line for row in result_df.orderBy("match_no").collect()]


def test_backlog_processing_respects_max_pending(run_roughly, sample_dir, job):
    result_df = run_roughly(
        lambda job, stream: start_match_log(job, stream, max_pending=1),
        sentences=in_batch_order,
    )

    assert_matches_sql(result_df, matches.MATCH_LOG_SQL, sample_dir)
    epochs = (
        result_df.sparkSession.read.parquet(job.path("matches"))
        .select("epoch", "batch_id")
        .distinct()
        .collect()
    )
    assert (
        sorted(epochs) == list(enumerate(sorted({row.batch_id for row in epochs})))
        and len(epochs) > 3
    )


def test_hourly_counts_quarantine_rows_with_null_timestamps(
    spark, run_roughly, sample_dir, job
):
    result_df = run_roughly(start_hourly_word_count, sentences=in_any_order)

    assert_matches_sql(result_df, word_streams.HOURLY_WORD_COUNTS_SQL, sample_dir)
    null_timestamp_rows = [row for row in TABLES["sentences"] if row.emitted_at is None]
    assert bag(spark.read.parquet(job.path("quarantine")).drop("epoch")) == bag(
        null_timestamp_rows
    )


def test_word_sums_are_independent_of_request_arrival_order(
    spark, run_roughly, sample_dir, job
):
    def start(job, *streams):
        return WordSumService(spark, job).start(*streams)

    run_roughly(start, sentences=in_batch_order, requests=in_any_order)

    service = WordSumService(spark, job)
    assert {row.batch_id for row in service.waiting.read().collect()} == {12}
    assert_matches_sql(service.close(), requests.LIVE_WORD_SUMS_SQL, sample_dir)
    assert_matches_sql(service.close(), requests.LIVE_WORD_SUMS_SQL, sample_dir)


def test_latest_word_sum_requests_are_processed_exactly_once(
    spark, run_roughly, sample_dir, tmp_path
):
    store_word_counts(
        Tables(spark, sample_dir).read("sentences"),
        "sentence",
        str(tmp_path / "counts"),
    )
    counts_table = StateTable.open(spark, str(tmp_path / "counts"))
    result_df = run_roughly(
        lambda job, stream: start_latest_word_sum(job, stream, counts_table),
        requests=in_any_order,
    )
    assert_matches_sql(
        result_df,
        f"SELECT request_id, 0 AS version, sum FROM ({requests.WORD_SUMS_SQL})",
        sample_dir,
    )


def test_frequent_words_are_exact_when_vocabulary_fits_in_summary(
    run_roughly, sample_dir
):
    result_df = run_roughly(
        lambda job, stream: start_frequent_words(job, stream, share=0.0001),
        sentences=in_any_order,
    )
    assert bag(result_df) == bag(run_sql(word_streams.WORD_COUNTS_SQL, sample_dir)[1])


def test_recent_posts_are_updated_by_late_data(run_roughly, sample_dir):
    result_df = run_roughly(
        start_recent_posts, requests=in_any_order, url_posts=in_any_order
    )
    assert_matches_sql(result_df, postings.RECENT_POSTS_SQL, sample_dir)


def test_reach_requests_are_processed_exactly_once(spark, run_roughly, sample_dir):
    lookup_dfs = Tables(spark, sample_dir).lookups()
    result_df = run_roughly(
        lambda job, stream: start_reach_service(job, stream, *lookup_dfs),
        requests=in_any_order,
    )
    assert_matches_sql(result_df, requests.REACH_RESPONSES_SQL, sample_dir)


def test_running_reach_deduplicates_followers(spark, run_roughly, sample_dir):
    followers_df = Tables(spark, sample_dir).read("tweeter_followers")
    result_df = run_roughly(
        lambda job, stream: start_running_reach(job, stream, followers_df),
        url_posts=in_any_order,
    )
    assert_matches_sql(result_df, postings.RUNNING_REACH_SQL, sample_dir)


def test_follower_merge_quarantines_invalid_changes(
    spark, run_roughly, sample_dir, job
):
    followers_df = Tables(spark, sample_dir).read("tweeter_followers")
    result_df = run_roughly(
        lambda job, stream: start_follower_merge(job, followers_df, stream),
        follow_changes=in_any_order,
    )

    assert_matches_sql(result_df, lookups.MERGED_FOLLOWER_LOOKUP_SQL, sample_dir)
    invalid_rows = [
        row
        for row in TABLES["follow_changes"]
        if None in row or row.change_type == "FOLLOW"
    ]
    assert bag(spark.read.parquet(job.path("quarantine")).drop("epoch")) == bag(
        invalid_rows
    )


def test_late_changes_shift_split_and_delete_follow_intervals(
    spark, run_roughly, sample_dir
):
    followers_df = Tables(spark, sample_dir).read("tweeter_followers")
    result_df = run_roughly(
        lambda job, stream: start_follower_history(job, followers_df, stream),
        follow_changes=in_any_order,
    )
    assert_matches_sql(result_df, lookups.FOLLOW_INTERVALS_SQL, sample_dir)


def test_watchlist_word_sums_are_emitted_once_per_version(
    spark, run_roughly, sample_dir
):
    watchlist_df = Tables(spark, sample_dir).read("watched_sentences")
    result_df = run_roughly(
        lambda job, stream: start_standing_word_sums(job, stream, watchlist_df),
        sentences=in_batch_order,
    )
    assert_matches_sql(result_df, requests.STANDING_WORD_SUMS_SQL, sample_dir)


def test_replay_resumes_mid_cycle(spark, sample_dir, job, monkeypatch):
    sentences_df = Tables(spark, sample_dir).read("sentences")
    third_of_cycle = len(TABLES["sentences"]) // 9
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(
            StateTable, "tidy", Mock(side_effect=[None, OSError("simulated crash")])
        )
        count_replayed_words(job, sentences_df, max_pending=third_of_cycle).wait()

    result_df = count_replayed_words(
        job, sentences_df, max_pending=2 * third_of_cycle
    ).result()
    assert_matches_sql(result_df, feeds.REPLAYED_WORD_COUNTS_SQL, sample_dir)


def test_word_counts_remain_correct_during_compaction(
    run_roughly, sample_dir, job, monkeypatch
):
    monkeypatch.setattr("earshot.storage.state_table.MAX_CHANGE_FOLDERS", 1)
    result_df = run_roughly(start_word_count, sentences=in_any_order)

    assert Path(job.path("counts/snapshots")).exists()
    assert bag(result_df) == bag(run_sql(word_streams.WORD_COUNTS_SQL, sample_dir)[1])


@pytest.mark.parametrize(
    "start", [start_match_log, start_versioned_word_count, start_gaps]
)
def test_order_dependent_job_rejects_out_of_order_batch(spark, tmp_path, job, start):
    input_dir, (earlier_rows, later_rows, _) = StreamInputDir(
        spark, tmp_path, "sentences"
    ), in_batch_order(TABLES["sentences"])
    input_dir.deliver(later_rows)
    start(job, input_dir.stream).wait()
    input_dir.deliver(earlier_rows)
    with pytest.raises(StreamingQueryException, match="deliver whole batches in order"):
        start(job, input_dir.stream).wait()
