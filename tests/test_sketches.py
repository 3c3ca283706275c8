"""Tests that approximate results stay within their error bounds relative to the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from earshot.analytics.sketches import CountMinSketch
from earshot.jobs.reach import store_site_sketches
from earshot.plans.postings import EXACT_DAILY_SITE_REACH_SQL, site_reach_daily_approx
from earshot.plans.reach import URL_REACH_SQL, reach_approx, reach_percentiles_approx
from earshot.plans.requests import WORD_SUMS_SQL, word_sum_approx
from earshot.plans.word_streams import WORD_COUNTS_SQL, frequent_words_approx_stream
from earshot.sources.tables import Tables
from earshot.storage.state_table import StateTable
from earshot.streaming.job import Job
from earshot.streaming.word_counts import start_frequent_words
from tests.sample_data import Sentence
from tests.support import StreamInputDir, run_sql


@pytest.fixture(params=["awkward", "generated"])
def data_dir(request, sample_dir, generated_tables) -> str:
    return sample_dir if request.param == "awkward" else str(generated_tables / "sf0.1")


def test_reach_estimates(spark, data_dir):
    exact = {url: reach for url, _, _, reach in run_sql(URL_REACH_SQL, data_dir)[1]}
    estimates = dict(reach_approx(spark, data_dir).collect())

    assert estimates.keys() == exact.keys()
    errors = [(abs(estimates[url] - reach), reach) for url, reach in exact.items()]
    assert all(error <= (0.1 * reach + 3 if reach else 0) for error, reach in errors)
    assert sum(error <= 0.04 * reach + 1 for error, reach in errors) >= 0.95 * len(
        errors
    )


def test_reach_percentiles(spark, data_dir):
    values = sorted(row[-1] for row in run_sql(URL_REACH_SQL, data_dir)[1])
    estimates = sorted(reach_percentiles_approx(spark, data_dir).collect())

    assert [row.percentile for row in estimates] == [25, 50, 75, 90, 95, 99]
    for percentile, reach in estimates:
        rank = len(values) * percentile / 100
        tolerance = len(values) / 1000 + 1
        assert reach in values
        assert (
            bisect_left(values, reach) <= rank + tolerance
            and bisect_right(values, reach) >= rank - tolerance
        )


def assert_site_reach_is_close(estimates_df, data_dir: str) -> None:
    exact = {
        row[:2]: row[2:] for row in run_sql(EXACT_DAILY_SITE_REACH_SQL, data_dir)[1]
    }
    estimates = {row[:2]: row[2:] for row in estimates_df.collect()}
    assert estimates.keys() == exact.keys()
    for key, exact_values in exact.items():
        for estimate, exact_value in zip(estimates[key], exact_values):
            assert abs(estimate - exact_value) <= (
                0.1 * exact_value + 3 if exact_value else 0
            )


def test_daily_site_reach(spark, data_dir):
    assert_site_reach_is_close(site_reach_daily_approx(spark, data_dir), data_dir)


def test_site_sketches_merge_overlapping_runs(spark, sample_dir, tmp_path):
    tables = Tables(spark, sample_dir)
    for batch_filter in ("batch_id <= 4", "batch_id >= 1"):
        posts_df = tables.read("url_posts").filter(batch_filter)
        estimates_df = store_site_sketches(
            posts_df, tables.read("tweeter_followers"), str(tmp_path)
        )
    assert_site_reach_is_close(estimates_df, sample_dir)


def test_word_sum_estimates(spark, data_dir):
    total = sum(count for _, count in run_sql(WORD_COUNTS_SQL, data_dir)[1])
    exact = run_sql(WORD_SUMS_SQL, data_dir)[1]
    estimates = dict(word_sum_approx(spark, data_dir).collect())

    assert len(estimates) == len(exact)
    errors = [
        (estimates[request_id] - exact_sum, num_words)
        for request_id, num_words, _, exact_sum in exact
    ]
    assert all(error >= 0 and (num_words or error == 0) for error, num_words in errors)
    assert sum(
        error <= num_words * total / 10_000 for error, num_words in errors
    ) >= 0.99 * len(exact)


def test_count_min_sketch_size_is_bounded_for_large_vocabulary(spark):
    sentences_df = spark.range(5_000).selectExpr("string(id) AS sentence")
    assert CountMinSketch(depth=3, width=20).build(sentences_df).count() == 60


def assert_frequent_words_are_reported(
    estimates_df, counts: dict, share: float
) -> None:
    estimates = dict(estimates_df.collect())
    total = sum(counts.values())
    assert {
        word for word, count in counts.items() if count > share * total
    } <= estimates.keys()
    for word, estimate in estimates.items():
        assert counts[word] >= share * total / 2
        assert 0 <= counts[word] - estimate <= share * total / 4


def test_frequent_words(spark, data_dir):
    counts = dict(run_sql(WORD_COUNTS_SQL, data_dir)[1])
    assert_frequent_words_are_reported(
        frequent_words_approx_stream(spark, data_dir), counts, share=0.001
    )


def test_frequent_words_handles_restarts_and_high_cardinality(spark, tmp_path):
    job = Job("test", str(tmp_path / "output"))
    input_dir = StreamInputDir(spark, tmp_path, "sentences")
    counts = Counter()
    for batch_id in range(3):
        words = (
            ["steady"] * 60
            + [f"burst{batch_id}"] * 110
            + [f"rare{batch_id}-{i % 100}" for i in range(300)]
        )
        counts.update(words)
        input_dir.deliver(
            [Sentence(batch_id, batch_id, "east", None, None, " ".join(words))]
        )
        estimates_df = start_frequent_words(job, input_dir.stream, share=0.1).result()

        assert_frequent_words_are_reported(estimates_df, counts, share=0.1)
        assert StateTable.open(spark, job.path("summary")).read().count() <= 40
