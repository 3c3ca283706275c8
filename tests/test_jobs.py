"""Tests for the persisted output and idempotency of the batch jobs."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import length, lit

from earshot.jobs.dispatch import dispatch
from earshot.jobs.lookups import audit_lookups, merge_url_lookup
from earshot.jobs.reach import refresh_reach
from earshot.jobs.word_counts import merge_word_counts, store_word_counts
from earshot.sources.tables import Tables
from earshot.storage.paths import OwnedPath
from earshot.storage.state_table import StateTable
from tests.sample_data import TABLES, Change, Posting, Request, at
from tests.support import bag, make_df


def make_sentences_df(spark, *rows):
    return spark.createDataFrame(list(rows), "batch_id long, sentence string")


def test_store_word_counts_overwrites_existing_counts(spark, tmp_path):
    store_word_counts(make_sentences_df(spark, (0, "a b a")), "sentence", str(tmp_path))
    assert dict(
        store_word_counts(
            make_sentences_df(spark, (0, "a c")), "sentence", str(tmp_path)
        ).collect()
    ) == {"a": 1, "c": 1}


def test_each_batch_is_merged_once_regardless_of_arrival_order(spark, tmp_path):
    merge_word_counts(make_sentences_df(spark, (5, "a b")), str(tmp_path))
    overlapping_df = make_sentences_df(spark, (5, "a b"), (3, "a c"))

    merged_df = merge_word_counts(overlapping_df, str(tmp_path))
    assert bag(merged_df) == bag(
        [("a", 1, 2, "updated"), ("b", 1, 1, "unchanged"), ("c", None, 1, "inserted")]
    )
    assert {
        row.outcome
        for row in merge_word_counts(overlapping_df, str(tmp_path)).collect()
    } == {"unchanged"}


def test_failed_merge_leaves_counts_readable_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    merge_word_counts(make_sentences_df(spark, (0, "a")), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            OwnedPath, "publish", Mock(side_effect=OSError("simulated crash"))
        )
        merge_word_counts(make_sentences_df(spark, (1, "a")), str(tmp_path))

    assert StateTable.open(spark, str(tmp_path)).read().collect() == [("a", 1)]
    assert merge_word_counts(
        make_sentences_df(spark, (1, "a")), str(tmp_path)
    ).collect() == [("a", 1, 2, "updated")]


def test_dispatch_accepts_custom_handlers_and_processes_each_request_once(
    spark, tmp_path
):
    requests = [
        Request(1, 0, at(0), "length", "abc"),
        Request(2, 0, at(0), None, "x"),
        Request(3, 0, at(0), "length", ""),
    ]

    def make_handlers(offset: int) -> dict:
        return {
            "length": lambda requests_df: requests_df.select(
                "request_id", length("args") + offset
            )
        }

    dispatch(make_df(spark, "requests", requests[:2]), make_handlers(0), str(tmp_path))
    result_df = dispatch(
        make_df(spark, "requests", requests), make_handlers(100), str(tmp_path)
    )

    assert bag(result_df) == bag(
        [(1, "answered", 3), (2, "rejected", None), (3, "answered", 100)]
    )
    assert bag(spark.read.parquet(str(tmp_path / "rejected")).drop("epoch")) == bag(
        [requests[1]]
    )


def test_merge_url_lookup_is_idempotent(spark, sample_dir, tmp_path):
    tables = Tables(spark, sample_dir)
    first_df = merge_url_lookup(
        tables.read("url_tweeters"), tables.read("url_posts"), str(tmp_path)
    )
    second_df = merge_url_lookup(
        tables.read("url_tweeters"), tables.read("url_posts"), str(tmp_path)
    )

    assert bag(second_df) == bag(
        first_df.select("url", "tweeters", lit(0), lit("unchanged"))
    )
    invalid_rows = {
        row for row in TABLES["url_posts"] if row.url is None or row.tweeter is None
    }
    assert bag(spark.read.parquet(str(tmp_path / "quarantine")).drop("epoch")) == bag(
        invalid_rows
    )


def test_reach_refresh_upserts_changed_rows_and_is_idempotent(spark, tmp_path):
    inputs = (
        make_df(spark, "url_tweeters", [("still", ["ann"]), ("fading", ["bob"])]),
        make_df(spark, "tweeter_followers", [("ann", ["x", "y"]), ("bob", ["x"])]),
        make_df(spark, "url_posts", [Posting(1, 0, None, "fresh", "ann")]),
        make_df(spark, "follow_changes", [Change(1, 0, at(0), "bob", "x", "unfollow")]),
    )
    assert bag(refresh_reach(*inputs, str(tmp_path))) == bag(
        [("fading", 1, 0), ("fresh", 0, 2)]
    )
    assert refresh_reach(*inputs, str(tmp_path)).collect() == []

    table = StateTable.open(spark, str(tmp_path))
    assert table.versions() == [0, 1]
    assert dict(table.read().collect()) == {"still": 2, "fading": 0, "fresh": 2}


def test_audit_persists_per_key_findings(spark, tmp_path):
    urls_df = make_df(
        spark,
        "url_tweeters",
        [("fine", ["ann"]), ("odd", ["ann", "ann", None, "Ann", "Ann"])],
    )
    audit_lookups(
        urls_df, make_df(spark, "tweeter_followers", [("ann", None)]), str(tmp_path)
    )

    findings_df = StateTable.open(spark, str(tmp_path)).read().drop("table_name")
    expected = [
        ("odd", "null_entry", 1),
        ("odd", "repeated_entry", 2),
        ("odd", "unknown_name", 2),
    ]
    assert bag(findings_df) == bag([*expected, ("ann", "null_list", 1)])
