"""Queries that match target sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics.matches import count_watchlist_matches
from earshot.operators.rows import filter_equal
from earshot.plans.sql import utc_sql
from earshot.sources.generator import TARGET_SENTENCE
from earshot.sources.tables import Tables
from earshot.streaming.job import Job
from earshot.streaming.matches import (
    start_match_count,
    start_match_log,
    start_match_rate_alerts,
)
from earshot.streaming.ordered_feed import OrderedFeed


def match_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of the target sentence."""
    sentences_df = Tables(spark, data_dir).stream("sentences")
    return start_match_count(
        Job.in_scratch(spark, "match_count"), sentences_df
    ).result()


MATCH_COUNT_SQL = f"SELECT count(*) AS match_count FROM sentences WHERE sentence = '{TARGET_SENTENCE}'"


def match_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one numbered log line per match. Only matching rows are staged for ordered delivery."""
    matches_df = filter_equal(
        Tables(spark, data_dir).read("sentences"), "sentence", TARGET_SENTENCE
    )
    feed = OrderedFeed(matches_df.select("batch_id", "sentence_id", "sentence"))
    return feed.run(Job.in_scratch(spark, "match_log"), start_match_log)


MATCH_LOG_SQL = f"""
SELECT row_number() OVER (ORDER BY batch_id, sentence_id) AS match_no, batch_id, sentence_id,
       'Found a {TARGET_SENTENCE}! My Count is now: ' || match_no AS line
FROM sentences WHERE sentence = '{TARGET_SENTENCE}'
"""


def match_rate_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly match rates per source, flagging those more than three standard deviations from 10%."""
    sentences_df = Tables(spark, data_dir).stream("sentences")
    return start_match_rate_alerts(
        Job.in_scratch(spark, "match_rates"), sentences_df
    ).result()


MATCH_RATE_ALERTS_SQL = f"""
SELECT *, (10 * match_count - row_count) * (10 * match_count - row_count) > 81 * row_count AS alert
FROM (
    SELECT source_name, date_trunc('hour', {utc_sql("emitted_at")}) AS hour_start, count(*) AS row_count,
           count(*) FILTER (sentence = '{TARGET_SENTENCE}') AS match_count
    FROM sentences WHERE emitted_at IS NOT NULL GROUP BY ALL
)
"""


def watchlist_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and first-seen and last-seen timestamps for each watchlist sentence."""
    tables = Tables(spark, data_dir)
    return count_watchlist_matches(
        tables.read("watched_sentences"), tables.read("sentences")
    )


WATCHLIST_MATCH_COUNTS_SQL = f"""
SELECT watch_id, count(sentence_id) AS match_count,
       {utc_sql("min(emitted_at)")} AS first_seen, {utc_sql("max(emitted_at)")} AS last_seen
FROM watched_sentences LEFT JOIN sentences USING (sentence) GROUP BY watch_id
"""
