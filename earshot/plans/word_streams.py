"""Streaming word-count queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.plans.sql import (
    COUNTS_CTE,
    OCCURRENCES_CTE,
    VERSIONS_CTE,
    split_sql,
    utc_sql,
)
from earshot.sources.tables import MAX_PENDING, Tables
from earshot.streaming.job import Job
from earshot.streaming.ordered_feed import OrderedFeed
from earshot.streaming.word_counts import (
    start_deduplicated_word_count,
    start_frequent_words,
    start_hourly_word_count,
    start_trending_words,
    start_versioned_word_count,
    start_word_count,
)


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time word counts and read them back from the published table."""
    sentences = Tables(spark, data_dir).stream("sentences")
    return start_word_count(Job.in_scratch(spark, "word_count"), sentences).result()


WORD_COUNTS_SQL = f"WITH {COUNTS_CTE} SELECT word, count FROM counts"


def word_state_versions(
    spark: SparkSession, data_dir: str, max_pending: int = MAX_PENDING
) -> DataFrame:
    """Return the word counts updated by each batch."""
    sentences = Tables(spark, data_dir).read("sentences").select("batch_id", "sentence")
    return OrderedFeed(sentences, max_pending).run(
        Job.in_scratch(spark, "word_versions"), start_versioned_word_count
    )


WORD_VERSIONS_SQL = (
    f"WITH {VERSIONS_CTE} SELECT batch_id, word, added, count FROM versions"
)


def word_count_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words after deduplicating redelivered sentences."""
    sentences = Tables(spark, data_dir).stream("sentences")
    return start_deduplicated_word_count(
        Job.in_scratch(spark, "word_count_once"), sentences
    ).result()


DEDUPLICATED_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({split_sql("sentence")}) AS word FROM (SELECT DISTINCT sentence_id, sentence FROM sentences))
GROUP BY word
"""


def word_count_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in hourly event-time windows, updating the counts when late data arrives."""
    sentences = Tables(spark, data_dir).stream("sentences")
    return start_hourly_word_count(
        Job.in_scratch(spark, "hourly_word_count"), sentences
    ).result()


HOURLY_WORD_COUNTS_SQL = f"""
WITH {OCCURRENCES_CTE}
SELECT date_trunc('hour', {utc_sql("emitted_at")}) AS hour_start, word, count(*) AS count
FROM occurrences WHERE emitted_at IS NOT NULL GROUP BY ALL
"""


def trending_words_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 words by lift in each three-hour sliding window."""
    sentences = Tables(spark, data_dir).stream("sentences")
    return start_trending_words(
        Job.in_scratch(spark, "trending_words"), sentences
    ).result()


TRENDING_WORDS_SQL = f"""
WITH windows AS (
    SELECT hour_start - to_hours(back) AS window_start, word, sum(count)::BIGINT AS count
    FROM (SELECT *, unnest([0, 1, 2]) AS back FROM ({HOURLY_WORD_COUNTS_SQL})) GROUP BY ALL
),
compared AS (
    SELECT now.*, coalesce(earlier.count, 0) AS previous, (now.count + 1) / (previous + 1) AS lift
    FROM windows now LEFT JOIN windows earlier
      ON earlier.word = now.word AND earlier.window_start = now.window_start - INTERVAL 3 HOUR
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY lift DESC, word)::INTEGER AS rank,
       word, count, previous, lift
FROM compared QUALIFY rank <= 10
"""


def frequent_words_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track approximate heavy hitters (words above 0.1% of all occurrences) using fixed-size state."""
    sentences = Tables(spark, data_dir).stream("sentences")
    return start_frequent_words(
        Job.in_scratch(spark, "frequent_words"), sentences
    ).result()
