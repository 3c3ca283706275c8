"""Queries that each demonstrate a single operator used by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics.words import count_words
from earshot.operators.joins import lookup_join
from earshot.operators.ordering import number_rows
from earshot.operators.requests import (
    REACH_FUNCTION,
    WORDS_FUNCTION,
    explode_request_words,
    filter_by_function,
    once_per_request,
    sum_per_request,
)
from earshot.operators.rows import drop_nulls, filter_equal, project
from earshot.plans.sql import REQUEST_WORDS_CTE, COUNTS_CTE
from earshot.sources.generator import TARGET_SENTENCE
from earshot.sources.tables import Tables


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the ID, author and text columns of the sentences table."""
    return project(
        Tables(spark, data_dir).read("sentences"),
        id="sentence_id",
        author="tweeter",
        text="sentence",
    )


RENAMED_SENTENCES_SQL = (
    "SELECT sentence_id AS id, tweeter AS author, sentence AS text FROM sentences"
)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries that match the target sentence."""
    matches_df = filter_equal(
        Tables(spark, data_dir).read("sentences"), "sentence", TARGET_SENTENCE
    )
    return matches_df.select("batch_id", "sentence_id", "source_name")


MATCHING_DELIVERIES_SQL = f"""
SELECT batch_id, sentence_id, source_name FROM sentences WHERE sentence = '{TARGET_SENTENCE}'
"""


def running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the matches of the target sentence in delivery order, starting at 1."""
    return number_rows(
        filter_equals(spark, data_dir), ["batch_id", "sentence_id"], "match_no", start=1
    )[0]


NUMBERED_MATCHES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY batch_id, sentence_id) AS match_no FROM ({MATCHING_DELIVERIES_SQL})
"""


def request_source(
    spark: SparkSession, data_dir: str, function_name: str = REACH_FUNCTION
) -> DataFrame:
    """Return the ID and arguments of each request for ``function_name``."""
    return filter_by_function(
        Tables(spark, data_dir).read("requests"), function_name
    ).select("request_id", "args")


REACH_CALLS_SQL = "SELECT request_id, args FROM requests WHERE function_name = 'reach'"


def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the count of each requested word, dropping unmatched words."""
    counts_df = count_words(Tables(spark, data_dir).read("sentences"))
    joined_df = lookup_join(
        explode_request_words(request_source(spark, data_dir, WORDS_FUNCTION)),
        counts_df,
        "word",
    )
    return drop_nulls(joined_df, "count").select("request_id", "word", "count")


WORD_LOOKUP_SQL = f"WITH {COUNTS_CTE}, {REQUEST_WORDS_CTE} SELECT request_id, word, count FROM asked JOIN counts USING (word)"


def distinct_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the words in each word-list request and add a constant ``one`` column."""
    return drop_nulls(
        once_per_request(
            explode_request_words(request_source(spark, data_dir, WORDS_FUNCTION)),
            "word",
        ),
        "word",
    )


DISTINCT_REQUEST_WORDS_SQL = (
    f"WITH {REQUEST_WORDS_CTE} SELECT DISTINCT request_id, word, 1 AS one FROM asked"
)


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct words in each word-list request."""
    request_words_df = explode_request_words(
        request_source(spark, data_dir, WORDS_FUNCTION)
    )
    return sum_per_request(
        once_per_request(request_words_df, "word"), "one", "distinct_words"
    )


DISTINCT_WORD_COUNTS_SQL = f"""
WITH {REQUEST_WORDS_CTE}
SELECT request_id, count(DISTINCT word) AS distinct_words
FROM word_requests LEFT JOIN asked USING (request_id) GROUP BY request_id
"""
