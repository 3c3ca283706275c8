"""Operators for processing requests in bulk. Each request is a row of ``request_id``, ``function_name`` and ``args``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode_outer, isnotnull, lit

from earshot.functions.text import words
from earshot.operators.rows import filter_equal
from earshot.session import create_small_df

WORDS_FUNCTION = "words"
REACH_FUNCTION = "reach"


def create_single_request(spark: SparkSession, args: str) -> DataFrame:
    """Create a single-row request DataFrame for an ad hoc query."""
    return create_small_df(spark, [(0, args)], "request_id bigint, args string")


def filter_by_function(requests: DataFrame, function_name: str) -> DataFrame:
    """Return the requests that match ``function_name`` exactly."""
    return filter_equal(requests, "function_name", function_name)


def explode_request_words(requests: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``args`` into one row per word. A request without words gets one row with a null word."""
    return requests.select(
        "request_id", *keep_cols, explode_outer(words("args")).alias("word")
    )


def once_per_request(df: DataFrame, column: str) -> DataFrame:
    """Deduplicate ``column`` within each request, and add the indicator ``one`` (1 if non-null, otherwise 0)."""
    return (
        df.select("request_id", column)
        .distinct()
        .withColumn("one", isnotnull(column).cast("int"))
    )


def sum_per_request(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Sum ``column`` per request, ignoring nulls. A request with only nulls (no lookup matches) gets 0."""
    return df.groupBy("request_id").agg(
        coalesce(F.sum(column), lit(0)).alias(output_col)
    )
