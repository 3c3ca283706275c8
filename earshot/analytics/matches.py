"""Count rows that exactly match a given sentence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit

from earshot.functions.times import utc_hour
from earshot.operators.joins import lookup_join
from earshot.operators.ordering import number_rows
from earshot.operators.rows import drop_nulls, filter_equal


def count_matches(sentences: DataFrame, target: str) -> DataFrame:
    """Return a single row with the ``match_count`` for ``target``. Supports batch and streaming input."""
    return filter_equal(sentences, "sentence", target).agg(
        count("*").alias("match_count")
    )


def build_match_log_lines(
    matches: DataFrame, target: str, previous_count: int = 0
) -> tuple[DataFrame, int]:
    """Number matches in delivery order, starting at ``previous_count + 1``, and format a log ``line`` for each.

    Also returns the cumulative match count.
    """
    order_cols = ["batch_id", "sentence_id"]
    numbered, added_count = number_rows(
        matches.select(*order_cols), order_cols, "match_no", start=previous_count + 1
    )
    line = concat(
        lit(f"Found a {target}! My Count is now: "), col("match_no").cast("string")
    )
    return (
        numbered.select("match_no", *order_cols, line.alias("line")),
        previous_count + added_count,
    )


def count_watchlist_matches(watchlist: DataFrame, sentences: DataFrame) -> DataFrame:
    """Return ``match_count``, ``first_seen`` and ``last_seen`` for the sentence of each ``watch_id``."""
    match_stats = (
        lookup_join(
            sentences, watchlist.select("sentence").distinct(), "sentence", "left_semi"
        )
        .groupBy("sentence")
        .agg(
            count("*").alias("match_count"),
            F.min("emitted_at").alias("first_seen"),
            F.max("emitted_at").alias("last_seen"),
        )
    )
    return (
        lookup_join(watchlist, match_stats, "sentence")
        .drop("sentence")
        .fillna(0, "match_count")
    )


def hourly_match_rates(
    sentences: DataFrame, target: str, one_in: int = 10, z_threshold: int = 3
) -> DataFrame:
    """Return row and match counts per source and UTC hour, with an ``alert`` flag for anomalous match rates.

    A binomial test flags rates more than ``z_threshold`` standard deviations from the expected ``1 / one_in``,
    using integer arithmetic. Supports batch and streaming input.
    """
    hourly_counts = (
        drop_nulls(sentences, "emitted_at")
        .groupBy("source_name", utc_hour("emitted_at").alias("hour_start"))
        .agg(*_match_count_aggregates(target))
    )
    # Cast to decimal because the square overflows a bigint at a few billion rows per hour.
    residual = (one_in * col("match_count") - col("row_count")).cast("decimal(18,0)")
    return hourly_counts.withColumn(
        "alert", residual * residual > z_threshold**2 * (one_in - 1) * col("row_count")
    )


def source_totals(sentences: DataFrame, target: str) -> DataFrame:
    """Return the row count, match count and maximum sentence id per source. Supports batch and streaming input."""
    return sentences.groupBy("source_name").agg(
        *_match_count_aggregates(target), F.max("sentence_id").alias("last_sentence_id")
    )


def _match_count_aggregates(target: str) -> list[Column]:
    return [
        count("*").alias("row_count"),
        count_if(col("sentence") == target).alias("match_count"),
    ]
