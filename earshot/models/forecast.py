"""Forecast the next batch's word counts."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, get, lit, sort_array

from earshot.analytics.words import count_words
from earshot.operators.joins import lookup_join
from earshot.storage.scratch import materialize

# Maximum seasonal period, in batches, to consider when forecasting batch size.
MAX_PERIOD = 24


def forecast_counts(history: DataFrame, min_count: int = 20) -> DataFrame:
    """Return the next batch's ``predicted_count`` for each word seen at least ``min_count`` times.

    The forecast is the word's median relative frequency per batch times the expected size of the next batch.
    The median is robust to spikes and minimises absolute error.
    """
    counts = materialize(count_words(history, "batch_id"))
    volumes = counts.groupBy("batch_id").agg(F.sum("count").alias("volume"))
    # Only one row per batch is collected to the driver.
    batch_sizes = [volume for _, volume in sorted(volumes.collect())]
    frequencies = (
        lookup_join(counts, volumes, "batch_id", "inner")
        .groupBy("word")
        .agg(
            F.sum("count").alias("count"),
            collect_list(col("count") / col("volume")).alias("shares"),
        )
        .filter(col("count") >= min_count)
    )
    # Batches without the word have no entry. Sort descending so these implicit zeros fall past the array's end.
    sorted_frequencies = sort_array("shares", asc=False)
    upper, lower = (
        coalesce(get(sorted_frequencies, index), lit(0.0))
        for index in _median_indices(len(batch_sizes))
    )
    return frequencies.select(
        "word",
        ((upper + lower) / 2 * forecast_next_volume(batch_sizes)).alias(
            "predicted_count"
        ),
    )


def forecast_next_volume(batch_sizes: Sequence[int]) -> float:
    """Forecast the next value of a series that may be seasonal, such as day and night batches.

    The forecast is the median of the most recent values in the same seasonal phase. The period and number of
    cycles are selected by backtesting on the second half of the series.
    """
    if len(batch_sizes) < 2:
        return float(sum(batch_sizes))
    midpoint = len(batch_sizes) // 2

    def forecast(end: int, period: int, cycles: int) -> float:
        return median(
            batch_sizes[index] for index in range(end - period, -1, -period)[:cycles]
        )

    def compute_backtest_error(params: tuple[int, int]) -> float:
        return sum(
            abs(batch_sizes[end] - forecast(end, *params))
            for end in range(midpoint, len(batch_sizes))
        )

    param_grid = [
        (period, cycles)
        for period in range(1, min(midpoint, MAX_PERIOD) + 1)
        for cycles in (5, 1)
    ]
    return float(
        forecast(len(batch_sizes), *min(param_grid, key=compute_backtest_error))
    )


def _median_indices(length: int) -> tuple[int, int]:
    return (length - 1) // 2, length // 2
