"""Row numbering and running aggregates that never move a whole table or a whole key into a single task."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from earshot.functions.integers import floor_div
from earshot.session import get_parallelism
from earshot.storage.scratch import materialize

RUN_COLUMN = "_run"


def sort_into_runs(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` into evenly sized sorted runs, with the partition ID in ``RUN_COLUMN``.

    Ties are broken by the input partition ID. This splits even a very large group of duplicates, and is
    deterministic, so a recomputed task sends every row to the same partition.
    """
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        get_parallelism(df.sparkSession), *order_by, "_origin"
    )
    return (
        partitioned.drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumn(RUN_COLUMN, spark_partition_id())
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers from ``start``, ordered by ``order_by``; also return the row count.

    Rows are numbered within each sorted run, then offset by the total size of the preceding runs.
    """
    runs = materialize(
        sort_into_runs(df, order_by).withColumn(
            "_serial", monotonically_increasing_id()
        )
    )
    # Collects only one row per partition.
    run_stats = sorted(
        runs.groupBy(RUN_COLUMN).agg(F.min("_serial"), count("*")).collect()
    )
    run_starts = list(accumulate((size for _, _, size in run_stats), initial=start))
    offsets = [0] * get_parallelism(df.sparkSession)
    for (run_id, first_serial, _), first_row_number in zip(run_stats, run_starts):
        offsets[run_id] = first_row_number - first_serial
    # A single JSON literal is far cheaper to build than thousands of individual literals.
    offset = get(from_json(lit(str(offsets)), "array<bigint>"), col(RUN_COLUMN))
    return (
        runs.select(*df.columns, (col("_serial") + offset).alias(output_col)),
        run_starts[-1] - start,
    )


def sort_by_row_number(
    df: DataFrame, row_number: Column, num_rows: int, num_partitions: int
) -> DataFrame:
    """Sort by ``row_number`` (0 to ``num_rows - 1``) into equally sized partitions, without a sampling pass."""
    partition_id = floor_div(
        row_number, max(1, math.ceil(num_rows / num_partitions))
    ).cast("int")
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        row_number
    )


def running(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    aggregates: Mapping[str, Callable[[str], Column]],
    bucket_width: int,
) -> DataFrame:
    """Replace columns with their running aggregate per key, over all rows at the same or a lower position.

    ``aggregates`` maps a column to ``F.sum``, ``F.min`` or ``F.max``. ``position_col`` must be a non-null bigint,
    and the input must be pre-aggregated to at most a few rows per key and position. Each key is split into
    buckets of ``bucket_width`` positions, and each bucket is seeded with one row aggregating the preceding ones.
    """
    bucketed = df.withColumn("_bucket", floor_div(col(position_col), bucket_width))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_seeds = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregates.items()))
        .withColumns(
            {
                name: agg_fn(name).over(preceding_window)
                for name, agg_fn in aggregates.items()
            }
        )
        .dropna(how="all", subset=list(aggregates))
    )
    running_window = Window.partitionBy(*keys, "_bucket").orderBy(
        asc_nulls_first(position_col)
    )
    return (
        bucketed.unionByName(bucket_seeds, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in aggregates.items()
            }
        )
        .filter(col(position_col).isNotNull())
        .drop("_bucket")
    )


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, with a one-based ``rank``. Each task emits only its local top N."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )
