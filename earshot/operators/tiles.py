"""Salted joins for keys whose output is far larger than their input.

Spark detects skew by input size, so it would process such a key in a single task. Here each key's left rows are
salted into buckets (``_lane``), as are its right matches (``_slice``). Each pair of buckets is joined as one *tile*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from earshot.operators.joins import lookup_join
from earshot.session import get_parallelism

# Minimum target number of rows or array elements on each side of a tile.
TILE_SIDE = 256
# More tiles per task for one key would only add replication without improving load balance.
TILES_PER_TASK = 16


def fan_out(
    df: DataFrame, lookup_df: DataFrame, key: str, array_col: str, element_col: str
) -> DataFrame:
    """Join each row to the array for its key and explode the array into ``element_col``."""
    return attach_slices(df, lookup_df, key, array_col).select(
        *df.columns, explode(array_col).alias(element_col)
    )


def attach_slices(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    array_col: str,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Join each row to every slice of the array for its key, adding the slice as ``array_col``."""
    matched_df = (
        lookup_df.select(key, array_col)
        .filter(array_size(array_col) > 0)
        .join(_count_rows_by_key(df, key, "_rows"), key)
        .withColumn("_slices", _band_count(array_size(array_col) / tile_side))
        .withColumn(
            "_lanes",
            _band_count(
                least(col("_rows") / tile_side, _max_tile_count(df) / col("_slices"))
            ),
        )
    )
    slices_df = (
        matched_df.withColumn("_slice", _explode_band_indices("_slices"))
        .withColumn(
            array_col, F.slice(array_col, col("_slice") * tile_side + 1, tile_side)
        )
        .select(
            key, array_col, "_slice", _explode_band_indices("_lanes").alias("_lane")
        )
    )
    salted_df = _place(
        df, matched_df.select(key, "_lanes", "_slices"), key, "_lane", "_slice"
    )
    return _join_tiles(salted_df, slices_df, [key, "_lane", "_slice"])


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Run a many-to-many inner join of distinct rows, spreading each hot key's cross product over many tasks."""
    left_count = col("_left_rows")
    right_count = col("_right_rows")
    bucket_size = greatest(
        lit(tile_side), sqrt(left_count / _max_tile_count(left) * right_count)
    )
    bucket_counts_df = (
        _count_rows_by_key(left, key, "_left_rows")
        .join(_count_rows_by_key(right, key, "_right_rows"), key)
        .select(
            key,
            _band_count(left_count / bucket_size).alias("_lanes"),
            _band_count(right_count / bucket_size).alias("_slices"),
        )
    )
    left = _place(left, bucket_counts_df, key, "_lane", "_slice")
    right = _place(right, bucket_counts_df, key, "_slice", "_lane")
    return _join_tiles(left, right, [key, "_lane", "_slice"])


def lookup_large_values(
    df: DataFrame, lookup_df: DataFrame, key: str, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Left join large lookup values that cannot be split, replicating each value to every salt bucket of its key."""
    num_buckets = _band_count(
        least(col("_rows") / tile_side, _max_tile_count(df))
    ).alias("_lanes")
    hot_keys_df = (
        _count_rows_by_key(df, key, "_rows")
        .filter(col("_rows") > tile_side)
        .select(key, num_buckets)
    )
    # Null keys never match, so their rows can take any salt.
    salt_range = when(isnull(key), _max_tile_count(df)).otherwise(
        coalesce("_lanes", lit(1))
    )
    salt = pmod(xxhash64(*df.columns, spark_partition_id()), salt_range).cast("int")
    salted_df = lookup_join(df, hot_keys_df, key).select(
        *df.columns, salt.alias("_lane")
    )
    replicated_df = (
        lookup_df.join(hot_keys_df, key, "left")
        .fillna(1, "_lanes")
        .select(*lookup_df.columns, _explode_band_indices("_lanes").alias("_lane"))
    )
    return _join_tiles(salted_df, replicated_df, [key, "_lane"], "left")


def _max_tile_count(df: DataFrame) -> Column:
    return lit(TILES_PER_TASK * get_parallelism(df.sparkSession))


def _count_rows_by_key(df: DataFrame, key: str, count_col: str) -> DataFrame:
    return df.groupBy(key).agg(count("*").alias(count_col))


def _band_count(fractional_count: Column) -> Column:
    return ceil(fractional_count).cast("int")


def _explode_band_indices(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _place(
    df: DataFrame,
    bucket_counts_df: DataFrame,
    key: str,
    salt_col: str,
    other_salt_col: str,
) -> DataFrame:
    """Hash each row into one salt bucket on its side of the join and replicate it across the other side's buckets."""
    salt = pmod(xxhash64(*df.columns), col(f"{salt_col}s")).cast("int").alias(salt_col)
    return lookup_join(df, bucket_counts_df, key, "inner").select(
        *df.columns,
        salt,
        _explode_band_indices(f"{other_salt_col}s").alias(other_salt_col),
    )


def _join_tiles(
    left: DataFrame, right: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join at full parallelism. Broadcasting or coalescing partitions would put a hot key in one task."""
    num_partitions = get_parallelism(left.sparkSession)
    joined_df = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys, how
    )
    return joined_df.drop("_lane", "_slice")
