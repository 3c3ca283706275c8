"""Lookup joins that tolerate key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    isnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from earshot.storage.scratch import materialize, observe_metrics

# Size limit for explicit broadcasts, which apply in addition to Spark's automatic ones.
MAX_BROADCAST_BYTES = 32 * 2**20
_PREFILTER_WORD_BYTES = 48


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key. By default, unmatched or null keys yield nulls.

    Spark broadcasts the lookup table if its measured size is small, and otherwise splits the skewed partitions
    of ``df``. Skew handling requires the join to own both of its shuffles, which is not the case when one side
    was just aggregated by the same key. Adding a hash of the key to the join keys forces both shuffles.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    # Equal values of different types hash differently, so such keys rely on the join's type coercion instead.
    same_type_keys = [
        key for key in keys if df.schema[key].dataType == lookup_df.schema[key].dataType
    ]
    key_hash = xxhash64(
        *(col(key) if key in same_type_keys else isnull(key) for key in keys)
    )
    left_df = df.withColumn("_route", key_hash)
    right_df = lookup_df.withColumn("_route", key_hash)
    return left_df.join(right_df, ["_route", *keys], how).drop("_route")


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Materialize and measure the smaller side of a join, and broadcast it if it is within the size limit."""
    df, metrics = observe_metrics(df, bytes=F.sum(lit(row_bytes)))
    return broadcast_within_limit(materialize(df), metrics.get["bytes"] or 0)


def broadcast_within_limit(df: DataFrame, measured_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size is at most ``MAX_BROADCAST_BYTES``."""
    return broadcast(df) if measured_bytes <= MAX_BROADCAST_BYTES else df


def build_join_prefilter(
    keys_df: DataFrame, num_keys: int | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free filter that keeps all rows matching the materialized ``keys_df``, with few false positives.

    Apply it before an exact join on columns of the same names. It is a Bloom filter with four keys per 64-bit
    word. Its size is capped, so the false positive rate rises with many millions of keys.
    Pass ``num_keys``, if known, to avoid a scan of ``keys_df``.
    """
    num_keys = keys_df.count() if num_keys is None else num_keys
    num_words = min(num_keys // 4, MAX_BROADCAST_BYTES // _PREFILTER_WORD_BYTES) + 1
    key_hash = xxhash64(*keys_df.columns)
    one = lit(1).cast("bigint")
    word_index = shiftrightunsigned(key_hash, 30) % num_words
    bits = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(0, 30, 6)
    )
    mask = reduce(
        lambda left, right: left.bitwiseOR(right),
        (call_function("shiftleft", one, bit) for bit in bits),
    )
    bloom_filter = broadcast(
        materialize(
            keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
        )
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    # Equal values of different types hash differently, so skip the prefilter if the key types do not match.
    return lambda df: (
        df.join(bloom_filter, might_contain, "left_semi")
        if set(keys_df.dtypes) <= set(df.dtypes)
        else df
    )


def filter_to_batch_range(
    history_df: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Filter ``history_df`` to rows whose numeric ``column`` is within the min/max range of ``batch_df``.

    Applied before a join, this lets Spark use Parquet statistics to skip files that cannot match.
    """
    min_value, max_value = batch_df.agg(F.min(column), F.max(column)).first()
    return history_df.filter(col(column).between(lit(min_value), lit(max_value)))


def total_as_of(
    df: DataFrame, totals: DataFrame, key: str, total_col: str
) -> DataFrame:
    """Add the running total for each row's ``key`` as of its ``batch_id``, or null if there is none yet.

    ``totals`` has one row per key and batch that increased the total. Lookups are deduplicated before they are
    added to a key's timeline, so it holds at most two rows per batch, however often the key is queried.
    """
    lookups = df.select(key, "batch_id", lit(True).alias("_asked")).distinct()
    timeline = (
        totals.select(key, "batch_id", total_col)
        .unionByName(lookups, allowMissingColumns=True)
        .withColumn(
            total_col,
            F.max(total_col).over(Window.partitionBy(key).orderBy("batch_id")),
        )
    )
    return lookup_join(df, timeline.filter("_asked").drop("_asked"), [key, "batch_id"])
