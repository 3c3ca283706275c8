"""Route rows to numbered shards without changing them."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, posexplode, xxhash64

from earshot.session import get_parallelism

MIN_PARTITIONS_PER_SHARD = 4


def explode_round_robin(
    df: DataFrame, key: str, array_col: str, element_col: str, num_shards: int
) -> DataFrame:
    """Explode ``array_col`` and distribute the elements evenly across shards, regardless of array length.

    Each array's elements are assigned round-robin, starting at a shard determined by the hash of its key.
    """
    exploded = df.select(key, posexplode(array_col).alias("_place", element_col))
    first_shard = pmod(xxhash64(key), lit(num_shards))
    return _route(exploded, first_shard + col("_place"), num_shards).drop("_place")


def shard_by_key(df: DataFrame, keys: Sequence[str], num_shards: int) -> DataFrame:
    """Deterministically assign rows with equal ``keys`` to the same shard, without aggregating them."""
    return _route(df, xxhash64(*keys), num_shards)


def _route(df: DataFrame, routing_key: Column, num_shards: int) -> DataFrame:
    """Add a ``shard`` column and repartition so that each partition holds rows from only one shard.

    Each shard spans several adjacent partitions, so a hot key does not end up in a single task.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    partitions_per_shard = max(
        MIN_PARTITIONS_PER_SHARD,
        math.ceil(get_parallelism(df.sparkSession) / num_shards),
    )
    sharded = df.withColumn("shard", pmod(routing_key, lit(num_shards)).cast("int"))
    partition_id = col("shard") * partitions_per_shard + pmod(
        F.hash(*df.columns), lit(partitions_per_shard)
    )
    return sharded.repartitionById(num_shards * partitions_per_shard, partition_id)
