"""Pre-partitioned edge table for iterative graph algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

from earshot.operators.joins import lookup_join
from earshot.session import create_empty_df, get_parallelism
from earshot.storage.scratch import checkpoint, materialize, observe_metrics

# Approximate maximum number of targets per row.
SLICE_SIZE = 10_000


class PartitionedEdges:
    """Edges that are partitioned and checkpointed once, so that each iteration shuffles only per-account values.

    The ``targets`` of a ``source`` are stored as an adjacency list. A hub's list is split into slices that are
    spread across tasks. Since this handles skew, iterations run without adaptive query execution (AQE), which
    would lose the partitioning at every checkpoint and reshuffle the edges.
    """

    def __init__(self, slices: DataFrame):
        slices, metrics = observe_metrics(slices, last_slice=F.max("slice"))
        self._slices = materialize(slices)
        self._address = ["source"]
        self._further_slices = None
        if metrics.get["last_slice"]:
            self._address = ["source", "slice"]
            self._further_slices = materialize(
                self._slices.filter(col("slice") > 0).select(*self._address)
            )
        self._placed = checkpoint_partitioned(
            self._slices, self._address, get_parallelism(slices.sparkSession)
        )

    @classmethod
    def from_edges(cls, edges: DataFrame) -> PartitionedEdges:
        """Build from an edge list with one row per ``source`` and ``target``."""
        degrees = edges.groupBy("source").agg(count("*").alias("degree"))
        slice_id = pmod(xxhash64("target"), ceil(col("degree") / SLICE_SIZE)).alias(
            "slice"
        )
        grouped = lookup_join(edges, degrees, "source").groupBy(
            "source", "degree", slice_id
        )
        return cls(grouped.agg(collect_list("target").alias("targets")))

    def degrees(self) -> DataFrame:
        """Return each source as ``account``, with its out-degree as ``degree``."""
        return self._slices.select(col("source").alias("account"), "degree").distinct()

    def carry(self, values: DataFrame, how: str = "inner") -> DataFrame:
        """Return one row per edge: its ``target``, plus the source's ``degree`` and ``values`` (keyed by ``account``)."""
        values = values.withColumnRenamed("account", "source")
        if self._further_slices is not None:
            values = values.withColumn("slice", lit(0)).unionByName(
                values.join(self._further_slices, "source")
            )
        return self._placed.join(values.hint("merge"), self._address, how).withColumn(
            "target", explode("targets")
        )


def checkpoint_partitioned(
    df: DataFrame, keys: list[str], num_partitions: int
) -> DataFrame:
    """Partition and checkpoint ``df`` so that joins and aggregations on ``keys`` that start from it do not reshuffle it."""
    partitioned = _bind_to_session(
        df, _create_session_without_aqe(df.sparkSession)
    ).repartition(num_partitions, *keys)
    return checkpoint(partitioned.sortWithinPartitions(*keys))


def _create_session_without_aqe(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration, but with AQE disabled."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", get_parallelism(spark))
    return session


def _bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind ``df`` to ``session``. This works because a union inherits the session of its left side."""
    return create_empty_df(session, df.schema).union(df)
