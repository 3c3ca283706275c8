"""Deterministic synthetic feed of any size, sampled from two sentences, for load tests and demos."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

TARGET_SENTENCE = "Vrelu Zhamok"
OTHER_SENTENCE = "Mubra Teski Glov"


def counter_stream(spark: SparkSession, rows_per_batch: int) -> DataFrame:
    """Return an unbounded stream of ``id`` = 0, 1, 2, ... that resumes without gaps after a restart."""
    rate_stream = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", rows_per_batch)
        .load()
    )
    return rate_stream.select(col("value").alias("id"))


@dataclass(frozen=True)
class SentenceFeed:
    """Generator of ``id`` and ``sentence`` rows that picks ``target`` with probability ``1 / one_in``.

    Sampling uses a hash of the seed and the id, so it is independent of row count and partitioning,
    and the batch and streaming outputs contain the same rows.
    """

    seed: int = 42
    target: str = TARGET_SENTENCE
    other: str = OTHER_SENTENCE
    one_in: int = 10

    def table(self, spark: SparkSession, num_rows: int) -> DataFrame:
        return self._draw(spark.range(num_rows))

    def stream(self, spark: SparkSession, rows_per_batch: int) -> DataFrame:
        return self._draw(counter_stream(spark, rows_per_batch))

    def _draw(self, ids: DataFrame) -> DataFrame:
        is_target = (
            pmod(xxhash64(lit(self.seed).cast("bigint"), "id"), lit(self.one_in)) == 0
        )
        return ids.withColumn(
            "sentence", when(is_target, self.target).otherwise(self.other)
        )
