"""Replay a stored table as a stream."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence

from earshot.extensions.sources import ParquetSource, Source, read_source
from earshot.functions.integers import floor_div
from earshot.operators.ordering import sort_by_row_number, number_rows
from earshot.session import get_parallelism
from earshot.sources.tables import MAX_PENDING
from earshot.streaming.job import Job

ROWS_PER_TASK = 1_000_000
# Keep row groups small: a micro-batch reads at least one, however few rows it needs.
ROW_GROUP_BYTES = 4 * 2**20


def write_replay(
    df: DataFrame,
    order_by: Sequence[str],
    path: str,
    batch_size: int = 3,
    cycles: int = 2,
    files: int | None = None,
) -> DataFrame:
    """Write ``df`` in batches to the new directory ``path``, repeated ``cycles`` times, and return the result.

    Adds the columns ``cycle``, ``pos`` (the row index when sorted by ``order_by``) and ``replay_batch``. A cycle's
    last batch may be partial. Files hold contiguous ranges of whole batches in filename order, as
    ``read_replay`` requires. Writes at most ``files`` files, by default one per task.
    """
    if batch_size < 1 or cycles < 1:
        raise ValueError("batch_size and cycles must be at least 1")
    spark = df.sparkSession
    numbered_df, row_count = number_rows(df, order_by, "pos")
    batches_per_cycle = math.ceil(row_count / batch_size)
    replay_df = numbered_df.withColumn(
        "cycle", explode(sequence(lit(0), lit(cycles - 1)))
    ).withColumn(
        "replay_batch",
        col("cycle").cast("bigint") * batches_per_cycle
        + floor_div(col("pos"), batch_size),
    )
    files = files or get_parallelism(spark)
    sorted_df = sort_by_row_number(
        replay_df, col("replay_batch"), batches_per_cycle * cycles, files
    )
    sorted_df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(replay_df.schema).parquet(path)


def read_replay(
    spark: SparkSession,
    path: str,
    job: Job,
    max_pending: int = MAX_PENDING,
    endless: bool = False,
) -> DataFrame:
    """Stream a written replay for ``job``: whole batches in order, at most ``max_pending`` to a micro-batch.

    The position is a batch number, so a job resumes in mid-cycle. An ``endless`` replay goes on with further
    cycles after the written ones.
    """
    source = _ReplayDataSource(spark, path, endless)
    batches_per_task = max(1, ROWS_PER_TASK // source.batch_size)
    return read_source(
        spark,
        source,
        job,
        instances=1,
        rows_per_batch=max_pending,
        rows_per_task=batches_per_task,
    )


class _ReplayDataSource(Source):
    """Source that uses batch numbers as offsets and serves every cycle from the first cycle's rows."""

    def __init__(self, spark: SparkSession, path: str, endless: bool):
        replay_df = spark.read.parquet(path)
        self.fields = replay_df.schema.toDDL()
        self._stored = ParquetSource(spark, path, self.fields)
        row_counts = (
            replay_df.filter("cycle = 0")
            .agg(count("*"), count_if(col("replay_batch") == 0))
            .first()
        )
        self._cycle_rows = row_counts[0]
        self.batch_size = max(row_counts[1], 1)
        self._cycle_batches = math.ceil(self._cycle_rows / self.batch_size)
        num_stored_batches = (
            self._cycle_batches * self._stored.row_count // max(self._cycle_rows, 1)
        )
        self._batches = (
            sys.maxsize if endless and num_stored_batches else num_stored_batches
        )

    def available(self, instance: int, instances: int) -> int:
        return self._batches

    def read(
        self, instance: int, instances: int, start: int, stop: int
    ) -> Iterator[pa.RecordBatch]:
        for cycle in range(
            start // self._cycle_batches, (stop - 1) // self._cycle_batches + 1
        ):
            first_batch = cycle * self._cycle_batches
            first_row = max(start - first_batch, 0) * self.batch_size
            end_row = min((stop - first_batch) * self.batch_size, self._cycle_rows)
            for record_batch in self._stored.read(0, 1, first_row, end_row):
                updated_columns = {
                    "cycle": [cycle] * len(record_batch),
                    "replay_batch": pc.add(record_batch["replay_batch"], first_batch),
                }
                yield pa.record_batch(
                    dict(zip(record_batch.schema.names, record_batch.columns))
                    | updated_columns,
                    record_batch.schema,
                )
