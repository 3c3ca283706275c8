"""Run an order-dependent streaming job over an unordered table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from earshot.functions.integers import floor_div
from earshot.sources.tables import MAX_PENDING, read_stream
from earshot.storage.paths import StorePath
from earshot.storage.scratch import create_scratch_dir
from earshot.streaming.job import Job, Running


class OrderedFeed:
    """Replays a stored table as a stream in ``batch_id`` order, for order-dependent jobs.

    The table is scanned once and staged in partitions of at most ``max_pending`` complete batches. ``stream``
    reads an initially empty input directory, and each iteration over the feed moves the next partition into it.
    """

    def __init__(self, rows: DataFrame, max_pending: int = MAX_PENDING):
        spark = rows.sparkSession
        root = StorePath(spark, create_scratch_dir(spark, "feed"))
        self._staged = root.new_folder("staged")
        self._inbox = root.new_folder("inbox")
        staged_df = rows.withColumn("delivery", floor_div(col("batch_id"), max_pending))
        staged_df.write.mode("append").partitionBy("delivery").parquet(
            str(self._staged)
        )
        self.stream = read_stream(
            spark, str(self._inbox), rows.schema.toDDL(), max_pending=None
        )

    def __iter__(self) -> Iterator[int]:
        for partition_id in self._staged.numbers("delivery"):
            self._staged.publish(
                f"delivery={partition_id}", self._inbox / str(partition_id)
            )
            yield partition_id

    def run(
        self, job: Job, start_job: Callable[[Job, DataFrame], Running]
    ) -> DataFrame:
        """Start ``job`` on the stream, replay the partitions one at a time, and return its final output."""
        partitions = iter(self)
        next(partitions, None)
        with start_job(replace(job, interval="0 seconds"), self.stream) as running_job:
            running_job.catch_up()
            for _ in partitions:
                running_job.catch_up()
        return running_job.read()
