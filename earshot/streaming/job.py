"""Shared streaming job infrastructure: naming, output paths, checkpointing and idempotent retries."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.integers import floor_div
from earshot.session import get_parallelism
from earshot.storage.append_table import EPOCH_COLUMN, AppendTable
from earshot.storage.paths import StorePath
from earshot.storage.publishing import write_json_if_absent
from earshot.storage.scratch import create_scratch_dir, scratch_scope
from earshot.storage.state_table import StateTable

log = logging.getLogger(__name__)

# Unbounded aggregation state outgrows the heap, so default to RocksDB unless the session overrides it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()


class OutOfOrderError(RuntimeError):
    """Raised when an order-dependent job receives a ``batch_id`` at or below the last one processed."""

    def __init__(self, batch_id: int, last_processed_id: int):
        super().__init__(
            f"batch {batch_id} arrived after batch {last_processed_id}; deliver whole batches in order"
        )


class _DrainingQuery(StreamingQuery):
    """A query whose ``awaitTermination`` processes all available input and then stops it."""

    def awaitTermination(self, timeout: float | None = None) -> bool:
        if self.isActive:
            self.processAllAvailable()
            self.stop()
        super().awaitTermination()
        return True


@dataclass(frozen=True)
class Running:
    """A handle to a started job, with its queries and a ``read`` function for its published output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> None:
        """Wait for the job to terminate. If one query fails, the others are stopped and the error is raised."""
        with self:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]

    def result(self) -> DataFrame:
        """Wait for the job to terminate and return its output."""
        self.wait()
        return self.read()

    def catch_up(self) -> None:
        """Block until a long-running job has processed all available input."""
        # Wait twice, because the first wait can be ended by a source poll that started before this call.
        for query in [*self.queries, *self.queries]:
            query.processAllAvailable()

    def __enter__(self) -> Running:
        return self

    def __exit__(self, *exc_info) -> None:
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class Job:
    """A streaming job that checkpoints under ``name`` inside ``output`` and resumes from there on restart.

    With a trigger ``interval`` such as ``"10 seconds"``, the job runs until stopped. Without one, it processes
    the available input and then stops.
    """

    name: str
    output: str
    interval: str | None = None

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, name: str, interval: str | None = None
    ) -> Job:
        return cls(name, create_scratch_dir(spark, name), interval)

    def path(self, table_name: str) -> str:
        return f"{self.output}/{table_name}"

    def pin(self, spark: SparkSession, **parameters) -> None:
        """Persist ``parameters`` and reject restarts that change them, which would mix incompatible results."""
        stored_params = write_json_if_absent(
            StorePath(spark, self.output), "_parameters.json", parameters
        )
        if stored_params != parameters:
            raise ValueError(
                f"the job {self.name!r} was started with {stored_params}; use a new folder to change that"
            )

    def start(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
        part: str = "main",
    ) -> StreamingQuery:
        """Call ``handler(batch_df, epoch)`` for each micro-batch. A failed call is replayed on restart."""
        spark = stream_df.sparkSession
        checkpoint = self._progress(spark) / part

        def process_batch(batch_df: DataFrame, epoch: int) -> None:
            start_time = time.monotonic()
            with scratch_scope():
                handler(batch_df, epoch)
            log.info(
                "%s/%s: published micro-batch %d in %.1f s",
                self.name,
                part,
                epoch,
                time.monotonic() - start_time,
            )

        # With the availableNow trigger, Spark reads only one micro-batch from a Python data source.
        needs_drain = (
            not self.interval
            and "PythonDataSourceV2" in stream_df._jdf.logicalPlan().treeString()
        )
        interval = "0 seconds" if needs_drain else self.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        writer = writer.option("checkpointLocation", str(checkpoint)).queryName(
            f"{self.name}/{part} into {self.output}"
        )
        with _start_lock, _state_store_defaults(spark):
            query = writer.start()
        return _DrainingQuery(query._jsq) if needs_drain else query

    def start_in_order(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        max_pending: int,
    ) -> StreamingQuery:
        """``start`` for a stream of whole batches in order, which cannot be limited by files without cutting a batch.

        A backlog is handed to ``handle`` at most ``max_pending`` batches at a time, each time under a new epoch.
        Finished steps are recorded, so that a failure repeats only one.
        """
        commit_log = self._progress(stream_df.sparkSession) / "steps"

        def process_in_chunks(backlog_df: DataFrame, trigger_id: int) -> None:
            epoch = max(commit_log.numbers(EPOCH_COLUMN), default=-1)
            last_committed = (
                (commit_log / f"{EPOCH_COLUMN}={epoch}").read_json()["step"]
                if epoch >= 0
                else []
            )
            # Reuse the original limit when resuming a backlog, so that chunk boundaries do not change.
            limit = write_json_if_absent(
                commit_log, f"trigger={trigger_id}", {"limit": max_pending}
            )["limit"]
            chunks = backlog_df.agg(
                collect_set(floor_div(col("batch_id"), limit))
            ).first()[0]
            for chunk in sorted(chunks) or [0]:
                if [trigger_id, chunk] > last_committed:
                    epoch = max(epoch + 1, trigger_id)
                    with scratch_scope():
                        handler(
                            backlog_df.filter(
                                col("batch_id").between(
                                    chunk * limit, (chunk + 1) * limit - 1
                                )
                            ),
                            epoch,
                        )
                    write_json_if_absent(
                        commit_log,
                        f"{EPOCH_COLUMN}={epoch}",
                        {"step": [trigger_id, chunk]},
                    )

        return self.start(stream_df, process_in_chunks)

    def keep_current(
        self,
        agg_df: DataFrame,
        table: StateTable,
        first_version: int = 0,
        then: Callable[[int], None] | None = None,
    ) -> StreamingQuery:
        """Upsert the changed rows of a streaming aggregate into ``table``, one version per micro-batch.

        The ``then(version)`` callback runs after each upsert, to update derived tables.
        """

        def upsert_batch(changes_df: DataFrame, epoch: int) -> None:
            version = first_version + epoch
            if table.has_reached(version):
                # Spark commits its state store only when the batch is evaluated, even on a retry.
                changes_df.write.format("noop").mode("append").save()
            else:
                table.upsert(changes_df, version)
            if then:
                then(version)
            table.tidy()

        return self.start(agg_df, upsert_batch, "update")

    def publish(
        self,
        agg_df: DataFrame,
        table_name: str,
        keys: Sequence[str],
        bucketed: bool = False,
    ) -> Running:
        """Start a job that upserts a single streaming aggregate into a state table."""
        table = StateTable(
            agg_df.sparkSession, self.path(table_name), agg_df.schema, keys, bucketed
        )
        return Running([self.keep_current(agg_df, table)], table.read)

    def quarantine(self, stream_df: DataFrame) -> StreamingQuery:
        """Append ``stream_df`` to the job's ``quarantine`` table."""
        table = AppendTable(
            stream_df.sparkSession, self.path("quarantine"), stream_df.schema
        )
        return self.start(stream_df, table.append, part="quarantine")

    def _progress(self, spark: SparkSession) -> StorePath:
        """Validate and return the job's checkpoint directory.

        If the checkpoint did not match the output, new epochs would be mistaken for retries and skipped.
        """
        output_dir = StorePath(spark, self.output)
        job_names = (output_dir / "_progress").names()
        if job_names and job_names != [self.name]:
            raise ValueError(f"{self.output} belongs to the job {job_names[0]!r}")
        if not job_names and output_dir.has_match(f"*/{{changes,{EPOCH_COLUMN}=*}}"):
            raise ValueError(
                f"{self.output} holds results but no record of progress; start with a new folder"
            )
        return output_dir / "_progress" / self.name


def last_batch_id(batch_df: DataFrame, last_processed_id: int | None) -> int | None:
    """Return the highest ``batch_id`` seen, validating that all IDs in ``batch_df`` exceed ``last_processed_id``."""
    min_id, max_id = batch_df.agg(F.min("batch_id"), F.max("batch_id")).first()
    if min_id is None:
        return last_processed_id
    if last_processed_id is not None and min_id <= last_processed_id:
        raise OutOfOrderError(min_id, last_processed_id)
    return max_id


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. A query copies the session config at startup, so it retains them."""
    defaults = {
        **_STATE_STORE_DEFAULTS,
        "spark.sql.shuffle.partitions": get_parallelism(spark),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
