"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from earshot.session import is_local
from earshot.storage.paths import OwnedPath, StorePath

_active_scope: ContextVar[list[OwnedPath] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="earshot-")
        OwnedPath(spark, checkpoint_dir).remove_when_application_ends()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory that is deleted when the enclosing ``scratch_scope`` or the application ends."""
    scratch_dir = StorePath(spark, get_checkpoint_dir(spark)).new_folder(prefix)
    _register_cleanup(scratch_dir)
    return str(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up the scratch directories and checkpoints created inside the block, so that they do not accumulate.

    Yields a function that works like ``materialize``, for results that must outlive the block.
    """
    outer_scope = _active_scope.get()

    def materialize_in_outer_scope(rows: DataFrame) -> DataFrame:
        with _activate_scope(outer_scope):
            return materialize(rows)

    scratch_dirs: list[OwnedPath] = []
    try:
        with _activate_scope(scratch_dirs):
            yield materialize_in_outer_scope
    finally:
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that later joins are planned from its actual size."""
    path = f"{create_scratch_dir(rows.sparkSession, 'rows')}/table"
    # Dictionary encoding could make a large but repetitive table look small enough to broadcast.
    rows.write.option("parquet.enable.dictionary", False).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows``.

    Cheaper than ``materialize`` and with the same lifetime, but the result's size remains an estimate.
    """
    get_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _register_cleanup(
        OwnedPath(
            rows.sparkSession,
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
        )
    )
    return checkpointed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def observe_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach global aggregates that are computed during the next write, without a second pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        observation,
    )


def _register_cleanup(directory: OwnedPath) -> None:
    directory.remove_when_application_ends()
    if (scope := _active_scope.get()) is not None:
        scope.append(directory)


@contextmanager
def _activate_scope(scope: list[OwnedPath] | None) -> Iterator[None]:
    token = _active_scope.set(scope)
    try:
        yield
    finally:
        _active_scope.reset(token)
