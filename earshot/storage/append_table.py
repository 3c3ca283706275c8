"""Append-only table with one partition per micro-batch or run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from earshot.storage.paths import StorePath
from earshot.storage.publishing import (
    as_schema,
    conform_to_schema,
    publish_rows,
    read_metadata,
)

EPOCH_COLUMN = "epoch"


class AppendTable:
    """Append-only table for responses, quarantined rows and logs.

    Each ``path/epoch=N`` partition is committed atomically and at most once. The layout is
    standard Hive-style partitioning, so any engine can read it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
    ):
        self.schema = as_schema(schema)
        self._spark = spark
        self._format = file_format
        self._root = StorePath(spark, path)
        self._root.make_folder()

    def next_epoch(self) -> int:
        return max(self._root.numbers(EPOCH_COLUMN), default=-1) + 1

    def has(self, epoch: int) -> bool:
        return self._folder(epoch).exists()

    def notes(self, epoch: int) -> dict:
        """Return the metadata committed with ``epoch``."""
        return read_metadata(self._folder(epoch))

    def append(self, df: DataFrame, epoch: int, metadata: dict | None = None) -> None:
        """Append ``df`` idempotently, skipping the write if ``epoch`` is already committed."""
        if not self.has(epoch):
            publish_rows(
                conform_to_schema(df, self.schema),
                self._root,
                self._folder(epoch),
                metadata,
                self._format,
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only epochs earlier than ``before`` to give a retried epoch a consistent snapshot."""
        partitioned_schema = StructType(
            [*self.schema, StructField(EPOCH_COLUMN, LongType())]
        )
        df = (
            self._spark.read.schema(partitioned_schema)
            .format(self._format)
            .load(str(self._root))
        )
        return (df if before is None else df.filter(col(EPOCH_COLUMN) < before)).drop(
            EPOCH_COLUMN
        )

    def read_epoch(self, epoch: int) -> DataFrame:
        return (
            self._spark.read.schema(self.schema)
            .format(self._format)
            .load(str(self._folder(epoch)))
        )

    def _folder(self, epoch: int) -> StorePath:
        return self._root / f"{EPOCH_COLUMN}={epoch}"
