"""User-defined streaming sources that run as parallel instances and resume from saved offsets."""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.storage.paths import StorePath
from earshot.streaming.job import Job


class Source(ABC):
    """Base class for streaming sources.

    Each instance emits its own sequence of rows, with offsets starting at 0. ``fields`` is the DDL schema.
    """

    fields: str

    @abstractmethod
    def available(self, instance: int, instances: int) -> int:
        """Return the total number of rows available from this instance so far. Must never decrease."""

    @abstractmethod
    def read(
        self, instance: int, instances: int, start: int, stop: int
    ) -> Iterable[tuple | pa.RecordBatch]:
        """Read this instance's rows in ``[start, stop)``. Runs in a task and must return the same rows on retry."""


def read_source(
    spark: SparkSession,
    source: Source,
    job: Job,
    instances: int = 10,
    rows_per_batch: int = 1_000_000,
    rows_per_task: int = 1_000_000,
    name: str = "main",
) -> DataFrame:
    """Stream ``source`` for ``job``, reading at most ``rows_per_batch`` rows per instance per micro-batch.

    A job without a trigger interval reads all currently available rows, in as many micro-batches as needed.

    The query checkpoint records the processed offsets, but Spark does not pass them to a restarted source.
    The latest offsets reported to Spark are therefore also persisted in the job's directory under ``name``.
    """
    end_offsets = (
        None
        if job.interval
        else [source.available(instance, instances) for instance in range(instances)]
    )
    offsets_dir = StorePath(spark, job.path(f"_sources/{name}"))
    offsets_dir.make_folder()
    offsets_uri = (offsets_dir / "offered.json").uri()
    format_name = f"source_{uuid.uuid4().hex}"

    class Adapter(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> str:
            return source.fields

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _InstanceReader(
                source,
                instances,
                rows_per_batch,
                rows_per_task,
                offsets_uri,
                end_offsets,
            )

    spark.dataSource.register(Adapter)
    return spark.readStream.format(format_name).load()


@dataclass
class _InstanceReader(DataSourceStreamReader):
    """A stream reader whose offset holds one position per source instance, capped at ``ends`` if given."""

    source: Source
    instances: int
    rows_per_batch: int
    rows_per_task: int
    offered_uri: str
    ends: list[int] | None

    def initialOffset(self) -> dict:
        return {"positions": [0] * self.instances}

    def latestOffset(self) -> dict:
        fs, path = FileSystem.from_uri(self.offered_uri)
        last_offset = self.initialOffset()
        if fs.get_file_info(path).type != FileType.NotFound:
            with fs.open_input_stream(path) as offset_file:
                last_offset = json.loads(offset_file.read())
        if len(last_offset["positions"]) != self.instances:
            raise ValueError(
                f"this stream was started with {len(last_offset['positions'])} instances"
            )
        ends = self.ends or [
            self.source.available(instance, self.instances)
            for instance in range(self.instances)
        ]
        positions = [
            min(position + self.rows_per_batch, end)
            for position, end in zip(last_offset["positions"], ends)
        ]
        if positions != last_offset["positions"]:
            with fs.open_output_stream(f"{path}.new") as temp_file:
                temp_file.write(json.dumps({"positions": positions}).encode())
            fs.move(f"{path}.new", path)
        return {"positions": positions}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(
                (
                    instance,
                    partition_start,
                    min(partition_start + self.rows_per_task, stop),
                )
            )
            for instance, (position, stop) in enumerate(
                zip(start["positions"], end["positions"], strict=True)
            )
            for partition_start in range(position, stop, self.rows_per_task)
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple | pa.RecordBatch]:
        instance, start, stop = partition.value
        yield from self.source.read(instance, self.instances, start, stop)


class ParquetSource(Source):
    """A source that emits each row of a Parquet table once, assigning an equal row range to each instance."""

    def __init__(self, spark: SparkSession, path: str, fields: str):
        df = spark.read.schema(fields).parquet(path)
        self.fields = fields
        self._schema = to_arrow_schema(df.schema)
        # Collects only one row per file to the driver.
        self._files = sorted(
            map(tuple, df.groupBy("_metadata.file_path").count().collect())
        )
        self.row_count = sum(num_rows for _, num_rows in self._files)

    def available(self, instance: int, instances: int) -> int:
        return self._first_row(instance + 1, instances) - self._first_row(
            instance, instances
        )

    def read(
        self, instance: int, instances: int, start: int, stop: int
    ) -> Iterator[pa.RecordBatch]:
        first_row = self._first_row(instance, instances)
        for uri, file_start, file_stop in _find_overlapping_parts(
            self._files, first_row + start, first_row + stop
        ):
            fs, path = FileSystem.from_uri(uri)
            with pq.ParquetFile(path, filesystem=fs) as file:
                row_groups = [
                    (index, file.metadata.row_group(index).num_rows)
                    for index in range(file.num_row_groups)
                ]
                for index, group_start, group_stop in _find_overlapping_parts(
                    row_groups, file_start, file_stop
                ):
                    arrow_table = file.read_row_group(
                        index, self._schema.names, use_threads=False
                    )
                    yield from arrow_table[group_start:group_stop].cast(
                        self._schema
                    ).to_batches()

    def _first_row(self, instance: int, instances: int) -> int:
        return self.row_count * instance // instances


def _find_overlapping_parts(
    parts: Iterable[tuple], start: int, stop: int
) -> Iterator[tuple]:
    """Yield each part that overlaps ``[start, stop)``, with the bounds of the overlap relative to that part.

    ``parts`` contains consecutive ``(part, size)`` pairs.
    """
    for part, size in parts:
        if max(start, 0) < min(stop, size):
            yield part, max(start, 0), min(stop, size)
        start, stop = start - size, stop - size
