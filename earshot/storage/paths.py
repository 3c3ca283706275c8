"""File system operations used by the table classes, for any storage that Spark can read."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class StorePath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._path

    def __truediv__(self, name: str) -> StorePath:
        return StorePath(self.spark, f"{self._path}/{name}")

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._path)

    @cached_property
    def _store(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._store.exists(self._handle)

    def is_file(self) -> bool:
        return self._store.isFile(self._handle)

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not know the cluster's default file system."""
        return self._store.makeQualified(self._handle).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._store.listStatus(self._handle)
        )

    def numbers(self, column: str) -> list[int]:
        """Return the integer partition values of the ``column=N`` entries, in ascending order."""
        prefix = f"{column}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        )

    def has_match(self, pattern: str) -> bool:
        return bool(self._store.globStatus((self / pattern)._handle))

    def make_folder(self) -> None:
        self._store.mkdirs(self._handle)

    def write_json(self, value: dict) -> None:
        stream = self._store.create(self._handle, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def read_json(self) -> dict:
        stream = self._store.open(self._handle)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def new_folder(self, prefix: str) -> OwnedPath:
        """Create a uniquely named subdirectory."""
        directory = OwnedPath(self.spark, f"{self}/{prefix}-{uuid.uuid4().hex}")
        directory.make_folder()
        return directory

    @contextmanager
    def draft(self) -> Iterator[OwnedPath]:
        """Yield a hidden staging directory. Unpublished files are deleted on exit."""
        staging_dir = self.new_folder("_draft")
        try:
            yield staging_dir
        finally:
            staging_dir.remove()


class OwnedPath(StorePath):
    """A path created by this run. Only owned paths can be deleted, which protects the caller's data."""

    def publish(self, name: str, target: StorePath) -> OwnedPath:
        """Publish the staged file or directory ``name`` by atomically renaming it to ``target``."""
        self._store.mkdirs(target._handle.getParent())
        if target.exists() or not self._store.rename(
            (self / name)._handle, target._handle
        ):
            raise FileExistsError(
                f"cannot publish {target}; is another job writing there?"
            )
        return OwnedPath(self.spark, str(target))

    def remove(self) -> None:
        self._store.cancelDeleteOnExit(self._handle)
        self._store.delete(self._handle, True)

    def remove_when_application_ends(self) -> None:
        self._store.deleteOnExit(self._handle)
