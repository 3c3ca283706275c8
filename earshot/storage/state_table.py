"""A keyed, versioned Parquet table with a single writer and concurrent readers."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    equal_null,
    isnull,
    lit,
    max_by,
    pmod,
    when,
)
from pyspark.sql.types import BooleanType, LongType, StructType

from earshot.session import create_empty_df, get_parallelism
from earshot.storage.paths import OwnedPath, StorePath
from earshot.storage.publishing import (
    as_schema,
    conform_to_schema,
    publish_rows,
    read_metadata,
    write_json_if_absent,
    write_metadata,
)

VERSION_COLUMN = "table_version"
DELETED_COLUMN = "row_deleted"
BUCKET_COLUMN = "key_bucket"
_TABLE_METADATA_FILE = "_table.json"

# Number of change directories that may accumulate before ``tidy`` compacts them into a snapshot.
MAX_CHANGE_FOLDERS = 24
# Default number of versions that remain readable after compaction.
RETAINED_VERSIONS = 3
# How long ``tidy`` retains an obsolete directory so that in-flight reads can finish.
GRACE_SECONDS = 3600

RowFilter = Callable[[DataFrame], DataFrame]


class _VersionManifest(NamedTuple):
    """The versions that make up a table state: at most one snapshot, plus subsequent changes."""

    snapshot: list[int]
    changes: list[int]

    @property
    def versions(self) -> list[int]:
        return self.snapshot + self.changes


class StateTable:
    """A table with one row per key, readable as of any committed version.

    A version stores either its changed rows (``changes/table_version=N``) or a full snapshot
    (``snapshots/table_version=N``). Directories are immutable and published by atomic rename, so
    readers need no locks, failed writes are invisible and retries are idempotent. Versions older than the
    latest snapshot are retired and can no longer be read.

    In a ``bucketed`` table, each version is partitioned by a hash of the first key column. The bucket count is
    the session's parallelism at table creation. Key lookups scan only the buckets that can contain those keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        bucketed: bool = False,
    ):
        """Create the table at ``path``, or validate that the existing table has the same schema and keys."""
        self.schema = as_schema(schema)
        self.keys = list(keys)
        self._spark = spark
        self._root = StorePath(spark, path)
        self._changes = self._root / "changes"
        self._snapshots = self._root / "snapshots"
        self._written: list[OwnedPath] = []
        self._retired_since: dict[str, float] = {}
        definition = {"schema": self.schema.jsonValue(), "keys": self.keys}
        metadata = write_json_if_absent(
            self._root,
            _TABLE_METADATA_FILE,
            {**definition, "buckets": get_parallelism(spark) if bucketed else 0},
        )
        if any(metadata[name] != value for name, value in definition.items()):
            raise ValueError(f"{path} holds a table with other columns or keys")
        self._buckets = metadata.get("buckets", 0)
        self._sub_folders = [BUCKET_COLUMN] if self._buckets else []

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> StateTable:
        """Open an existing table using its stored schema and keys."""
        metadata = (StorePath(spark, path) / _TABLE_METADATA_FILE).read_json()
        return cls(
            spark, path, StructType.fromJson(metadata["schema"]), metadata["keys"]
        )

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return (StorePath(spark, path) / _TABLE_METADATA_FILE).exists()

    def versions(self) -> list[int]:
        """Return the readable versions, oldest first."""
        return self._folders().versions

    def latest_version(self) -> int | None:
        return max(self.versions(), default=None)

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def retired_below(self) -> int | None:
        """Return the version below which all are retired, or None if the full history is readable."""
        return max(self._folders().snapshot, default=None)

    def has_reached(self, version: int) -> bool:
        return any(committed >= version for committed in self.versions())

    def notes(self, version: int | None = None) -> dict:
        """Return the commit metadata for ``version`` (default: latest)."""
        snapshot, changes = self._folders(version)
        if changes:
            return read_metadata(_version_path(self._changes, changes[-1]))
        return (
            read_metadata(_version_path(self._snapshots, snapshot[0]))
            if snapshot
            else {}
        )

    def read(
        self,
        version: int | None = None,
        matching: DataFrame | None = None,
        sieve: RowFilter | None = None,
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest). Later writes do not affect the result.

        ``matching`` contains a subset of the key columns and restricts the read with a semi join before
        versions are merged. ``sieve`` is an optional pre-filter that drops most non-matching rows before that join.
        """
        return self._merge(self._folders(version), matching, sieve)

    def read_latest(
        self, matching: DataFrame | None = None
    ) -> tuple[int | None, DataFrame]:
        """Return the latest committed version number and the table state at that version."""
        manifest = self._folders()
        return max(manifest.versions, default=None), self._merge(manifest, matching)

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version``."""
        return self._merge(_VersionManifest([], [version]))

    def history(
        self, version: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return all stored rows of the readable versions with their version numbers, filtered as in ``read``."""
        snapshot_df, changes_df = self._scan(self._folders(version), matching)
        return (
            snapshot_df.union(changes_df)
            .filter(isnull(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
        )

    def upsert(self, df: DataFrame, version: int, metadata: dict | None = None) -> None:
        """Upsert ``df`` by key and commit it as ``version``. Rows marked by ``delete_if`` delete their keys."""
        if not self.has_reached(version):
            tombstone_cols = [DELETED_COLUMN] if DELETED_COLUMN in df.columns else []
            self._publish(
                conform_to_schema(df, self.schema, *tombstone_cols),
                self._changes,
                version,
                metadata,
            )

    def upsert_versions(
        self, df: DataFrame, versions: Sequence[int], metadata: dict
    ) -> None:
        """Commit multiple versions, oldest first, in one pass over ``df``, which must include ``table_version``."""
        latest_version = self.latest_version()
        with self._root.draft() as staging_dir:
            bucketed_df = self._in_buckets(
                conform_to_schema(df, self.schema, VERSION_COLUMN), VERSION_COLUMN
            )
            bucketed_df.write.partitionBy(VERSION_COLUMN, *self._sub_folders).parquet(
                str(staging_dir / "files")
            )
            for version in sorted(versions):
                if latest_version is None or version > latest_version:
                    partition_path = f"files/{VERSION_COLUMN}={version}"
                    write_metadata(staging_dir / partition_path, metadata)
                    self._written.append(
                        staging_dir.publish(
                            partition_path, _version_path(self._changes, version)
                        )
                    )

    def replace(
        self, df: DataFrame, version: int | None = None, metadata: dict | None = None
    ) -> None:
        """Commit ``df`` as a full snapshot at ``version`` (default: the next version)."""
        if version is None:
            version = self.next_version()
        elif self.has_reached(version):
            return
        self._publish(
            conform_to_schema(df, self.schema), self._snapshots, version, metadata
        )

    def compact(self, keep: int = RETAINED_VERSIONS) -> None:
        """Compact old versions into one snapshot, leaving the latest ``keep`` versions readable.

        Older versions are retired only once the snapshot is published, so compaction is atomic
        and idempotent.
        """
        if keep < 1:
            raise ValueError("at least one version must stay readable")
        manifest = self._folders()
        cutoff_version = min(manifest.versions[-keep:], default=None)
        if cutoff_version in manifest.changes:
            # Sorted files let filters on the first key skip row groups.
            snapshot_df = self.read(cutoff_version).sortWithinPartitions(
                *self.keys or self.schema.names
            )
            self._publish(
                snapshot_df, self._snapshots, cutoff_version, self.notes(cutoff_version)
            )

    def retired_folders(self) -> list[str]:
        """Return the obsolete directories that new reads no longer use."""
        *older, latest = self._snapshots.numbers(VERSION_COLUMN) or [None]
        superseded = (
            []
            if latest is None
            else [v for v in self._changes.numbers(VERSION_COLUMN) if v <= latest]
        )
        retired = ((self._snapshots, older), (self._changes, superseded))
        return [
            str(_version_path(base_dir, version))
            for base_dir, versions in retired
            for version in versions
        ]

    def tidy(self, grace_seconds: float = GRACE_SECONDS, keep: int = 0) -> None:
        """Run the writer's table maintenance: compact accumulated changes and vacuum obsolete directories.

        At least the latest ``keep`` versions remain readable.
        Only directories written by this instance are deleted. Use ``retired_folders`` to find those of earlier runs.
        """
        if len(self._folders().changes) > keep + MAX_CHANGE_FOLDERS:
            self.compact(max(keep, RETAINED_VERSIONS))
        now = time.monotonic()
        self._retired_since = {
            path: self._retired_since.get(path, now) for path in self.retired_folders()
        }
        expired_paths = {
            path
            for path, retired_at in self._retired_since.items()
            if now - retired_at >= grace_seconds
        }
        for directory in [
            directory for directory in self._written if str(directory) in expired_paths
        ]:
            directory.remove()
            self._written.remove(directory)

    def _folders(self, version: int | None = None) -> _VersionManifest:
        snapshot = self._snapshots.numbers(VERSION_COLUMN)[-1:]
        changes = [
            v
            for v in self._changes.numbers(VERSION_COLUMN)
            if not snapshot or v > snapshot[0]
        ]
        if version is None:
            return _VersionManifest(snapshot, changes)
        if snapshot and version < snapshot[0]:
            raise LookupError(
                f"version {version} of {self._root} is retired; the oldest is {snapshot[0]}"
            )
        return _VersionManifest(snapshot, [v for v in changes if v <= version])

    def _scan(
        self,
        manifest: _VersionManifest,
        matching: DataFrame | None,
        sieve: RowFilter | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the unmerged snapshot rows and change rows as separate DataFrames."""
        storage_schema = (
            StructType(list(self.schema))
            .add(DELETED_COLUMN, BooleanType())
            .add(VERSION_COLUMN, LongType())
        )
        bucket_filter = lit(True)
        if (
            self._buckets
            and manifest.versions
            and matching is not None
            and self.keys[0] in matching.columns
        ):
            bucket_filter = col(BUCKET_COLUMN).isin(
                matching.agg(collect_set(self._bucket())).first()[0]
            )

        def scan_versions(base_dir: StorePath, versions: list[int]) -> DataFrame:
            if not versions:
                return create_empty_df(self._spark, storage_schema)
            reader = self._spark.read.schema(
                StructType(list(storage_schema)).add(BUCKET_COLUMN, "integer")
            )
            df = reader.option("basePath", str(base_dir)).parquet(
                *(str(_version_path(base_dir, v)) for v in versions)
            )
            df = df.filter(bucket_filter).select(*storage_schema.names)
            if matching is None:
                return df
            if sieve is None:
                return _filter_keys(df, matching.distinct(), "left_semi")
            # The pre-filter leaves so few rows that shuffling them is cheaper than collecting the keys for a broadcast.
            return _filter_keys(
                sieve(df), matching.distinct().hint("merge"), "left_semi"
            )

        return scan_versions(self._snapshots, manifest.snapshot), scan_versions(
            self._changes, manifest.changes
        )

    def _merge(
        self,
        manifest: _VersionManifest,
        matching: DataFrame | None = None,
        sieve: RowFilter | None = None,
    ) -> DataFrame:
        snapshot_df, df = self._scan(manifest, matching, sieve)
        if not manifest.changes:
            return snapshot_df.drop(DELETED_COLUMN, VERSION_COLUMN)
        if len(manifest.changes) > 1:
            value_cols = [name for name in df.columns if name not in self.keys]
            df = df.groupBy(*self.keys).agg(
                *(max_by(name, VERSION_COLUMN).alias(name) for name in value_cols)
            )
        if manifest.snapshot:
            # Use an anti join to avoid shuffling the snapshot, which is usually far larger than the changes.
            df = df.unionByName(
                _filter_keys(snapshot_df, df.select(*self.keys), "left_anti")
            )
        return df.filter(isnull(DELETED_COLUMN)).select(*self.schema.names)

    def _bucket(self) -> Column:
        """Compute the bucket ID. It matches Spark's hash partitioning, so each task writes one bucket."""
        key_field = self.schema[self.keys[0]]
        return pmod(
            F.hash(col(key_field.name).cast(key_field.dataType)), lit(self._buckets)
        )

    def _in_buckets(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        if not self._buckets:
            return df
        bucketed_df = df.repartition(self._buckets, self.keys[0]).withColumn(
            BUCKET_COLUMN, self._bucket()
        )
        return bucketed_df.sortWithinPartitions(
            *partition_cols, BUCKET_COLUMN, *self.keys
        )

    def _publish(
        self, df: DataFrame, base_dir: StorePath, version: int, metadata: dict | None
    ) -> None:
        bucketed_df = self._in_buckets(df)
        target_dir = _version_path(base_dir, version)
        self._written.append(
            publish_rows(
                bucketed_df,
                self._root,
                target_dir,
                metadata,
                partition_by=self._sub_folders,
            )
        )


def delete_if(condition: Column) -> Column:
    """Return a tombstone column that makes an upsert delete the keys of rows matching ``condition``."""
    return when(condition, True).alias(DELETED_COLUMN)


def publish_table(df: DataFrame, path: str, keys: Sequence[str]) -> StateTable:
    """Create or overwrite the table at ``path`` with the contents of ``df``."""
    table = StateTable(df.sparkSession, path, df.schema, keys)
    table.replace(df)
    return table


def _version_path(base_dir: StorePath, version: int) -> StorePath:
    return base_dir / f"{VERSION_COLUMN}={version}"


def _filter_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on the columns of ``keys``."""
    join_conditions = [equal_null(name, f"_other_{name}") for name in keys.columns]
    return df.join(
        keys.toDF(*(f"_other_{name}" for name in keys.columns)),
        join_conditions or None,
        how,
    )
