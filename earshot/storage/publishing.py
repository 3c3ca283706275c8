"""Write helpers shared by append and state tables. Data and metadata are committed together atomically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from earshot.storage.paths import OwnedPath, StorePath

_METADATA_FILE = "_notes.json"


def as_schema(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def conform_to_schema(df: DataFrame, schema: StructType, *extra_cols: str) -> DataFrame:
    """Select and cast the columns of ``schema`` in schema order, followed by ``extra_cols``."""
    return df.select(
        *(col(field.name).cast(field.dataType) for field in schema), *extra_cols
    )


def publish_rows(
    df: DataFrame,
    table_dir: StorePath,
    target_dir: StorePath,
    metadata: dict | None,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> OwnedPath:
    """Write ``df`` to a staging directory under ``table_dir``, then atomically publish it as ``target_dir``."""
    with table_dir.draft() as staging_dir:
        data_dir = staging_dir / "files"
        df.write.format(file_format).partitionBy(*partition_by).save(str(data_dir))
        if metadata:
            write_metadata(data_dir, metadata)
        return staging_dir.publish("files", target_dir)


def write_metadata(directory: StorePath, metadata: dict) -> None:
    (directory / _METADATA_FILE).write_json(metadata)


def read_metadata(directory: StorePath) -> dict:
    metadata_file = directory / _METADATA_FILE
    return metadata_file.read_json() if metadata_file.exists() else {}


def write_json_if_absent(directory: StorePath, name: str, value: dict) -> dict:
    """Write ``value`` to the file ``name`` unless it already exists, and return the file's contents."""
    if (directory / name).exists():
        return (directory / name).read_json()
    with directory.draft() as staging_dir:
        (staging_dir / "record").write_json(value)
        staging_dir.publish("record", directory / name)
    return value
