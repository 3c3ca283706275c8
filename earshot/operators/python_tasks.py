"""Helpers for executor-side Python code: rows are transferred as Arrow batches and processed as plain tuples."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructType

ROWS_PER_BATCH = 10_000


def python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list with None for nulls, using the much faster NumPy path when it is lossless."""
    is_non_null_numeric = (
        pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    ) and not column.null_count
    if (
        is_non_null_numeric
        or pa.types.is_string(column.type)
        or pa.types.is_boolean(column.type)
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def to_python_rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    return zip(*map(python_values, columns))


def list_entries(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten non-null lists into one array, and also return each element's parent list index."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), lists.value_lengths().to_numpy()
    )


def group_start_indices(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def make_group_key_fn(key_schema: StructType) -> Callable[[tuple], Hashable]:
    """Return a function that maps a row's leading key fields to a hashable key with Spark's grouping semantics."""
    num_keys = len(key_schema)
    if any(
        isinstance(field.dataType, (ArrayType, DoubleType, FloatType, StructType))
        for field in key_schema
    ):
        return lambda row: _normalize_nan(row[:num_keys])
    return lambda row: row[:num_keys]


def iter_sorted_groups(
    rows: Iterable[tuple], key_schema: StructType
) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Yield each key with its rows. Rows must start with the ``key_schema`` fields and be sorted by them."""
    for _, group in groupby(rows, make_group_key_fn(key_schema)):
        first_row = next(group)
        yield first_row[: len(key_schema)], chain([first_row], group)


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Apply ``transform`` to each partition as an iterator of tuples, keeping one batch in memory at a time."""
    arrow_schema = to_arrow_schema(schema.toNullable())

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(
            transform(row for batch in batches for row in to_python_rows(batch.columns))
        )
        while chunk := list(islice(results, ROWS_PER_BATCH)):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*chunk), arrow_schema, strict=True)
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(transform_batches, schema.toNullable())


def _normalize_nan(value: object) -> Hashable:
    if isinstance(value, (dict, list, tuple)):
        return tuple(
            map(_normalize_nan, value.values() if isinstance(value, dict) else value)
        )
    return "NaN" if isinstance(value, float) and math.isnan(value) else value
