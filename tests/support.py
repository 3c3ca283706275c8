"""Helpers to write input tables, feed streaming sources, and compare results."""

import re
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from earshot.sources.tables import SCHEMAS, read_stream

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(table_name: str, rows) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, table_name: str, rows) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(output_dir: Path, **tables) -> str:
    """Write every input table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class StreamInputDir:
    """A streaming source directory that tests append rows to as Parquet files."""

    def __init__(self, spark, parent_dir: Path, table: str):
        self._table = table
        self._folder = parent_dir / f"inbox_{table}"
        self._folder.mkdir()
        self._deliveries = 0
        self.stream = read_stream(
            spark, str(self._folder), SCHEMAS[table], max_pending=None
        )

    def deliver(self, rows) -> None:
        self._deliveries += 1
        staging_path = self._folder / ".arriving"
        pq.write_table(make_arrow_table(self._table, rows), staging_path)
        staging_path.rename(self._folder / f"{self._deliveries}.parquet")


def plain(value):
    """Normalise a value to a hashable form that is comparable across Spark and DuckDB."""
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def bag(rows) -> Counter:
    """Return the rows of a DataFrame or iterable as a multiset, ignoring order but counting duplicates."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(map(plain, rows))


def run_sql(statement: str, data_dir) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_matches_sql(actual_df: DataFrame, statement: str, data_dir) -> None:
    expected_columns, expected_rows = run_sql(statement, data_dir)
    assert actual_df.columns == expected_columns
    assert bag(actual_df) == bag(expected_rows)


def final_plan(rows: DataFrame) -> str:
    """Execute ``rows`` and return the final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def reference_split_words(text: str | None) -> list[str]:
    """Split text into words independently of the implementation under test."""
    if text is None or re.fullmatch(" +", text):
        return []
    return text.rstrip(" ").split(" ")
