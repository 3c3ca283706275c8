"""User-defined row functions and filter predicates for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from earshot.operators.python_tasks import to_python_rows


def flat_map(
    df: DataFrame,
    input_cols: Sequence[str],
    function: Callable[..., Iterable[tuple] | None],
    output_ddl: str,
) -> DataFrame:
    """Apply ``function`` to ``input_cols`` and emit one row per yielded tuple, appending its fields as columns.

    ``output_ddl`` is the schema of the tuples, e.g. ``"tag string, offset int"``.
    """
    return_type = ArrayType(StructType.fromDDL(output_ddl))
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def apply_function(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [list(function(*row) or ()) for row in to_python_rows(columns)], arrow_type
        )

    return df.select("*", inline(apply_function(*input_cols)))


def filter_rows(
    df: DataFrame, input_cols: Sequence[str], predicate: Callable[..., object]
) -> DataFrame:
    """Return the rows whose ``input_cols`` values satisfy ``predicate``."""

    @arrow_udf("boolean")
    def apply_predicate(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [bool(predicate(*row)) for row in to_python_rows(columns)], pa.bool_()
        )

    return df.where(apply_predicate(*input_cols))
