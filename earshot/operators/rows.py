"""Row-level transformations that need no shuffle and work on both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, posexplode

from earshot.functions.text import words


def project(df: DataFrame, **fields: str) -> DataFrame:
    """Select and rename columns. For example, ``project(df, text="sentence")`` selects ``sentence`` as ``text``."""
    return df.select(*fields.values()).toDF(*fields)


def all_not_null(*columns: str) -> Column:
    """Return a condition that is true if all ``columns`` are non-null. Unlike in ``dropna``, NaN counts as non-null."""
    condition = lit(True)
    for column in columns:
        condition &= col(column).isNotNull()
    return condition


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows in which any of ``columns`` is null, such as unmatched rows after a lookup join."""
    return df.filter(all_not_null(*columns))


def filter_equal(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows where ``column`` equals ``value``. Null never matches."""
    return df.filter(col(column) == value)


def split_words(df: DataFrame, text_col: str, *keep_cols: Column | str) -> DataFrame:
    """Explode ``text_col`` into one row per word, with ``keep_cols``, a zero-based ``pos`` and ``word``."""
    return df.select(*keep_cols, posexplode(words(text_col)).alias("pos", "word"))


def explode_list(df: DataFrame, array_col: str, element_col: str) -> DataFrame:
    """Return one row per array element, including duplicates and nulls. Null or empty arrays produce no rows."""
    return df.withColumn(element_col, explode(array_col)).drop(array_col)
