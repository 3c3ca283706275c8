"""Helpers for array columns of names, which may be null or contain nulls and duplicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, array_size, coalesce, lit


def coalesce_to_empty(entries: Column | str) -> Column:
    """Return the array, or an empty array if it is null."""
    return coalesce(entries, array())


def distinct_names(names: Column | str) -> Column:
    """Return the distinct non-null elements of an array, or an empty array if it is null."""
    return coalesce_to_empty(array_except(names, array(lit(None))))


def list_length(entries: Column | str) -> Column:
    """Return the array size as a bigint, or 0 if the array is null."""
    return coalesce(array_size(entries), lit(0)).cast("bigint")
