"""Deduplicate rows that a source redelivers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from earshot.operators.joins import filter_to_batch_range


def deduplicate_batch(
    batch_df: DataFrame, history_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of ``batch_df`` whose non-null ``keys`` are not in ``history_df``, regardless of age.

    Duplicates within the batch are combined before the shuffle, which a streaming ``dropDuplicates`` does not do.
    The first key must be numeric and should mostly increase over time, so that little of the history is scanned.
    """
    distinct_df = batch_df.distinct()
    if history_df.isEmpty():
        return distinct_df
    return distinct_df.join(
        filter_to_batch_range(history_df.select(*keys), batch_df, keys[0]),
        list(keys),
        "left_anti",
    )
