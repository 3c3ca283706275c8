"""Persisted word counts used to serve word-list requests."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from earshot.analytics.words import count_words, sum_words
from earshot.operators.requests import explode_request_words
from earshot.storage.scratch import materialize
from earshot.storage.state_table import StateTable


def get_counts_table(spark: SparkSession, path: str) -> StateTable:
    return StateTable(spark, path, "word string, count bigint", ["word"], bucketed=True)


def store_word_counts(df: DataFrame, text_column: str, output: str) -> DataFrame:
    """Write word counts for ``text_column`` to the table at ``output``, overwriting any existing counts."""
    table = get_counts_table(df.sparkSession, output)
    table.replace(count_words(df, text=text_column))
    return table.read()


def sum_stored_words(requests: DataFrame, counts_table: StateTable) -> DataFrame:
    """Sum counts per request from the latest committed ``version``, reading only the requested words' buckets."""
    version, counts = counts_table.read_latest(
        matching=explode_request_words(requests).select("word")
    )
    return sum_words(requests, counts).withColumn(
        "version", lit(version).cast("bigint")
    )


def merge_word_counts(sentences: DataFrame, output: str) -> DataFrame:
    """Merge word counts from unprocessed batches of ``sentences`` into the table at ``output``.

    Merged batch ID ranges are committed atomically with the counts, so reruns are idempotent and a failed run
    leaves the table unchanged. Returns ``old_count``, ``count`` and ``outcome`` for every word.
    """
    table = get_counts_table(sentences.sparkSession, output)
    table.tidy()
    old_counts = table.read().withColumnRenamed("count", "old_count")
    # Tables written before version 0.2 store individual batch IDs instead of ranges.
    merged_ranges = table.notes().get("merged_ranges") or [
        [batch_id] * 2 for batch_id in table.notes().get("merged_batches", [])
    ]
    range_predicates = (
        col("batch_id").between(first, last)
        for first, last in _merge_adjacent_ranges(merged_ranges)
    )
    new_sentences = sentences.filter(~reduce(or_, range_predicates, lit(False)))
    if new_ranges := [
        [row.batch_id] * 2
        for row in new_sentences.select("batch_id").distinct().collect()
    ]:
        add_counts(
            table,
            count_words(new_sentences),
            table.next_version(),
            {"merged_ranges": _merge_adjacent_ranges(merged_ranges + new_ranges)},
        )
    outcome = (
        when(col("old_count").isNull(), "inserted")
        .when(col("count") > col("old_count"), "updated")
        .otherwise("unchanged")
    )
    return (
        table.read()
        .join(old_counts, "word", "left")
        .select("word", "old_count", "count", outcome.alias("outcome"))
    )


def add_counts(
    table: StateTable, counts: DataFrame, version: int, metadata: dict | None = None
) -> None:
    """Commit a version that adds ``counts`` to the stored totals, upserting only the affected words."""
    if table.has_reached(version):
        return
    if table.versions():
        counts = materialize(counts)
        counts = counts.unionByName(table.read(matching=counts.select("word")))
        counts = counts.groupBy("word").agg(F.sum("count").alias("count"))
    table.upsert(counts, version, metadata)


def _merge_adjacent_ranges(ranges: list[list[int]]) -> list[list[int]]:
    """Sort disjoint, inclusive ``[first, last]`` ranges and merge adjacent ones."""
    merged = []
    for first, last in sorted(ranges):
        is_adjacent = merged and merged[-1][1] + 1 == first
        merged.append([merged.pop()[0] if is_adjacent else first, last])
    return merged
