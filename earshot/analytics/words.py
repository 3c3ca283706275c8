"""Word counts, word count queries and vocabulary reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    get,
    lit,
    posexplode,
    when,
)

from earshot.functions.text import words
from earshot.operators.joins import lookup_join
from earshot.operators.ordering import rank_top_n
from earshot.operators.requests import explode_request_words
from earshot.operators.rows import drop_nulls, split_words


def count_words(
    df: DataFrame, *group_cols: Column | str, text: str = "sentence"
) -> DataFrame:
    """Return the ``count`` of each ``word``, grouped by ``group_cols``. Supports batch and streaming input."""
    occurrences = split_words(df, text, *group_cols).drop("pos")
    return occurrences.groupBy(*occurrences.columns).count()


def count_words_by_batch(sentences: DataFrame) -> DataFrame:
    """Count each ``word`` per ``batch_id`` as ``added``. Sentences without words produce a null word."""
    occurrences = sentences.select(
        "batch_id", explode_outer(words("sentence")).alias("word")
    )
    return occurrences.groupBy("batch_id", "word").agg(count("word").alias("added"))


def running_counts(
    batch_counts: DataFrame, previous_counts: DataFrame | None = None
) -> DataFrame:
    """Add each word's cumulative ``count``, including the current batch, to the output of ``count_words_by_batch``.

    ``previous_counts`` holds the totals from all earlier batches. Each word has at most one row per batch, so its
    window partition stays small regardless of its frequency.
    """
    counts = drop_nulls(batch_counts, "word")
    if previous_counts is not None:
        counts = counts.unionByName(
            previous_counts.select("word", col("count").alias("added")),
            allowMissingColumns=True,
        )
    running_total = F.sum("added").over(
        Window.partitionBy("word").orderBy(asc_nulls_first("batch_id"))
    )
    return drop_nulls(counts.withColumn("count", running_total), "batch_id")


def sum_words(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Return ``words_asked``, ``words_found`` and the ``sum`` of their counts for each word-list request.

    Duplicate words in a request are counted each time. With no matches, ``words_found`` and ``sum`` are 0.
    """
    return (
        lookup_join(
            explode_request_words(requests), counts.select("word", "count"), "word"
        )
        .groupBy("request_id")
        .agg(
            count("word").alias("words_asked"),
            count("count").alias("words_found"),
            coalesce(F.sum("count"), lit(0)).alias("sum"),
        )
    )


def get_top_words(counts: DataFrame, limit: int = 100) -> DataFrame:
    """Return the ``limit`` most frequent words, ranked, with their ``share`` of all occurrences."""
    total = counts.agg(F.sum("count")).scalar()
    top_words = rank_top_n(counts, [desc("count"), "word"], limit)
    return top_words.select(
        "rank", "word", "count", (col("count") / total).alias("share")
    )


def count_bigrams(sentences: DataFrame) -> DataFrame:
    """Return the ``count`` of each bigram and its ``share`` of the bigrams with the same first word."""
    bigrams = (
        sentences.select(words("sentence").alias("words"))
        .select("words", posexplode("words").alias("pos", "second_word"))
        .filter(col("pos") > 0)
        .groupBy(get("words", col("pos") - 1).alias("first_word"), "second_word")
        .count()
    )
    # Common first words would skew the window partitions, so aggregate the totals and join them back instead.
    totals = bigrams.groupBy("first_word").agg(F.sum("count").alias("total"))
    return lookup_join(bigrams, totals, "first_word", "inner").select(
        "first_word",
        "second_word",
        "count",
        (col("count") / col("total")).alias("share"),
    )


def vocabulary_by_batch(sentences: DataFrame) -> DataFrame:
    """Return the total, distinct and new word counts and the cumulative vocabulary size for each batch."""
    counts = count_words_by_batch(sentences).withColumn(
        "first_batch", F.min("batch_id").over(Window.partitionBy("word"))
    )
    batch_stats = counts.groupBy("batch_id").agg(
        F.sum("added").alias("words_read"),
        count("word").alias("distinct_words"),
        count(when(col("batch_id") == col("first_batch"), col("word"))).alias(
            "new_words"
        ),
    )
    # The unpartitioned window is safe because it processes only one row per batch.
    return batch_stats.withColumn(
        "vocabulary", F.sum("new_words").over(Window.orderBy("batch_id"))
    )
