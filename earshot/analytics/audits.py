"""Data quality reports for lookup tables, deliveries and requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from earshot.functions.lists import distinct_names, list_length
from earshot.functions.text import words
from earshot.operators.joins import lookup_join
from earshot.operators.requests import (
    REACH_FUNCTION,
    WORDS_FUNCTION,
    filter_by_function,
)
from earshot.operators.rows import drop_nulls, split_words

LOOKUP_TABLES = ("url_tweeters", "tweeter_followers")
LOOKUP_CHECKS = (
    "null_list",
    "empty_list",
    "null_entry",
    "repeated_entry",
    "unknown_name",
)


def lookup_findings(url_tweeters: DataFrame, tweeter_followers: DataFrame) -> DataFrame:
    """Return one row per ``table_name``, ``key`` and failed ``check_name``, with the number of ``findings``."""
    columns = ("table_name", "key", "names")
    lookups = (
        url_tweeters.select(lit("url_tweeters"), "url", "tweeters")
        .toDF(*columns)
        .unionByName(
            tweeter_followers.select(
                lit("tweeter_followers"), "tweeter", "followers"
            ).toDF(*columns)
        )
    )
    non_null_count = list_length(array_compact("names"))
    list_checks = {
        "null_list": col("names").isNull().cast("bigint"),
        "empty_list": (array_size("names") == 0).cast("bigint"),
        "null_entry": list_length("names") - non_null_count,
        "repeated_entry": non_null_count - list_length(distinct_names("names")),
    }
    check_results = lookups.withColumns(list_checks)
    list_findings = check_results.unpivot(
        ["table_name", "key"], list(list_checks), "check_name", "findings"
    )
    entries = drop_nulls(
        lookups.select("table_name", "key", explode("names").alias("tweeter")),
        "tweeter",
    )
    unknown_name_findings = (
        lookup_join(
            entries, tweeter_followers.select("tweeter"), "tweeter", "left_anti"
        )
        .groupBy("table_name", "key")
        .agg(lit("unknown_name").alias("check_name"), count("*").alias("findings"))
    )
    return list_findings.filter(col("findings") > 0).unionByName(unknown_name_findings)


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Return total ``findings`` and ``keys_affected`` per table and check, including checks with no findings."""
    summary_rows = []
    for table in LOOKUP_TABLES:
        for check in LOOKUP_CHECKS:
            counts = when(
                (col("table_name") == table) & (col("check_name") == check),
                col("findings"),
            )
            summary_rows.append(
                struct(
                    lit(table),
                    lit(check),
                    coalesce(F.sum(counts), lit(0)),
                    count(counts),
                )
            )
    report = findings.agg(array(*summary_rows).alias("lines")).select(inline("lines"))
    return report.toDF("table_name", "check_name", "findings", "keys_affected")


def audit_deliveries(sentences: DataFrame) -> DataFrame:
    """Count total, redelivered, late and incomplete rows per source and batch.

    A row is late if its event time is more than an hour behind the latest event time of all earlier batches.
    """
    group_keys = ["source_name", "batch_id"]
    # This unpartitioned window is safe because it only processes one row per batch.
    earlier_batches = Window.orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        sentences.groupBy("batch_id")
        .agg(F.max("emitted_at").alias("newest"))
        .select(
            "batch_id",
            (F.max("newest").over(earlier_batches) - expr("INTERVAL 1 HOUR")).alias(
                "deadline"
            ),
        )
    )
    totals = (
        lookup_join(sentences, watermarks, "batch_id")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("row_count"),
            count_if(col("emitted_at") < col("deadline")).alias("late"),
            count_if(col("sentence").isNull()).alias("null_sentences"),
            count_if(col("emitted_at").isNull()).alias("null_times"),
        )
    )
    first_delivery_counts = (
        sentences.groupBy("sentence_id")
        .agg(
            min_by("source_name", "batch_id").alias("source_name"),
            F.min("batch_id").alias("batch_id"),
        )
        .groupBy(*group_keys)
        .count()
    )
    redelivered = col("row_count") - coalesce("count", lit(0))
    return totals.join(first_delivery_counts, group_keys, "left").select(
        *group_keys,
        "row_count",
        redelivered.alias("redelivered"),
        "late",
        "null_sentences",
        "null_times",
    )


def find_missing_keys(
    requests: DataFrame, sentences: DataFrame, url_tweeters: DataFrame
) -> DataFrame:
    """Return requested words and URLs that are not stored, with their request count and last request time."""

    def summarize_misses(
        function_name: str, key_expr: Column, known_keys: DataFrame
    ) -> DataFrame:
        requested_keys = filter_by_function(requests, function_name).withColumn(
            "missed_key", key_expr
        )
        key_stats = (
            drop_nulls(requested_keys, "missed_key")
            .groupBy("function_name", "missed_key")
            .agg(
                count("*").alias("request_count"),
                F.max("requested_at").alias("last_requested"),
            )
        )
        return key_stats.join(
            known_keys.toDF("missed_key"), "missed_key", "left_anti"
        ).select(*key_stats.columns)

    vocabulary = split_words(sentences, "sentence").select("word").distinct()
    return summarize_misses(
        WORDS_FUNCTION, explode(array_distinct(words("args"))), vocabulary
    ).unionByName(
        summarize_misses(REACH_FUNCTION, col("args"), url_tweeters.select("url"))
    )
