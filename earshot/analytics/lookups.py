"""Build and update the two lookup tables: URL to posters, and account to followers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from earshot.functions.lists import distinct_names, list_length, coalesce_to_empty
from earshot.operators.audience import follower_edges
from earshot.operators.rows import all_not_null, drop_nulls


def is_valid_post() -> Column:
    """Return a predicate matching posts with a non-null ``url`` and ``tweeter``."""
    return all_not_null("url", "tweeter")


def is_valid_change() -> Column:
    """Return a predicate matching follow and unfollow changes with no nulls in the required columns."""
    is_complete = all_not_null(
        "change_id", "batch_id", "changed_at", "tweeter", "follower", "change_type"
    )
    return is_complete & col("change_type").isin("follow", "unfollow")


def build_lookup(pairs: DataFrame, key: str, value: str, output_col: str) -> DataFrame:
    """Return one row per non-null ``key``, with its distinct non-null ``value`` entries sorted in ``output_col``.

    Pairs are deduplicated across the cluster first, so each task collects only the values it will output.
    """
    return build_lookup_from_distinct(
        drop_nulls(pairs, key, value).select(key, value).distinct(),
        key,
        value,
        output_col,
    )


def build_lookup_from_distinct(
    distinct_pairs: DataFrame, key: str, value: str, output_col: str
) -> DataFrame:
    """Build a lookup like ``build_lookup`` from pairs that are already deduplicated."""
    return distinct_pairs.groupBy(key).agg(
        sort_array(collect_list(value)).alias(output_col)
    )


def build_follower_lookup(edges: DataFrame) -> DataFrame:
    """Aggregate distinct edges into one row per ``tweeter`` with its sorted ``followers`` and ``follower_count``."""
    return build_lookup_from_distinct(
        edges, "tweeter", "follower", "followers"
    ).withColumn("follower_count", list_length("followers"))


def merge_posts(url_tweeters: DataFrame, url_posts: DataFrame) -> DataFrame:
    """Upsert valid posts into the URL lookup, reporting the number of posters ``added`` and the ``outcome`` per URL."""
    existing = url_tweeters.select("url", distinct_names("tweeters").alias("stored"))
    updates = build_lookup(url_posts, "url", "tweeter", "posted")
    merged = sort_array(
        array_union(coalesce_to_empty("stored"), coalesce_to_empty("posted"))
    )
    added_count = list_length("tweeters") - list_length("stored")
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(added_count > 0, "updated")
        .otherwise("unchanged")
    )
    return (
        existing.join(updates, "url", "full")
        .withColumn("tweeters", merged)
        .select("url", "tweeters", added_count.alias("added"), outcome.alias("outcome"))
    )


def get_latest_changes(follow_changes: DataFrame) -> DataFrame:
    """Return the ``follows`` state from the latest valid change for each ``tweeter`` and ``follower``.

    Changes are ordered by timestamp, then id, so arrival order and duplicates do not affect the result.
    Supports batch and streaming input.
    """
    change = struct(
        "changed_at", "change_id", (col("change_type") == "follow").alias("follows")
    )
    return (
        follow_changes.filter(is_valid_change())
        .groupBy("tweeter", "follower")
        .agg(F.max(change)["follows"].alias("follows"))
    )


def compute_follower_churn(
    tweeter_followers: DataFrame, follow_changes: DataFrame
) -> DataFrame:
    """Count the followers ``gained`` and ``lost`` by each account whose follower set changed.

    Ignores follows by existing followers, unfollows by non-followers and changes that were later reverted.
    """
    existing_edges = follower_edges(tweeter_followers).withColumn("followed", lit(True))
    return (
        get_latest_changes(follow_changes)
        .join(existing_edges, ["tweeter", "follower"], "left")
        .filter(col("follows") != isnotnull("followed"))
        .groupBy("tweeter")
        .agg(count_if("follows").alias("gained"), count("followed").alias("lost"))
    )
