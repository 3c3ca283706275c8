"""Build, update and audit the stored lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics.audits import lookup_findings, summarize_findings
from earshot.analytics.lookups import (
    build_lookup,
    build_follower_lookup,
    is_valid_post,
    merge_posts,
)
from earshot.operators.redelivery import deduplicate_batch
from earshot.storage.append_table import AppendTable
from earshot.storage.state_table import StateTable, publish_table


def store_url_lookup(url_posts: DataFrame, output: str) -> DataFrame:
    """Build the lookup table mapping each URL to the accounts that posted it, and write it to ``output``."""
    return publish_table(
        build_lookup(url_posts, "url", "tweeter", "tweeters"), output, ["url"]
    ).read()


def merge_url_lookup(
    url_tweeters: DataFrame, url_posts: DataFrame, output: str
) -> DataFrame:
    """Merge posts into the URL lookup table and publish a new version of ``output/lookup``.

    The first run starts from ``url_tweeters``; subsequent runs start from the latest version. Invalid posts
    are deduplicated and appended to ``output/quarantine``.
    """
    spark = url_posts.sparkSession
    schema = "url string, tweeters array<string>, added bigint, outcome string"
    table = StateTable(spark, f"{output}/lookup", schema, ["url"])
    quarantine = AppendTable(spark, f"{output}/quarantine", url_posts.schema)

    invalid_posts = deduplicate_batch(
        url_posts.filter(~is_valid_post()), quarantine.read(), ["post_id"]
    )
    quarantine.append(invalid_posts, quarantine.next_epoch())
    table.replace(
        merge_posts(table.read() if table.versions() else url_tweeters, url_posts)
    )
    return table.read()


def store_follower_lookup(spark: SparkSession, follows: str, output: str) -> DataFrame:
    """Aggregate the pairs that the follower merge job maintains at ``follows`` into a lookup table at ``output``."""
    return publish_table(
        build_follower_lookup(StateTable.open(spark, follows).read()),
        output,
        ["tweeter"],
    ).read()


def audit_lookups(
    url_tweeters: DataFrame, tweeter_followers: DataFrame, output: str
) -> DataFrame:
    """Write the keys that fail a data quality check to ``output`` and return the totals per check."""
    findings = lookup_findings(url_tweeters, tweeter_followers)
    return summarize_findings(
        publish_table(findings, output, ["table_name", "key", "check_name"]).read()
    )
