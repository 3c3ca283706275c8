"""Build and incrementally refresh the exact per-URL reach table and the daily per-site sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from earshot.analytics.reach import url_reach
from earshot.analytics.reach_history import recompute_affected_reach
from earshot.analytics.sketches import (
    merge_sketches,
    build_site_day_sketches,
    site_reach_to_date,
)
from earshot.storage.scratch import materialize
from earshot.storage.state_table import StateTable, publish_table


def store_reach(
    url_tweeters: DataFrame, tweeter_followers: DataFrame, output: str
) -> DataFrame:
    """Write the posters, exposures and exact reach of every stored URL to the table at ``output``."""
    return publish_table(
        url_reach(url_tweeters, tweeter_followers), output, ["url"]
    ).read()


def refresh_reach(
    url_tweeters: DataFrame,
    tweeter_followers: DataFrame,
    url_posts: DataFrame,
    follow_changes: DataFrame,
    output: str,
) -> DataFrame:
    """Refresh the reach table at ``output`` with the posts and follow changes since the lookup tables were built.

    The first run initializes the table from the lookup tables alone. Reach is recomputed only for URLs with a
    new post or a poster whose followers changed. Returns ``old_reach`` and ``new_reach`` for each URL whose
    reach changed.
    """
    table = StateTable(
        url_tweeters.sparkSession, output, "url string, reach bigint", ["url"]
    )
    if not table.versions():
        table.replace(url_reach(url_tweeters, tweeter_followers))

    recomputed_df = recompute_affected_reach(
        url_tweeters, tweeter_followers, url_posts, follow_changes
    )
    changed_df = materialize(
        recomputed_df.join(
            table.read().withColumnRenamed("reach", "old_reach"), "url", "left"
        )
        .select(
            "url",
            coalesce("old_reach", lit(0)).alias("old_reach"),
            col("reach").alias("new_reach"),
        )
        .filter(col("old_reach") != col("new_reach"))
    )
    if not changed_df.isEmpty():
        table.upsert(
            changed_df.withColumnRenamed("new_reach", "reach"), table.next_version()
        )
        table.tidy()
    return changed_df


def store_site_sketches(
    url_posts: DataFrame, tweeter_followers: DataFrame, output: str
) -> DataFrame:
    """Merge posts into the daily sketches at ``output`` and use them to estimate each site's reach.

    Merging is a set union, so reprocessing the same posts is idempotent.
    """
    keys = ["site", "day"]
    table = StateTable(
        url_posts.sparkSession, output, "site string, day date, sketch binary", keys
    )
    sketches = build_site_day_sketches(url_posts, tweeter_followers)
    if table.versions():
        sketches = materialize(sketches)
        sketches = merge_sketches(
            sketches.unionByName(table.read(matching=sketches.select(*keys))), keys
        )
    table.upsert(sketches, table.next_version())
    table.tidy()
    return site_reach_to_date(table.read())
