"""Queries that build, flatten, join and update the lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics.lookups import compute_follower_churn
from earshot.analytics.reach import attach_followers
from earshot.jobs.lookups import merge_url_lookup, store_url_lookup
from earshot.operators.rows import explode_list
from earshot.operators.sharding import explode_round_robin
from earshot.plans.sql import CURRENT_EDGES_CTE, EDGES_CTE, VALID_CHANGES_CTE, utc_sql
from earshot.sources.tables import Tables
from earshot.storage.scratch import create_scratch_dir
from earshot.streaming.job import Job
from earshot.streaming.reach import start_follower_history, start_follower_merge


def url_lookup_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL-to-tweeters lookup table from raw posts."""
    return store_url_lookup(
        Tables(spark, data_dir).read("url_posts"),
        create_scratch_dir(spark, "url_lookup"),
    )


URL_LOOKUP_SQL = """
SELECT url, list_sort(list(DISTINCT tweeter)) AS tweeters FROM url_posts
WHERE url IS NOT NULL AND tweeter IS NOT NULL GROUP BY url
"""


def expand_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the follower lists into an edge table with one row per entry."""
    return explode_list(
        Tables(spark, data_dir).read("tweeter_followers"), "followers", "follower"
    )


FOLLOWER_ENTRIES_SQL = (
    "SELECT tweeter, unnest(followers) AS follower FROM tweeter_followers"
)


def lookup_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each post to its account's follower list, keeping unmatched posts."""
    tables = Tables(spark, data_dir)
    return attach_followers(
        tables.read("url_posts").select("post_id", "tweeter"),
        tables.read("tweeter_followers"),
    )


POSTING_FOLLOWERS_SQL = """
SELECT post_id, url_posts.tweeter, stored.tweeter IS NOT NULL AS found, followers
FROM url_posts LEFT JOIN tweeter_followers stored ON stored.tweeter = url_posts.tweeter
"""


def rebalance_posters(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Distribute (URL, poster) pairs round-robin across shards so popular URLs do not cause skew."""
    return explode_round_robin(
        Tables(spark, data_dir).read("url_tweeters"),
        "url",
        "tweeters",
        "tweeter",
        num_shards,
    )


def url_lookup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new posts into the URL lookup and return it with the merge outcome for each URL."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_dir(spark, "merged_url_lookup")
    return merge_url_lookup(
        tables.read("url_tweeters"), tables.read("url_posts"), output_dir
    )


MERGED_URL_LOOKUP_SQL = f"""
SELECT url, merged AS tweeters, len(merged) - len(before) AS added,
       CASE WHEN is_new THEN 'inserted' WHEN added > 0 THEN 'updated' ELSE 'unchanged' END AS outcome
FROM (
    SELECT coalesce(stored.url, posted.url) AS url, stored.url IS NULL AS is_new,
           list_distinct(coalesce(stored.tweeters, [])) AS before,
           list_sort(list_distinct(before || coalesce(posted.tweeters, []))) AS merged
    FROM url_tweeters stored FULL JOIN ({URL_LOOKUP_SQL}) posted ON stored.url = posted.url
)
"""


def follower_lookup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a follow/unfollow stream into the follower lookup, handling late, duplicate and out-of-order events."""
    tables = Tables(spark, data_dir)
    job = Job.in_scratch(spark, "follower_merge")
    return start_follower_merge(
        job, tables.read("tweeter_followers"), tables.stream("follow_changes")
    ).result()


MERGED_FOLLOWER_LOOKUP_SQL = f"""
WITH {EDGES_CTE}, {CURRENT_EDGES_CTE}
SELECT tweeter, list_sort(list(follower)) AS followers, count(*) AS follower_count
FROM current_edges GROUP BY tweeter
"""


def follower_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the followers each account gained and lost between the initial snapshot and the final state."""
    tables = Tables(spark, data_dir)
    return compute_follower_churn(
        tables.read("tweeter_followers"), tables.read("follow_changes")
    )


FOLLOWER_CHURN_SQL = f"""
WITH {EDGES_CTE}, {CURRENT_EDGES_CTE}
SELECT tweeter, count(*) FILTER (is_gain) AS gained, count(*) FILTER (NOT is_gain) AS lost
FROM (
    SELECT *, true AS is_gain FROM (FROM current_edges EXCEPT FROM edges)
    UNION ALL SELECT *, false FROM (FROM edges EXCEPT FROM current_edges)
)
GROUP BY tweeter
"""


def follower_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the validity intervals of each follow relationship, correcting them as late changes arrive."""
    tables = Tables(spark, data_dir)
    job = Job.in_scratch(spark, "follower_history")
    return start_follower_history(
        job, tables.read("tweeter_followers"), tables.stream("follow_changes")
    ).result()


FOLLOW_INTERVALS_SQL = f"""
WITH {EDGES_CTE}, {VALID_CHANGES_CTE},
states AS (
    SELECT tweeter, follower, {utc_sql("changed_at")} AS started_at,
           arg_max(change_type = 'follow', change_id) AS follows
    FROM valid_changes GROUP BY ALL
    UNION ALL SELECT tweeter, follower, NULL, true FROM edges
),
turns AS (
    SELECT * FROM states
    QUALIFY follows <> lag(follows, 1, false) OVER (PARTITION BY tweeter, follower ORDER BY started_at NULLS FIRST)
)
SELECT tweeter, follower, (row_number() OVER pair // 2 + 1)::INTEGER AS spell_no,
       started_at, lead(started_at) OVER pair AS ended_at
FROM turns WINDOW pair AS (PARTITION BY tweeter, follower ORDER BY started_at NULLS FIRST) QUALIFY follows
"""
