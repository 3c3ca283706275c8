"""Queries over the URL post stream that track reach and activity over time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics.reach_history import daily_reach, reach_when_posted
from earshot.analytics.reposts import trace_reposts
from earshot.jobs.reach import refresh_reach, store_site_sketches
from earshot.plans.sql import (
    CURRENT_EDGES_CTE,
    DATED_POSTS_CTE,
    EDGES_CTE,
    REACH_CTE,
    VALID_CHANGES_CTE,
    utc_sql,
)
from earshot.sources.tables import Tables
from earshot.storage.scratch import create_scratch_dir
from earshot.streaming.job import Job
from earshot.streaming.ordered_feed import OrderedFeed
from earshot.streaming.postings import start_recent_posts, start_url_bursts
from earshot.streaming.reach import start_running_reach


def reach_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each URL's incremental and cumulative reach by day."""
    tables = Tables(spark, data_dir)
    return daily_reach(tables.read("url_posts"), tables.read("tweeter_followers"))


REACH_GROWTH_SQL = f"""
WITH {EDGES_CTE}, {DATED_POSTS_CTE},
days AS (SELECT url, tweeter, {utc_sql("posted_at")}::DATE AS day FROM dated_posts),
firsts AS (SELECT url, follower, min(day) AS day FROM days JOIN edges USING (tweeter) GROUP BY url, follower)
SELECT url, day, count(follower) AS new_people,
       sum(count(follower)) OVER (PARTITION BY url ORDER BY day)::BIGINT AS reach
FROM (SELECT DISTINCT url, day FROM days) LEFT JOIN firsts USING (url, day) GROUP BY url, day
"""


def reach_at_post_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each URL's point-in-time reach, using each poster's followers as of the post time."""
    tables = Tables(spark, data_dir)
    return reach_when_posted(
        tables.read("url_posts"),
        tables.read("tweeter_followers"),
        tables.read("follow_changes"),
    )


REACH_AT_POST_TIME_SQL = f"""
WITH {EDGES_CTE}, {DATED_POSTS_CTE}, {VALID_CHANGES_CTE},
events AS (
    SELECT tweeter, follower, changed_at, change_id, change_type FROM valid_changes
    UNION ALL SELECT tweeter, follower, '-infinity'::TIMESTAMPTZ, 0, 'follow' FROM edges
),
states AS (
    SELECT url, follower, change_type FROM dated_posts JOIN events USING (tweeter) WHERE changed_at <= posted_at
    QUALIFY row_number() OVER (
        PARTITION BY url, tweeter, posted_at, follower ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT url, count(DISTINCT follower) FILTER (change_type = 'follow') AS reach
FROM (SELECT DISTINCT url FROM dated_posts) LEFT JOIN states USING (url) GROUP BY url
"""


def reach_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs whose reach changed after applying new posts and follower changes."""
    tables = Tables(spark, data_dir)
    updates = tables.read("url_posts"), tables.read("follow_changes")
    return refresh_reach(
        *tables.lookups(), *updates, create_scratch_dir(spark, "refreshed_reach")
    )


REACH_CHANGES_SQL = f"""
WITH {REACH_CTE}, {CURRENT_EDGES_CTE},
current_posters AS (
    SELECT url, tweeter FROM posters
    UNION SELECT url, tweeter FROM url_posts WHERE url IS NOT NULL AND tweeter IS NOT NULL
),
refreshed AS (
    SELECT url, count(DISTINCT follower) AS reach FROM current_posters JOIN current_edges USING (tweeter)
    GROUP BY url
)
SELECT url, coalesce(reaches.reach, 0) AS old_reach, coalesce(refreshed.reach, 0) AS new_reach
FROM reaches FULL JOIN refreshed USING (url) WHERE old_reach <> new_reach
"""


def reach_running_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each URL's running reach and the first batch in which it was at least 100."""
    tables = Tables(spark, data_dir)
    job = Job.in_scratch(spark, "running_reach")
    followers = tables.read("tweeter_followers")
    return OrderedFeed(tables.read("url_posts")).run(
        job, partial(start_running_reach, tweeter_followers=followers)
    )


RUNNING_REACH_SQL = f"""
WITH {EDGES_CTE},
postings AS (SELECT * FROM url_posts WHERE url IS NOT NULL AND tweeter IS NOT NULL),
arrivals AS (
    SELECT url, min(batch_id) AS batch_id, row_number() OVER (PARTITION BY url ORDER BY min(batch_id)) AS nth
    FROM postings JOIN edges USING (tweeter) GROUP BY url, follower
)
SELECT url, count(nth) AS reach, min(batch_id) FILTER (nth = 100) AS crossed_batch
FROM (SELECT DISTINCT url FROM postings) LEFT JOIN arrivals USING (url) GROUP BY url
"""


def url_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each URL's posts into bursts separated by more than 30 minutes of inactivity."""
    return start_url_bursts(
        Job.in_scratch(spark, "url_bursts"), Tables(spark, data_dir).stream("url_posts")
    ).result()


URL_BURSTS_SQL = f"""
WITH postings AS (
    SELECT DISTINCT post_id, url, tweeter, {utc_sql("posted_at")} AS posted FROM url_posts
    WHERE url IS NOT NULL AND posted_at IS NOT NULL
),
marked AS (
    SELECT *, posted > lag(posted) OVER (PARTITION BY url ORDER BY posted) + INTERVAL 30 MINUTE AS opens
    FROM postings
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY url ORDER BY posted) AS burst FROM marked)
SELECT url, min(posted) AS started_at, max(posted) AS ended_at, count(*) AS post_count,
       count(DISTINCT tweeter) AS tweeter_count
FROM numbered GROUP BY url, burst
"""


def recent_posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each requested URL's posts in the hour before the request."""
    tables = Tables(spark, data_dir)
    job = Job.in_scratch(spark, "recent_posts")
    return start_recent_posts(
        job, tables.stream("requests"), tables.stream("url_posts")
    ).result()


RECENT_POSTS_SQL = f"""
SELECT request_id, count(DISTINCT post_id) AS post_count, {utc_sql("max(posted_at)")} AS last_posted
FROM requests LEFT JOIN url_posts
  ON url = args AND posted_at <= requested_at AND posted_at > requested_at - INTERVAL 60 MINUTE
WHERE function_name = 'reach' GROUP BY request_id
"""


def site_reach_daily_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's daily and cumulative reach from compact stored sketches."""
    tables = Tables(spark, data_dir)
    output_path = create_scratch_dir(spark, "site_sketches")
    return store_site_sketches(
        tables.read("url_posts"), tables.read("tweeter_followers"), output_path
    )


# Exact counts used to validate the estimates.
EXACT_DAILY_SITE_REACH_SQL = f"""
WITH {EDGES_CTE}, {DATED_POSTS_CTE},
days AS (SELECT split_part(url, '/', 1) AS site, {utc_sql("posted_at")}::DATE AS day, tweeter FROM dated_posts),
people AS (SELECT DISTINCT site, day AS reached, follower FROM days JOIN edges USING (tweeter))
SELECT site, day, count(DISTINCT follower) FILTER (reached = day), count(DISTINCT follower) FILTER (reached <= day)
FROM (SELECT DISTINCT site, day FROM days) LEFT JOIN people USING (site) GROUP BY site, day
"""


def repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each poster's most likely source for a URL and the account that started the repost chain."""
    tables = Tables(spark, data_dir)
    return trace_reposts(tables.read("url_posts"), tables.read("tweeter_followers"))


REPOST_CHAINS_SQL = f"""
WITH RECURSIVE {EDGES_CTE}, {DATED_POSTS_CTE},
firsts AS (SELECT url, tweeter, {utc_sql("min(posted_at)")} AS first_posted FROM dated_posts GROUP BY url, tweeter),
sources AS (
    SELECT own.url, own.tweeter, first(earlier.tweeter ORDER BY earlier.first_posted DESC, earlier.tweeter) AS via
    FROM firsts own JOIN edges ON edges.follower = own.tweeter
    JOIN firsts earlier ON earlier.url = own.url AND earlier.tweeter = edges.tweeter
    WHERE earlier.first_posted < own.first_posted GROUP BY own.url, own.tweeter
),
steps AS (SELECT * FROM firsts LEFT JOIN sources USING (url, tweeter)),
chains AS (
    SELECT *, tweeter AS origin, 0 AS depth FROM steps WHERE via IS NULL
    UNION ALL
    SELECT steps.*, origin, depth + 1 FROM steps JOIN chains ON steps.url = chains.url AND steps.via = chains.tweeter
)
SELECT * FROM chains
"""
