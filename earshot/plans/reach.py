"""Reach and audience reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics import reach
from earshot.analytics.sketches import estimate_url_reach, approx_percentiles
from earshot.jobs.reach import store_reach
from earshot.operators.requests import REACH_FUNCTION, filter_by_function
from earshot.plans.sql import EDGES_CTE, OCCURRENCES_CTE, PATHS_CTE, REACH_CTE
from earshot.sources.tables import Tables
from earshot.storage.scratch import create_scratch_dir
from earshot.storage.state_table import publish_table


def reach_all_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact reach, poster count and exposure count of every stored URL."""
    return store_reach(
        *Tables(spark, data_dir).lookups(), create_scratch_dir(spark, "url_reach")
    )


URL_REACH_SQL = f"""
WITH {PATHS_CTE}
SELECT url, count(DISTINCT tweeter) AS tweeter_count, count(follower) AS exposures,
       count(DISTINCT follower) AS reach
FROM url_tweeters LEFT JOIN posters USING (url) LEFT JOIN edges USING (tweeter) GROUP BY url
"""


def reach_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct followers reached by each requested URL."""
    tables = Tables(spark, data_dir)
    requested_urls = reach.filter_requested_urls(
        filter_by_function(tables.read("requests"), REACH_FUNCTION),
        tables.read("url_tweeters"),
    )
    members = reach.audience_members(requested_urls, tables.read("tweeter_followers"))
    return publish_table(
        members, create_scratch_dir(spark, "audiences"), ["url", "follower"]
    ).read()


REQUESTED_AUDIENCES_SQL = f"""
WITH {PATHS_CTE}
SELECT url, follower, min(tweeter) AS via FROM paths
WHERE url IN (SELECT args FROM requests WHERE function_name = 'reach') GROUP BY url, follower
"""


def site_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's reach, deduplicating followers across its URLs."""
    return reach.reach_by_site(*Tables(spark, data_dir).lookups())


SITE_REACH_SQL = f"""
WITH {REACH_CTE}
SELECT split_part(url, '/', 1) AS site, count(DISTINCT url) AS url_count, count(DISTINCT follower) AS reach,
       max(reaches.reach) AS best_url_reach
FROM reaches LEFT JOIN paths USING (url) GROUP BY site
"""


def word_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct followers of the accounts that used each word."""
    tables = Tables(spark, data_dir)
    return reach.reach_by_word(
        tables.read("sentences"), tables.read("tweeter_followers")
    )


WORD_REACH_SQL = f"""
WITH {OCCURRENCES_CTE}, {EDGES_CTE}
SELECT word, count(DISTINCT tweeter) AS tweeter_count, count(DISTINCT follower) AS reach
FROM (SELECT DISTINCT word, tweeter FROM occurrences WHERE tweeter IS NOT NULL)
LEFT JOIN edges USING (tweeter) GROUP BY word
"""


def poster_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each poster's exclusive reach per URL: the followers that no other poster reaches."""
    return reach.exclusive_reach(*Tables(spark, data_dir).lookups())


POSTER_CONTRIBUTION_SQL = f"""
WITH {PATHS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY url, follower) AS followed FROM paths)
SELECT url, tweeter, count(follower) AS follower_count, count(*) FILTER (followed = 1) AS exclusive_reach
FROM posters LEFT JOIN counted USING (url, tweeter) GROUP BY url, tweeter
"""


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise audience overlap for the top 50 URLs by reach."""
    return reach.compute_top_url_overlaps(*Tables(spark, data_dir).lookups(), top=50)


AUDIENCE_OVERLAP_SQL = f"""
WITH {REACH_CTE},
leaders AS (SELECT * FROM reaches WHERE reach > 0 ORDER BY reach DESC, url LIMIT 50),
members AS (SELECT DISTINCT url, follower FROM paths SEMI JOIN leaders USING (url)),
common AS (
    SELECT a.url AS one, b.url AS other, count(*) AS people
    FROM members a JOIN members b USING (follower) GROUP BY ALL
)
SELECT a.url AS url_a, b.url AS url_b, coalesce(people, 0) AS shared,
       a.reach + b.reach - shared AS joint_reach, shared / joint_reach AS jaccard
FROM leaders a JOIN leaders b ON a.url < b.url LEFT JOIN common ON one = a.url AND other = b.url
"""


def follower_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct URLs and total exposures per follower."""
    return reach.exposure_by_person(*Tables(spark, data_dir).lookups())


FOLLOWER_EXPOSURE_SQL = f"""
WITH {PATHS_CTE}
SELECT follower, count(DISTINCT url) AS url_count, count(*) AS exposures FROM paths GROUP BY follower
"""


def exposure_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each URL's reach by exposure frequency, the number of its posters a person follows."""
    return reach.reach_by_frequency(*Tables(spark, data_dir).lookups())


EXPOSURE_FREQUENCY_SQL = f"""
WITH {PATHS_CTE}
SELECT url, frequency, count(*) AS people,
       sum(count(*)) OVER (PARTITION BY url ORDER BY frequency DESC)::BIGINT AS at_least
FROM (SELECT url, count(*) AS frequency FROM paths GROUP BY url, follower) GROUP BY url, frequency
"""


def second_degree_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's two-hop reach: its followers and their followers."""
    return reach.compute_second_degree_reach(
        Tables(spark, data_dir).read("tweeter_followers")
    )


SECOND_DEGREE_AUDIENCE_SQL = f"""
WITH {EDGES_CTE},
circle AS (
    SELECT tweeter, follower, 1 AS hop FROM edges
    UNION ALL SELECT near.tweeter, far.follower, 2 FROM edges near JOIN edges far ON far.tweeter = near.follower
)
SELECT tweeter, count(DISTINCT follower) FILTER (hop = 1) AS direct, count(DISTINCT follower) AS extended
FROM tweeter_followers LEFT JOIN (SELECT * FROM circle WHERE follower <> tweeter) USING (tweeter)
GROUP BY tweeter
"""


def reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every stored URL's reach using bounded memory per URL."""
    return estimate_url_reach(*Tables(spark, data_dir).lookups())


def reach_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate reach percentiles across all stored URLs to help identify outliers."""
    return approx_percentiles(
        reach.url_reach(*Tables(spark, data_dir).lookups()), "reach"
    )
