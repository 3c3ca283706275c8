"""Queries on the follower graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.analytics import graph
from earshot.analytics.similarity import find_similar_accounts
from earshot.analytics.spread import (
    simulate_cascades,
    choose_seeds,
    get_most_requested_urls,
)
from earshot.operators.requests import REACH_FUNCTION, filter_by_function
from earshot.plans.sql import EDGES_CTE
from earshot.sources.tables import Tables


def cascade_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the per-hop reach of the ten most requested URLs, assuming every recipient reposts them."""
    tables = Tables(spark, data_dir)
    top_urls_df = get_most_requested_urls(
        filter_by_function(tables.read("requests"), REACH_FUNCTION),
        tables.read("url_tweeters"),
        limit=10,
    )
    return simulate_cascades(top_urls_df, *tables.lookups())


def best_seed_accounts(
    spark: SparkSession, data_dir: str, num_seeds: int = 10
) -> DataFrame:
    """Greedily select seed accounts to post a URL, maximizing the marginal reach of each."""
    return choose_seeds(Tables(spark, data_dir).read("tweeter_followers"), num_seeds)


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's influence with PageRank on the follower graph."""
    return graph.compute_pagerank(Tables(spark, data_dir).read("tweeter_followers"))


def follower_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the follower graph, which bound how far any post can spread."""
    return graph.components(Tables(spark, data_dir).read("tweeter_followers"))


def follower_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a densely connected community and add that community's reach."""
    tweeter_followers_df = Tables(spark, data_dir).read("tweeter_followers")
    return graph.with_community_reach(
        graph.detect_communities(tweeter_followers_df), tweeter_followers_df
    )


def similar_audiences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with at least ten followers each and a follower Jaccard similarity of at least 0.8."""
    return find_similar_accounts(
        Tables(spark, data_dir).read("tweeter_followers"),
        threshold=0.8,
        min_followers=10,
    )


SIMILAR_AUDIENCES_SQL = f"""
WITH {EDGES_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY tweeter) AS size FROM edges QUALIFY size >= 10)
SELECT a.tweeter AS tweeter_a, b.tweeter AS tweeter_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.follower = b.follower AND a.tweeter < b.tweeter
GROUP BY a.tweeter, b.tweeter, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""
