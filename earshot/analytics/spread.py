"""Cascade simulation and seed selection on the follower graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    desc,
    explode,
    getbit,
    lit,
)

from earshot.analytics.reach import MASK_BITS, build_poster_masks
from earshot.functions.lists import list_length
from earshot.operators.audience import follower_edges, follower_sets
from earshot.operators.joins import lookup_join
from earshot.operators.ordering import rank_top_n
from earshot.session import create_small_df
from earshot.storage.append_table import AppendTable
from earshot.storage.scratch import materialize, observe_metrics, create_scratch_dir


def get_most_requested_urls(
    requests: DataFrame, url_tweeters: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the ``limit`` most frequently requested stored URLs, with their ``rank``."""
    request_counts = (
        requests.groupBy(col("args").alias("url"))
        .count()
        .join(url_tweeters, "url", "left_semi")
    )
    return rank_top_n(request_counts, [desc("count"), "url"], limit).select(
        "url", "rank"
    )


def simulate_cascades(
    ranked_urls: DataFrame, url_tweeters: DataFrame, tweeter_followers: DataFrame
) -> DataFrame:
    """Return ``new_people`` and cumulative ``reach`` per URL and ``hop``, assuming everyone reached reposts.

    A single breadth-first search handles up to 64 URLs. Each frontier holds the accounts newly reached in that hop,
    with a ``fresh`` bitmask of the URLs new to them. It is written once; later hops only read it to check candidates.
    """
    ranked_urls = materialize(ranked_urls)
    urls_by_bit = {row.rank - 1: row.url for row in ranked_urls.take(MASK_BITS + 1)}
    if len(urls_by_bit) > MASK_BITS:
        raise ValueError(f"at most {MASK_BITS} URLs can be traced at once")
    new_reach_metrics = {
        f"url_{bit}": F.sum(getbit("fresh", lit(bit))) for bit in urls_by_bit
    }
    frontier = build_poster_masks(ranked_urls, url_tweeters).toDF("account", "fresh")
    spark = ranked_urls.sparkSession
    visited = AppendTable(spark, create_scratch_dir(spark, "visited"), frontier.schema)

    hop_rows = []
    follower_lists = materialize(
        follower_sets(tweeter_followers).toDF("account", "followers")
    )
    for hop in count(1) if urls_by_bit else ():
        frontier, observation = observe_metrics(
            _next_frontier(frontier, visited.read(), follower_lists),
            **new_reach_metrics,
        )
        visited.append(frontier, hop)
        frontier = visited.read_epoch(hop)
        frontier_sizes = observation.get
        if not any(frontier_sizes.values()):
            break
        hop_rows += [
            (url, hop, frontier_sizes[f"url_{bit}"])
            for bit, url in urls_by_bit.items()
            if frontier_sizes[f"url_{bit}"]
        ]
    report = create_small_df(spark, hop_rows, "url string, hop int, new_people bigint")
    return report.withColumn(
        "reach", F.sum("new_people").over(Window.partitionBy("url").orderBy("hop"))
    )


def choose_seeds(tweeter_followers: DataFrame, picks: int = 10) -> DataFrame:
    """Greedily choose up to ``picks`` accounts, each adding the most ``new_people`` to the ``reach``.

    An account's marginal gain is bounded by its follower count, so only accounts with at least ``min_followers``
    followers are evaluated, and the best is accepted if its gain meets that threshold. Otherwise the threshold is
    lowered and the selection is retried, so the result matches the exact greedy choice.
    """
    follower_lists = follower_sets(tweeter_followers).withColumn(
        "size", list_length("followers")
    )
    min_followers = (
        follower_lists.orderBy(desc("size"))
        .limit(8 * picks)
        .agg(F.min("size"))
        .first()[0]
        or 1
    )
    candidate_edges = materialize(
        follower_edges(follower_lists.filter(col("size") >= min_followers))
    )

    seeds, reach = [], 0
    while len(seeds) < picks:
        covered = candidate_edges.filter(
            col("tweeter").isin([seed[1] for seed in seeds])
        ).select("follower")
        gains = (
            lookup_join(candidate_edges, covered, "follower", "left_anti")
            .groupBy("tweeter")
            .count()
        )
        tweeter, gain = gains.orderBy(desc("count"), "tweeter").first() or (None, 0)
        if gain >= min_followers:
            reach += gain
            seeds.append((len(seeds) + 1, tweeter, gain, reach))
        elif min_followers > 1:
            min_followers = max(1, gain // 2)
            candidate_edges = materialize(
                follower_edges(follower_lists.filter(col("size") >= min_followers))
            )
        else:
            break
    return create_small_df(
        follower_lists.sparkSession,
        seeds,
        "pick int, tweeter string, new_people bigint, reach bigint",
    )


def _next_frontier(
    frontier: DataFrame, visited: DataFrame, follower_lists: DataFrame
) -> DataFrame:
    messages = follower_lists.join(frontier, "account").select(
        explode("followers").alias("account"), "fresh"
    )
    candidates = materialize(
        messages.groupBy("account").agg(bit_or("fresh").alias("heard"))
    )
    visited_masks = (
        visited.join(candidates, "account", "left_semi")
        .groupBy("account")
        .agg(bit_or("fresh").alias("seen"))
    )
    unvisited_mask = (
        col("heard").bitwiseAND(bitwise_not(coalesce("seen", lit(0)))).alias("fresh")
    )
    return (
        candidates.join(visited_masks, "account", "left")
        .select("account", unvisited_mask)
        .filter("fresh != 0")
    )
