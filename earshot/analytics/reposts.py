"""Repost attribution: each poster's most likely source for a URL, and the origin of the repost chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct, unix_micros

from earshot.analytics.reach_history import filter_timestamped_posts
from earshot.operators.audience import follower_edges, filter_follower_lookup
from earshot.operators.joins import lookup_join
from earshot.operators.tiles import tiled_join
from earshot.storage.scratch import materialize, observe_metrics, scratch_scope


def trace_reposts(url_posts: DataFrame, tweeter_followers: DataFrame) -> DataFrame:
    """Return ``first_posted``, ``via``, and the chain's ``origin`` and ``depth`` for each ``url`` and ``tweeter``.

    ``via`` is the followed account whose first post of the URL most recently preceded the tweeter's own, with ties
    broken by ascending name. If there is none, ``via`` is null and the tweeter is its own origin at depth 0.
    """
    with scratch_scope() as persist_result:
        first_posts = (
            filter_timestamped_posts(url_posts)
            .groupBy("url", "tweeter")
            .agg(F.min("posted_at").alias("first_posted"))
        )
        first_posts = materialize(first_posts)
        latest_source = F.min(struct(-unix_micros("via_posted"), "via"))["via"].alias(
            "via"
        )
        sources = (
            _find_earlier_followed_posters(first_posts, tweeter_followers)
            .groupBy("url", "tweeter")
            .agg(latest_source)
        )
        return persist_result(
            _resolve_origins(first_posts.join(sources, ["url", "tweeter"], "left"))
        )


def _find_earlier_followed_posters(
    first_posts: DataFrame, tweeter_followers: DataFrame
) -> DataFrame:
    """For each first post, find every account ``via`` that its tweeter follows and that posted the URL earlier.

    Each post is joined first to the smaller of two sets, its tweeter's followed accounts or its URL's posters, and
    then to the other. This avoids quadratic fan-out for popular URLs and for accounts that follow everyone.
    """
    edges = follower_edges(filter_follower_lookup(first_posts, tweeter_followers)).toDF(
        "via", "tweeter"
    )
    edges = materialize(
        lookup_join(
            edges, first_posts.select("tweeter").distinct(), "tweeter", "left_semi"
        )
    )
    posts_with_counts = lookup_join(
        first_posts,
        edges.groupBy("tweeter").agg(count("*").alias("followed")),
        "tweeter",
        "inner",
    )
    posts_with_counts = materialize(
        lookup_join(
            posts_with_counts,
            first_posts.groupBy("url").agg(count("*").alias("posters")),
            "url",
        )
    )

    source_posts = first_posts.toDF("url", "via", "via_posted")
    is_earlier = col("via_posted") < col("first_posted")
    by_follows = tiled_join(
        posts_with_counts.filter("followed <= posters"), edges, "tweeter"
    ).join(source_posts, ["url", "via"])
    by_posters = tiled_join(
        posts_with_counts.filter("followed > posters"), source_posts, "url"
    ).join(edges, ["tweeter", "via"])
    return by_follows.unionByName(by_posters).filter(is_earlier)


def _resolve_origins(repost_edges: DataFrame) -> DataFrame:
    """Resolve each ``via`` chain to its root by pointer doubling, using O(log n) joins for a chain of length n."""
    has_parent = col("via").isNotNull()
    chains = repost_edges.withColumns(
        {
            "origin": coalesce("via", "tweeter"),
            "depth": has_parent.cast("int"),
            "open": has_parent,
        }
    )
    while True:
        chains, observation = observe_metrics(chains, open=count_if("open"))
        chains = materialize(chains)
        if not observation.get["open"]:
            return chains.drop("open")
        ancestors = chains.select(
            "url", "tweeter", struct("origin", "depth", "open")
        ).toDF("url", "origin", "next")
        extended_chains = lookup_join(
            chains.filter("open"), ancestors, ["url", "origin"]
        ).select(
            *repost_edges.columns,
            "next.origin",
            col("depth") + col("next.depth"),
            "next.open",
        )
        chains = chains.filter("NOT open").union(extended_chains)
