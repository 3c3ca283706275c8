"""Suggest accounts to follow based on their popularity in each user's community."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_union,
    bit_or,
    call_function,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    getbit,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from earshot.analytics.graph import compute_community_labels, with_community_label
from earshot.operators.audience import follower_edges
from earshot.operators.joins import lookup_join
from earshot.operators.ordering import number_rows
from earshot.operators.rows import filter_equal
from earshot.session import get_parallelism
from earshot.storage.scratch import materialize

# Number of top accounts per ranking collected into one array. Each maps to one bit of a bigint bitmask.
HEAD_LENGTH = 63

_RANKING_KEYS = ["overall", "chart"]
_PAGE_SIZE = 1024


def suggest_follows(tweeter_followers: DataFrame, top_k: int = 10) -> DataFrame:
    """Return ``suggested`` accounts in rank order for each ``follower``, plus a ``baseline`` list for comparison.

    Accounts are ranked by popularity within each detected community and globally. Each user gets the top
    accounts in their community that they do not already follow, padded from the global ranking. The baseline
    uses only the global ranking.

    The top ``HEAD_LENGTH`` entries of both rankings cover most users. Only the rest fall back to the full rankings.
    """
    labels = compute_community_labels(tweeter_followers)
    follows = materialize(
        with_community_label(follower_edges(tweeter_followers), "follower", labels)
    )
    follower_counts = (
        follows.select("tweeter", _explode_ranking_keys())
        .groupBy(*_RANKING_KEYS, "tweeter")
        .count()
    )
    # Number rows across all rankings at once so that a very large ranking is not processed by a single task.
    rankings, _ = number_rows(
        follower_counts, [*_RANKING_KEYS, desc("count"), "tweeter"], "place"
    )
    rank_bounds = materialize(
        rankings.groupBy(*_RANKING_KEYS).agg(
            F.min("place").alias("top"), F.max("place").alias("bottom")
        )
    )

    candidates = materialize(
        _get_candidates_from_heads(follows, rankings, rank_bounds, top_k)
    )
    fallback_users = materialize(candidates.filter("NOT complete").select("follower"))
    fallback_candidates = _get_candidates_from_full_rankings(
        lookup_join(follows, fallback_users, "follower", "left_semi"),
        rankings,
        rank_bounds,
        top_k,
    )
    candidates = (
        candidates.filter("complete AND size(baseline) > 0")
        .drop("complete")
        .unionByName(fallback_candidates)
    )
    suggested = F.slice(array_union("nearby", "baseline"), 1, top_k)
    return candidates.select("follower", suggested.alias("suggested"), "baseline")


def explode_suggestions(suggestions: DataFrame) -> DataFrame:
    """Return one row per ``follower``, ``rank`` and suggested ``tweeter``."""
    exploded = suggestions.select(
        "follower", posexplode("suggested").alias("rank", "tweeter")
    )
    return exploded.withColumn("rank", col("rank") + 1)


def count_hits(suggestions: DataFrame, follow_changes: DataFrame) -> DataFrame:
    """Count suggestions that were later followed, returning one row with ``model_hits`` and ``baseline_hits``."""
    new_follows = (
        filter_equal(follow_changes, "change_type", "follow")
        .select("follower", "tweeter")
        .distinct()
    )
    return lookup_join(new_follows, suggestions, "follower").agg(
        count_if(array_contains("suggested", col("tweeter"))).alias("model_hits"),
        count_if(array_contains("baseline", col("tweeter"))).alias("baseline_hits"),
    )


def _explode_ranking_keys() -> Column:
    community_key = struct(lit(False).alias("overall"), col("group").alias("chart"))
    global_key = struct(
        lit(True).alias("overall"), lit(0).cast("bigint").alias("chart")
    )
    return inline(array(community_key, global_key))


def _get_candidates_from_heads(
    follows: DataFrame, rankings: DataFrame, rank_bounds: DataFrame, top_k: int
) -> DataFrame:
    """Return ``nearby`` and ``baseline`` candidates per ``follower`` from each ranking's top ``HEAD_LENGTH`` entries.

    ``complete`` is true when neither list needs a fallback to the full rankings.
    """
    top_accounts = lookup_join(rankings, rank_bounds, _RANKING_KEYS).filter(
        col("place") < col("top") + HEAD_LENGTH
    )
    sorted_accounts = sort_array(collect_list(struct("place", "tweeter")))["tweeter"]
    heads = materialize(
        top_accounts.groupBy(*_RANKING_KEYS).agg(sorted_accounts.alias("head"))
    )
    community_heads = heads.filter("NOT overall").select(
        col("chart").alias("group"), "head"
    )
    global_head = [
        account for row in heads.filter("overall").collect() for account in row["head"]
    ]
    head_cols = {
        "nearby": col("head"),
        "baseline": lit(global_head).cast("array<string>"),
    }

    def build_followed_mask(head: Column) -> Column:
        position = array_position(head, col("tweeter")).cast("int")
        bit = call_function("shiftleft", lit(1).cast("bigint"), position - 1)
        return bit_or(when(position > 0, bit).otherwise(0))

    def select_candidates(head: Column, mask_col: str) -> Column:
        eligible = F.filter(
            head,
            lambda account, index: (getbit(mask_col, index) == 0)
            & (account != col("follower")),
        )
        return F.slice(eligible, 1, top_k)

    masks = lookup_join(follows, community_heads, "group").groupBy("follower", "group")
    masks = masks.agg(
        *(build_followed_mask(head).alias(name) for name, head in head_cols.items())
    )
    candidates = lookup_join(masks, community_heads, "group").withColumns(
        {name: select_candidates(head_cols[name], name) for name in head_cols}
    )
    community_complete, baseline_complete = (
        (size(name) == top_k) | (size(head) < HEAD_LENGTH)
        for name, head in head_cols.items()
    )
    return candidates.select(
        "follower",
        *head_cols,
        (community_complete & baseline_complete).alias("complete"),
    )


def _get_candidates_from_full_rankings(
    follows: DataFrame, rankings: DataFrame, rank_bounds: DataFrame, top_k: int
) -> DataFrame:
    """Return ``nearby`` and ``baseline`` candidates from the full rankings for each ``follower`` that has any."""
    candidates = (
        _get_top_ranking_entries(follows, rankings, rank_bounds, top_k)
        .filter(col("tweeter") != col("follower"))
        .join(follows, ["follower", "tweeter"], "left_anti")
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("follower", "overall").orderBy("place")
            ),
        )
        .filter(col("rank") <= top_k)
    )

    def collect_by_rank(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, struct("rank", "tweeter"))))[
            "tweeter"
        ]

    community_accounts = collect_by_rank(~col("overall"))
    global_accounts = collect_by_rank(col("overall"))
    return candidates.groupBy("follower").agg(
        community_accounts.alias("nearby"), global_accounts.alias("baseline")
    )


def _get_top_ranking_entries(
    follows: DataFrame, rankings: DataFrame, rank_bounds: DataFrame, top_k: int
) -> DataFrame:
    """Return each user's top community and global entries, over-fetching enough to skip accounts they follow.

    This drops no valid candidates and keeps the work proportional to the number of follows.
    """
    follow_counts = (
        follows.groupBy("follower", "group")
        .count()
        .select("follower", "count", _explode_ranking_keys())
    )
    # Users who follow many accounts need long rank ranges, so split the ranges into pages to avoid skew.
    pages = (
        lookup_join(follow_counts, rank_bounds, _RANKING_KEYS)
        .withColumn("last", least("bottom", col("top") + col("count") + top_k))
        .select(
            "follower",
            "last",
            explode(sequence("top", "last", lit(_PAGE_SIZE))).alias("page"),
        )
        .repartition(get_parallelism(follows.sparkSession), "follower", "page")
    )
    page_end = least("last", col("page") + _PAGE_SIZE - 1)
    positions = pages.select(
        "follower", explode(sequence("page", page_end)).alias("place")
    )
    return lookup_join(
        positions, rankings.select("place", "overall", "tweeter"), "place"
    )
