"""Find accounts with near-duplicate follower sets, whose posts add little to each other's reach."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    row_number,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from earshot.functions.integers import floor_div
from earshot.functions.lists import list_length
from earshot.operators.audience import follower_sets
from earshot.operators.joins import lookup_join
from earshot.operators.tiles import tiled_join
from earshot.storage.scratch import materialize

# Approximate maximum number of entries from one follower list sorted in a single window partition.
PART_SIZE = 10_000


def find_similar_accounts(
    tweeter_followers: DataFrame, threshold: float = 0.8, min_followers: int = 10
) -> DataFrame:
    """Return all account pairs whose follower sets have a Jaccard similarity of at least ``threshold``.

    Identical follower sets are deduplicated before comparison. Candidate pairs come from prefix filtering (Xiao et
    al., 2008): two similar sets must share one of their rarest followers, so people who follow
    everyone generate no candidates, and no similar pair is missed.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    follower_lists = materialize(
        follower_sets(tweeter_followers)
        .withColumn("size", list_length("followers"))
        .filter(col("size") >= max(min_followers, 1))
        .withColumn("set", unhex(sha2(to_json(sort_array("followers")), 256)))
    )
    distinct_sets = follower_lists.groupBy("set", "size").agg(
        first("followers").alias("followers"), count("*").alias("copies")
    )
    distinct_sets = materialize(distinct_sets)

    candidates = _generate_candidate_pairs(distinct_sets, min_jaccard)
    for side in "ab":
        candidates = lookup_join(
            candidates,
            distinct_sets.select("set", "followers").toDF(f"set_{side}", side),
            f"set_{side}",
            "inner",
        )
    intersection_size = col("shared")
    similar_pairs = (
        candidates.withColumn("shared", list_length(array_intersect("a", "b")))
        .select(
            "set_a",
            "set_b",
            "shared",
            (list_length("a") + list_length("b") - intersection_size).alias("either"),
        )
        .filter(
            intersection_size * min_jaccard.denominator
            >= col("either") * min_jaccard.numerator
        )
    )
    identical_pairs = distinct_sets.filter(col("copies") > 1).select(
        "set", "set", "size", "size"
    )

    accounts_by_set = follower_lists.select("set", "tweeter")
    pairs_with_account_a = materialize(
        similar_pairs.union(identical_pairs).join(
            accounts_by_set.toDF("set_a", "a"), "set_a"
        )
    )
    return (
        tiled_join(pairs_with_account_a, accounts_by_set.toDF("set_b", "b"), "set_b")
        .filter((col("set_a") != col("set_b")) | (col("a") < col("b")))
        .select(
            least("a", "b").alias("tweeter_a"),
            greatest("a", "b").alias("tweeter_b"),
            "shared",
            (intersection_size / col("either")).alias("jaccard"),
        )
    )


def _generate_candidate_pairs(
    distinct_sets: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Generate pairs of a smaller ``set_a`` and a larger ``set_b`` that are close in size and share a rare follower.

    The positional filter prunes a pair if too few entries remain after the last match in the prefixes.
    """
    prefixes = materialize(
        _rank_followers_by_rarity(distinct_sets)
        .filter((col("count") > 1) & _in_prefix(min_jaccard))
        .drop("count")
    )
    smaller = prefixes.filter(_in_prefix(2 * min_jaccard / (1 + min_jaccard))).toDF(
        "follower", "set_a", "size_a", "place_a"
    )
    larger = prefixes.toDF("follower", "set_b", "size_b", "place_b")
    size_a, size_b = col("size_a"), col("size_b")
    max_overlap = count("*") + F.min(
        least(size_a - col("place_a"), size_b - col("place_b"))
    )
    return (
        tiled_join(smaller, larger, "follower")
        .filter(
            (size_a < size_b) | ((size_a == size_b) & (col("set_a") < col("set_b")))
        )
        .filter(size_a * min_jaccard.denominator >= size_b * min_jaccard.numerator)
        .groupBy("set_a", "set_b", "size_a", "size_b")
        .agg(max_overlap.alias("shared"))
        .filter(
            col("shared") * (min_jaccard.numerator + min_jaccard.denominator)
            >= (size_a + size_b) * min_jaccard.numerator
        )
        .select("set_a", "set_b")
    )


def _rank_followers_by_rarity(distinct_sets: DataFrame) -> DataFrame:
    """Rank each ``follower`` within its ``set`` (as ``place``) by the ascending ``count`` of sets containing it."""
    entries = distinct_sets.select(
        "set", "size", explode("followers").alias("follower")
    )
    # All sets use one global order: count, then hash. Large sets are range-partitioned and ranked per partition.
    follower_hash = xxhash64("follower")
    is_large = col("size") > PART_SIZE
    partition_key = when(
        is_large,
        struct("count", floor(follower_hash / 2.0**64 * col("size") / PART_SIZE)),
    )
    entries = lookup_join(
        entries, entries.groupBy("follower").count(), "follower", "inner"
    ).withColumn("part", partition_key)
    offset = F.sum("entries").over(Window.partitionBy("set").orderBy("part")) - col(
        "entries"
    )
    partition_sizes = (
        entries.filter(is_large).groupBy("set", "part").agg(count("*").alias("entries"))
    )
    local_rank = row_number().over(
        Window.partitionBy("set", "part").orderBy("count", follower_hash, "follower")
    )
    with_offsets = lookup_join(
        entries,
        partition_sizes.select("set", "part", offset.alias("before")),
        ["set", "part"],
    ).fillna(0, "before")
    return with_offsets.select(
        "follower", "set", "size", (col("before") + local_rank).alias("place"), "count"
    )


def _in_prefix(min_overlap_ratio: Fraction) -> Column:
    """Test whether an entry is in the prefix that must contain a match if ``min_overlap_ratio`` of its set is shared."""
    max_unshared_ratio = 1 - min_overlap_ratio
    return (
        col("place")
        <= floor_div(
            col("size") * max_unshared_ratio.numerator, max_unshared_ratio.denominator
        )
        + 1
    )
