"""Approximate aggregations using bounded-size sketches, for data too large to count exactly."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from earshot.analytics.reach_history import filter_timestamped_posts
from earshot.functions.text import site_of
from earshot.functions.times import utc_day
from earshot.operators.audience import (
    follower_edges,
    filter_follower_lookup,
    url_posters,
)
from earshot.operators.joins import lookup_join
from earshot.operators.ordering import rank_top_n
from earshot.operators.requests import explode_request_words, sum_per_request
from earshot.operators.rows import split_words

# 2**13 HyperLogLog registers: at most 8 KiB per sketch, for a standard error of about 1.2%.
HLL_PRECISION = 13
MAX_SKETCH_CELLS = 4_000_000


def build_audience_sketches(
    posters: DataFrame, tweeter_followers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the posters' followers for each key.

    Each follower list is sketched once. After that only sketches are shuffled, regardless of list size.
    """
    # Hash names first because the sketch would skip the empty string, which is a valid name.
    account_sketches = (
        follower_edges(filter_follower_lookup(posters, tweeter_followers))
        .groupBy("tweeter")
        .agg(hll_sketch_agg(xxhash64("follower"), HLL_PRECISION).alias("sketch"))
    )
    return merge_sketches(lookup_join(posters, account_sketches, "tweeter"), keys)


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the union of the sketches for each key, or null if all of them are null."""
    return sketches.groupBy(*keys).agg(
        when(count("sketch") > 0, hll_union_agg("sketch")).alias("sketch")
    )


def estimate_url_reach(
    url_tweeters: DataFrame, tweeter_followers: DataFrame
) -> DataFrame:
    """Return a ``reach_estimate`` for each stored URL, exactly 0 for an empty audience."""
    sketches = build_audience_sketches(
        url_posters(url_tweeters), tweeter_followers, ["url"]
    )
    return sketches.select(
        "url", _estimate_cardinality("sketch").alias("reach_estimate")
    )


def build_site_day_sketches(
    url_posts: DataFrame, tweeter_followers: DataFrame
) -> DataFrame:
    """Build an audience ``sketch`` for each ``site`` and UTC ``day`` with a post, or null for an empty audience."""
    posters = filter_timestamped_posts(url_posts).select(
        site_of("url").alias("site"), utc_day("posted_at").alias("day"), "tweeter"
    )
    return build_audience_sketches(
        posters.distinct(), tweeter_followers, ["site", "day"]
    )


def site_reach_to_date(sketches: DataFrame) -> DataFrame:
    """Estimate each site's ``day_reach`` and cumulative ``total_reach`` using only the daily sketches."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("site").orderBy("day")
    )
    return sketches.select(
        "site",
        "day",
        _estimate_cardinality("sketch").alias("day_reach"),
        _estimate_cardinality(cumulative_sketch).alias("total_reach"),
    )


def approx_percentiles(
    df: DataFrame, column: str, percentiles: Sequence[int] = (25, 50, 75, 90, 95, 99)
) -> DataFrame:
    """Return one row per ``percentile`` of ``column``, with a rank error of at most 0.01%."""
    values = percentile_approx(
        column, [percentile / 100 for percentile in percentiles], 10_000
    )
    return df.agg(arrays_zip(lit(list(percentiles)), values).alias("pairs")).select(
        inline("pairs").alias("percentile", column)
    )


@dataclass(frozen=True)
class CountMinSketch:
    """Approximate word counts in at most ``depth * width`` cells (Cormode and Muthukrishnan, 2005).

    Counts are never underestimated. The probability of overestimating by more than a fraction ``s`` of all
    occurrences is at most ``(s * width) ** -depth``.
    """

    depth: int = 4
    width: int = 50_000

    def __post_init__(self):
        if not 0 < self.depth * self.width <= MAX_SKETCH_CELLS:
            raise ValueError(
                f"a sketch is broadcast, so it may have at most {MAX_SKETCH_CELLS} cells"
            )

    def build(self, sentences: DataFrame) -> DataFrame:
        """Return the non-empty cells as ``cell`` and ``count``. Sketches can be merged by summing counts per cell."""
        cells = split_words(sentences, "sentence").select(
            explode(array(*self._cells())).alias("cell")
        )
        return cells.groupBy("cell").count()

    def sum_words(self, requests: DataFrame, sketch: DataFrame) -> DataFrame:
        """Return a ``sum_estimate`` of the word counts for each word-list request."""
        cells = broadcast(sketch)
        request_words = explode_request_words(requests)
        for level, cell in enumerate(self._cells()):
            request_words = request_words.withColumn("cell", cell).join(
                cells, "cell", "left"
            )
            request_words = request_words.withColumn(
                f"count_{level}", coalesce("count", lit(0))
            ).drop("cell", "count")
        estimate = array_min(array(*(f"count_{level}" for level in range(self.depth))))
        estimates = request_words.withColumn(
            "estimate", when(col("word").isNotNull(), estimate)
        )
        return sum_per_request(estimates, "estimate", "sum_estimate")

    def _cells(self) -> list[Column]:
        return [
            pmod(xxhash64(lit(level), "word"), lit(self.width)) + level * self.width
            for level in range(self.depth)
        ]


def merge_heavy_hitters(
    summary: DataFrame, counts: DataFrame, capacity: int
) -> DataFrame:
    """Merge word counts into a Misra-Gries summary of at most ``capacity`` words (Agarwal et al., 2012).

    Regardless of merge order, each count is underestimated by at most the total divided by
    ``capacity + 1``, and is never overestimated.
    """
    merged = (
        summary.unionByName(counts).groupBy("word").agg(F.sum("count").alias("count"))
    )
    top_words = rank_top_n(merged, [desc("count"), "word"], capacity + 1)
    decrement = F.max(when(col("rank") > capacity, col("count")).otherwise(0)).over(
        Window.partitionBy()
    )
    return top_words.select("word", (col("count") - decrement).alias("count")).filter(
        col("count") > 0
    )


def _estimate_cardinality(sketch: Column | str) -> Column:
    return coalesce(hll_sketch_estimate(sketch), lit(0))
