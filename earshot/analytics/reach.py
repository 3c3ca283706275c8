"""Reach analytics: count and list the distinct followers of the accounts that posted a URL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    isnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    transform,
    when,
    xxhash64,
)

from earshot.functions.lists import distinct_names, coalesce_to_empty
from earshot.functions.text import site_of, words
from earshot.operators.audience import (
    Audiences,
    follower_edges,
    follower_sets,
    url_posters,
)
from earshot.operators.joins import (
    broadcast_if_small,
    lookup_join,
    build_join_prefilter,
)
from earshot.operators.ordering import rank_top_n
from earshot.operators.rows import drop_nulls, split_words
from earshot.operators.tiles import fan_out, lookup_large_values
from earshot.storage.scratch import materialize, observe_metrics

# Maximum number of URLs in a bigint bitmask, at one bit per URL.
MASK_BITS = 64
# Maximum text size collected into one row per account. Above this, the account's words are deduplicated across tasks.
MAX_GATHERED_TEXT_BYTES = 2**20
# Approximate chunk size for staging an oversized account's sentences, small enough to read thousands of chunks at once.
PART_TEXT_BYTES = 2**13


def url_reach(url_tweeters: DataFrame, tweeter_followers: DataFrame) -> DataFrame:
    """Return ``tweeter_count``, ``exposures`` and exact ``reach`` for each stored URL."""
    return _build_url_audiences(url_tweeters, tweeter_followers).reach()


def filter_requested_urls(requests: DataFrame, url_tweeters: DataFrame) -> DataFrame:
    """Filter the URL lookup to URLs that appear in at least one request."""
    return lookup_join(
        url_tweeters, requests.select("args").distinct().toDF("url"), "url", "left_semi"
    )


def compute_request_reach(
    requests: DataFrame, url_tweeters: DataFrame, tweeter_followers: DataFrame
) -> DataFrame:
    """Return each request's ``url``, ``known`` flag and ``reach``. Reach is computed once per distinct URL."""
    urls = materialize(filter_requested_urls(requests, url_tweeters))
    reach = url_reach(urls, tweeter_followers).select("url", "reach")
    return lookup_join(
        requests.select("request_id", col("args").alias("url")), reach, "url"
    ).select(
        "request_id",
        "url",
        col("reach").isNotNull().alias("known"),
        coalesce("reach", lit(0)).alias("reach"),
    )


def audience_members(
    url_tweeters: DataFrame, tweeter_followers: DataFrame
) -> DataFrame:
    """Return one row per ``url`` and ``follower`` reached. ``via`` is the first poster they follow, sorted by name."""
    exposures = fan_out(
        url_posters(url_tweeters),
        follower_sets(tweeter_followers),
        "tweeter",
        "followers",
        "follower",
    )
    return exposures.groupBy("url", "follower").agg(F.min("tweeter").alias("via"))


def reach_by_site(url_tweeters: DataFrame, tweeter_followers: DataFrame) -> DataFrame:
    """Return each site's ``url_count``, the combined ``reach`` of its URLs, and its highest single-URL reach."""
    posters = url_posters(url_tweeters)
    urls = posters.select(
        lit(False).alias("is_site"), col("url").alias("name"), "tweeter"
    )
    sites = posters.select(
        lit(True).alias("is_site"), site_of("url").alias("name"), "tweeter"
    ).distinct()
    reach = Audiences(
        urls.unionByName(sites), tweeter_followers, ["is_site", "name"]
    ).reach()
    is_site = col("is_site")
    return reach.groupBy(site_of("name").alias("site")).agg(
        count_if(~is_site).alias("url_count"),
        F.max(when(is_site, col("reach"))).alias("reach"),
        F.max(when(~is_site, col("reach"))).alias("best_url_reach"),
    )


def reach_by_word(sentences: DataFrame, tweeter_followers: DataFrame) -> DataFrame:
    """For each word, count the accounts that used it and their distinct followers."""
    texts = drop_nulls(sentences, "tweeter").select("tweeter", "sentence")
    text_sizes = texts.groupBy("tweeter").agg(
        F.sum(octet_length("sentence")).alias("bytes")
    )
    num_chunks = ceil(col("bytes") / PART_TEXT_BYTES).alias("parts")
    skewed_accounts = text_sizes.filter(col("bytes") > MAX_GATHERED_TEXT_BYTES).select(
        "tweeter", num_chunks
    )
    skewed_accounts = broadcast_if_small(skewed_accounts, octet_length("tweeter") + 56)
    # Shuffling whole sentences moves far less data than shuffling one row per word.
    grouped = (
        texts.join(skewed_accounts, "tweeter", "left")
        .groupBy("tweeter", pmod(xxhash64("sentence"), col("parts")).alias("part"))
        .agg(collect_set("sentence").alias("sentences"))
    )
    # In a single pass, tokenize unsalted accounts and keep the sentences of salted (skewed) ones to tokenize below.
    is_unsalted = isnull("part")
    distinct_words = array_distinct(flatten(transform("sentences", words)))
    grouped = grouped.withColumns(
        {
            "words": when(is_unsalted, distinct_words),
            "rest": when(~is_unsalted, col("sentences")),
        }
    )
    grouped, metrics = observe_metrics(
        grouped.select("tweeter", "words", "rest"), count=count("*")
    )
    grouped = materialize(grouped)
    skewed_sentences = grouped.select("tweeter", explode("rest").alias("sentence"))
    skewed_words = materialize(
        split_words(skewed_sentences, "sentence", "tweeter").drop("pos").distinct()
    )

    vocabularies = grouped.select("tweeter", "words").union(
        skewed_words.select("tweeter", array("word"))
    )
    tweeter_words = vocabularies.select("tweeter", explode("words").alias("word"))
    prefilter = build_join_prefilter(grouped.select("tweeter"), metrics.get["count"])
    return (
        Audiences(tweeter_words, tweeter_followers, ["word"], prefilter)
        .reach()
        .drop("exposures")
    )


def exclusive_reach(url_tweeters: DataFrame, tweeter_followers: DataFrame) -> DataFrame:
    """Return the ``follower_count`` per URL and poster, and how many of those follow no other poster of the URL."""
    # Identify posters by their index in the URL's list, since integers aggregate much faster than strings.
    posters = url_tweeters.select(
        "url", posexplode(distinct_names("tweeters")).alias("place", "tweeter")
    )
    audiences = Audiences(posters, tweeter_followers, ["url"])
    # Anchor posters are identified by their negated bitmask instead.
    exclusive_counts = (
        audiences.segments(F.min("place").alias("place"))
        .filter(_frequency() == 1)
        .groupBy("url", coalesce("place", -col("anchor_mask")).alias("place"))
        .agg(F.sum("people").alias("exclusive_reach"))
    )
    keyed_posters = audiences.posters.withColumn(
        "place", coalesce(expr("-shiftleft(1L, anchor)"), "place")
    )
    joined = keyed_posters.join(exclusive_counts, ["url", "place"], "left").fillna(
        0, "exclusive_reach"
    )
    return joined.select("url", "tweeter", "follower_count", "exclusive_reach")


def reach_by_frequency(
    url_tweeters: DataFrame, tweeter_followers: DataFrame
) -> DataFrame:
    """For each URL, count followers of exactly (``people``) and at least (``at_least``) ``frequency`` posters."""
    segments = _build_url_audiences(url_tweeters, tweeter_followers).segments()
    histogram = segments.groupBy("url", _frequency().alias("frequency")).agg(
        F.sum("people").alias("people")
    )
    cumulative_count = F.sum("people").over(
        Window.partitionBy("url").orderBy(desc("frequency"))
    )
    return histogram.filter(col("people") > 0).withColumn("at_least", cumulative_count)


def exposure_by_person(
    url_tweeters: DataFrame, tweeter_followers: DataFrame
) -> DataFrame:
    """Return the number of distinct URLs (``url_count``) and total ``exposures`` for each ``follower``."""
    audiences = _build_url_audiences(url_tweeters, tweeter_followers)
    post_counts = (
        audiences.posters.groupBy("tweeter")
        .count()
        .join(follower_sets(tweeter_followers), "tweeter")
    )
    return (
        post_counts.select(explode("followers").alias("follower"), "count")
        .unionByName(audiences.keys_per_person(), allowMissingColumns=True)
        .groupBy("follower")
        .agg(F.sum("keys").alias("url_count"), F.sum("count").alias("exposures"))
    )


def compute_second_degree_reach(tweeter_followers: DataFrame) -> DataFrame:
    """Count each account's ``direct`` followers and its ``extended`` reach within two hops."""
    # Add a self-loop so each account appears exactly once in both sets, then subtract it from the counts.
    with_self_loops = tweeter_followers.withColumn(
        "followers", concat(coalesce_to_empty("followers"), array("tweeter"))
    )
    first_hop_edges = follower_edges(with_self_loops).toDF("account", "tweeter")
    return (
        Audiences(first_hop_edges, with_self_loops, ["account"])
        .reach()
        .select(
            col("account").alias("tweeter"),
            (col("tweeter_count") - 1).alias("direct"),
            (col("reach") - 1).alias("extended"),
        )
    )


def build_poster_masks(ranked_urls: DataFrame, url_tweeters: DataFrame) -> DataFrame:
    """Build a ``mask`` per ``tweeter`` with bit ``rank - 1`` set for each ranked URL it posted (up to 64 URLs)."""
    posters = url_posters(url_tweeters.join(ranked_urls, "url", "left_semi")).join(
        ranked_urls, "url"
    )
    return posters.groupBy("tweeter").agg(
        bit_or(expr("shiftleft(1L, rank - 1)")).alias("mask")
    )


def compute_top_url_overlaps(
    url_tweeters: DataFrame, tweeter_followers: DataFrame, top: int = 50
) -> DataFrame:
    """Compute the ``shared`` audience, ``joint_reach`` and ``jaccard`` for each pair of the ``top`` URLs by reach.

    Each follower is reduced to a bitmask of the top URLs that reach them. The overlap matrix is then
    aggregated from the distinct masks, which avoids generating URL pairs per follower.
    """
    if not 1 <= top <= MASK_BITS:
        raise ValueError(f"top must be between 1 and {MASK_BITS}")
    reach = (
        url_reach(url_tweeters, tweeter_followers)
        .select("url", "reach")
        .filter(col("reach") > 0)
    )
    top_urls = materialize(rank_top_n(reach, [desc("reach"), "url"], top))
    mask_counts = (
        build_poster_masks(top_urls, url_tweeters)
        .join(follower_sets(tweeter_followers), "tweeter")
        .select(explode("followers").alias("follower"), "mask")
        .groupBy("follower")
        .agg(bit_or("mask").alias("mask"))
        .groupBy("mask")
        .count()
    )
    overlap_matrix = (
        mask_counts.withColumn("rank_a", explode(sequence(lit(1), lit(top))))
        .filter("getbit(mask, rank_a - 1) = 1")
        .groupBy("rank_a")
        .agg(
            array(
                *(expr(f"sum(getbit(mask, {bit}) * count)") for bit in range(top))
            ).alias("cells")
        )
        .select("rank_a", posexplode("cells").alias("bit", "shared"))
        .withColumn("rank_b", col("bit") + 1)
    )
    joint_reach = col("reach_a") + col("reach_b") - col("shared")
    return (
        overlap_matrix.join(top_urls.toDF("url_a", "reach_a", "rank_a"), "rank_a")
        .join(top_urls.toDF("url_b", "reach_b", "rank_b"), "rank_b")
        .filter(col("url_a") < col("url_b"))
        .select("url_a", "url_b", "shared", joint_reach.alias("joint_reach"))
        .withColumn("jaccard", col("shared") / col("joint_reach"))
    )


def attach_followers(df: DataFrame, tweeter_followers: DataFrame) -> DataFrame:
    """Look up each row's ``tweeter``, adding a ``found`` flag and its ``followers`` exactly as stored."""
    follower_lookup = tweeter_followers.select(
        "tweeter", lit(True).alias("found"), "followers"
    )
    joined = lookup_large_values(df, follower_lookup, "tweeter")
    return joined.select(*df.columns, "found", "followers").fillna(False, "found")


def _build_url_audiences(
    url_tweeters: DataFrame, tweeter_followers: DataFrame
) -> Audiences:
    return Audiences(url_posters(url_tweeters), tweeter_followers, ["url"])


def _frequency() -> Column:
    """Return the number of posters that each member of an audience segment follows."""
    return col("followed") + bit_count("anchor_mask")
