"""Exact Jaccard self-join on word shingles, using T-occurrence search.

Spark prunes and partitions the candidates, and no step introduces false negatives:

1. Deduplicate documents with identical shingles into one set.
2. Prune sets that have too many unshared shingles to reach the threshold.
3. Apply prefix filtering: linked sets must share one of their rarest shingles, so those shingles determine the
   neighbourhoods (candidate groups) a set is assigned to.
4. Partition neighbourhoods into tiles of bounded size. Each task builds an inverted index for a tile, searches it
   with DivideSkip, and returns one row per set instead of one row per pair.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from earshot.functions.integers import floor_div
from earshot.llm.batches import to_list_array, map_texts, lengths_to_offsets
from earshot.llm.divide_skip import InvertedIndex
from earshot.llm.selection import ID_ROW_BYTES, filter_documents
from earshot.llm.shingles import build_shingle_sets
from earshot.operators.components import connected_components
from earshot.operators.joins import broadcast_if_small, lookup_join
from earshot.session import get_parallelism
from earshot.storage.scratch import materialize, scratch_scope

# Approximate maximum number of sets and shingles on each side of a tile.
BLOCK_SETS = 256
BLOCK_SHINGLES = 500_000

# Takes neighbourhood members and returns ``set_id``, ``joined`` and ``links`` for pairs with an ``open`` member.
Search = Callable[[DataFrame], DataFrame]


def jaccard_join(
    documents: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    count_links: bool = True,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Link ``documents`` (``doc_id``, ``text``) whose ``width``-word shingles meet a Jaccard ``similarity`` threshold.

    For each row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component)
    and ``n_links`` (the number of other rows it is linked to). The threshold is inclusive. Shingles are compared
    as 64-bit hashes, and texts are never truncated.

    Cost is linear in the size of a tight cluster of near duplicates. In a loose cluster, counting links requires
    pairwise comparisons, which run in parallel. Disabling ``count_links`` omits ``n_links`` and skips most of them.

    Texts that are null or contain no words have no shingles or links. Duplicate rows are preserved and linked like
    any other copies. Rows with a null id are dropped. Other columns are ignored, and empty input gives empty output.
    """
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError("width must be positive, and similarity above 0 and at most 1")
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = documents.select("doc_id", "text").filter(col("doc_id").isNotNull())
    with scratch_scope() as keep:
        doc_digests, sets = _prefilter_sets(texts, width, threshold)
        shared = materialize(
            _find_shared_shingles(texts, sets.filter("linkable"), width)
        )
        members = _assign_neighbourhoods(shared, threshold).withColumn(
            "home", explode("homes")
        )
        search = partial(
            _search, shared=shared, threshold=threshold, block_sets=block_sets
        )
        if count_links:
            matches = _count_links(members, search, block_sets, shared, threshold)
        else:
            matches = _find_component_links(members, search, block_sets)

        linked = (
            matches.groupBy("set_id")
            .agg(F.sum("links").alias("links"))
            .join(sets, "set_id")
        )
        linked = materialize(linked.join(_label_components(matches), "set_id"))
        labelled = lookup_join(
            linked,
            linked.groupBy("group").agg(F.min("first_id").alias("component_id")),
            "group",
        )
        set_results = sets.join(
            labelled.select("set_id", "links", "component_id"), "set_id", "left"
        )

        has_words = col("size") > 0
        component_id = when(has_words, coalesce("component_id", "first_id")).otherwise(
            col("doc_id")
        )
        link_count = when(
            has_words, col("copies") - 1 + coalesce("links", lit(0))
        ).otherwise(0)
        result = lookup_join(doc_digests, set_results, "digest").select(
            "doc_id", "size", component_id, link_count
        )
        result = result.toDF("doc_id", "n_shingles", "component_id", "n_links")
        return keep(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_join`` component, with all its columns.

    See ``filter_documents`` for how null and duplicate ids are handled.
    """
    components = jaccard_join(documents, width, similarity, count_links=False)
    return filter_documents(
        documents, components.withColumn("kept", col("doc_id") == col("component_id"))
    )


def _max_missing_shingles(threshold: Fraction) -> Column:
    """Return a set's slack: the maximum number of its shingles that can be missing from a linked set."""
    return floor_div(
        col("size") * (threshold.denominator - threshold.numerator),
        threshold.denominator,
    )


def _compute_digests(offsets: np.ndarray, shingles: np.ndarray) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]


def _prefilter_sets(
    texts: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``digest`` and the distinct sets (``set_id``, ``size``, ``copies``, ``first_id``, ``linkable``).

    A set cannot have links if its number of unshared shingles exceeds its slack. Only shingles in a hash range
    twice as wide as the slack are checked, which prunes most sets at a fraction of the shuffle cost. All other
    sets remain ``linkable``.
    """
    max_hash = int(min(1, 2 * (1 - threshold)) * (2**64 - 1)) - 2**63

    def summarise_batch(batch: pa.Array) -> tuple:
        offsets, shingles = build_shingle_sets(batch, width)
        in_range = shingles <= max_hash
        sampled_shingles = to_list_array(
            lengths_to_offsets(in_range)[offsets], shingles[in_range]
        )
        return _compute_digests(offsets, shingles), np.diff(offsets), sampled_shingles

    with scratch_scope() as keep:
        summaries = map_texts(
            texts, summarise_batch, "digest binary, size long, screened array<long>"
        )
        summaries = materialize(
            summaries.withColumn("set_id", monotonically_increasing_id())
        )
        sets = summaries.groupBy("digest", "size").agg(
            F.min("set_id").alias("set_id"),
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
        )
        sets = materialize(sets)
        duplicate_ids = broadcast_if_small(
            summaries.select("set_id").join(sets, "set_id", "left_anti"), ID_ROW_BYTES
        )
        postings = summaries.join(duplicate_ids, "set_id", "left_anti").withColumn(
            "shingle", explode("screened")
        )
        frequencies = postings.groupBy("shingle").agg(
            F.min("set_id").alias("set_id"), count("*").alias("holders")
        )
        unshared = (
            frequencies.filter("holders = 1")
            .groupBy("set_id")
            .agg(count("*").alias("unshared"))
        )
        is_linkable = (col("size") > 0) & (
            coalesce("unshared", lit(0)) <= _max_missing_shingles(threshold)
        )
        sets = (
            sets.join(unshared, "set_id", "left")
            .withColumn("linkable", is_linkable)
            .drop("unshared")
        )
        return keep(summaries.select("doc_id", "digest")), keep(sets)


def _find_shared_shingles(texts: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """Return each set's ``shingles`` that also occur in another of the ``sets``, in ascending frequency order."""

    def shingle_batch(batch: pa.Array) -> tuple:
        offsets, shingles = build_shingle_sets(batch, width)
        return _compute_digests(offsets, shingles), to_list_array(offsets, shingles)

    ids = broadcast_if_small(sets.select(col("first_id").alias("doc_id")), ID_ROW_BYTES)
    shingled = map_texts(
        texts.join(ids, "doc_id", "left_semi"),
        shingle_batch,
        "digest binary, shingles array<long>",
    )
    distinct_sets = shingled.dropDuplicates(["digest"]).join(
        sets.select("digest", "set_id"), "digest"
    )
    postings = materialize(distinct_sets.drop("digest")).select(
        "set_id", explode("shingles").alias("shingle")
    )
    frequencies = postings.groupBy("shingle").count().filter("count > 1")
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))[
        "shingle"
    ].alias("shingles")
    shared = (
        lookup_join(postings, frequencies, "shingle", "inner")
        .groupBy("set_id")
        .agg(sorted_shingles)
    )
    return shared.join(sets.select("set_id", "size", "copies"), "set_id")


def _assign_neighbourhoods(shared: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each ``set_id`` to neighbourhoods (``homes``) so that any two linked sets share at least one.

    Linked sets share a shingle in their prefixes (the slack + 1 rarest shingles of each), so any mapping from
    prefix shingles to neighbourhoods is correct. Two rounds of propagating the minimum set id map nearly all
    prefix shingles of a set to the same neighbourhood.
    """
    prefix_length = (
        _max_missing_shingles(threshold) + 1 - (col("size") - size("shingles"))
    )
    assignments = shared.filter(prefix_length > 0).select(
        "set_id",
        array("set_id").alias("homes"),
        F.slice("shingles", 1, prefix_length.cast("int")).alias("prefix"),
    )
    for _ in range(2):
        postings = assignments.select(
            "set_id",
            array_min("homes").alias("lowest"),
            explode("prefix").alias("shingle"),
        )
        shingle_labels = postings.groupBy("shingle").agg(
            F.min("lowest").alias("home"), count("*").alias("holders")
        )
        grouped = lookup_join(
            postings, shingle_labels.filter("holders > 1"), "shingle", "inner"
        ).groupBy("set_id")
        agg_exprs = collect_set("home").alias("homes"), collect_list("shingle").alias(
            "prefix"
        )
        assignments = materialize(grouped.agg(*agg_exprs))
    return assignments.drop("prefix")


def _count_links(
    members: DataFrame,
    search: Search,
    block_sets: int,
    shared: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Count every link exactly once.

    In a multi-block neighbourhood, the search skips pairs within the largest clique. Sets form a clique if they
    all share a neighbourhood with a lower id, where they are counted, or are all close to this neighbourhood's core.
    """
    oversized = members.groupBy("home").count().filter(col("count") > block_sets)
    candidates = materialize(
        lookup_join(members, oversized, "home", "inner").withColumn(
            "clique", array_min("homes")
        )
    )
    if candidates.isEmpty():
        return search(members.withColumn("open", lit(True)))
    near_core = _filter_near_core(
        candidates.filter("clique = home").join(shared, "set_id"), threshold
    )
    cliques = materialize(
        candidates.filter("clique < home").unionByName(
            near_core, allowMissingColumns=True
        )
    )
    largest_cliques = materialize(
        lookup_join(cliques, _mode_per_neighbourhood(cliques, "clique"), "home").filter(
            "clique = largest"
        )
    )

    totals = largest_cliques.groupBy("home").agg(
        F.min("set_id").alias("joined"), F.sum("copies").alias("total")
    )
    clique_links = lookup_join(
        largest_cliques.filter("clique = home"), totals, "home"
    ).selectExpr("set_id", "joined", "total - copies")
    labelled = members.join(
        largest_cliques.select("home", "set_id", "clique"), ["home", "set_id"], "left"
    )
    return (
        search(labelled.withColumn("open", isnull("clique")).drop("clique"))
        .union(clique_links)
        .filter("links > 0")
    )


def _filter_near_core(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets close enough to their neighbourhood's core that any two are guaranteed to be linked.

    The core consists of the shingles that occur in a majority of members. Two sets are linked if their symmetric
    difference is at most (1 - t) / (1 + t) times the sum of their sizes. By the triangle inequality, that
    difference is at most the sum of their differences from the core.
    """
    set_cols = ["home", "clique", "set_id", "size", "copies"]
    postings = sets.select(*set_cols, "count", explode("shingles").alias("shingle"))
    majority_flags = postings.groupBy("home", "shingle").agg(
        (2 * count("*") > F.max("count")).alias("most")
    )
    core = materialize(majority_flags.filter("most"))
    overlaps = (
        lookup_join(postings, core, ["home", "shingle"], "left_semi")
        .groupBy(*set_cols)
        .count()
    )
    stats = lookup_join(
        overlaps, core.groupBy("home").agg(count("*").alias("core_size")), "home"
    )
    distance, (numerator, denominator) = (
        expr("size + core_size - 2 * count"),
        threshold.as_integer_ratio(),
    )
    return stats.filter(
        distance * (denominator + numerator) <= col("size") * (denominator - numerator)
    ).select(*set_cols)


def _find_component_links(
    members: DataFrame, search: Search, block_sets: int
) -> DataFrame:
    """Find enough links to produce the same connected components as a full search.

    The first pass compares one block of each neighbourhood against all its members. The second compares the
    remaining pairs, skipping those within the largest component found by the first pass.
    """
    in_first_block = xxhash64(lit(1), "set_id") % ceil(col("count") / block_sets) == 0
    members = (
        lookup_join(members, members.groupBy("home").count(), "home")
        .withColumn("open", in_first_block)
        .drop("count")
    )
    matches = search(members)
    remaining = members.filter("NOT open")
    if remaining.isEmpty():
        return matches
    remaining = materialize(
        lookup_join(remaining, _label_components(matches), "set_id")
    )
    remaining = lookup_join(
        remaining, _mode_per_neighbourhood(remaining, "group"), "home"
    )
    is_open = isnull("group") | (col("group") != col("largest"))
    return matches.union(
        search(remaining.withColumn("open", is_open).drop("group", "largest"))
    )


def _mode_per_neighbourhood(members: DataFrame, column: str) -> DataFrame:
    """Return the most frequent non-null value of ``column`` per ``home``, as ``largest``."""
    counts = members.groupBy("home", column).count().dropna()
    return counts.groupBy("home").agg(
        F.max(struct("count", column))[column].alias("largest")
    )


def _label_components(matches: DataFrame) -> DataFrame:
    edges = (
        matches.filter("set_id != joined")
        .select("set_id", "joined")
        .toDF("source", "target")
    )
    return connected_components(edges).toDF("set_id", "group")


def _search(
    members: DataFrame, shared: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Compare each ``open`` member with all others in its ``home``, in tiles of two blocks (``low`` and ``high``)."""

    def count_blocks(condition: Column) -> Column:
        set_count = count_if(condition)
        shingle_count = F.sum(when(condition, col("size")))
        return least(
            set_count,
            ceil(greatest(set_count / block_sets, shingle_count / BLOCK_SHINGLES)),
        )

    is_open = col("open")
    open_blocks = col("open_blocks")
    closed_blocks = col("closed_blocks")
    grouped = lookup_join(members, shared.select("set_id", "size"), "set_id").groupBy(
        "home"
    )
    block_counts = grouped.agg(
        count_blocks(is_open).alias("open_blocks"),
        count_blocks(~is_open).alias("closed_blocks"),
    )
    set_hash = xxhash64("set_id")
    block = when(is_open, pmod(set_hash, open_blocks)).otherwise(
        open_blocks + pmod(set_hash, closed_blocks)
    )
    assignments = materialize(
        lookup_join(
            members, block_counts.filter(open_blocks > 0), "home", "inner"
        ).withColumn("block", block)
    )
    tiles = (
        assignments.join(shared, "set_id")
        .withColumn(
            "other",
            explode(
                sequence(lit(0), open_blocks + closed_blocks * is_open.cast("int") - 1)
            ),
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .repartition(get_parallelism(shared.sparkSession), "home", "low", "high")
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, threshold)

    schema = "set_id long, joined long, links long"
    return materialize(
        tiles.groupBy("home", "low", "high").applyInArrow(search, schema)
    )


def _search_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the minimum connected set id (``joined``) and linked row count (``links``) for a tile's linked sets."""
    tile = tile.sort_by("block")
    ids, sizes, copies, blocks = (
        tile[name].to_numpy() for name in ("set_id", "size", "copies", "block")
    )
    neighbourhood, low_block, high_block = (
        tile[name][0].as_py() for name in ("home", "low", "high")
    )
    # A pair that shares several neighbourhoods is counted only in the one with the lowest id.
    lower_neighbourhoods = [
        {other for other in assigned if other < neighbourhood}
        for assigned in tile["homes"].to_pylist()
    ]
    shingles = tile["shingles"].combine_chunks()
    index = InvertedIndex(shingles.offsets.to_numpy(), shingles.values.to_numpy())
    numerator, denominator = threshold.as_integer_ratio()

    component_ids = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    first_query = int(blocks.searchsorted(high_block))
    for query in range(first_query, len(ids)):
        candidate_sizes = sizes[: query if low_block == high_block else first_query]
        min_overlaps = -(
            -numerator * (candidate_sizes + sizes[query]) // (numerator + denominator)
        )
        is_eligible = min_overlaps <= np.minimum(candidate_sizes, sizes[query])
        if lower_neighbourhoods[query]:
            is_eligible &= np.array(
                [
                    lower_neighbourhoods[query].isdisjoint(assigned)
                    for assigned in lower_neighbourhoods[: len(candidate_sizes)]
                ],
                bool,
            )
        if not is_eligible.any():
            continue
        candidates, overlaps = index.search(
            query, len(candidate_sizes), int(min_overlaps[is_eligible].min())
        )
        matches = candidates[
            is_eligible[candidates] & (overlaps >= min_overlaps[candidates])
        ]
        link_counts[matches] += copies[query]
        link_counts[query] += copies[matches].sum()
        merged_ids = np.append(component_ids[matches], component_ids[query])
        component_ids[np.isin(component_ids, merged_ids)] = merged_ids.min()
    return pa.table(
        {"set_id": ids, "joined": component_ids, "links": link_counts}
    ).filter(link_counts > 0)
