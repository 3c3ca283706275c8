"""Approximate nearest neighbours by cosine similarity, using an LSH Forest (Bawa, Condie and Ganesan, 2005).

A vector's hash has one bit per random hyperplane. Each tree is a sorted array of hashes, so vectors that share a
prefix form a contiguous range. A query descends to its longest matching prefix, then ascends all trees together,
one bit at a time, until any nearer vector would have been found with the target probability
(Aumüller, Christiani, Pagh and Vesterli, 2019). The recall guarantee therefore holds for any data size or
distribution: searches stop early on clustered vectors and examine more candidates on unclustered ones.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors cannot cause skew. Each task
builds the forest for one shard and searches it for one block of queries.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from earshot.llm.batches import concat_ranges
from earshot.session import get_parallelism

HASH_BITS = 48
# Approximate number of vectors, and of queries, per task.
SHARD_ROWS = 16_384
# Well above the floating-point error that summation order can introduce in a cosine similarity.
_ROUNDING_TOLERANCE = 1e-9


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    trees: int = 64,
    shard_rows: int = SHARD_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query. Both inputs have ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (double-precision cosine similarity). Each
    true neighbour is found with probability at least ``recall``; a value of 1 makes the search exact. A query never
    matches its own id, and ties go to the smaller id. If there are fewer than ``k`` candidates, all are returned.

    Rows are dropped if their id is null or their vector is null, empty, zero, or has a null or non-finite
    component. Only vectors of equal dimension are compared. Rows that share an id are deduplicated, keeping the
    highest score. Other columns are ignored, and empty input gives empty output.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    num_shards, num_blocks = (
        max(1, math.ceil(df.count() / shard_rows)) for df in (vectors, queries)
    )
    partition_keys = ["dimensions", "shard", "block"]

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed = df.withColumn(
            bucket_col, pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return replicated.repartition(get_parallelism(df.sparkSession), *partition_keys)

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(shard) and len(query_block):
            forest = PrefixForest(
                shard["vec_id"].to_numpy(), _to_scaled_matrix(shard), trees, seed
            )
            for query_id, query in zip(
                query_block["vec_id"].to_numpy(), _to_scaled_matrix(query_block)
            ):
                ids, scores = forest.search(query_id, query, k, recall)
                results.append((np.full(len(ids), query_id), ids, scores))
        pairs = pa.table(
            [np.concatenate(column) for column in zip(*results)],
            names=["query_id", "vec_id", "score"],
        )
        max_scores = pairs.group_by(
            ["query_id", "vec_id"], use_threads=False
        ).aggregate([("score", "max")])
        return max_scores.rename_columns({"score_max": "score"})

    vector_groups = partition_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).groupBy(*partition_keys)
    query_groups = partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy(*partition_keys)
    candidates = vector_groups.cogroup(query_groups).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of neighbours in ``exact`` (a search with ``recall=1``) that are also in ``approximate``."""
    hits = exact.join(
        approximate.withColumn("hit", lit(1.0)), ["query_id", "vec_id"], "left"
    )
    return hits.agg(coalesce(avg(coalesce("hit", lit(0.0))), lit(1.0))).first()[0]


class PrefixForest:
    """An LSH Forest over one shard, stored as a single sorted array of hashes prefixed with their tree index."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int):
        self._ids = ids
        self._vectors = vectors
        self._norms = np.linalg.norm(vectors, axis=1)
        self._planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1], HASH_BITS)
        )
        self._roots = np.arange(trees, dtype=np.int64) << HASH_BITS
        hashes = np.concatenate(
            [
                root | _bits(vectors @ planes)
                for root, planes in zip(self._roots, self._planes)
            ]
        )
        order = np.argsort(hashes)
        self._strings = hashes[order]
        self._leaves = order % len(ids)
        self.comparisons = 0

    def search(
        self, query_id: int, query: np.ndarray, k: int, recall: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the nearest vectors found, nearest first."""
        query_hashes = self._roots | _bits(query @ self._planes)
        norm = np.linalg.norm(query)
        # Descend: in each tree, the hash with the longest common prefix is adjacent to the query's insertion point.
        starts = ends = self._strings.searchsorted(query_hashes)
        differing_bits = (
            self._strings.take([starts - 1, starts], mode="clip") ^ query_hashes
        )
        max_depth = HASH_BITS - int(differing_bits.min()).bit_length()

        seen = self._ids == query_id
        ids, scores = self._ids[:0], np.zeros(0)
        for depth in range(max_depth, -1, -1):
            # Ascend: widen the range in every tree by shortening the prefix by one bit.
            span = 1 << HASH_BITS - depth
            next_starts, next_ends = self._strings.searchsorted(
                [query_hashes & -span, (query_hashes & -span) + span]
            )
            next_seen = seen.copy()
            next_seen[
                self._leaves[
                    concat_ranges(
                        np.append(next_starts, ends), np.append(starts, next_ends)
                    )
                ]
            ] = True
            rows = np.flatnonzero(next_seen ^ seen)
            seen = next_seen
            starts = next_starts
            ends = next_ends
            self.comparisons += len(rows)
            if len(ids) == k:
                rows = rows[
                    self._vectors[rows] @ query
                    >= (scores[-1] - _ROUNDING_TOLERANCE) * self._norms[rows] * norm
                ]
            if len(rows):
                # Sum row by row so identical vectors get identical scores regardless of their position.
                similarities = (self._vectors[rows] * query).sum(axis=1) / (
                    self._norms[rows] * norm
                )
                ids, scores = _select_top_k(
                    np.append(ids, self._ids[rows]), np.append(scores, similarities), k
                )
            if (
                recall < 1
                and len(ids) == k
                and self._miss_chance(scores[-1], depth) <= 1 - recall
            ):
                break
        return ids, scores

    def _miss_chance(self, similarity: float, depth: int) -> float:
        """Return the probability that no tree matches a vector of this similarity on the first ``depth`` bits."""
        bit_collision_prob = 1 - math.acos(max(-1.0, min(1.0, similarity))) / math.pi
        return (1 - bit_collision_prob**depth) ** len(self._roots)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < math.inf

    is_valid_vector = forall("embedding", is_finite) & exists(
        "embedding", lambda value: value != 0
    )
    valid_df = df.filter(col("vec_id").isNotNull() & is_valid_vector)
    return valid_df.select(
        col("vec_id").cast("long"), "embedding", size("embedding")
    ).toDF("vec_id", "embedding", "dimensions")


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as doubles, each scaled by a power of two to prevent overflow without changing cosines."""
    matrix = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _bits(projections: np.ndarray) -> np.ndarray:
    return (projections > 0) @ (1 << np.arange(HASH_BITS, dtype=np.int64))


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], scores[top_indices]
