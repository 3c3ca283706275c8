import math

import numpy as np
import pytest

from earshot.llm.neighbours import PrefixForest, measure_recall, nearest_neighbours
from earshot.llm.queries import read, similar_embeddings
from tests.llm.support import corpus, with_conflicting_columns
from tests.support import bag

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(ids, vectors, query_indices, k):
    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for i in query_indices:
        ranked = sorted(
            (-score, vec_id)
            for score, vec_id in zip((normalised * normalised[i]).sum(1), ids)
            if vec_id != ids[i]
        )
        yield from (
            (ids[i], rank, vec_id, float(-score))
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_sharded_search_is_exact_at_full_recall_and_near_exact_by_default(spark):
    vectors = np.random.default_rng(0).standard_normal((900, 16))
    vectors[600:] = vectors[0]
    embeddings = corpus(spark, enumerate(vectors.tolist()), SCHEMA)
    queries = embeddings.filter("vec_id % 3 = 0")

    exact_df = nearest_neighbours(
        embeddings, queries, k=5, recall=1, trees=4, shard_rows=250
    )
    assert bag(exact_df) == bag(brute_force(range(900), vectors, range(0, 900, 3), 5))
    assert (
        measure_recall(
            nearest_neighbours(embeddings, queries, k=5, shard_rows=250), exact_df
        )
        >= 0.95
    )


def test_query_recall_is_at_least_90_percent(spark, generated_tables):
    data_dir = str(generated_tables / "sf0.1")
    ids, vectors = zip(
        *read(spark, data_dir, "embeddings").select("vec_id", "embedding").collect()
    )
    query_indices = [i for i, vec_id in enumerate(ids) if vec_id % 50 == 0]
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force(
            ids, np.array(vectors), query_indices, 5
        )
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in similar_embeddings(spark, data_dir).collect()
    }

    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.9 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14)
        for pair in actual.keys() & expected.keys()
    )


def test_clustered_vectors_need_few_comparisons():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.standard_normal((500, 32)), 10, axis=0) + rng.normal(
        0, 0.2, (5000, 32)
    )
    forest = PrefixForest(np.arange(5000), vectors, trees=32, seed=0)
    ids, _ = forest.search(0, vectors[0], k=5, recall=0.95)
    assert set(ids) < set(range(1, 10)) and forest.comparisons < 100


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (12, [1e300, 0.0]),
        (11, [1e-300, 0.0]),
    ]
    rows += [
        (13, [0.0, 1.0]),
        (13, [-1.0, 0.0]),
        (14, [1.0, 0.0, 0.0]),
        (10, [1.0, 0.0]),
    ]
    embeddings = with_conflicting_columns(corpus(spark, rows, SCHEMA))
    result = nearest_neighbours(
        embeddings, embeddings.filter("vec_id <= 10 OR vec_id = 14"), k=5
    )
    assert bag(result) == bag([(10, 1, 11, 1.0), (10, 2, 12, 1.0), (10, 3, 13, 0.0)])


def test_empty_input_returns_no_rows(spark):
    empty_df = corpus(spark, [], SCHEMA)
    single_row_df = corpus(spark, [(1, [1.0])], SCHEMA)
    assert (
        nearest_neighbours(empty_df, single_row_df).collect()
        == nearest_neighbours(single_row_df, empty_df).collect()
        == []
    )
