import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws, lit

from earshot.llm.batches import lengths_to_offsets
from earshot.llm.divide_skip import InvertedIndex, merge_skip
from earshot.llm.jaccard import drop_near_duplicates, jaccard_join
from earshot.llm.queries import read, similar_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    lowercase_ascii,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support import bag

SETS = st.lists(st.frozensets(st.integers(0, 12), min_size=1), min_size=1, max_size=12)


def brute_force(rows, width, similarity):
    shingle_sets = []
    for words in (split(lowercase_ascii(text)) for _, text in rows):
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, min(len(words), 1)))
            }
        )
    threshold = Fraction(str(similarity))
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a & b and len(a & b) >= threshold * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    labels, previous_labels = [doc_id for doc_id, _ in rows], None
    while labels != previous_labels:
        previous_labels, labels = labels, [
            min(labels[j] for j in (i, *adjacency[i])) for i in range(len(rows))
        ]
    return [
        (row[0], len(shingles), label, len(neighbors))
        for row, shingles, label, neighbors in zip(
            rows, shingle_sets, labels, adjacency
        )
    ]


def edited(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[(pos := rng.randrange(len(words))) : pos + rng.randint(0, 1)] = (
            generate_text(rng, rng.randint(0, 1)).split()
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    original = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 80)
    long_text = generate_text(rng, 20_000)
    chain_words = split(generate_text(rng, 300))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "a b",
        "a b c",
        "a a a a a a",
        "a a a a a",
        long_text,
        edited(rng, long_text, 50),
    ]
    texts += [edited(rng, original, rng.randint(0, 4)) for _ in range(60)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(0, 25))}" for _ in range(30)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)]
    texts += [generate_text(rng, rng.randint(1, 60)) for _ in range(30)]
    rng.shuffle(texts)
    documents = [(7 * i - 100, text) for i, text in enumerate(texts)]
    return [*documents, documents[0], (documents[1][0], original)]


@pytest.mark.parametrize(
    ("width", "similarity", "block_sets"), [(4, 0.85, 7), (5, 0.8, 256), (1, 0.3, 20)]
)
def test_components_and_links_match_brute_force(
    spark, rows, width, similarity, block_sets
):
    documents = with_conflicting_columns(corpus(spark, [*rows, (None, "word")]))
    result = jaccard_join(documents, width, similarity, block_sets=block_sets)
    assert bag(result) == bag(brute_force(rows, width, similarity))


def test_components_match_brute_force_without_link_counts(spark, rows):
    result = jaccard_join(corpus(spark, rows), 4, 0.85, count_links=False, block_sets=4)
    assert bag(result) == bag(row[:3] for row in brute_force(rows, 4, 0.85))


def test_large_clique_is_counted_without_pairwise_comparison(spark):
    # A pairwise comparison would have to check 200 million pairs.
    text = concat_ws(" ", lit(generate_text(random.Random(1), 60)), col("id") % 20_000)
    result = jaccard_join(
        spark.range(30_000).select(col("id").alias("doc_id"), text.alias("text"))
    )
    assert bag(result.drop("doc_id")) == {(57, 0, 29_999): 30_000}


def test_similarity_threshold_is_inclusive(spark):
    doc_specs = {1: ("a", 20), 2: ("a", 17), 3: ("b", 20), 4: ("b", 16)}
    rows = [
        (doc_id, " ".join(f"{prefix}{i}" for i in range(num_shingles + 3)))
        for doc_id, (prefix, num_shingles) in doc_specs.items()
    ]
    result = jaccard_join(corpus(spark, rows), 4, 0.85)
    assert bag(result) == bag(
        [(1, 20, 1, 1), (2, 17, 1, 1), (3, 20, 3, 0), (4, 16, 4, 0)]
    )


def test_dedup_keeps_smallest_id_per_component(spark, rows):
    rows = rows[:-2]
    expected_ids = {component for _, _, component, _ in brute_force(rows, 5, 0.8)}
    assert bag(drop_near_duplicates(corpus(spark, rows))) == bag(
        row for row in rows if row[0] in expected_ids
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(corpus(spark, [])).collect() == []


def test_query_matches_brute_force(spark, generated_tables):
    data_dir = str(generated_tables / "sf0.001")
    rows = read(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert bag(similar_documents(spark, data_dir)) == bag(brute_force(rows, 4, 0.85))


@given(SETS, st.integers(1, 6))
def test_merge_skip_counts_occurrences(sets, threshold):
    counts = Counter(value for values in sets for value in values)
    expected = sorted(item for item in counts.items() if item[1] >= threshold)
    assert (
        list(merge_skip((tuple(sorted(values)) for values in sets), threshold))
        == expected
    )


@given(SETS, st.integers(1, 8))
def test_divide_skip_finds_sets_meeting_overlap_threshold(sets, threshold):
    index = InvertedIndex(
        lengths_to_offsets(list(map(len, sets))),
        np.array([token for tokens in sets for token in tokens]),
    )
    overlaps = [
        (set_id, len(tokens & sets[-1])) for set_id, tokens in enumerate(sets[:-1])
    ]
    matches = index.search(len(sets) - 1, len(sets) - 1, threshold)
    assert list(zip(*matches)) == [pair for pair in overlaps if pair[1] >= threshold]
