import random
from itertools import combinations

import numpy as np
import pytest

from earshot.llm.quality import FactorisationMachine, SparseFeatures, QualityClassifier
from earshot.llm.queries import quality_scores, read
from earshot.llm.selection import sample_labelled_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag

LABEL_SCHEMA = "doc_id long, label int"


def test_sum_of_squares_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.3, (4, 6))
    values = rng.normal(0, 1, 6)
    pairwise_sum = sum(
        parameters[1:, a] @ parameters[1:, b] * values[a] * values[b]
        for a, b in combinations(range(6), 2)
    )
    model = FactorisationMachine(0.2, parameters, np.zeros(6), np.ones(6))
    expected = 1 / (1 + np.exp(-(0.2 + parameters[0] @ values + pairwise_sum)))
    assert model.probabilities(
        SparseFeatures(np.array([0, 6]), np.arange(6), values)
    ) == pytest.approx([expected])


def test_learns_nonlinear_interaction_between_words_and_metadata(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice(["alpha", "gamma"]), rng.choice(["web", None]))
        for doc_id in range(400)
    ]
    labels = {
        doc_id: int((text == "alpha") == (site == "web")) for doc_id, text, site in rows
    }
    documents = corpus(spark, rows, "doc_id long, text string, site string")
    classifier = QualityClassifier.train(
        documents, corpus(spark, list(labels.items())[:300], LABEL_SCHEMA), ["site"]
    )
    assert {
        doc_id: round(score) for doc_id, score in classifier.score(documents).collect()
    } == labels

    classifier.save(spark, path := str(tmp_path / "model.json"))
    assert bag(QualityClassifier.load(spark, path).score(documents)) == bag(
        classifier.score(documents)
    )


def test_scores_edge_case_rows_and_does_not_truncate_text(spark):
    rng = random.Random(1)
    sizes = [rng.randint(30, 3000) for _ in range(30)]
    clean = [generate_text(rng, size) for size in sizes]
    # Synthetic text, deliberately corrupted.
    corrupted = [
        " ".join(f"{word}$$$" for word in generate_text(rng, size).split())
        for size in [*sizes, 200_000]
    ]
    rows = [
        *enumerate(
            [*clean, *corrupted[:30], f"{clean[0]} {corrupted[30]}", *EDGE_CASE_TEXTS]
        ),
        (0, clean[0]),
        (None, clean[0]),
    ]
    labels = corpus(
        spark,
        [
            *((doc_id, int(doc_id < 30)) for doc_id in range(60)),
            (61, None),
            (62, 7),
            (None, 1),
        ],
        LABEL_SCHEMA,
    )
    documents = with_conflicting_columns(corpus(spark, rows))
    result = QualityClassifier.train(documents, labels).score(documents).collect()

    scores = dict(result)
    assert len(result) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[60] < 0.3 < scores[0] == scores[None] and scores[61] == scores[62]


def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark):
    documents = corpus(spark, [(1, "a"), (2, None)])
    empty_df = corpus(spark, [])
    single_class_model = QualityClassifier.train(
        documents, corpus(spark, [(1, 1), (2, 1)], LABEL_SCHEMA)
    )
    assert dict(single_class_model.score(documents).collect()) == pytest.approx(
        {1: 0.75, 2: 0.75}
    )
    assert (
        QualityClassifier.train(empty_df, corpus(spark, [], LABEL_SCHEMA))
        .score(empty_df)
        .collect()
        == []
    )


def test_training_sample_is_bounded_and_drawn_from_existing_documents(spark):
    documents = corpus(spark, [(doc_id, "text") for doc_id in range(0, 1000, 50)])
    assert (
        sample_labelled_documents(
            documents,
            corpus(spark, [(doc_id, 1) for doc_id in range(1000)], LABEL_SCHEMA),
            7,
        ).count()
        == 7
    )


def test_query_is_accurate_on_held_out_documents(spark, generated_tables):
    data_dir = str(generated_tables / "sf0.01")
    held_out = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(read(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            >= 0.9
        )
