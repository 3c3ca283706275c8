import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from earshot.llm.queries import read, toxicity_scores, load_training_labels
from earshot.llm.string_kernel import DECAY, DEGREE, MAX_SKIPPED, LandmarkKernel
from earshot.llm.toxicity import ToxicityClassifier
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag

LABEL_SCHEMA = "doc_id long, label int"
# The mild insults, their obfuscated variants and the surrounding sentences are synthetic test data.
INSULTS = ["nitwit", "blockhead", "scoundrel"]
OBFUSCATED_INSULTS = [
    "NITWIT!",
    "n.i.t.w.i.t",
    "n i t w i t",
    "nitxwit",
    "bloockhead",
    "scoundrl",
    "you,blockhead",
    "ｎｉｔｗｉｔ",
]


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(0)
    sentences = [
        f"{generate_text(rng, 5)} {INSULTS[doc_id % 3] if doc_id < 45 else ''} {generate_text(rng, 5)}"
        for doc_id in range(300)
    ]
    rows = [
        *enumerate([*sentences, *EDGE_CASE_TEXTS]),
        (0, sentences[0]),
        (None, "no id"),
    ]
    labels = [
        *((doc_id, int(doc_id < 45)) for doc_id in range(310)),
        (0, 1),
        (7, None),
        (None, 1),
    ]
    return ToxicityClassifier.train(
        with_conflicting_columns(corpus(spark, rows)),
        corpus(spark, labels, LABEL_SCHEMA),
    )


def reference_kernel(a, b):
    def get_subsequence_weights(word):
        weights = Counter()
        for indices in combinations(range(len(word) + 2), 3):
            if (skipped := indices[2] - indices[0] - 2) <= MAX_SKIPPED:
                weights["".join(f" {word} "[i] for i in indices)] += DECAY**skipped
        return weights

    def dot_product(left, right):
        return sum(weight * right[key] for key, weight in left.items())

    a = get_subsequence_weights(a)
    b = get_subsequence_weights(b)
    return (
        dot_product(a, b) / (dot_product(a, a) * dot_product(b, b)) ** 0.5
    ) ** DEGREE


def test_kernel_matches_reference_implementation():
    words = ["a", "cat", "cart", "catcat", "aaaaaaaa", "tac", "日本語", "𝔘at"]
    expected = [
        [reference_kernel(word, landmark) for landmark in words[:5]] for word in words
    ]
    assert LandmarkKernel(words[:5]).times(words, np.eye(5)) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_flags_obfuscated_insults_but_not_clean_texts(spark, classifier):
    rng = random.Random(1)
    toxic = [
        f"{generate_text(rng, 20)} {insult} {generate_text(rng, 20)}"
        for insult in INSULTS + OBFUSCATED_INSULTS
    ]
    texts = [
        *toxic,
        f"{generate_text(rng, 100_000)} nitwit",
        *(generate_text(rng, 300) for _ in range(30)),
        *EDGE_CASE_TEXTS,
    ]
    scores = dict(classifier.score(corpus(spark, enumerate(texts))).collect())

    assert [doc_id for doc_id in sorted(scores) if scores[doc_id] >= 0.5] == list(
        range(len(toxic) + 1)
    )
    assert (
        scores[texts.index(None)] == scores[texts.index("")] == 0
        and max(scores.values()) <= 1
    )


def train_classifier(spark, toxic, clean):
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic) + len(clean))
    ]
    return ToxicityClassifier.train(
        corpus(spark, enumerate(toxic + clean)), corpus(spark, labels, LABEL_SCHEMA)
    )


def predict_labels(spark, classifier, texts):
    return [
        score >= 0.5
        for _, score in sorted(
            classifier.score(corpus(spark, enumerate(texts))).collect()
        )
    ]


def test_ambiguous_insult_is_flagged_only_when_clustered(spark, tmp_path):
    rng = random.Random(2)

    def make_toxic_text():
        return " ".join(f"{generate_text(rng, 10)} donkey" for _ in range(4))

    clean = [
        f"{generate_text(rng, 100)} {'donkey' if i < 3 else ''}" for i in range(200)
    ]
    train_classifier(spark, [make_toxic_text() for _ in range(30)], clean).save(
        spark, str(tmp_path / "model.json")
    )
    classifier = ToxicityClassifier.load(spark, str(tmp_path / "model.json"))

    sparse_mentions = " ".join(f"{generate_text(rng, 5000)} donkey" for _ in range(10))
    texts = [
        make_toxic_text(),
        f"{sparse_mentions} {make_toxic_text()}",
        sparse_mentions,
        f"donkey {generate_text(rng, 500)}",
        *EDGE_CASE_TEXTS,
    ]
    assert predict_labels(spark, classifier, texts) == [True, True] + [False] * (
        len(texts) - 2
    )


def test_learns_rare_word_forms_from_shared_stem(spark):
    rng = random.Random(3)
    forms = [
        f"numbskull{suffix}"
        for suffix in "s ed ing ery ish ity er est ian oid ism ly".split()
    ]
    # "nitrogen" shares a prefix with the frequent insult and appears incidentally in one toxic text.
    insults = [*forms, forms[0], *["nitwit"] * 20, "nitwit. nitrogen"]
    classifier = train_classifier(
        spark,
        [f"{generate_text(rng, 8)} {word}" for word in insults],
        [generate_text(rng, 9) for _ in range(300)],
    )
    assert predict_labels(spark, classifier, [*forms, "nitrogen"]) == [True] * len(
        forms
    ) + [False]


def test_drop_toxic_leaves_clean_rows_unchanged(spark, classifier):
    clean_rows = [(1, None), (2, "bade"), (2, "bade"), (None, "")]
    filtered_df = classifier.drop_toxic(
        with_conflicting_columns(
            corpus(spark, [*clean_rows, (3, "nitwit"), (None, "nitwit")])
        )
    )
    assert bag(filtered_df) == bag(with_conflicting_columns(corpus(spark, clean_rows)))


def test_save_and_load_preserves_scores(spark, classifier, tmp_path):
    documents = corpus(spark, enumerate(OBFUSCATED_INSULTS))
    path = str(tmp_path / "model.json")
    classifier.save(spark, path)
    assert bag(ToxicityClassifier.load(spark, path).score(documents)) == bag(
        classifier.score(documents)
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 1), (2, 0)]])
def test_flags_nothing_when_training_data_is_uninformative(spark, labels):
    documents = corpus(spark, [(1, "same words"), (2, "same words")])
    classifier = ToxicityClassifier.train(
        documents, corpus(spark, labels, LABEL_SCHEMA)
    )
    assert (
        classifier.drop_toxic(documents).count() == 2
        and classifier.score(corpus(spark, [])).collect() == []
    )


def test_training_labels_exclude_held_out_documents(spark, generated_tables):
    training_labels = load_training_labels(
        spark, str(generated_tables / "sf0.01"), "toxic"
    ).collect()
    assert training_labels and all(
        zlib.crc32(str(row.doc_id).encode()) % 5 for row in training_labels
    )


def test_query_is_accurate_on_held_out_documents(spark, generated_tables):
    data_dir = str(generated_tables / "sf0.1")
    held_out = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.9
    assert np.mean([row.predicted for row in held_out if not row.toxic]) <= 0.01
