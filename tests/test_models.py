"""Tests evaluating the trained models on held-out data."""

import logging
import math
import random
from collections import Counter, defaultdict

import pytest

from earshot.analytics.reach import url_reach
from earshot.models.forecast import forecast_next_volume
from earshot.models.reach_model import ReachModel
from earshot.plans.models import (
    LATEST_WORD_COUNTS_SQL,
    UNREQUESTED_REACH_SQL,
    follow_suggestions,
    reach_model,
    sentence_topics,
    word_count_forecast,
)
from earshot.plans.sql import EDGES_CTE
from earshot.sources.tables import Tables
from tests.sample_data import Sentence
from tests.support import bag, run_sql, write_tables


@pytest.fixture
def data_dir(generated_tables) -> str:
    return str(generated_tables / "sf0.01")


def test_reach_model_outperforms_summed_follower_counts(spark, data_dir):
    held_out = run_sql(UNREQUESTED_REACH_SQL, data_dir)[1]
    predicted = dict(reach_model(spark, data_dir).collect())

    assert predicted.keys() == {url for url, _, _ in held_out}
    actual_log_reach = [math.log1p(reach) for _, reach, _ in held_out]
    error = math.dist(
        actual_log_reach, [math.log1p(predicted[url]) for url, _, _ in held_out]
    )
    assert error <= 0.6 * math.dist(
        actual_log_reach, [math.log1p(total) for _, _, total in held_out]
    )


def test_saved_reach_model_needs_only_follower_counts(spark, sample_dir, tmp_path):
    urls_df, followers_df = Tables(spark, sample_dir).lookups()
    model = ReachModel.fit(url_reach(urls_df, followers_df), urls_df, followers_df)
    model.save(str(tmp_path / "model"))

    anonymized_df = followers_df.selectExpr(
        "tweeter", "transform(followers, name -> 'x') AS followers"
    )
    predictions_df = ReachModel.load(str(tmp_path / "model")).predict(
        urls_df, anonymized_df
    )
    assert bag(predictions_df) == bag(model.predict(urls_df, followers_df))
    assert all(0 <= row.predicted_reach < math.inf for row in predictions_df.collect())


def test_forecast_outperforms_last_batch_baseline(spark, data_dir):
    held_out = run_sql(LATEST_WORD_COUNTS_SQL, data_dir)[1]
    predicted = dict(word_count_forecast(spark, data_dir).collect())

    assert predicted.keys() == {word for word, _, _ in held_out}
    error = sum(abs(predicted[word] - actual) for word, actual, _ in held_out)
    assert error <= 0.7 * sum(
        abs(previous - actual) for _, actual, previous in held_out
    )


def test_forecast_ignores_spikes_and_target_batch(spark, tmp_path):
    texts = ["a " * 30, "a " * 30, "#flare " * 30, "a " * 30, "a " * 30, "future " * 99]
    sentences = [
        Sentence(batch_id, batch_id, "east", None, None, text)
        for batch_id, text in enumerate(texts)
    ]
    data_dir = write_tables(
        tmp_path,
        sentences=[*sentences, sentences[0]._replace(sentence_id=9, sentence=None)],
    )
    assert dict(word_count_forecast(spark, data_dir).collect()) == {
        "a": 30,
        "#flare": 0,
    }


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ([], 0),
        ([5], 5),
        ([8, 12] * 4 + [8], 12),
        ([1, 5, 9] * 4, 1),
        ([7, 7, 7, 7, 90, 7, 7], 7),
        ([1, 2, 3, 4, 5, 6], 6),
    ],
)
def test_volume_forecast_captures_seasonality(sizes, expected):
    assert forecast_next_volume(sizes) == expected


def collect_validated_suggestions(spark, data_dir: str) -> tuple[set, set]:
    """Assert that each user gets a full suggestion list and return the model and baseline (follower, tweeter) pairs."""
    edges = set(
        run_sql(f"WITH {EDGES_CTE} SELECT follower, tweeter FROM edges", data_dir)[1]
    )
    popularity = Counter(tweeter for _, tweeter in edges)
    ranked_tweeters = sorted(
        popularity, key=lambda tweeter: (-popularity[tweeter], tweeter)
    )
    suggestions = defaultdict(list)
    for follower, rank, tweeter in sorted(
        follow_suggestions(spark, data_dir).collect()
    ):
        suggestions[follower].append(tweeter)
        assert rank == len(suggestions[follower])

    users = {follower for follower, _ in edges}
    baseline_pairs = set()
    assert suggestions.keys() <= users
    for user in users:
        candidates = [
            tweeter
            for tweeter in ranked_tweeters
            if tweeter != user and (user, tweeter) not in edges
        ]
        assert (
            len(set(suggestions[user]) & set(candidates))
            == len(suggestions[user])
            == min(10, len(candidates))
        )
        baseline_pairs |= {(user, tweeter) for tweeter in candidates[:10]}
    return {
        (user, tweeter) for user in users for tweeter in suggestions[user]
    }, baseline_pairs


def test_suggestions_outperform_popularity_baseline_and_log_hits(
    spark, data_dir, caplog
):
    with caplog.at_level(logging.INFO, logger="earshot"):
        model_pairs, baseline_pairs = collect_validated_suggestions(spark, data_dir)

    held_out = set(
        run_sql(
            "SELECT follower, tweeter FROM follow_changes WHERE change_type = 'follow'",
            data_dir,
        )[1]
    )
    assert len(model_pairs & held_out) >= 2.5 * len(baseline_pairs & held_out) > 0
    assert f"model: {len(model_pairs & held_out)} hits" in caplog.text
    assert f"baseline: {len(baseline_pairs & held_out)} hits" in caplog.text


def test_suggestion_lists_are_full_unless_candidates_are_exhausted(spark, tmp_path):
    follower_lists = [
        (f"a{number}", ["everything", "most" if number > 2 else "few", None])
        for number in range(14)
    ]
    collect_validated_suggestions(
        spark,
        write_tables(
            tmp_path,
            tweeter_followers=[*follower_lists, ("", ["", "a1"]), ("unheard", None)],
        ),
    )


def test_topics_separate_subjects(spark, tmp_path):
    rng, subjects = random.Random(5), ["sea", "sky"]
    texts = [
        " ".join(f"{subjects[n % 2]}{rng.randrange(80)}" for _ in range(10))
        for n in range(2_000)
    ]
    sentences = [
        Sentence(n, 0, "east", None, None, text)
        for n, text in enumerate([*texts, None, "  "])
    ]
    rows = sentence_topics(
        spark, write_tables(tmp_path, sentences=sentences + sentences[:9])
    ).collect()

    assert sorted(row.sentence_id for row in rows) == list(range(len(sentences)))
    match_rates = [
        sum(word.startswith(subjects[row.sentence_id % 2]) for word in row.topic_words)
        / len(row.topic_words)
        for row in rows
        if row.sentence_id < len(texts)
    ]
    assert sum(match_rates) / len(match_rates) >= 0.9
    assert [row.topic for row in rows if row.sentence_id >= len(texts)] == [None, None]


def test_every_non_blank_sentence_gets_a_topic_regardless_of_vocabulary_size(
    spark, tmp_path
):
    texts = [
        "the",
        *(f"the a{n} b{n}" for n in range(5_000)),
        *(f"only{n}" for n in range(5_000)),
    ]
    sentences = [
        Sentence(n, 0, "east", None, None, text) for n, text in enumerate(texts)
    ]
    topics_df = sentence_topics(spark, write_tables(tmp_path, sentences=sentences))
    assert topics_df.filter(
        "topic IS NOT NULL AND weight > 0 AND size(topic_words) = 8"
    ).count() == len(texts)
