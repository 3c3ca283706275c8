"""Tests for query shuffle volume and memory usage, which limit the supported input size."""

import random
import tracemalloc
from pathlib import Path

import pytest

from earshot.analytics.graph import compute_community_labels
from earshot.analytics.reach import reach_by_word
from earshot.analytics.reach_history import reach_when_posted
from earshot.extensions.lookups import BucketStore
from earshot.jobs.reach import refresh_reach
from earshot.models import suggestions, topics
from earshot.operators.audience import Audiences
from earshot.operators.joins import build_join_prefilter
from earshot.storage.scratch import materialize
from earshot.streaming.ingest import start_queue_ingest
from earshot.streaming.job import Job
from earshot.streaming.reach import start_follower_history, start_reach_service
from tests.costs import recorded_costs, without_broadcasts
from tests.sample_data import at
from tests.support import StreamInputDir, bag, make_df


def make_sentences_df(spark):
    rng = random.Random(1)
    texts = [
        " ".join(f"{'ab'[n % 2]}{word}" for word in rng.sample(range(50), 20))
        for n in range(1_000)
    ]
    rows = [
        (sentence_id, 0, text) for sentence_id, text in enumerate([*texts, "x" * 100])
    ]
    return spark.createDataFrame(
        rows, "sentence_id long, batch_id long, sentence string"
    )


def test_topics_do_not_shuffle_a_row_per_word_occurrence(spark):
    with recorded_costs(spark) as costs:
        topics_df = topics.assign_topics(
            make_sentences_df(without_broadcasts(spark)), min_gain=10
        )
    assert topics_df.filter("topic IS NOT NULL").count() == 1_001
    assert max(costs.shuffled_rows.values()) <= 2_000


def test_topics_are_unchanged_when_most_words_are_too_rare_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(topics, "MAX_REPEATED_PASSES", 2)
    expected = sorted(
        topics.assign_topics(
            make_sentences_df(spark), topics=3, min_gain=0.001
        ).collect()
    )
    monkeypatch.setattr(topics, "MAX_COMMON_BYTES", 1_000)
    actual = sorted(
        topics.assign_topics(
            make_sentences_df(spark), topics=3, min_gain=0.001
        ).collect()
    )
    assert [row.topic for row in actual] == [row.topic for row in expected]
    assert [row.weight for row in actual] == pytest.approx(
        [row.weight for row in expected]
    )


def test_label_propagation_shuffles_edges_only_once(spark):
    followers_expr = (
        "transform(sequence(0, 99), n -> string(id DIV 100 * 100 + n)) AS followers"
    )
    followers_df = (
        without_broadcasts(spark)
        .range(300)
        .selectExpr("string(id) AS tweeter", followers_expr)
    )
    with recorded_costs(spark) as costs:
        labels_df = compute_community_labels(followers_df)
    assert [
        row["count"]
        for row in labels_df.filter("degree = 99").groupBy("group").count().collect()
    ] == [100] * 3
    assert sum(row_count > 10_000 for row_count in costs.shuffled_rows.values()) == 1


def test_suggestions_do_not_shuffle_a_row_per_candidate(spark):
    followers_expr = (
        "transform(sequence(0, 29), n -> concat('fan', id * 30 + n)) AS followers"
    )
    followers_df = (
        without_broadcasts(spark)
        .range(100)
        .selectExpr("string(id) AS tweeter", followers_expr)
    )
    with recorded_costs(spark) as costs:
        assert (
            suggestions.explode_suggestions(
                suggestions.suggest_follows(followers_df)
            ).count()
            == 30_000
        )
    assert max(costs.shuffled_rows.values()) <= 10_000


def test_baseline_suggests_next_most_popular_accounts_to_followers_of_top_accounts(
    spark,
):
    follow_counts = [1, 53, 54, 63, 75, 80]
    follower_lists = [
        (f"a{n:02}", [str(count) for count in follow_counts if n < count])
        for n in range(80)
    ]
    suggestions_df = suggestions.suggest_follows(
        make_df(spark, "tweeter_followers", follower_lists)
    )
    expected = [
        (str(count), [name for name, _ in follower_lists[count : count + 10]])
        for count in follow_counts[:-1]
    ]
    assert bag(suggestions_df.select("follower", "baseline")) == bag(expected)


@pytest.mark.parametrize("gathered_bytes", [0, 1_000])
def test_word_reach_does_not_shuffle_a_row_per_follower_and_word(
    spark, monkeypatch, gathered_bytes
):
    monkeypatch.setattr(
        "earshot.analytics.reach.MAX_GATHERED_TEXT_BYTES", gathered_bytes
    )
    accounts_df = (
        without_broadcasts(spark).range(1_300).selectExpr("id", "string(id) AS tweeter")
    )
    followers_df = accounts_df.selectExpr(
        "tweeter", "transform(sequence(1, 400), n -> string(id * 200 + n)) AS followers"
    )
    with recorded_costs(spark) as costs:
        reach = bag(
            reach_by_word(
                accounts_df.selectExpr("tweeter", "'a b a' AS sentence"), followers_df
            )
        )
    assert reach == bag([(word, 1_300, 1_301 * 200) for word in "ab"])
    assert max(costs.shuffled_rows.values()) <= 50_000


def test_word_reach_does_not_rescan_sentences_for_a_high_volume_account(
    spark, monkeypatch
):
    monkeypatch.setattr("earshot.analytics.reach.MAX_GATHERED_TEXT_BYTES", 10_000)
    df = spark.range(20_000).selectExpr(
        "IF(id < 10, 'ann', 'bot') AS tweeter", "concat('a ', id % 20) AS sentence"
    )
    sentences_df = materialize(df)
    followers_df = make_df(
        spark, "tweeter_followers", [("ann", ["x", "y"]), ("bot", ["y"])]
    )
    with recorded_costs(spark) as costs:
        reach = bag(reach_by_word(sentences_df, followers_df).drop("word"))
    assert reach == {(2, 2): 11, (1, 1): 10}
    assert costs.read_rows.total() < 2.5 * 20_000


@pytest.mark.parametrize("gathered_bytes", [0, 12, 1_000])
def test_word_reach_handles_edge_cases_identically_for_split_and_unsplit_accounts(
    spark, monkeypatch, gathered_bytes
):
    monkeypatch.setattr(
        "earshot.analytics.reach.MAX_GATHERED_TEXT_BYTES", gathered_bytes
    )
    monkeypatch.setattr("earshot.analytics.reach.PART_TEXT_BYTES", 2)
    tweets = [("ann", text) for text in (None, "  ", "a  b ", "b a", "a")]
    tweets += [("", "a"), ("", ""), ("mute", None), ("unlisted", "c"), (None, "d")]
    follower_lists = [
        ("ann", ["x", "x", None]),
        ("", ["x", "y"]),
        ("mute", ["z"]),
        (None, ["z"]),
    ]
    sentences_df = make_df(
        spark,
        "sentences",
        2 * [(n, 0, "feed", name, None, text) for n, (name, text) in enumerate(tweets)],
    )
    reach_df = reach_by_word(
        sentences_df, make_df(spark, "tweeter_followers", 2 * follower_lists)
    )
    assert bag(reach_df) == bag([("a", 2, 2), ("", 2, 2), ("b", 1, 1), ("c", 1, 0)])


def test_bucket_store_deserializes_only_requested_values(spark, tmp_path):
    lookup_df = spark.range(20_000).selectExpr(
        "string(id)", "transform(sequence(0, 9), n -> string(id + n))"
    )
    store = BucketStore.write(lookup_df, str(tmp_path / "store"))
    # Warm up first so that lazy imports are excluded from the memory measurement.
    store.connect()(["0"])
    tracemalloc.start()
    try:
        values = store.connect()(["7", "unknown"])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert values == [[str(n) for n in range(7, 17)], None]
    assert peak_bytes < 2**20


def test_reach_refresh_does_not_shuffle_a_row_per_url_and_follower(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("earshot.operators.joins.MAX_BROADCAST_BYTES", 1_000)
    session = without_broadcasts(spark)
    urls_df = session.range(1_000).selectExpr(
        "string(id) AS url", "array('hub', 'small') AS tweeters"
    )
    follower_lists = [
        ("hub", [str(n) for n in range(600)]),
        ("small", [str(n) for n in range(500, 700)]),
    ]
    changes_df = make_df(
        session, "follow_changes", [(1, 0, at(0), "hub", "new", "follow")]
    )
    inputs = (
        urls_df,
        make_df(session, "tweeter_followers", follower_lists),
        make_df(session, "url_posts", []),
        changes_df,
    )
    with recorded_costs(spark) as costs:
        updated_df = refresh_reach(*inputs, str(tmp_path / "reach"))
    assert bag(updated_df.drop("url")) == {(700, 701): 1_000}
    assert max(costs.shuffled_rows.values()) <= 10_000


def test_join_prefilter_keeps_all_matches_with_few_false_positives(spark):
    prefilter = build_join_prefilter(spark.range(1_000))
    df = spark.range(100_000)
    assert prefilter(df).filter("id < 1000").count() == 1_000
    assert prefilter(df).count() < 2_000
    assert (
        prefilter(df.selectExpr("int(id) AS id")).filter("id < 1000").count() == 1_000
    )


def make_long_follower_lists(spark):
    followers_expr = "transform(sequence(1, 400), n -> string(n)) AS followers"
    return spark.range(250).selectExpr("string(id) AS tweeter", followers_expr)


def test_reach_at_post_time_does_not_shuffle_unchanged_follows(spark):
    session = without_broadcasts(spark)
    posts_df = make_df(
        session, "url_posts", [(1, 0, at(0), "early", "0"), (2, 0, at(9), "late", "0")]
    )
    changes_df = make_df(
        session, "follow_changes", [(1, 0, at(5), "0", "1", "unfollow")]
    )
    with recorded_costs(spark) as costs:
        assert dict(
            reach_when_posted(
                posts_df, make_long_follower_lists(session), changes_df
            ).collect()
        ) == {"early": 400, "late": 399}
    assert max(costs.shuffled_rows.values()) <= 1_000


def test_reach_at_post_time_does_not_read_a_row_per_url_and_changed_follower(spark):
    posts_df = make_df(
        spark, "url_posts", [(n, 0, at(9), str(n), "ann") for n in range(1_000)]
    )
    changes_df = make_df(
        spark,
        "follow_changes",
        [(n, 0, at(5), "ann", str(n), "follow") for n in range(60)],
    )
    with recorded_costs(spark) as costs:
        reach = bag(
            reach_when_posted(
                posts_df, make_df(spark, "tweeter_followers", []), changes_df
            ).select("reach")
        )
    assert reach == {(60,): 1_000}
    assert costs.read_rows.total() < 60 * 1_000


def test_reach_does_not_scan_all_keys_to_find_multi_hub_keys(spark):
    posters_df = spark.range(10_000).selectExpr(
        "string(id) AS url", "explode(IF(id = 0, array(0, 1), array(0))) AS hub"
    )
    followers_expr = (
        "transform(sequence(1, 600), n -> string(n + 100 * id)) AS followers"
    )
    followers_df = spark.range(2).selectExpr("string(id) AS tweeter", followers_expr)
    posters_df = spark.createDataFrame(
        posters_df.selectExpr("url", "string(hub) AS tweeter").toArrow()
    )
    with recorded_costs(spark) as costs:
        reach = bag(
            Audiences(posters_df, followers_df, ["url"]).reach().select("reach")
        )
    assert reach == {(600,): 9_999, (700,): 1}
    assert costs.read_rows.total() < 8 * 10_000


def test_ingest_does_not_write_a_file_per_task(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path, "queue_messages")
    job = Job("ingest", str(tmp_path / "ingest"))
    # Synthetic payloads; every other one is truncated.
    input_dir.deliver(
        [(n, 0, '{"sentence": "a b"}' if n % 2 else "{") for n in range(200)]
    )
    assert start_queue_ingest(job, input_dir.stream).result().count() == 200
    assert [
        len(list(Path(job.path(table)).rglob("*.parquet")))
        for table in ("sentences", "quarantine")
    ] == [1, 1]


def test_micro_batch_of_changes_does_not_shuffle_full_history(spark, tmp_path):
    session = without_broadcasts(spark)
    input_dir = StreamInputDir(session, tmp_path, "follow_changes")
    input_dir.deliver([(1, 0, at(5), "0", "1", "unfollow")])
    with recorded_costs(spark) as costs:
        history_job = start_follower_history(
            Job("history", str(tmp_path / "job")),
            make_long_follower_lists(session),
            input_dir.stream,
        )
        history_job.wait()
    assert history_job.read().selectExpr("count(*)", "count(ended_at)").first() == (
        100_000,
        1,
    )
    assert max(costs.shuffled_rows.values()) <= 1_000


def test_reach_service_does_not_collect_urls_or_followers_to_driver(spark, tmp_path):
    urls_df = spark.range(20_000).selectExpr(
        "sha2(string(id), 256) AS url", "array('hub', 'small') AS tweeters"
    )
    followers_expr = "transform(sequence(1, IF(id = 0, 20000, 3)), n -> sha2(string(n), 256)) AS followers"
    followers_df = spark.range(2).selectExpr(
        "IF(id = 0, 'hub', 'small') AS tweeter", followers_expr
    )
    input_dir = StreamInputDir(spark, tmp_path, "requests")
    input_dir.deliver(
        [(n, 0, at(0), "reach", row.url) for n, row in enumerate(urls_df.collect())]
    )
    with recorded_costs(spark) as costs:
        responses_df = start_reach_service(
            Job("reach", str(tmp_path / "job")), input_dir.stream, urls_df, followers_df
        ).result()
    assert bag(responses_df.select("reach")) == {(20_000,): 20_000}
    assert max(costs.result_bytes.values()) < 2**20
