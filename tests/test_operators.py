"""Tests for the core operators: correctness against naive plans and partition balance under key skew."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, max_by, nullif, spark_partition_id

from earshot.analytics import reach_history
from earshot.analytics.activity import find_trending_words
from earshot.operators import audience
from earshot.operators.joins import lookup_join
from earshot.operators.ordering import RUN_COLUMN, number_rows, running, sort_into_runs
from earshot.operators.rows import drop_nulls
from earshot.operators.sharding import explode_round_robin, shard_by_key
from earshot.operators.tiles import (
    attach_slices,
    fan_out,
    lookup_large_values,
    tiled_join,
)
from earshot.plans.basics import filter_equals
from earshot.plans.lookups import rebalance_posters
from earshot.plans.words import partition_words
from earshot.storage.paths import StorePath
from earshot.storage.scratch import (
    checkpoint,
    materialize,
    observe_metrics,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.costs import recorded_costs
from tests.sample_data import TABLES, at
from tests.support import bag, final_plan, make_df, reference_split_words


def make_skewed_df(spark, num_rows: int, id_col: str = "id"):
    """Return a DataFrame in which about a third of the rows have key 0."""
    return spark.range(0, num_rows, 1, 12).selectExpr(
        "IF(id % 3 = 0, 0, id % 100) AS key", f"id AS {id_col}"
    )


def max_partition_fraction(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def wide(spark):
    """Return a session that simulates large data, with many shuffle partitions and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 24)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return session


def test_lookup_join_keeps_unmatched_rows_and_null_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "key int")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "never")], "key bigint, value string"
    )
    assert bag(lookup_join(df, lookup_df, "key")) == bag(
        [(1, "one"), (1, "one"), (2, None), (None, None)]
    )


def test_lookup_join_on_aggregate_uses_skew_join(wide):
    df = make_skewed_df(wide, 200_000)
    totals_df = make_skewed_df(wide, 300).groupBy("key").count()
    assert "skew=true" not in final_plan(
        df.join(totals_df, "key", "left").agg(max_by("id", "count"))
    )
    assert "skew=true" in final_plan(
        lookup_join(df, totals_df, "key").agg(max_by("id", "count"))
    )


def test_lookup_large_values_distributes_hot_key_across_partitions(wide):
    df = make_skewed_df(wide, 3_000).withColumn("key", nullif("key", lit(1)))
    lookup_df = wide.range(50).selectExpr("id AS key", "sequence(0, id) AS list")
    joined_df = lookup_large_values(df, lookup_df, "key", tile_side=16)
    assert bag(joined_df) == bag(df.join(lookup_df, "key", "left"))
    assert max_partition_fraction(joined_df) < 0.15


def test_tiled_join_distributes_hot_key_across_partitions(wide):
    left_df = make_skewed_df(wide, 600, "left")
    right_df = make_skewed_df(wide, 450, "right")
    joined_df = tiled_join(left_df, right_df, "key", tile_side=16)
    assert bag(joined_df) == bag(left_df.join(right_df, "key"))
    assert max_partition_fraction(joined_df) < 0.15


def test_large_arrays_are_sliced_across_partitions(wide):
    df = make_skewed_df(wide, 300)
    array_rows = [(0, list(range(600))), (1, [7, 7, None]), (2, []), (4, None)]
    arrays_df = wide.createDataFrame(array_rows, "key long, list array<int>")
    expected_df = df.join(arrays_df, "key").select("key", "id", explode("list"))
    assert bag(fan_out(df, arrays_df, "key", "list", "entry")) == bag(expected_df)
    assert (
        max_partition_fraction(
            attach_slices(df, arrays_df, "key", "list", tile_side=16)
        )
        < 0.15
    )


def test_hub_followers_are_not_exploded_per_url(spark):
    # Exploding the followers for every URL would produce two billion rows.
    followers_df = spark.range(1).selectExpr(
        "'hub' AS tweeter",
        "transform(sequence(1, 100000), n -> string(n)) AS followers",
    )
    followers_df = followers_df.union(
        spark.range(1).selectExpr("'small'", "array('1', '2', 'other')")
    )
    posters_df = spark.range(20_000).selectExpr(
        "string(id) AS url", "explode(array('hub', 'small')) AS tweeter"
    )

    reach_df = audience.Audiences(posters_df, followers_df, ["url"]).reach().drop("url")
    assert bag(reach_df) == {(2, 100_003, 100_001): 20_000}


@pytest.mark.parametrize("hubs", [3, 10])
def test_shared_hub_followers_are_not_exploded_per_url(spark, hubs):
    # Each hub has 100,000 followers, half shared with the previous hub. Exploding them would produce billions of rows.
    followers_expr = (
        "transform(sequence(1, 100000), n -> string(n + 50000 * id)) AS followers"
    )
    followers_df = spark.range(hubs).selectExpr("string(id) AS tweeter", followers_expr)
    followers_df = followers_df.union(
        spark.range(1).selectExpr(f"'{hubs}'", "array('1', '160000', 'other')")
    )
    tweeter_expr = f"explode(cast(sequence(0, {hubs}) AS array<string>)) AS tweeter"
    posters_df = spark.range(20_000).selectExpr("string(id) AS url", tweeter_expr)

    reach_df = audience.Audiences(posters_df, followers_df, ["url"]).reach().drop("url")
    assert bag(reach_df) == {
        (hubs + 1, 100_000 * hubs + 3, 50_000 * (hubs + 1) + 1): 20_000
    }


def test_reach_at_post_time_materialized_rows_scale_linearly(spark, monkeypatch):
    def count_materialized_rows(size: int) -> int:
        dfs = []
        monkeypatch.setattr(
            reach_history,
            "materialize",
            lambda df: dfs.append(materialize(df)) or dfs[-1],
        )
        events_df = spark.range(size).selectExpr(
            "id", "'rising' AS tweeter", "timestamp_seconds(600 * id) AS at"
        )
        posts_df = events_df.selectExpr(
            "string(id DIV 2) AS url", "tweeter", "at AS posted_at"
        )
        changes_df = events_df.selectExpr(
            "id", "0", "at", "tweeter", "string(id)", "'follow'"
        )
        changes_df = changes_df.toDF(
            "change_id", "batch_id", "changed_at", "tweeter", "follower", "change_type"
        )
        reach_df = reach_history.reach_when_posted(
            posts_df, make_df(spark, "tweeter_followers", []), changes_df
        )
        assert bag(reach_df) == bag((str(url), 2 * url + 2) for url in range(size // 2))
        return sum(df.count() for df in dfs)

    assert count_materialized_rows(2_000) <= 2.1 * count_materialized_rows(1_000)


@pytest.mark.parametrize("counted_spells", [2, 64])
def test_reach_at_post_time_counts_followers_once_with_duplicates_nulls_and_splits(
    spark, monkeypatch, counted_spells
):
    monkeypatch.setattr(reach_history, "MIN_COUNTED_SPELLS", counted_spells)
    monkeypatch.setattr(reach_history, "MAX_PART_FOLLOWERS", 2)
    intervals = [
        ("ann", "both", 0, 99),
        ("bob", "both", 0, 99),
        ("ann", "returns", 5, 12),
        ("ann", "returns", 18, 22),
        ("ann", "brief", 18, 22),
        ("ann", "misses", 22, 30),
        ("ann", "steady", 0, 99),
        ("bob", "brief", 19, 21),
        ("ann", None, 0, 99),
        (None, "nobody", 0, 99),
    ]
    changes = [
        (2 * n, 0, at(start), *pair, "follow")
        for n, (*pair, start, _) in enumerate(intervals)
    ]
    changes += [
        (2 * n + 1, 0, at(end), *pair, "unfollow")
        for n, (*pair, _, end) in enumerate(intervals)
    ]
    posts = [(at(minute), "u", "ann") for minute in (10, 20, 30)] + [
        (at(20), "u", "bob"),
        (at(-5), "", "ann"),
    ]
    posts += [
        (None, "undated", "ann"),
        (at(20), None, "ann"),
        (at(20), "unsigned", None),
    ]
    reach_df = reach_history.reach_when_posted(
        make_df(
            spark, "url_posts", 2 * [(n, 0, *post) for n, post in enumerate(posts)]
        ),
        make_df(
            spark,
            "tweeter_followers",
            2 * [("ann", None), ("bob", ["steady", "steady", None]), (None, ["x"])],
        ),
        make_df(spark, "follow_changes", 2 * changes),
    )
    assert bag(reach_df) == bag([("u", 4), ("", 0)])


@pytest.mark.parametrize(
    "types", [("int", "double"), ("bigint", "decimal(20,0)"), ("float", "double")]
)
def test_lookup_join_matches_equal_keys_of_different_types(spark, types):
    df, lookup_df = (
        spark.range(3).select(col("id").cast(dtype).alias("key")) for dtype in types
    )
    assert lookup_join(df, lookup_df, "key", "inner").count() == 3


def test_scratch_scope_deletes_checkpoints_and_preserves_retained_result(spark):
    def list_checkpoints() -> set[str]:
        return set(StorePath(spark, spark.sparkContext.getCheckpointDir()).names())

    get_checkpoint_dir(spark)
    before = list_checkpoints()
    with scratch_scope() as retain:
        checkpointed_df = checkpoint(spark.range(3))
        result_df = retain(checkpointed_df)
        assert list_checkpoints() - before
    assert not list_checkpoints() - before and result_df.count() == 3


def test_row_numbers_are_consecutive_with_duplicate_keys(wide):
    df = make_skewed_df(wide, 6_000).select("key")
    numbered_df, count = number_rows(df, ["key"], "place", start=5)

    keys = sorted(row.key for row in df.collect())
    assert count == len(keys)
    assert bag(numbered_df) == bag(list(zip(keys, range(5, 5 + count))))
    assert (
        max(
            Counter(
                row[RUN_COLUMN] for row in sort_into_runs(df, ["key"]).collect()
            ).values()
        )
        < 0.15 * count
    )


def test_row_numbers_and_metrics_are_correct_after_task_retries(spark):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("simulated loss of a task")

    df = spark.range(0, 1_000, 1, 3).mapInArrow(fail_once, "id long")
    assert bag(number_rows(df, ["id"], "place")[0]) == bag(
        [(number, number) for number in range(1_000)]
    )

    observed_df, observation = observe_metrics(df, count=F.count("*"))
    assert materialize(observed_df).count() == observation.get["count"] == 1_000


@pytest.mark.parametrize(
    "spread",
    [
        lambda df: sort_into_runs(df, ["key"]),
        lambda df: shard_by_key(df, ["key"], 4),
        lambda df: lookup_large_values(
            df, df.groupBy("key").count(), "key", tile_side=16
        ),
    ],
    ids=["sorted runs", "shards", "lanes"],
)
def test_partitioning_is_deterministic_after_shuffle_output_loss(wide, spread):
    partitioned_df = spread(make_skewed_df(wide, 3_000)).withColumn(
        "task", spark_partition_id()
    )
    before = Counter(partitioned_df.collect())

    spark_env = wide.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(partitioned_df.collect()) == before


@pytest.mark.parametrize("bucket_width", [1, 7, 10_000])
def test_running_aggregates_match_window_functions(spark, bucket_width):
    df = make_skewed_df(spark, 400)
    df = df.selectExpr(
        "key", "id * 37 % 101 - 50 AS at", "id AS total", "nullif(id % 5, 0) AS peak"
    )
    key_window = Window.partitionBy("key").orderBy("at")
    expected_df = df.select(
        "key", "at", F.sum("total").over(key_window), F.max("peak").over(key_window)
    )
    assert bag(
        running(df, ["key"], "at", {"total": F.sum, "peak": F.max}, bucket_width)
    ) == bag(expected_df)


def test_drop_nulls_keeps_nan(spark):
    assert (
        drop_nulls(
            spark.createDataFrame([(float("nan"),), (None,)], "value double"), "value"
        ).count()
        == 1
    )


def test_explode_round_robin_balances_shards_with_skewed_array_sizes(spark):
    df = spark.range(3_000).selectExpr(
        "string(id) AS url", "sequence(1, IF(id = 0, 4000, id % 3 + 1)) AS entries"
    )
    sizes = Counter(
        row.shard
        for row in explode_round_robin(df, "url", "entries", "entry", 16).collect()
    )
    assert sorted(sizes) == list(range(16))
    assert all(
        abs(size - sizes.total() / 16) <= sizes.total() / 160 + 50
        for size in sizes.values()
    )


def test_distinct_words_are_balanced_across_shards(spark, generated_tables):
    words = (
        partition_words(spark, str(generated_tables / "sf0.01"))
        .select("word", "shard")
        .distinct()
        .collect()
    )
    sizes = Counter(row.shard for row in words)
    assert len(words) >= 1_000 and all(
        0.02 <= sizes[shard] / len(words) <= 0.12 for shard in range(16)
    )


def test_equal_keys_share_a_shard_and_partitions_do_not_mix_shards(wide):
    sharded_df = shard_by_key(make_skewed_df(wide, 6_000), ["key"], 4)
    assignments = sharded_df.select(
        "key", "shard", spark_partition_id().alias("task")
    ).collect()
    assert len({(row.key, row.shard) for row in assignments}) == 100
    assert len({(row.task, row.shard) for row in assignments}) == len(
        {row.task for row in assignments}
    )
    assert max_partition_fraction(sharded_df) < 0.15


def test_sharding_queries_preserve_all_rows(spark, sample_dir):
    occurrences = [
        (row.sentence_id, word)
        for row in TABLES["sentences"]
        for word in reference_split_words(row.sentence)
    ]
    entries = [
        (url, name) for url, names in TABLES["url_tweeters"] for name in names or []
    ]
    assert bag(partition_words(spark, sample_dir).drop("shard")) == bag(occurrences)
    assert bag(rebalance_posters(spark, sample_dir).drop("shard")) == bag(entries)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, capsys):
    filter_equals(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(sentence," in plan and "tweeter" not in plan


def test_window_group_limit_is_applied_before_shuffle(spark):
    counts_df = spark.range(50).selectExpr(
        "timestamp_seconds(0) AS hour_start", "string(id) AS word", "id + 1 AS count"
    )
    assert "10, Partial" in final_plan(find_trending_words(counts_df))


def test_hourly_counts_are_not_reshuffled_per_overlapping_window(spark):
    counts_df = spark.range(5_000).selectExpr(
        "timestamp_seconds(0) AS hour_start", "string(id) AS word", "1 AS count"
    )
    with recorded_costs(spark) as costs:
        assert len(find_trending_words(counts_df).collect()) == 30
    assert costs.shuffled_rows.total() < 6_000


@pytest.mark.parametrize("hours", [1, 3])
def test_trending_words_handles_gaps_duplicates_and_nulls(spark, hours):
    rows = [
        (-2, "a", 1),
        (0, "a", 2),
        (0, "a", 2),
        (1, "a", 0),
        (3, "a", 5),
        (9, "a", 1),
    ]
    rows += [(0, "", 3), (1, None, 4), (2, None, 1), (None, "a", 2), (None, "a", 1)]
    counts_df = spark.createDataFrame(rows, "hour long, word string, count long")
    counts_df = counts_df.selectExpr(
        "timestamp_seconds(3600 * hour) AS hour_start", "word", "count"
    )

    def sum_window(word: str | None, start: int) -> int:
        return sum(
            count
            for hour, row_word, count in rows
            if row_word == word and hour in range(start, start + hours)
        )

    word_windows = [
        (word, start)
        for word in ("a", "", None)
        for start in range(-9, 19)
        if sum_window(word, start)
    ]
    expected = [
        (start, word, sum_window(word, start), sum_window(word, start - hours))
        for word, start in word_windows
    ]
    expected.append((None, "a", 3 * hours, 3 * hours))
    actual_df = find_trending_words(counts_df, hours).selectExpr(
        "unix_seconds(window_start) DIV 3600", "word", "count", "previous"
    )
    assert bag(actual_df) == bag(expected)
    assert find_trending_words(counts_df.limit(0), hours).collect() == []
