"""Tests for the extension points, using custom implementations beyond the bundled examples."""

from dataclasses import replace

import pytest
from pyspark.errors import PythonException, StreamingQueryException
from pyspark.sql.functions import lit

from earshot.extensions.combiners import Combiner
from earshot.extensions.lookups import (
    BucketStore,
    bulk_lookup,
    compute_reach_via_lookups,
)
from earshot.extensions.processors import Processor
from earshot.extensions.rows import flat_map, filter_rows
from earshot.extensions.sources import ParquetSource, Source, read_source
from earshot.storage.append_table import AppendTable
from earshot.streaming.job import Job, Running
from tests.support import bag

SUM_COMBINER = Combiner(
    "total bigint",
    init=lambda value: (value,),
    combine=lambda a, b: (a[0] + b[0],),
    zero=(0,),
)
CONSTANT_COMBINER = Combiner(
    "one int", init=lambda: (1,), combine=lambda a, b: (1,), zero=(1,)
)
CONCAT_PROCESSOR = Processor(
    state_fields="text string",
    output_fields="shouted string",
    initial=("",),
    step=lambda state, letter: (state[0] + letter,),
    output=lambda state: (state[0].upper(),),
)


def test_flat_map_emits_zero_or_more_rows_and_passes_exact_values(spark):
    df = spark.createDataFrame(
        [("a", 2, 2**60 + 1), ("b", 0, 5), ("c", 1, None)],
        "name string, times int, big long",
    )

    def repeat(times, value):
        return [(n, repr(value)) for n in range(times)]

    result_df = flat_map(df, ["times", "big"], repeat, "n int, seen string").select(
        "name", "n", "seen"
    )
    assert bag(result_df) == bag(
        [("a", 0, str(2**60 + 1)), ("a", 1, str(2**60 + 1)), ("c", 0, "None")]
    )


def test_filter_rows_passes_nulls_to_predicate_and_keeps_duplicates(spark):
    df = spark.createDataFrame(
        [(1, "x"), (1, "x"), (None, "y"), (2, None)], "number int, text string"
    )
    assert bag(filter_rows(df, ["number"], lambda number: number != 2)) == bag(
        [(1, "x"), (1, "x"), (None, "y")]
    )


@pytest.mark.parametrize("open_groups", [2, 1_000])
def test_combiner_matches_builtin_aggregate(spark, monkeypatch, open_groups):
    monkeypatch.setattr("earshot.extensions.combiners.MAX_OPEN_GROUPS", open_groups)
    df = spark.range(0, 500, 1, 3).selectExpr(
        "nullif(id % 4, 0) AS a", "string(id % 3) AS b", "id"
    )
    assert bag(SUM_COMBINER.aggregate(df, ["a", "b"], ["id"])) == bag(
        df.groupBy("a", "b").sum("id")
    )


def test_hot_key_produces_one_partial_aggregate_per_task(spark):
    assert (
        SUM_COMBINER.partials(
            spark.range(0, 50_000, 1, 3).withColumn("key", lit("hot")), ["key"], ["id"]
        ).count()
        == 3
    )


def test_zero_value_creates_no_group_but_is_returned_for_empty_global_aggregate(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "key string")
    assert bag(CONSTANT_COMBINER.aggregate(df, ["key"], [])) == bag(
        [("a", 1), ("b", 1)]
    )
    assert CONSTANT_COMBINER.aggregate(df.limit(0), ["key"], []).collect() == []
    assert SUM_COMBINER.aggregate(spark.range(0), [], ["id"]).collect() == [(0,)]
    assert SUM_COMBINER.aggregate(spark.range(5), [], ["id"]).collect() == [(10,)]


@pytest.mark.parametrize(
    "join",
    [None, lambda earlier, later: (earlier[0] + later[0],)],
    ids=["serial", "joined"],
)
def test_processor_handles_rows_in_order_and_resumes_from_state(spark, join):
    processor = replace(CONCAT_PROCESSOR, join=join)
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    rows = [("hot", position, letter) for position, letter in enumerate(alphabet)] + [
        (None, 3, "n"),
        ("new", 20, "w"),
    ]
    df = spark.createDataFrame(rows[::-1], "key string, place int, letter string")

    first_df = processor.process(
        df.filter("place < 10"), ["key"], ["place"], ["letter"]
    )
    second_df = processor.process(
        df.filter("place >= 10"), ["key"], ["place"], ["letter"], previous=first_df
    )
    assert bag(second_df.drop("state")) == bag(
        [("hot", alphabet.upper()), (None, "N"), ("new", "W")]
    )


def test_bulk_lookup_batches_distinct_keys(spark):
    df = spark.range(0, 100, 1, 1).selectExpr("nullif(id % 26, 25) AS key")

    def connect():
        return lambda keys: [len(keys) if key % 2 == 0 else None for key in keys]

    actual = bulk_lookup(
        df, "key", connect, "call_size int", keys_per_call=10
    ).collect()
    assert len(actual) == 100
    assert dict(actual) == {
        None: None,
        **{key: None if key % 2 else 10 if key < 20 else 5 for key in range(25)},
    }


def test_bulk_lookup_requires_a_result_for_every_key(spark):
    with pytest.raises(PythonException, match="shorter"):
        bulk_lookup(
            spark.range(3), "id", lambda: lambda keys: [], "value int"
        ).collect()


def test_bucket_store_finds_keys_across_all_buckets(spark, tmp_path):
    pairs = [(f"clé {number}", number) for number in range(40)] + [("", -1)]
    store = BucketStore.write(
        spark.createDataFrame(pairs), str(tmp_path / "with space"), keys_per_bucket=4
    )
    expected = [*pairs, ("unknown", None), (None, None)]
    keys_df = store.arrange(
        spark.createDataFrame([(key,) for key, _ in expected], "key string"), "key"
    )
    assert bag(bulk_lookup(keys_df, "key", store.connect, "value bigint")) == bag(
        expected
    )


@pytest.mark.parametrize("instances", [1, 7, 200])
def test_parquet_source_emits_each_row_once_for_any_instance_count(
    spark, tmp_path, instances
):
    spark.range(0, 100, 1, 3).write.parquet(str(tmp_path / "with space"))
    source = ParquetSource(spark, str(tmp_path / "with space"), "id bigint")

    emitted_ids = []
    for instance in range(instances):
        end_offset = source.available(instance, instances)
        for start, stop in [(0, end_offset // 2), (end_offset // 2, end_offset)]:
            for batch in source.read(instance, instances, start, stop):
                emitted_ids += batch["id"].to_pylist()
    assert sorted(emitted_ids) == list(range(100))


@pytest.mark.parametrize("interval", [None, "0 seconds"])
def test_each_source_instance_is_fully_read_and_resumes_from_last_offset(
    spark, tmp_path, interval
):
    class CountingSource(Source):
        fields = "instance int, position bigint"

        def __init__(self, num_rows: int):
            self.rows = num_rows

        def available(self, instance, instances):
            return self.rows + instance

        def read(self, instance, instances, start, stop):
            return ((instance, position) for position in range(start, stop))

    job = Job("test", str(tmp_path), interval)
    table = AppendTable(spark, job.path("rows"), CountingSource.fields)

    def run_job(num_rows: int, instances: int = 3) -> None:
        stream_df = read_source(
            spark,
            CountingSource(num_rows),
            job,
            instances,
            rows_per_batch=4,
            rows_per_task=3,
        )
        with Running([job.start(stream_df, table.append)], table.read) as running_job:
            running_job.catch_up() if interval else running_job.wait()

    run_job(num_rows=5)
    run_job(num_rows=10)
    assert table.next_epoch() == 4
    expected = [
        (instance, position)
        for instance in range(3)
        for position in range(10 + instance)
    ]
    assert bag(table.read()) == bag(expected)
    with pytest.raises(StreamingQueryException, match="started with 3 instances"):
        run_job(num_rows=10, instances=4)


@pytest.mark.parametrize(
    "key", ["number", "array(number, 1)", "struct(array(number), id % 2)"]
)
def test_combiners_and_processors_match_spark_grouping_semantics(spark, key):
    number_expr = (
        "get(array(double('NaN'), 0.0D, -0.0D, 1.5D, NULL), int(id % 5)) AS number"
    )
    df = (
        spark.range(0, 40, 1, 3)
        .selectExpr("id", number_expr)
        .selectExpr("id", f"{key} AS key")
    )
    expected = bag(df.groupBy("key").count().select("count"))

    def add(left, right):
        return (left[0] + right[0],)

    combiner = Combiner("count bigint", lambda _: (1,), add, (0,))
    processor = Processor(
        "count bigint",
        "count bigint",
        (0,),
        lambda state, _: add(state, (1,)),
        tuple,
        add,
    )
    assert bag(combiner.aggregate(df, ["key"], ["id"]).select("count")) == expected
    assert (
        bag(processor.process(df, ["key"], ["id"], ["id"]).select("count")) == expected
    )


def test_reach_batches_keys_for_both_lookups(spark):
    def make_connector(values_by_key):
        def lookup(keys):
            assert len(keys) > 10
            return list(map(values_by_key.get, keys))

        return lambda: lookup

    posters = {"popular": [f"poster {n}" for n in range(400)], "ignored": []}
    followers = {f"poster {n}": [str(n % 7), None] for n in range(300)}
    urls = ["popular", "popular", "ignored", None, *map(str, range(400))]
    requests_df = spark.createDataFrame(enumerate(urls), "request_id long, args string")
    expected = [
        (request_id, url, url in posters, 7 * (url == "popular"))
        for request_id, url in enumerate(urls)
    ]
    assert bag(
        compute_reach_via_lookups(
            requests_df, make_connector(posters), make_connector(followers)
        )
    ) == bag(expected)
