"""Tests comparing column expressions with pure Python reference implementations."""

import json
from itertools import product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from earshot.functions.integers import floor_div
from earshot.functions.lists import distinct_names, list_length
from earshot.functions.text import site_of, words
from earshot.streaming.ingest import validate_messages
from tests.support import reference_split_words


def evaluate(
    spark, column_fn, values: list, data_type: pa.DataType = pa.string()
) -> list:
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_words_drops_only_trailing_empty_tokens(spark):
    cases = {
        "a  a": ["a", "", "a"],
        " a": ["", "a"],
        "a  ": ["a"],
        " ": [],
        "": [""],
        "a\tb\n": ["a\tb\n"],
        None: [],
    }
    assert evaluate(spark, words, list(cases)) == list(cases.values())


def test_words_matches_reference_for_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("a \t\u00a0\U0001f600", repeat=length)
    ]
    assert evaluate(spark, words, texts) == [
        reference_split_words(text) for text in texts
    ]


def test_site_of(spark):
    assert evaluate(spark, site_of, ["a.b/c/d", "A.b", "/c", "", None]) == [
        "a.b",
        "A.b",
        "",
        "",
        None,
    ]


def test_distinct_names_and_list_length(spark):
    name_lists = [None, [], [None], ["b", "", None, "b", "B"]]
    data_type = pa.list_(pa.string())
    assert evaluate(spark, distinct_names, name_lists, data_type) == [
        [],
        [],
        [],
        ["b", "", "B"],
    ]
    assert evaluate(spark, list_length, name_lists, data_type) == [0, 0, 1, 5]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=30), st.integers(1, 10**11))
def test_floor_div_matches_python(spark, numbers, divisor):
    quotients = evaluate(
        spark, lambda number: floor_div(number, divisor), numbers, pa.int64()
    )
    assert quotients == [number // divisor for number in numbers]


def expected_validation_result(payload: str) -> tuple[str, str | None]:
    try:
        body = json.loads(payload, parse_constant=int)
    except ValueError:
        return "malformed", None
    if not isinstance(body, dict):
        return "malformed", None
    sentence = body.get("sentence")
    if isinstance(sentence, str):
        return "ok", sentence
    return "no_sentence" if sentence is None else "wrong_type", None


def test_message_validation_matches_strict_json_parser(spark):
    # Synthetic payloads, corrupted at every position by insertion, replacement, deletion and truncation.
    base_payloads = [
        '{"sentence": "a\\u00e9\\n\\"", "n": [1.5e3, {"x": null}]}',
        ' {"seal": 1, "sentence": {"a": 1, "a": 2}} ',
        '{"sentence": "first", "other": true, "sentence": "last"}',
        '{"sente\\u006ece": 61}',
        "{}",
    ]
    fragments = [
        "",
        "}",
        "]",
        "[",
        ",",
        '"',
        "'",
        "\\",
        "\t",
        "0",
        "NaN",
        "//",
        ",{}",
        ',"x":2',
        '"sentence":null,',
    ]
    payloads = sorted(
        {
            corrupted
            for text in base_payloads
            for position in range(len(text) + 1)
            for fragment in fragments
            for corrupted in (
                text[:position] + fragment + text[position + skip :]
                for skip in (0, 1, len(text))
            )
        }
    )
    validated_df = validate_messages(
        spark.createDataFrame(pa.table({"payload": payloads}))
    )

    mismatches = [
        row
        for row in validated_df.collect()
        if (row.status, row.sentence) != expected_validation_result(row.payload)
    ]
    assert mismatches == []
