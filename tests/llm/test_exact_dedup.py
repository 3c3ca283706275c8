import hashlib
import random

import duckdb
import pytest
from pyspark.sql.functions import col

from earshot.llm.exact_dedup import chunks, drop_exact_duplicates, find_exact_duplicates
from earshot.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    lowercase_ascii,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag, final_plan


def brute_force(rows):
    for doc_id, text in rows:
        group = [
            other_id
            for other_id, other_text in rows
            if lowercase_ascii(other_text) == lowercase_ascii(text)
        ]
        keep_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group), doc_id == keep_id, hashlib.sha256(
            lowercase_ascii(text).encode()
        ).hexdigest()


@pytest.mark.parametrize("fingerprint_bits", [64, 1])
def test_groups_are_exact_even_when_fingerprints_collide(spark, fingerprint_bits):
    long_text = generate_text(random.Random(0), 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "äöü äöü İstanbul ΣΊΣΥΦΟΣ",
        "a. b.",
        "b. a.",
    ]
    texts += [long_text, long_text.upper(), long_text + "."]
    rows = [
        *enumerate(texts),
        (3, "word"),
        (3, "other"),
        (None, "word"),
        (None, "alone"),
    ]
    result = find_exact_duplicates(
        with_conflicting_columns(corpus(spark, rows)), fingerprint_bits
    )
    assert bag(result) == bag(brute_force(rows))


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    text = generate_text(random.Random(1), 5000)
    chunked = corpus(spark, [(0, text), (1, "new start " + text)]).select(
        "doc_id", chunks(col("text"))
    )
    (_, original), (_, shifted) = sorted(chunked.collect())
    assert "".join(original) == text and len(original) > 10
    assert len(set(original) - set(shifted)) <= 2


def test_dedup_preserves_columns_and_keeps_one_of_identical_rows(spark):
    rows = [(1, "a"), (2, "A"), (2, "A"), (3, None), (4, ""), (None, "a")]
    deduplicated = drop_exact_duplicates(with_conflicting_columns(corpus(spark, rows)))
    assert bag(deduplicated) == bag(
        with_conflicting_columns(corpus(spark, [(2, "A"), (4, ""), (None, "a")]))
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(corpus(spark, [])).collect() == []


def test_query_matches_reference_sql_without_python_udfs(spark, generated_tables):
    data_dir = generated_tables / "sf0.01"
    result = exact_duplicates(spark, str(data_dir))
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        assert bag(result) == bag(connection.sql(EXACT_DUPLICATES_SQL).fetchall())
    assert "Python" not in final_plan(result)
