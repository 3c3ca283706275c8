import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, output_dir, rows, labels):
    with_conflicting_columns(corpus(spark, rows, SCHEMA)).write.parquet(
        str(output_dir / "documents.parquet")
    )
    corpus(spark, labels, "doc_id long, toxic int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = random.Random(0)
    # The insult is synthetic test data.
    texts = {
        doc_id: generate_text(rng, 150) + " nitwit" * (doc_id < 20)
        for doc_id in range(100)
    }
    texts |= {
        200: texts[30].upper(),
        201: texts[31] + " more",
        202: generate_text(rng, 50_000),
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 300))
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(5, 100)]
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[40], (None,) * 5], labels
    )


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = [bag(docs.select("doc_id"))]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(bag(docs.select("doc_id")))
    (
        input_ids,
        non_toxic_ids,
        exact_dedup_ids,
        near_dedup_ids,
        mixed_ids,
        encoded_ids,
    ) = ids_by_stage

    assert input_ids - non_toxic_ids == bag((doc_id,) for doc_id in range(20))
    assert non_toxic_ids - exact_dedup_ids == bag([(30,), (40,), (300,)])
    assert exact_dedup_ids - near_dedup_ids == bag([(201,)])
    assert set(mixed_ids) <= set(near_dedup_ids) and set(mixed_ids.values()) == {1, 2}
    assert encoded_ids == mixed_ids and docs.filter("NOT round_trip").isEmpty()
    assert bag(corpus_pipeline.run(spark, data_dir)) == bag(docs)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
