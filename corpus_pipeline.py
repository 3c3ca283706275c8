"""From raw documents to the token ids of a training mix, in five stages.

Each stage consumes the output of the previous one, and all but the last preserve the input schema, including
extra columns. Every stage treats null text as empty, processes text of any length without truncation, passes
through nulls in other columns, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from earshot.llm.exact_dedup import drop_exact_duplicates
from earshot.llm.jaccard import drop_near_duplicates
from earshot.llm.queries import (
    read,
    build_default_mix,
    encode_default_pieces,
    load_training_labels,
)
from earshot.llm.toxicity import ToxicityClassifier
from earshot.session import build_session
from earshot.storage.scratch import scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the ``labels`` table in ``sf_dir``.

    Empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return ToxicityClassifier.train(
        docs, load_training_labels(spark, sf_dir, "toxic")
    ).drop_toxic(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id.

    Identical rows collapse to one, except that rows with a null id are always kept.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles.

    Identical rows collapse to one, except that rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs, width=5, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to approximate the target source weights.

    Upsampled copies keep their id. Null is treated as a separate source, and duplicate rows are sampled identically.
    """
    return build_default_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, SentencePiece ``ids``, ``n_tokens`` and ``round_trip`` for every row, including duplicates."""
    return encode_default_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table.

    Each stage's output is materialized to shared storage and deleted once the next stage completes.
    """
    return _apply_stages(STAGES, spark, sf_dir)


def _apply_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    if not stages:
        return read(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = stages
    with scratch_scope() as materialize_result:
        return materialize_result(
            last_stage(spark, _apply_stages(upstream_stages, spark, sf_dir), sf_dir)
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    args = parser.parse_args(argv)
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
