"""Predefined queries over a directory containing the ``documents``, ``labels`` and ``embeddings`` tables.

Tokenizer files are read from ``tokenizer_dir``, which defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from earshot.llm.exact_dedup import find_exact_duplicates
from earshot.llm.jaccard import jaccard_join
from earshot.llm.licenses import scan_licenses
from earshot.llm.mixing import SourceMix, cyclic_weights
from earshot.llm.neighbours import nearest_neighbours
from earshot.llm.quality import QualityClassifier
from earshot.llm.sentence_pieces import encode_pieces
from earshot.llm.surrogates import replace_personal_data
from earshot.llm.token_store import ids_crc32, read_token_store, write_token_store
from earshot.llm.toxicity import ToxicityClassifier
from earshot.storage.scratch import create_scratch_dir

# Spark config entry for the key used to generate surrogates. Spark redacts entries with "secret" in their name from logs.
SURROGATE_KEY_SETTING = "spark.earshot.surrogates.secret"
# Fallback when the config entry is unset. This key is public, so it is only suitable for demos.
DEMO_SURROGATE_KEY = "trial"


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences and licence notices that match all or part of each document."""
    return scan_licenses(read(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words ``build_default_mix`` takes from each document."""
    return build_default_mix(read(spark, data_dir, "documents")).report()


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_default_pieces(read(spark, data_dir, "documents"), tokenizer_dir)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ``score``, with ``predicted`` set to 1 for scores of at least 0.3."""
    documents = read(spark, data_dir, "documents")
    classifier = QualityClassifier.train(
        documents,
        load_training_labels(spark, data_dir, "quality"),
        metadata=["n_chars"],
    )
    return _with_prediction(classifier.score(documents), threshold=0.3)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates, using the key configured in ``SURROGATE_KEY_SETTING``."""
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY)
    return replace_personal_data(
        read(spark, data_dir, "documents"), secret_key
    ).withColumn("n_replaced", size("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score``, with ``predicted`` set to 1 for scores of at least 0.5."""
    documents = read(spark, data_dir, "documents")
    classifier = ToxicityClassifier.train(
        documents, load_training_labels(spark, data_dir, "toxic")
    )
    return _with_prediction(classifier.score(documents), threshold=0.5)


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each one's offset, token count and token id checksum."""
    path = create_scratch_dir(spark, "tokens")
    tokenizer_path = _get_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    write_token_store(
        read(spark, data_dir, "documents"), path, tokenizer_path, end_id=0
    )
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_join(read(spark, data_dir, "documents"), width=4, similarity=0.85)


EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id in its group of exact duplicates, ignoring ASCII case."""
    return find_exact_duplicates(read(spark, data_dir, "documents"))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Load one column of the ``labels`` table as ``label``, excluding the 20% holdout set."""
    return (
        read(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", col(label_column).alias("label"))
    )


def build_default_mix(documents: DataFrame) -> SourceMix:
    """Build a mix of 1.5x the corpus word count, with source weights cycling through 5, 2, 1 and at most two epochs."""
    return SourceMix(documents, cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2)


def encode_default_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    return encode_pieces(
        documents, _get_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
