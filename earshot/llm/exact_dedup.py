"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries and represented by a recipe: the ordered list of its chunk
identifiers. Chunks are deduplicated within each task and shuffled once to check for fingerprint collisions.
Later stages shuffle only recipes. No Python code runs on the executors.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from earshot.llm.selection import filter_documents
from earshot.operators.joins import lookup_join
from earshot.storage.scratch import materialize

# A chunk is a sequence of units: sentences or lines, split into segments of at most 256 characters.
_UNIT_PATTERN = r"[^.\n]{1,256}[.\n]?|[.\n]"
UNITS_PER_CHUNK = 16
# Normalised text contains no uppercase ASCII letters, so one can safely serve as the delimiter.
_CHUNK_DELIMITER = "X"


def find_exact_duplicates(
    documents: DataFrame, fingerprint_bits: int = 64
) -> DataFrame:
    """Map each row of ``documents`` (``doc_id``, ``text``) to the document retained from its duplicate group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of the normalised text.
    Texts are duplicates if they are identical after ASCII lowercasing, and the highest ID in each group is kept.
    The result is exact regardless of ``fingerprint_bits`` or text length.

    Null text is treated as empty. Repeated rows are each counted and returned. A row with a null ID is kept only
    if all IDs in its group are null. Other columns are ignored, and empty input produces an empty result.
    """
    normalised = documents.select("doc_id", _normalise_text(col("text")).alias("text"))
    chunked = normalised.select(
        "doc_id",
        sha2("text", 256).alias("text_sha256"),
        chunks(col("text")).alias("chunks"),
    )
    recipes = _build_verified_recipes(chunked, fingerprint_bits)
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return lookup_join(recipes, groups, "recipe").select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate with ``find_exact_duplicates``, keeping all columns. See ``filter_documents`` for ID edge cases."""
    return filter_documents(documents, find_exact_duplicates(documents))


def chunks(normalised_text: Column) -> Column:
    """Split text into chunks after every unit whose hash is a multiple of ``UNITS_PER_CHUNK``."""

    def mark_boundary(unit: Column) -> Column:
        return when(
            xxhash64(unit) % UNITS_PER_CHUNK == 0, concat(unit, lit(_CHUNK_DELIMITER))
        ).otherwise(unit)

    units = regexp_extract_all(normalised_text, lit(_UNIT_PATTERN), lit(0))
    return split(array_join(transform(units, mark_boundary), ""), _CHUNK_DELIMITER)


def _normalise_text(text: Column) -> Column:
    text = coalesce(text, lit(""))
    # Fast path: on ASCII text, lower() is equivalent to translate() and much faster.
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def _build_verified_recipes(chunked: DataFrame, fingerprint_bits: int) -> DataFrame:
    """Replace the ``chunks`` column with a collision-free ``recipe``.

    A chunk is identified by its fingerprint, plus a variant number if the fingerprint collides. Since collisions
    are rare, the recipe stores the ordered fingerprints followed by only the positions that have a variant.
    """

    def compute_fingerprint(chunk: Column) -> Column:
        return shiftrightunsigned(xxhash64(chunk), 64 - fingerprint_bits)

    document_columns = ["doc_id", "text_sha256"]
    recipes = materialize(
        chunked.select(
            *document_columns,
            transform("chunks", compute_fingerprint).alias("fingerprints"),
        )
    )
    # Use posexplode_outer so Spark does not recompute the chunks to check for an empty array.
    exploded_chunks = chunked.select(
        *document_columns, posexplode_outer("chunks").alias("place", "chunk")
    )
    collisions = materialize(
        _find_fingerprint_collisions(
            exploded_chunks.select(
                compute_fingerprint(col("chunk")).alias("fingerprint"), "chunk"
            )
        )
    )
    if collisions.isEmpty():
        return recipes.withColumnRenamed("fingerprints", "recipe")

    variant_positions = sort_array(collect_set(struct("place", "variant"))).alias(
        "variants"
    )
    variants_by_text = (
        lookup_join(exploded_chunks, collisions, "chunk", "inner")
        .groupBy("text_sha256")
        .agg(variant_positions)
    )
    recipes_with_variants = lookup_join(recipes, variants_by_text, "text_sha256")
    return recipes_with_variants.select(
        *document_columns, struct("fingerprints", "variants").alias("recipe")
    )


def _find_fingerprint_collisions(fingerprinted_chunks: DataFrame) -> DataFrame:
    """Find distinct chunks that share a fingerprint and assign each a ``variant`` number."""
    collisions = (
        fingerprinted_chunks.groupBy("fingerprint")
        .agg(collect_set("chunk").alias("chunks"))
        .filter(size("chunks") > 1)
    )
    return collisions.select(posexplode(sort_array("chunks")).alias("variant", "chunk"))
