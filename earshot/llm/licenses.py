"""Licence detection by hashing canonicalised text, without Python UDFs.

Texts are canonicalised based on the SPDX matching guidelines, ignoring case, whitespace, punctuation, list
markers, copyright lines and spelling variants. The SHA-256 of the canonical form is joined to the digests of
known licences. Any other change, such as an added "not", prevents a match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    arrays_zip,
    col,
    collect_set,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    transform,
    when,
)

from earshot.llm.license_catalogue import built_in_catalogue
from earshot.operators.joins import broadcast_if_small, lookup_join

# Maps equivalent spellings in licence texts to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Text at the start of a line that is not part of the licence terms: copyright statements and list markers.
_COMMENT_PREFIX = r"[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT = rf"(?:copyright[ :]*+(?:\(c\)|[©\d<\[{{])|©|\(c\) *+\d{{4}}).*+(?:\r?\n{_COMMENT_PREFIX}all rights reserved)?"
_LIST_MARKER = r"(?:\d{1,2}[.)]|\(?[a-z]\)) (?=.*\p{L})"
_IGNORED_TEXT_PATTERN = rf"\n{_COMMENT_PREFIX}(?:{_COPYRIGHT}|{_LIST_MARKER})"


def scan_licenses(
    documents: DataFrame, catalogue: DataFrame | None = None
) -> DataFrame:
    """Match ``documents`` (``doc_id``, ``text``) against a ``catalogue`` (``license_id``, ``text``).

    Uses the built-in catalogue by default. Returns ``doc_id``, ``canonical_sha256`` (the digest of the full text),
    ``license_id`` (the licence matching the full text, if any) and ``licenses`` (the sorted ids of all licences
    matching the full text, a paragraph or a line).

    Texts are never truncated. Null text is treated as empty and matches nothing. If the catalogue lists a text
    under several ids, the smallest is used. Duplicate rows are deduplicated, and a null id is treated like any
    other id. Other columns are ignored, and empty input gives empty output.
    """
    catalogue = (
        built_in_catalogue(documents.sparkSession) if catalogue is None else catalogue
    )
    entries = catalogue.select(
        "license_id", _remove_line_breaks(_canonicalise_lines("text")).alias("form")
    ).filter("form != ''")
    known_digests = entries.groupBy(sha2("form", 256).alias("digest")).agg(
        F.min("license_id").alias("license_id")
    )
    known_digests = broadcast_if_small(known_digests, 128 + octet_length("license_id"))

    texts = documents.select("doc_id", _canonicalise_lines("text").alias("lines"))
    passages = array_distinct(
        concat(array("lines"), split("lines", "\n\n"), split("lines", "\n"))
    )
    digests = transform(
        passages, lambda passage: sha2(_remove_line_breaks(passage), 256)
    )
    # Zip the digests before exploding so Spark does not recompute the full-text digest for every passage.
    digest_pairs = arrays_zip(
        array_repeat(get("digests", 0), size("digests")), "digests"
    )
    candidates = texts.select("doc_id", digests.alias("digests")).select(
        "doc_id", inline(digest_pairs)
    )
    matched = lookup_join(
        candidates.toDF("doc_id", "canonical_sha256", "digest"), known_digests, "digest"
    )

    is_full_text = col("digest") == col("canonical_sha256")
    return (
        matched.filter(is_full_text | col("license_id").isNotNull())
        .groupBy("doc_id", "canonical_sha256")
        .agg(
            F.min(when(is_full_text, col("license_id"))).alias("license_id"),
            sort_array(collect_set("license_id")).alias("licenses"),
        )
    )


def _canonicalise_lines(text_col: str) -> Column:
    """Canonicalise a text column, preserving line breaks."""
    terms = regexp_replace(
        concat_ws("", lit("\n"), lower(text_col)), _IGNORED_TEXT_PATTERN, "\n"
    )
    normalised = reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        terms,
    )
    return regexp_replace(replace(normalised, lit(" ")), r"[^a-z\n\p{L}\p{N}]+", "")


def _remove_line_breaks(lines: Column) -> Column:
    return replace(lines, lit("\n"))
