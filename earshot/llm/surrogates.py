"""Pseudonymise personal data (PII) by replacing it with realistic synthetic values.

The mapping from entities to surrogates is one-to-one across the corpus, and no surrogate equals a detected entity.
Surrogates are derived from a keyed hash (HMAC), so they cannot be traced back without the key. Only the distinct
entities are shuffled to resolve collisions.
"""

from __future__ import annotations

import hmac
from collections.abc import Iterator
from functools import reduce
from itertools import count
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    udf,
)

from earshot.llm.batches import map_batches, map_texts, to_python_strings
from earshot.llm.entities import ENTITY_TYPES, MENTION_PREFILTER_PATTERN, find_mentions
from earshot.operators.joins import broadcast_if_small, lookup_join
from earshot.storage.scratch import materialize, observe_metrics, scratch_scope

# Number of candidate surrogates generated per entity in each round.
ATTEMPTS_PER_ROUND = 4


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Return ``doc_id``, pseudonymised ``text`` and ``spans`` for each row of ``documents`` (``doc_id``, ``text``).

    Covers names, e-mail addresses, phone, card, account and social security numbers, IP addresses and secrets.
    Surrogates preserve capitalisation, the gender and script of names, and the separators and check digit validity
    of numbers. Each span holds a surrogate's ``kind`` and its ``start`` and ``end`` code point offsets in the new text.

    Texts are never truncated. Texts without PII, including null and empty ones, are returned unchanged with no
    spans. Each input row produces one output row regardless of id. Other columns are ignored, and empty input
    produces an empty result.
    """
    if not key:
        raise ValueError("key must not be empty")
    texts = documents.select(
        "doc_id",
        make_valid_utf8("text").alias("text"),
        sha2("text", 256).alias("digest"),
    )
    with scratch_scope() as persist_result:
        schema = (
            "mentions array<struct<start: int, end: int, kind: string, value: string>>"
        )
        raw_mentions = map_texts(
            texts.select("digest", "text"), _detect_mentions, schema
        ).select("digest", inline("mentions"))
        mentions = materialize(raw_mentions.distinct())
        replacements = lookup_join(
            mentions, assign_surrogates(mentions, key), ["kind", "value"]
        )
        sorted_edits = sort_array(
            collect_list(struct("start", "end", "kind", "surrogate"))
        )
        edits = persist_result(
            replacements.groupBy("digest").agg(sorted_edits.alias("edits"))
        )
    edits = broadcast_if_small(edits, 128 + 2 * octet_length(to_json("edits")))
    texts_with_edits = lookup_join(texts, edits, "digest").select(
        "doc_id", "text", "edits"
    )
    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text string, spans array<struct<start: int, end: int, kind: string>>"
    return map_batches(texts_with_edits, _rewrite_batches, schema)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) a unique ``surrogate`` that differs from every original value.

    Each entity selects its first unused candidate. On a collision, the smallest (``kind``, ``value``) gets the
    candidate and the others retry. The returned table is sensitive: it can be used to reverse the pseudonymisation.
    """

    def generate_candidates(kind: str, value: str, first_attempt: int) -> list[str]:
        rng = Random(
            hmac.digest(
                key.encode(), f"{kind}:{first_attempt}:{value}".encode(), "sha256"
            )
        )
        return [
            ENTITY_TYPES[kind].invent(value, rng, attempt)
            for attempt in range(first_attempt, first_attempt + ATTEMPTS_PER_ROUND)
        ]

    candidates_udf = udf(generate_candidates, "array<string>", useArrow=True)
    pending = materialize(entities.select("kind", "value").distinct())
    reserved = pending.select(col("value").alias("surrogate"))
    assignments = []
    for first_attempt in count(0, ATTEMPTS_PER_ROUND):
        candidates = pending.select(
            "*",
            posexplode(candidates_udf("kind", "value", lit(first_attempt))).alias(
                "place", "surrogate"
            ),
        )
        available = candidates.join(reserved, "surrogate", "left_anti")
        first_available = available.groupBy("kind", "value").agg(
            min_by("surrogate", "place").alias("surrogate")
        )
        resolved = first_available.groupBy("surrogate").agg(
            F.min(struct("kind", "value")).alias("entity")
        )
        round_result = pending.join(
            resolved.select("entity.*", "surrogate"), ["kind", "value"], "left"
        )
        round_result, metrics = observe_metrics(
            round_result, unsettled=count_if(isnull("surrogate"))
        )
        round_result = materialize(round_result)
        assignments.append(round_result.filter("surrogate IS NOT NULL"))
        if not metrics.get["unsettled"]:
            return reduce(DataFrame.union, assignments)
        pending = round_result.filter("surrogate IS NULL").drop("surrogate")
        reserved = reserved.union(assignments[-1].select("surrogate"))


def _detect_mentions(texts: pa.Array) -> list[list]:
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, MENTION_PREFILTER_PATTERN)
    )
    mentions_by_row = dict(
        zip(
            candidate_rows.to_pylist(),
            map(find_mentions, to_python_strings(texts.take(candidate_rows))),
        )
    )
    return [[mentions_by_row.get(row, []) for row in range(len(texts))]]


def _rewrite_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(
        pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
    )
    for batch in batches:
        edit_mask = batch["edits"].is_valid()
        rows_to_edit = batch.filter(edit_mask)
        results = list(
            map(
                _apply_edits,
                rows_to_edit["text"].to_pylist(),
                rows_to_edit["edits"].to_pylist(),
            )
        )
        new_texts = pa.array([text for text, _ in results], batch["text"].type)
        texts = pc.replace_with_mask(batch["text"], edit_mask, new_texts)
        new_spans = (spans for _, spans in results)
        spans = pa.array(
            [
                next(new_spans) if has_edits else []
                for has_edits in edit_mask.to_pylist()
            ],
            spans_type,
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": texts, "spans": spans}
        )


def _apply_edits(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[int, int, str]]]:
    parts, spans, cursor, shift = [], [], 0, 0
    for edit in edits:
        start, end = edit["start"], edit["end"]
        surrogate = ENTITY_TYPES[edit["kind"]].spell(edit["surrogate"], text[start:end])
        parts += [text[cursor:start], surrogate]
        spans.append((start + shift, start + shift + len(surrogate), edit["kind"]))
        cursor = end
        shift = shift + len(surrogate) - (end - start)
    return "".join(parts) + text[cursor:], spans
