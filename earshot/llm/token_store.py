"""Store a corpus as token ids in ORC files, sorted by ascending ``doc_id``.

ORC stores the ids and list lengths with integer run-length encoding, in stripes that are read in parallel. Row
indexes and Bloom filters on ``doc_id`` enable data skipping for selective reads. A store has two tables:

- ``documents``: ``doc_id``, ``ids``, ``n_tokens``, the ``part`` (file) and the ``offset`` of the ids within it.
- ``parts``: the global token offset of each ``part``, as ``part_start``. It is written last, so an incomplete
  store cannot be read.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64
from tokenizers import Tokenizer

from earshot.llm.batches import (
    ArrowCache,
    TokenizedTexts,
    to_byte_strings,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    cache_per_worker,
    iter_text_slices,
)
from earshot.operators.ordering import RUN_COLUMN, sort_into_runs

STRIPE_BYTES = 16 * 2**20
# Number of documents covered by each row index entry and Bloom filter.
INDEX_STRIDE = 1000
_WORDS_PER_CALL = 256


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Encode ``documents`` (``doc_id``, ``text``), append ``end_id`` to each, and write them to a new store.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the JSON format of the tokenizers library. Texts are never
    truncated, and null text is treated as empty. Rows with a null id sort first, and rows with duplicate ids
    are all written, ordered by text hash. Other columns are ignored. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _require_byte_level(json.loads(tokenizer_json))
    get_encoder = cache_per_worker(spark, lambda: CachedWordEncoder(tokenizer_json))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch, texts in iter_text_slices(batches):
            ids_without_eos = get_encoder().encode(texts)
            ends = ids_without_eos.offsets.to_numpy()[1:]
            lengths = np.diff(ends, prepend=0).astype(np.int64) + 1
            offsets = lengths_to_offsets(lengths)
            ids = to_list_array(
                offsets, np.insert(ids_without_eos.values.to_numpy(), ends, end_id)
            )
            columns = [
                batch["doc_id"],
                batch[RUN_COLUMN],
                tokens_written + offsets[:-1],
                lengths,
                ids,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "part", "offset", "n_tokens", "ids"]
            )
            tokens_written += offsets[-1]

    texts = documents.select(col("doc_id").cast("long"), "text")
    sorted_texts = sort_into_runs(texts, ["doc_id", xxhash64("text")])
    orc_options = {
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id",
    }
    encoded = map_batches(
        sorted_texts,
        encode_batches,
        "doc_id long, part int, offset long, n_tokens long, ids array<int>",
    )
    encoded.write.options(**orc_options).orc(f"{path}/documents", compression="zstd")

    # There is only one row per task, so the unpartitioned window is cheap.
    part_totals = (
        spark.read.orc(f"{path}/documents")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    part_totals.select("part", part_start.alias("part_start")).write.orc(
        f"{path}/parts"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset as ``start``, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC statistics and Bloom filters.
    """
    documents = spark.read.orc(f"{path}/documents").join(
        spark.read.orc(f"{path}/parts"), "part"
    )
    return documents.select(
        "doc_id", (col("part_start") + col("offset")).alias("start"), "n_tokens", "ids"
    )


def ids_crc32(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of a list of ids, serialised as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    return arrow_udf(compute_checksums, "long")(ids)


class CachedWordEncoder:
    """Encodes texts using a per-word cache, producing the same ids as running the tokenizer on the full texts."""

    def __init__(self, tokenizer_json: str):
        # Each Spark task has one core, so the library's threads would only cause contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Byte-level tokens use one character per byte, whereas added tokens are stored verbatim.
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
        )
        self._packed_ids = ArrowCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = TokenizedTexts.cut(texts, _mark_word_starts)
        return words.joined_ids(self._packed_ids(to_byte_strings(words.distinct)))

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each word.

        Tokens are aligned to words by byte length, because tracking offsets would double the tokenizer's work.
        """
        strings = [word.decode(errors="replace") for word in words]
        ids = []
        for start in range(0, len(strings), _WORDS_PER_CALL):
            batch = strings[start : start + _WORDS_PER_CALL]
            ids += self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.int32)
        word_starts = lengths_to_offsets([len(string.encode()) for string in strings])
        packed_ids = ids.tobytes()
        offsets = 4 * lengths_to_offsets(self._token_bytes[ids]).searchsorted(
            word_starts
        )
        return [packed_ids[start:end] for start, end in pairwise(offsets.tolist())]


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions where a byte-level tokenizer always starts a new token.

    These are commas or periods after a lowercase ASCII letter, and spaces or newlines after a visible character.
    Only ASCII "!" to "~" and two-byte characters from U+00C0 upwards are assumed to be visible.
    """
    after_letter, after_visible = np.zeros((2, len(data)), bool)
    after_letter[1:] = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    after_visible[1:] = (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    after_visible[2:] |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    return after_letter & is_punctuation | after_visible & is_whitespace


def _require_byte_level(tokenizer_config: dict) -> None:
    """Raise ``ValueError`` if the tokenizer's output could depend on context across word boundaries."""
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    added_tokens = tokenizer_config["added_tokens"]
    splits_at_spaces = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_cross_word_tokens = any(
        token["lstrip"] or token["rstrip"] or set(token["content"]) & set(",. \n")
        for token in added_tokens
    )
    if (
        tokenizer_config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or has_cross_word_tokens
        or not splits_at_spaces
    ):
        raise ValueError(
            "the tokenizer must be byte-level, leave the text as it is, and have no token across words"
        )
