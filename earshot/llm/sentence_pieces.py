"""SentencePiece encoding and decoding of a corpus, without a shuffle.

The sentencepiece library loads the model and normalises the text. ``StreamingViterbi`` handles segmentation.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from earshot.llm.batches import (
    ArrowCache,
    TokenizedTexts,
    to_byte_strings,
    map_texts,
    lengths_to_offsets,
    cache_per_worker,
    to_python_strings,
    get_bytes_and_offsets,
)
from earshot.llm.viterbi import StreamingViterbi

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode each row of ``documents`` (``doc_id``, ``text``) with a unigram or BPE model.

    Returns ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``, which indicates whether the ids decode back to the
    original text. It is false if normalisation changes the text or the text itself contains ``SPACE_MARK``.

    Texts are never truncated. Null text is treated as empty and produces no ids. Ties between segmentations are
    broken in favour of the longer last piece. Each input row produces one output row regardless of id. Other
    columns are ignored, and empty input produces an empty result.
    """
    get_codec = _get_worker_codec(documents.sparkSession, model_file)

    def encode(texts: pa.Array) -> tuple:
        ids = get_codec().encode(texts)
        return ids, np.diff(ids.offsets), pc.equal(get_codec().decode(ids), texts)

    return map_texts(
        documents.select("doc_id", "text"),
        encode,
        "ids array<int>, n_tokens long, round_trip boolean",
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row of ``encoded`` (``doc_id``, ``ids``) into ``doc_id`` and ``text``.

    A null list is treated as empty. Control ids produce no output, null and out-of-range ids map to the unknown
    piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_codec = _get_worker_codec(encoded.sparkSession, model_file)

    def decode(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    return encoded.select("doc_id", arrow_udf(decode, "string")("ids").alias("text"))


class PieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, model_proto: bytes):
        self._model = model = SentencePieceProcessor(model_proto=model_proto)
        self._adds_space = model.normalize("a").startswith(SPACE_MARK)
        self._piece_ids = {}
        self._byte_ids = {}
        scores = {}
        surface_forms = []
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if model.is_byte(piece_id):
                surface_forms.append(bytes([int(piece.strip("<>"), 16)]))
                self._byte_ids[surface_forms[-1][0]] = _pack_int32(piece_id)
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surface_forms.append(model.decode([piece_id]).encode())
            else:
                surface_forms.append(piece.encode())
                self._piece_ids[piece], scores[piece] = _pack_int32(
                    piece_id
                ), model.get_score(piece_id)
        self._surfaces = pa.array(surface_forms, pa.large_binary())
        # Detect BPE models by their scores, which are merge ranks and therefore integers.
        self._search = StreamingViterbi(
            scores, by_merges=all(score.is_integer() for score in scores.values())
        )
        self._packed_ids = ArrowCache(
            lambda segments: map(self._encode_stretch, segments)
        )

        # All Viterbi paths converge between two bytes if the second starts a character and no piece contains the pair.
        self._converges = np.ones((256, 256), bool)
        self._converges[:, 0x80:0xC0] = False
        for first, second in {
            pair for piece in scores for pair in pairwise(piece.encode())
        }:
            self._converges[first, second] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as ids. Segments between convergence points are independent, so each is encoded once and cached."""
        normalised = [
            self._model.normalize(text).replace(SPACE_MARK, " ")
            for text in to_python_strings(texts)
        ]
        segments = TokenizedTexts.cut(
            pa.array(normalised, pa.string()),
            lambda data: self._converges[np.roll(data, 1), data],
        )
        return segments.joined_ids(self._packed_ids(to_byte_strings(segments.distinct)))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        data, offsets = get_bytes_and_offsets(self._surfaces.take(valid_ids))
        offsets = offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        texts = (
            data[start:end].tobytes().decode(errors="replace")
            for start, end in pairwise(offsets.tolist())
        )
        return pa.array(
            [text.removeprefix(" " if self._adds_space else "") for text in texts],
            pa.string(),
        )

    def _encode_stretch(self, segment: bytes) -> bytes:
        pieces = self._search.pieces(segment.decode())
        return b"".join(
            [self._piece_ids.get(piece) or self._spell_out(piece) for piece in pieces]
        )

    def _spell_out(self, character: str) -> bytes:
        if not self._byte_ids:
            return _pack_int32(self._model.unk_id())
        return b"".join(self._byte_ids[byte] for byte in character.encode())


def _pack_int32(value: int) -> bytes:
    return np.int32(value).tobytes()


def _get_worker_codec(spark: SparkSession, model_file: str) -> Callable[[], PieceCodec]:
    model_proto = Path(model_file).read_bytes()
    return cache_per_worker(spark, lambda: PieceCodec(model_proto))
