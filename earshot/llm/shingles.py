"""Word shingles as 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.llm.batches import TokenizedTexts, hash_strings, lengths_to_offsets

# 2**64 divided by the golden ratio, the usual odd multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and a flat array of each text's sorted, distinct shingle hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width`` words produces
    a single shingle, and a text with no words produces none.
    """
    words = TokenizedTexts.words(pc.ascii_lower(texts))
    rows = words.rows()
    positions = np.arange(len(words.codes))
    words_remaining = words.offsets[rows + 1] - positions
    word_hashes = np.append(
        hash_strings(words.distinct)[words.codes], np.zeros(width, np.uint64)
    )

    window_hashes = np.zeros(len(positions), np.uint64)
    for shift in range(width):
        window_hashes += word_hashes[shift : shift + len(positions)] * (
            words_remaining > shift
        )
        window_hashes ^= window_hashes >> np.uint64(29)
        window_hashes *= _HASH_MULTIPLIER
    is_shingle_start = (words_remaining >= width) | (positions == words.offsets[rows])
    shingles = window_hashes[is_shingle_start].view(np.int64)
    offsets = lengths_to_offsets(is_shingle_start)[words.offsets]

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return (
        lengths_to_offsets(is_first_occurrence[:-1])[offsets],
        shingles[is_first_occurrence[:-1]],
    )
