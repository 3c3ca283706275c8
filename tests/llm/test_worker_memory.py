"""Tests for the memory a Python worker retains between text batches. All words are synthetic."""

import random
import tracemalloc
from itertools import product
from string import ascii_lowercase

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import viterbi
from earshot.llm.batches import ArrowCache
from earshot.llm.viterbi import StreamingViterbi

MB = 2**20
LETTER_PAIRS = {
    first + second: -rank
    for rank, (first, second) in enumerate(product(ascii_lowercase, repeat=2))
}


def measure_retained_bytes(func) -> int:
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        func()
        return (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - initial_arrow_bytes
        )
    finally:
        tracemalloc.stop()


def mirrored(words):
    return [word[::-1] for word in words]


def measure_retained_bytes_for_words(count: int, length: int) -> int:
    cache = ArrowCache(mirrored)
    cache([b"loads what Arrow imports on first use"])

    def populate_cache():
        for start in range(20):
            words = [b"%0*d" % (length, number) for number in range(start, count, 20)]
            assert cache(words) == cache(words) == mirrored(words)

    return measure_retained_bytes(populate_cache)


def test_cache_has_low_memory_overhead_per_word():
    assert measure_retained_bytes_for_words(count=100_000, length=10) < 100_000 * 40


def test_cache_memory_is_bounded_for_long_words():
    assert measure_retained_bytes_for_words(count=5000, length=10_000) < 32 * MB


@settings(deadline=None)
@given(st.lists(st.lists(st.binary(max_size=2))), st.integers(0, 8))
def test_cache_handles_duplicate_empty_and_evicted_words(batches, capacity):
    cache = ArrowCache(mirrored, capacity)
    assert [cache(words) for words in batches] == [mirrored(words) for words in batches]


def test_cache_computes_each_word_once_across_small_batches():
    cache_misses = []
    words = [b"%d" % number for number in range(600)]
    cache = ArrowCache(lambda keys: cache_misses.extend(keys) or mirrored(keys))
    assert [cache([word])[0] for word in words] == cache(words) == mirrored(words)
    assert cache_misses == words


def test_piece_pair_cache_memory_is_bounded():
    segmenter = StreamingViterbi(LETTER_PAIRS, by_merges=True)
    text = random.Random(0).choices(ascii_lowercase, k=100_000)
    assert measure_retained_bytes(lambda: list(segmenter.pieces(text))) < 5 * MB


def test_piece_pair_cache_eviction_does_not_change_segmentation(monkeypatch):
    text = random.Random(0).choices("abcdé", k=2000)
    expected = list(StreamingViterbi(LETTER_PAIRS, by_merges=True).pieces(text))
    monkeypatch.setattr(viterbi, "REMEMBERED_PAIRS", 7)
    assert list(StreamingViterbi(LETTER_PAIRS, by_merges=True).pieces(text)) == expected
