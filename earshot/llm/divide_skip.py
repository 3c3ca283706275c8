"""T-occurrence search over posting lists (Li, Lu and Lu, 2008), run within each task of the Jaccard join."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np

from earshot.llm.batches import offsets_to_row_indices

# Cost of probing a list relative to merging it, taken from the paper.
PROBE_COST = 0.0085


class InvertedIndex:
    """Index from each token to the sorted IDs of the sets containing it. ``offsets`` delimit the sets in ``tokens``."""

    def __init__(self, offsets: np.ndarray, tokens: np.ndarray):
        self._offsets = offsets
        set_count = len(offsets) - 1
        # All posting lists share one sorted array. Each entry is encoded as its list's base plus the set ID.
        self._bases = np.unique(tokens, return_inverse=True)[1] * set_count
        self._entries = np.sort(self._bases + offsets_to_row_indices(offsets))
        self._sets = tuple((self._entries % set_count).tolist())

    def search(
        self, query_id: int, id_limit: int, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find sets with IDs below ``id_limit`` that share at least ``threshold`` tokens with set ``query_id``.

        Uses DivideSkip: merge the short posting lists, then binary-search the long ones only for candidates
        that can still reach the threshold. Returns the matching set IDs and their overlap counts.
        """
        bases = self._bases[self._offsets[query_id] : self._offsets[query_id + 1]]
        starts, ends = self._entries.searchsorted([bases, bases + id_limit])
        lengths = ends - starts
        indices_by_length = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        if len(indices_by_length) < threshold:
            return np.zeros(0, int), np.zeros(0, int)
        long_count = min(
            threshold - 1, int(threshold / (PROBE_COST * math.log2(lengths.max()) + 1))
        )
        long_indices = indices_by_length[:long_count]
        short_indices = indices_by_length[long_count:]

        short_lists = (
            self._sets[start:end]
            for start, end in zip(
                starts[short_indices].tolist(), ends[short_indices].tolist()
            )
        )
        candidate_ids, overlaps = (
            np.array(list(merge_skip(short_lists, threshold - long_count)), int)
            .reshape(-1, 2)
            .T
        )
        probes = bases[long_indices, None] + candidate_ids
        overlaps = overlaps + (
            self._entries.take(self._entries.searchsorted(probes), mode="clip")
            == probes
        ).sum(0)
        return candidate_ids[overlaps >= threshold], overlaps[overlaps >= threshold]


def merge_skip(
    posting_lists: Iterable[tuple[int, ...]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for each value found in at least ``threshold`` of the sorted, non-empty lists.

    List heads are popped from a heap until their total weight reaches the threshold. If they differ, no value
    below the last can qualify, so those lists skip ahead to it. Identical lists are collapsed into one weighted list.
    """
    weighted_lists = list(Counter(posting_lists).items())
    heap = [
        (values[0], list_index, weight)
        for list_index, (values, weight) in enumerate(weighted_lists)
    ]
    heapify(heap)
    while True:
        popped, total_weight = [], 0
        while heap and (total_weight < threshold or heap[0][0] == popped[0][0]):
            popped.append(head := heappop(heap))
            total_weight += head[2]
        if total_weight < threshold:
            return
        pivot = popped[-1][0]
        if popped[0][0] == pivot:
            yield pivot, total_weight
            pivot += 1
        for _, list_index, weight in popped:
            values = weighted_lists[list_index][0]
            if values[-1] >= pivot:
                heappush(heap, (values[bisect_left(values, pivot)], list_index, weight))
