"""Streaming Viterbi decoding for subword tokenization."""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise

# As in SentencePiece, an out-of-vocabulary character gets the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
# Maximum number of piece pairs in the transition validity cache.
REMEMBERED_PAIRS = 2**18


class Path:
    """The best segmentation up to offset ``end``, with its ``score``, last ``piece`` and backpointer ``before``."""

    __slots__ = ("end", "score", "piece", "before")

    def __init__(self, end: int, score: float, piece: str, before: Path | None):
        self.end = end
        self.score = score
        self.piece = piece
        self.before = before

    def commit(self) -> list[str]:
        """Return the pieces not yet emitted and clear the backpointer to release them."""
        pieces, path = [], self
        while path.before:
            pieces.append(path.piece)
            path = path.before
        self.before = None
        return pieces[::-1]


class StreamingViterbi:
    """Segments a character stream into vocabulary pieces using the given ``scores``.

    In a unigram model the scores are log probabilities, and the path with the highest sum is selected. In a BPE
    model (``by_merges``) they are merge priorities, which are not additive. Instead, a transition is valid only if
    applying BPE to the characters of both pieces reproduces those two pieces. Exactly one path has only valid
    transitions, and it matches the result of applying BPE to the whole text.
    """

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self._scores, self._by_merges = scores, by_merges
        self._stems = {
            piece[:length] for piece in scores for length in range(1, len(piece))
        }
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._may_follow: dict[str, dict[str, bool]] = defaultdict(dict)
        self._judged_pairs = 0
        self.window = max(map(len, scores), default=1)

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the best path's pieces once later input cannot change them. Unknown characters are yielded singly.

        A path stays active while the text after its end is a prefix of some piece, so at most ``window`` paths are
        active. Once per window, the pieces in the common prefix of all active paths are committed.
        """
        scores = self._scores
        prefixes = self._stems
        transition_cache = self._may_follow
        by_merges = self._by_merges
        best_path = Path(0, 0.0, "", None)
        active_paths = [(best_path, "")]
        for end, character in enumerate(characters, 1):
            best_path, next_paths = None, []
            for path, prefix in active_paths:
                piece = prefix + character
                if piece in prefixes:
                    next_paths.append((path, piece))
                if prefix and piece not in scores:
                    continue
                if not by_merges:
                    score = path.score + scores.get(piece, self._unknown_score)
                    if not best_path or score > best_path.score:
                        best_path = Path(end, score, piece, path)
                elif not best_path:
                    is_valid = transition_cache[piece].get(path.piece)
                    if is_valid or (
                        is_valid is None and self._judge(path.piece, piece)
                    ):
                        best_path = Path(end, 0.0, piece, path)
            next_paths.append((best_path, ""))
            active_paths = next_paths
            if end % self.window == 0:
                yield from _longest_common_prefix(
                    {path for path, _ in active_paths}
                ).commit()
        yield from best_path.commit()

    def _judge(self, previous: str, piece: str) -> bool:
        """Validate a transition and cache the result. Pieces are interned to avoid storing a new string per pair."""
        self._judged_pairs += 1
        if self._judged_pairs % REMEMBERED_PAIRS == 0:
            self._may_follow.clear()
        is_valid = self._may_follow[piece][sys.intern(previous)] = (
            self._survives_merging(previous, piece)
        )
        return is_valid

    def _survives_merging(self, previous: str, piece: str) -> bool:
        symbols = list(previous + piece)
        while len(symbols) > 1:
            priorities = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (max_priority := max(priorities)) == -math.inf:
                break
            index = priorities.index(max_priority)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([previous, piece] if previous else [piece])


def _longest_common_prefix(paths: set[Path]) -> Path:
    """Return the longest path that is a prefix of all ``paths``."""
    while len(paths) > 1:
        longest_path = max(paths, key=lambda path: path.end)
        paths.remove(longest_path)
        paths.add(longest_path.before)
    return paths.pop()
