"""Support vector machine for short strings, using the gap-weighted subsequence kernel (Lodhi et al., 2002).

Similarity is based on shared three-character subsequences, down-weighted by the number of skipped characters,
which makes it robust to insertions and deletions. Strings are only compared with a small set of
landmarks (the Nyström method), which makes training a linear problem and gives the model a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Subsequence weight multiplier per skipped character, and the maximum number of characters that may be skipped.
DECAY = 0.6
MAX_SKIPPED = 3
# Exponent applied to the normalised kernel, so that words sharing only one syllable have low similarity.
DEGREE = 3
# Number of strings per batch for subsequence expansion and for comparison with the landmarks.
_EXPANSION_BATCH_SIZE = 4096
_COMPARISON_BATCH_SIZE = 8


class LandmarkKernel:
    """Evaluates the kernel between non-empty strings and a fixed set of ``landmarks``."""

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = list(landmarks)
        batches = list(_iter_subsequences(self.landmarks))
        # Key 0 never occurs, so its all-zero row is the fallback for subsequences not found in any landmark.
        self._known = np.unique(
            np.concatenate([[0], *(keys.ravel() for _, keys, _ in batches)])
        )
        self._weights = np.zeros((len(self._known), len(self.landmarks)), np.float32)
        for indices, keys, weights in batches:
            np.add.at(
                self._weights,
                (self._known.searchsorted(keys), indices[:, None]),
                weights,
            )

    def times(self, strings: Sequence[str], rhs: np.ndarray) -> np.ndarray:
        """Multiply the kernel matrix (strings by landmarks) by ``rhs`` without materialising the full matrix."""
        product = np.zeros((len(strings), *rhs.shape[1:]))
        for indices, keys, weights in _iter_subsequences(strings):
            rows = self._known.searchsorted(keys, side="right") - 1
            rows[self._known[rows] != keys] = 0
            similarities = np.empty((len(indices), 1, len(self.landmarks)), np.float32)
            for start in range(0, len(indices), _COMPARISON_BATCH_SIZE):
                batch = slice(start, start + _COMPARISON_BATCH_SIZE)
                np.matmul(
                    weights[batch, None],
                    self._weights.take(rows[batch], axis=0),
                    out=similarities[batch],
                )
            product[indices] = np.prod([similarities[:, 0]] * DEGREE, axis=0) @ rhs
        return product


@dataclass
class KernelMachine:
    """A trained SVM. Its margin is about 1 or more for positive strings, and about -1 or less for negative ones."""

    landmarks: list[str]
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        strings: Sequence[str],
        labels: np.ndarray,
        costs: np.ndarray,
        landmarks: list[str],
    ) -> KernelMachine:
        """Minimise the squared hinge loss, weighted by ``costs``, with Newton steps in the primal (Chapelle, 2007).

        ``labels`` must be -1 or 1.
        """
        kernel = LandmarkKernel(landmarks)
        eigenvalues, eigenvectors = np.linalg.eigh(
            kernel.times(landmarks, np.eye(len(landmarks)))
        )
        whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )
        features = np.column_stack(
            [kernel.times(strings, whitening), np.ones(len(strings))]
        )

        def loss(weights: np.ndarray) -> float:
            return (
                weights @ weights
                + costs @ np.maximum(0, 1 - labels * (features @ weights)) ** 2
            )

        weights = np.zeros(features.shape[1])
        while True:
            support_mask = labels * (features @ weights) < 1
            weighted_features = features[support_mask].T * costs[support_mask]
            newton_weights = np.linalg.solve(
                weighted_features @ features[support_mask] + np.eye(len(weights)),
                weighted_features @ labels[support_mask],
            )
            next_weights = min(
                (
                    weights + (newton_weights - weights) / 2**halvings
                    for halvings in range(8)
                ),
                key=loss,
            )
            if loss(next_weights) > 0.9999 * loss(weights):
                return cls(landmarks, whitening @ weights[:-1], float(weights[-1]))
            weights = next_weights


def _iter_subsequences(
    strings: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield string indices, integer subsequence keys and L2-normalised weights for batches of equal-length strings.

    Strings are padded with a space on both sides to capture prefixes and suffixes.
    """
    lengths = np.fromiter(map(len, strings), int, len(strings)) + 2
    for length in np.unique(lengths).tolist():
        first, second, third = np.array(
            [
                (start, middle, end)
                for start in range(length)
                for end in range(start + 2, min(length, start + 3 + MAX_SKIPPED))
                for middle in range(start + 1, end)
            ]
        ).T
        decays = (DECAY ** (third - first - 2)).astype(np.float32)
        group = np.flatnonzero(lengths == length)
        for indices in np.split(
            group, range(_EXPANSION_BATCH_SIZE, len(group), _EXPANSION_BATCH_SIZE)
        ):
            padded = "".join(
                [f" {strings[index]} " for index in indices.tolist()]
            ).encode("utf-32-le")
            code_points = (
                np.frombuffer(padded, "<u4").astype(np.int64).reshape(-1, length)
            )
            keys = (
                code_points[:, first] << 42
                | code_points[:, second] << 21
                | code_points[:, third]
            )
            order = np.argsort(keys, axis=1)
            keys = np.take_along_axis(keys, order, axis=1)
            weights = decays[order]
            run_starts = np.flatnonzero(np.diff(keys, axis=1, prepend=0))
            squared_norms = np.bincount(
                run_starts // len(decays),
                np.add.reduceat(weights.ravel(), run_starts) ** 2,
            )
            yield indices, keys, weights / np.sqrt(squared_norms, dtype=np.float32)[
                :, None
            ]
