"""Distinguish toxic from benign uses of ambiguous words."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np


@dataclass
class AmbiguityModel:
    """Model of offensive ``spans`` and ``stems`` that also occur in clean text, at ``clean_rate`` per word.

    ``toxic_share`` is the fraction of texts that are toxic, and ``toxic_rate`` is their rate of insults per word.
    """

    spans: list[str] = field(default_factory=list)
    stems: list[str] = field(default_factory=list)
    clean_rate: float = 1.0
    toxic_rate: float = 1.0
    toxic_share: float = 0.5

    def covers(self, spans: Iterable[str]) -> list[bool]:
        known_spans = set(self.spans)
        stems = tuple(self.stems)
        return [span in known_spans or span.startswith(stems) for span in spans]

    def log_odds(self, positions: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return the log odds that each ambiguous word at the ascending ``positions`` ends a toxic passage.

        ``row_indices`` maps every word to its text. Uses the CUSUM test (Page, 1954): ambiguous words increase
        the statistic, other words decrease it, and it is floored at zero. Surrounding clean text therefore only
        affects the score through the number of positions where a passage could have occurred by chance.
        """
        gain = math.log(self.toxic_rate / self.clean_rate)
        drift = max(0.0, self.toxic_rate - self.clean_rate)
        match_rows = row_indices[positions]
        penalties = np.where(
            np.diff(match_rows, prepend=-1) == 0,
            drift * np.diff(positions, prepend=0),
            np.inf,
        )
        scores, cusum = [], 0.0
        for penalty in penalties.tolist():
            scores.append(cusum := max(0.0, cusum - penalty) + gain)
        prior_log_odds = math.log(self.toxic_share / (1 - self.toxic_share))
        return (
            prior_log_odds
            + np.array(scores)
            - np.log(np.bincount(row_indices)[match_rows])
        )
