"""Example user-defined extensions: a row function, a filter, combiners and a processor."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

from earshot.extensions.combiners import Combiner
from earshot.extensions.processors import Processor

_HASHTAG_PATTERN = re.compile(r"(?<![^ ])#[^ ]+")


def find_tags(sentence: str | None) -> Iterator[tuple[str, int]]:
    """Yield each hashtag (a word made of '#' and at least one more character) with its code point offset."""
    if sentence and "#" in sentence:
        yield from (
            (match.group(), match.start())
            for match in _HASHTAG_PATTERN.finditer(sentence)
        )


def is_repetitive(tweeter: str | None, sentence: str | None) -> bool:
    """Return whether the sentence has an author and contains the same non-empty word at least three times."""
    if tweeter is None or sentence is None:
        return False
    tokens = sentence.split(" ")
    if len(tokens) - len(set(tokens)) < 2:
        return False
    return any(token and count >= 3 for token, count in Counter(tokens).items())


def _combine_nullable(combine_fn: Callable, left, right):
    return right if left is None else left if right is None else combine_fn(left, right)


# Row count, total text length and maximum text length.
TEXT_LENGTHS = Combiner(
    fields="row_count bigint, total_length bigint, longest bigint",
    init=lambda text: (1, len(text or ""), len(text or "")),
    combine=lambda a, b: (a[0] + b[0], a[1] + b[1], max(a[2], b[2])),
    zero=(0, 0, 0),
)

# Occurrence count with first-seen and last-seen timestamps. Timestamps are in microseconds, which are cheaper
# to transfer to Python than datetime objects.
USAGE_SPAN = Combiner(
    fields="count bigint, first_micros bigint, last_micros bigint",
    init=lambda micros: (1, micros, micros),
    combine=lambda a, b: (
        a[0] + b[0],
        _combine_nullable(min, a[1], b[1]),
        _combine_nullable(max, a[2], b[2]),
    ),
    zero=(0, None, None),
)


def _merge_gap_states(earlier: tuple, later: tuple) -> tuple:
    row_count, match_count, leading_gap, trailing_gap, longest_gap = earlier
    (
        later_row_count,
        later_match_count,
        later_leading_gap,
        later_trailing_gap,
        later_longest_gap,
    ) = later
    boundary_gap = trailing_gap + later_leading_gap
    return (
        row_count + later_row_count,
        match_count + later_match_count,
        leading_gap if match_count else boundary_gap,
        later_trailing_gap if later_match_count else boundary_gap,
        max(longest_gap, later_longest_gap, boundary_gap),
    )


# Row count, match count and the longest run of non-matching rows. The state also tracks the leading and
# trailing gaps so that the states of adjacent segments can be merged.
MATCH_GAPS = Processor(
    state_fields="rows bigint, matches bigint, opening_gap bigint, closing_gap bigint, longest_gap bigint",
    output_fields="row_count bigint, match_count bigint, longest_gap bigint",
    initial=(0, 0, 0, 0, 0),
    step=lambda state, is_match: _merge_gap_states(
        state, (1, 1, 0, 0, 0) if is_match else (1, 0, 1, 1, 1)
    ),
    output=lambda state: (state[0], state[1], state[4]),
    join=_merge_gap_states,
)
