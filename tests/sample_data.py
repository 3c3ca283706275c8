"""Small input tables covering edge cases. All data, including the corrupted payloads, is synthetic.

The data is skewed: one account, one URL and one sentence each make up about a third of their rows. Batch ids
start below zero and have gaps, timestamps fall on window boundaries and on both sides of the Unix epoch, and
some rows are late or duplicated.
"""

import json
import random
from collections import namedtuple
from datetime import datetime, timedelta, timezone

from earshot.sources.generator import TARGET_SENTENCE

Sentence = namedtuple(
    "Sentence", "sentence_id batch_id source_name tweeter emitted_at sentence"
)
Request = namedtuple("Request", "request_id batch_id requested_at function_name args")
Posting = namedtuple("Posting", "post_id batch_id posted_at url tweeter")
Change = namedtuple(
    "Change", "change_id batch_id changed_at tweeter follower change_type"
)
Message = namedtuple("Message", "message_id batch_id payload")

BATCHES = [-2, 0, 1, 4, 5, 9]
FIRST_ID = 2**40

# The last two names sort one way by UTF-8 bytes and the other way by UTF-16 code units.
NAMES = [
    "hub",
    "",
    "Hub",
    " hub",
    "0:hub",
    *(f"n{i}" for i in range(25)),
    "\uff5e",
    "\U0001f600",
]
URLS = ["a.example/hot", "", "A.example/hot", "a.example/hot/", "b.example", "/x"]
URLS += [f"c.example/{i}" for i in range(8)]
WORDS = [
    "the",
    "the",
    "the",
    "The",
    "cow",
    "moon",
    "#tag",
    "#",
    "caf\u00e9",
    "cafe\u0301",
    "\uff5e",
    "\U0001f600",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    " lead",
    "two  gaps",
    "trail  ",
    "tab\tstays\nwhole",
    "no\u00a0break",
    "\U0001f600 #a #b\t#c x#d",
    f"{TARGET_SENTENCE} ",
    TARGET_SENTENCE.lower(),
    "long " * 700,
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    "plain text",
    '{"sentence": "cut of',
    '{"sentence": "a"} trailing',
    '["a"]',
    '[{"sentence": "a"}]',
    "null",
    "{}",
    '{"sentence": null}',
    '{"Sentence": "a"}',
    '{"body": {"sentence": "a"}}',
    '{"sentence": 61}',
    '{"sentence": ["a"]}',
    '{"sentence": ""}',
    '{"sentence": "61"}',
]

_random = random.Random(7)


def at(minutes: float) -> datetime:
    return datetime(1969, 12, 31, 18, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def _skewed_choice(values: list):
    """Pick a random value, returning the first about a third of the time and occasionally None."""
    sample = _random.random()
    return (
        values[0]
        if sample < 0.33
        else None if sample > 0.96 else _random.choice(values)
    )


def _random_timestamp(batch: int) -> datetime | None:
    lateness = _random.choice([0, 0, 0, 0, 180, 900])
    minutes = 180 * BATCHES.index(batch) + 10 * _random.randrange(18) - lateness
    return None if _random.random() < 0.04 else at(minutes)


def _random_text() -> str | None:
    if _random.random() < 0.2:
        return _random.choice(EDGE_CASE_TEXTS)
    return " ".join(_random.choices(WORDS, k=_random.randint(1, 6)))


def _random_names() -> list | None:
    return (
        None
        if _random.random() < 0.1
        else [_skewed_choice(NAMES) for _ in range(_random.randrange(8))]
    )


def _deliveries(count: int, make_row) -> list:
    """Generate rows with ids out of batch order, duplicating every tenth row once and the first row many times."""
    ids = _random.sample(range(FIRST_ID, FIRST_ID + 10 * count), count)
    rows = [make_row(row_id, _random.choice(BATCHES)) for row_id in ids]
    return rows + rows[::10] + rows[:1] * (count // 5)


def _make_sentences() -> list[Sentence]:
    def make_sentence(row_id: int, batch: int) -> Sentence:
        text = TARGET_SENTENCE if _random.random() < 0.33 else _random_text()
        return Sentence(
            row_id,
            batch,
            _random.choice(["east", "west"]),
            _skewed_choice(NAMES),
            _random_timestamp(batch),
            text,
        )

    rows = _deliveries(300, make_sentence)
    redelivered = [
        row._replace(batch_id=9, source_name="north")
        for row in rows[:30]
        if row.batch_id < 9
    ]
    conflicting_duplicates = [
        row._replace(batch_id=5, sentence="edited")
        for row in rows[30:40]
        if row.batch_id < 5
    ]
    batch_without_words = [Sentence(1, 2, "east", None, None, "  ")]
    return rows + redelivered + conflicting_duplicates + batch_without_words


def _make_requests() -> list[Request]:
    rows = []
    for i in range(200):
        function = _random.choice(
            ["words"] * 6 + ["reach"] * 6 + ["Words", "ping", None]
        )
        args = (
            _skewed_choice([*URLS[:-3], "unknown"])
            if function == "reach"
            else _random.choice([_random_text(), "cow dog dog"])
        )
        batch = _random.choice([-5, *BATCHES, 3, 12])
        rows.append(
            Request(
                FIRST_ID + i, batch, at(10 * _random.randrange(110)), function, args
            )
        )
    return rows


def _make_posting(row_id: int, batch: int) -> Posting:
    return Posting(
        row_id,
        batch,
        _random_timestamp(batch),
        _skewed_choice([*URLS, "new.example/1"]),
        _skewed_choice(NAMES),
    )


def _make_change(row_id: int, batch: int) -> Change:
    change_type = _random.choice(["follow", "unfollow"] * 6 + ["FOLLOW", None])
    followers = NAMES + [f"fan{i}" for i in range(100, 130)]
    return Change(
        row_id,
        batch,
        _random_timestamp(batch),
        _skewed_choice(NAMES),
        _skewed_choice(followers),
        change_type,
    )


def _make_message(row_id: int, batch: int) -> Message:
    return Message(
        row_id, batch, json.dumps({"origin": "east", "sentence": _random_text()})
    )


def _make_follower_lists() -> list[tuple]:
    followers = [f"fan{i}" for i in range(110)]
    overlap_rows = [
        ("twin", followers[:10]),
        ("twin2", followers[9::-1]),
        ("twin3", followers[:10] * 2),
    ]
    overlap_rows += [("kin", followers[:12]), ("far", followers[:15])]
    chain_rows = [(f"link{i}", [f"link{i + 1}"]) for i in range(6)]
    random_rows = [
        (name, _random_names()) for name in NAMES[1:] if name not in ("n3", "n4")
    ]
    return [
        ("hub", [*followers, *NAMES[:9], None, "link0"]),
        ("loner", ["loner"]),
        *random_rows,
        *overlap_rows,
        *chain_rows,
    ]


TABLES = {
    "sentences": _make_sentences(),
    "requests": _make_requests(),
    "url_tweeters": [
        (URLS[0], NAMES * 2),
        *((url, _random_names()) for url in URLS[1:]),
        ("none", None),
        ("no/one", []),
    ],
    "tweeter_followers": _make_follower_lists(),
    "url_posts": _deliveries(200, _make_posting),
    "follow_changes": _deliveries(400, _make_change),
    "queue_messages": _deliveries(40, _make_message)
    + [Message(n, 4, payload) for n, payload in enumerate(EDGE_CASE_PAYLOADS)],
    "watched_sentences": list(
        enumerate([TARGET_SENTENCE, TARGET_SENTENCE, "never said", *EDGE_CASE_TEXTS])
    ),
    "documents": list(enumerate(EDGE_CASE_TEXTS * 2)),
}


def make_communities(count: int, size: int, follows: int, seed: int = 0) -> list[tuple]:
    """Generate follower lists for ``count`` communities. Each account has ``follows`` followers from its community."""
    rng = random.Random(seed)
    communities = [
        [f"c{community_id}-{member_id}" for member_id in range(size)]
        for community_id in range(count)
    ]
    return [
        (name, rng.sample(members, follows))
        for members in communities
        for name in members
    ]
