"""Tests for PII pseudonymisation. All names, addresses, numbers and credentials are synthetic."""

import re
from random import Random

import pytest

from earshot.llm.entities import ENTITY_TYPES, find_mentions
from earshot.llm.names import SCRIPTS, get_script
from earshot.llm.queries import pseudonymised_documents, read
from earshot.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import bag

EXAMPLES = [
    ("email", "write to {}.", "Jo.Doe+1@mail.example.com"),
    ("phone", "call +1 {}", "(212) 555-0199"),
    ("phone", "call +44 {}", "20 7946 0958"),
    ("card", "card {} expires", "4111 1111 1111 1111"),
    ("iban", "pay {}", "DE89 3704 0044 0532 0130 00"),
    ("social_security", "number {}", "078-05-1120"),
    ("ipv4", "host {}.", "203.0.113.7"),
    ("ipv6", "host {}", "2001:db8::8a2e:370"),
    ("secret", "key {}", "AKIA" + "EXAMPLE0" * 2),
    ("secret", 'token = "{}"', "0123456789abcdef" * 2),
]


def shape(text):
    return re.sub(r"[^\W_]", "x", text)


def passes_luhn_check(number):
    return (
        sum(
            map(
                int,
                number[1::2] + "".join(str(2 * int(digit)) for digit in number[::2]),
            )
        )
        % 10
        == 0
    )


def surrogates(row):
    return [row.text[span.start : span.end] for span in row.spans]


@pytest.mark.parametrize(("kind", "sentence", "entity"), EXAMPLES)
def test_surrogate_preserves_format_and_entity_type(kind, sentence, entity):
    (mention,) = find_mentions(sentence.format(entity))
    assert (mention.kind, sentence.format(entity)[mention.start : mention.end]) == (
        kind,
        entity,
    )
    for seed in range(20):
        surrogate = ENTITY_TYPES[kind].spell(
            ENTITY_TYPES[kind].invent(mention.value, Random(seed), 0), entity
        )
        assert shape(surrogate) == shape(entity)
        assert [
            detected[:3] for detected in find_mentions(sentence.format(surrogate))
        ] == [mention[:3]]


@pytest.mark.parametrize(
    "text",
    [
        "version 2.0.1 of 2024-05-12",
        "1.2.3.4.5",
        "999.1.1.1",
        "4111111111111112",
        "token: required",
        "Paul And I",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert find_mentions(text) == []


def test_entity_variants_share_a_surrogate_across_documents(spark):
    texts = [
        "😀 Maria Keller, A@b.org, 212-555-0199. Then Keller left.",
        "Ms. KELLER, a@b.org, +1 (212) 555-0199",
    ]
    first, second = map(
        surrogates,
        sorted(replace_personal_data(corpus(spark, enumerate(texts)), "key").collect()),
    )

    assert first[1] == first[4] == second[0].title() != "Keller" and second[0].isupper()
    assert first[2].lower() == second[1] != "a@b.org" and first[2][0].isupper()
    assert re.sub(r"\D", "", first[3]) == re.sub(r"\D", "", second[2]) != "2125550199"


def test_name_surrogates_preserve_gender_and_script(spark):
    text = "Olivia Brown met Peter Novak, Ольга Сидорова and Νίκος Οικονόμου."
    row = replace_personal_data(corpus(spark, [(1, text)]), "key").first()
    assert [span.kind for span in row.spans[::2]] == ["female_name", "male_name"] * 2
    for mention, name in zip(find_mentions(text), surrogates(row), strict=True):
        script = get_script(mention.value[0])
        assert (
            name.istitle()
            and name.lower() != mention.value
            and {get_script(c) is script for c in name} == {True}
        )
        assert name.lower() in script.common[mention.kind] or name.endswith(
            tuple(script.endings[mention.kind])
        )
    assert surrogates(row)[5].endswith("ова")


def test_surrogates_do_not_collide_in_small_value_spaces(spark):
    entities = [
        ("ipv4", f"1.{a}.{b}.{c}")
        for a in range(10)
        for b in range(10)
        for c in range(10)
    ]
    entities += [
        ("female_name", name) for name in SCRIPTS["LATIN"].common["female_name"]
    ]
    assignments = assign_surrogates(
        corpus(spark, entities * 2, "kind string, value string"), "key"
    ).collect()
    assert sorted(row[:2] for row in assignments) == sorted(entities)
    assert len(
        {row.surrogate for row in assignments} - {value for _, value in entities}
    ) == len(entities)


def test_surrogates_depend_on_key_but_not_partitioning(spark):
    documents = corpus(
        spark, enumerate(sentence.format(entity) for _, sentence, entity in EXAMPLES)
    )
    result = bag(replace_personal_data(documents, "key").drop("spans"))
    assert result == bag(
        replace_personal_data(documents.repartition(1), "key").drop("spans")
    )
    assert not result & bag(replace_personal_data(documents, "other key").drop("spans"))


def test_preserves_edge_case_rows_and_scans_long_text_in_full(spark):
    long_text = generate_text(Random(0), 100_000)
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "word"), (None, "no id")]
    documents = with_conflicting_columns(
        corpus(spark, [*clean_rows, *[(99, f"{long_text} a@b.org")] * 2])
    )
    result = replace_personal_data(documents, "key").collect()

    assert bag(row for row in result if row.doc_id != 99) == bag(
        (*row, []) for row in clean_rows
    )
    first, second = (row for row in result if row.doc_id == 99)
    assert (
        first == second
        and first.text
        == f"{long_text} {surrogates(first)[0]}"
        != f"{long_text} a@b.org"
    )


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(corpus(spark, []), "key").collect() == []


def test_query_replaces_only_detected_pii(spark, generated_tables):
    data_dir = str(generated_tables / "sf0.01")
    originals = {
        row.doc_id: row.text for row in read(spark, data_dir, "documents").collect()
    }
    pii_pattern = re.compile(
        r"\S+@\S+|\d{16}|\d+\.\d+\.\d+\.\d+|\d{3}-\d{4}|AKIA\w+|[0-9a-f]{18,}"
    )
    for row in pseudonymised_documents(spark, data_dir).collect():
        matches = pii_pattern.findall(original := originals.pop(row.doc_id))
        pii_values = [
            value
            for value in matches
            if not value.isdigit() or passes_luhn_check(value)
        ]
        assert len(row.spans) == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert shape(row.text) == shape(original) and (
            pii_values or row.text == original
        )
    assert not originals
