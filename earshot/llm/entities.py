"""Detect personally identifiable information (PII) in text and generate surrogates of the same entity type."""

from __future__ import annotations

import ipaddress
import re
import string
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from random import Random
from typing import NamedTuple

import regex

from earshot.llm.names import GIVEN_NAMES, NAME_STOPWORDS, TITLES, get_script

# Prefixes of well-known access keys, which surrogates preserve.
_KEY_PREFIX = r"AKIA|ASIA|gh[pousr]_|sk_live_|xox[abps]-"
_SECRET_LABEL = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
_NAME_PART = r"\p{Lu}[\p{L}\p{M}]*(?:['’-]\p{Lu}[\p{L}\p{M}]+)*(?<=\w\w)"
_ANY_NAME_PART = regex.compile(rf"\b{_NAME_PART}")
_AFTER_TITLE = regex.compile(rf"(?<=\b(?:{'|'.join(TITLES)})\.? )")
_NEXT_NAME_PART = regex.compile(
    rf" (?:\p{{Lu}}\. )?(?!(?i:{'|'.join(NAME_STOPWORDS)})\b)({_NAME_PART})"
)

# Cheap prefilter in RE2 syntax that matches every text containing a mention.
MENTION_PREFILTER_PATTERN = rf"[0-9@=:]|{_KEY_PREFIX}|(?:(?:{'|'.join(TITLES)})\.?|(?i:{'|'.join(GIVEN_NAMES)})) \p{{Lu}}"


class Mention(NamedTuple):
    """Character span ``[start, end)`` of an entity. All its surface forms share the same ``kind`` and ``value``."""

    start: int
    end: int
    kind: str
    value: str


class EntityType(NamedTuple):
    """Functions to normalise a mention, generate a surrogate value, and format that value like the original."""

    value_of: Callable[[str], str]
    invent: Callable[[str, Random, int], str]
    spell: Callable[[str, str], str]


def find_mentions(text: str) -> list[Mention]:
    """Return PII mentions in text order, resolving overlaps by earliest start and then longest span."""
    spans = [
        (*match.span("entity"), kind)
        for kind, pattern, is_valid in _RECOGNISERS
        for match in pattern.finditer(text)
        if is_valid(match["entity"])
    ]
    mentions = []
    for start, end, kind in sorted(
        [*spans, *_find_name_spans(text)], key=lambda span: (span[0], -span[1])
    ):
        if not mentions or start >= mentions[-1].end:
            mentions.append(
                Mention(start, end, kind, ENTITY_TYPES[kind].value_of(text[start:end]))
            )
    return mentions


def _find_name_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Detect names that follow a title or start with a known given name, and return all occurrences of their parts."""
    matches = list(_ANY_NAME_PART.finditer(text))
    kind_by_name = {}
    for match in matches:
        name = match[0].lower()
        if name in GIVEN_NAMES or _AFTER_TITLE.match(text, match.start()):
            if next_match := _NEXT_NAME_PART.match(text, match.end()):
                kind_by_name[next_match[1].lower()] = GIVEN_NAMES.get(
                    next_match[1].lower(), "family_name"
                )
            if next_match or _AFTER_TITLE.match(text, match.start()):
                kind_by_name[name] = GIVEN_NAMES.get(name, "family_name")
    return (
        (*match.span(), kind_by_name[match[0].lower()])
        for match in matches
        if match[0].lower() in kind_by_name
    )


def _keep_alphanumeric(spelling: str) -> str:
    return "".join(filter(str.isalnum, spelling))


def _luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def _iban_remainder(iban: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_ip_address(spelling: str) -> bool:
    try:
        ipaddress.ip_address(spelling)
    except ValueError:
        return False
    return True


def _get_substitute_chars(character: str) -> str:
    """Return replacement characters of the same script and case. Symbols map only to themselves."""
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if character in alphabet:
            return alphabet
    if not character.isalnum():
        return character

    def get_script_and_category(char: str) -> tuple[str, str]:
        return unicodedata.name(char, "").partition(" ")[0], unicodedata.category(char)

    block_start = ord(character) // 64 * 64
    return "".join(
        candidate
        for candidate in map(chr, range(block_start, block_start + 64))
        if get_script_and_category(candidate) == get_script_and_category(character)
    )


def _randomize_chars(value: str, draw: Random, attempt: int = 0) -> str:
    """Return a random string in the same format, appending a digit per 8 failed attempts to enlarge the value space."""
    return "".join(
        draw.choice(_get_substitute_chars(character))
        for character in value + "0" * (attempt // 8)
    )


def _generate_number(digits: str, draw: Random, attempt: int) -> str:
    first_digit = "0" if digits.startswith("0") else draw.choice("2345678")
    return first_digit + _randomize_chars(digits[1:], draw, attempt)


def _generate_card(digits: str, draw: Random, attempt: int) -> str:
    payload = digits[0] + _randomize_chars(digits[1:-1], draw, attempt)
    return payload + str(-_luhn_remainder(payload + "0") % 10)


def _generate_iban(iban: str, draw: Random, attempt: int) -> str:
    country = iban[:2]
    account = _randomize_chars(iban[4:], draw, attempt)
    return f"{country}{98 - _iban_remainder(f'{country}00{account}'):02}{account}"


def _generate_email(address: str, draw: Random, attempt: int) -> str:
    prefix, _, tld = address.rpartition(".")
    return f"{_randomize_chars(prefix, draw, attempt)}.{tld}"


def _generate_ipv4(address: str, draw: Random, attempt: int) -> str:
    """Generate an IPv4 address, preserving each octet's digit count for the first 8 attempts."""
    bounds_by_length = {1: (1, 9), 2: (10, 99), 3: (100, 254)}
    octets = (
        draw.randint(*(bounds_by_length[len(octet)] if attempt < 8 else (1, 254)))
        for octet in address.split(".")
    )
    return ".".join(map(str, octets))


def _generate_ipv6(address: str, draw: Random, attempt: int) -> str:
    template = address if attempt < 8 else ipaddress.ip_address(address).exploded
    return re.sub("[^:]", lambda _: draw.choice("123456789abcdef"), template)


def _generate_secret(secret: str, draw: Random, attempt: int) -> str:
    if re.fullmatch("[0-9a-f]{16,}", secret):
        return "".join(draw.choices("0123456789abcdef", k=len(secret)))
    prefix = re.match(f"{_KEY_PREFIX}|", secret)[0]
    return prefix + _randomize_chars(secret.removeprefix(prefix), draw, attempt)


def _generate_name(kind: str, name: str, draw: Random, attempt: int) -> str:
    """Pick a common name on the first attempt, then generate increasingly long synthetic names on retries.

    Known family-name suffixes are preserved because they can indicate gender.
    """
    if not (script := get_script(name[0])):
        return _randomize_chars(name + name[-1] * (attempt // 8), draw)
    matching_suffixes = [
        suffix
        for suffix in script.endings[kind]
        if name.endswith(suffix) and kind == "family_name"
    ]
    common_names = [
        candidate
        for candidate in script.common[kind]
        if candidate.endswith(tuple(matching_suffixes) or "")
    ]
    if common_names and not attempt:
        return draw.choice(common_names)
    syllables = "".join(
        draw.choice(script.vowels) + draw.choice(script.consonants)
        for _ in range(max(1, attempt))
    )
    return (
        draw.choice(script.consonants)
        + syllables
        + draw.choice(matching_suffixes or script.endings[kind])
    )


def _format_unchanged(value: str, spelling: str) -> str:
    return value


def _format_with_separators(value: str, spelling: str) -> str:
    characters = iter(value)
    return "".join(
        next(characters) if old.isalnum() else old for old in spelling
    ) + "".join(characters)


def _format_matching_case(value: str, spelling: str) -> str:
    return "".join(
        new.upper() if old.isupper() else new
        for new, old in zip(value, spelling.ljust(len(value)))
    )


def _format_name(value: str, spelling: str) -> str:
    return value.upper() if spelling.isupper() else value.capitalize()


ENTITY_TYPES = {
    "email": EntityType(str.lower, _generate_email, _format_matching_case),
    "phone": EntityType(_keep_alphanumeric, _generate_number, _format_with_separators),
    "social_security": EntityType(
        _keep_alphanumeric, _generate_number, _format_with_separators
    ),
    "card": EntityType(_keep_alphanumeric, _generate_card, _format_with_separators),
    "iban": EntityType(_keep_alphanumeric, _generate_iban, _format_with_separators),
    "ipv4": EntityType(str, _generate_ipv4, _format_unchanged),
    "ipv6": EntityType(
        lambda spelling: ipaddress.ip_address(spelling).compressed,
        _generate_ipv6,
        _format_unchanged,
    ),
    "secret": EntityType(str, _generate_secret, _format_unchanged),
    "female_name": EntityType(
        str.lower, partial(_generate_name, "female_name"), _format_name
    ),
    "male_name": EntityType(
        str.lower, partial(_generate_name, "male_name"), _format_name
    ),
    "family_name": EntityType(
        str.lower, partial(_generate_name, "family_name"), _format_name
    ),
}


def _compile_entity_pattern(
    prefix: str, entity: str, suffix: str = r"(?!\w)"
) -> re.Pattern:
    return re.compile(f"{prefix}(?P<entity>{entity}){suffix}")


# Each entry is (entity type, pattern, validator). Phone number entities exclude the country code.
_RECOGNISERS = [
    (
        "email",
        _compile_entity_pattern(
            r"(?<!\w)", r"\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}"
        ),
        bool,
    ),
    (
        "secret",
        _compile_entity_pattern(
            r"\b",
            r"(?:AKIA|ASIA)[0-9A-Z]{16}|(?:gh[pousr]_|sk_live_|xox[abps]-)[\w-]{16,}",
        ),
        bool,
    ),
    (
        "secret",
        _compile_entity_pattern(_SECRET_LABEL, r"""[^\s"']{5,}[^\s"'.,;]""", ""),
        lambda secret: not secret.isalpha() and any(map(str.isalnum, secret)),
    ),
    (
        "iban",
        _compile_entity_pattern(
            r"\b", r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9]{1,3})?"
        ),
        lambda iban: _iban_remainder(_keep_alphanumeric(iban)) == 1,
    ),
    (
        "card",
        _compile_entity_pattern(
            r"\b(?<![0-9]\.)",
            r"[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})",
        ),
        lambda card: _luhn_remainder(_keep_alphanumeric(card)) == 0,
    ),
    (
        "social_security",
        _compile_entity_pattern(r"(?<![\w-])", r"[0-8][0-9]{2}-[0-9]{2}-[0-9]{4}"),
        bool,
    ),
    (
        "phone",
        _compile_entity_pattern(
            r"(?<!\w)", r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        ),
        bool,
    ),
    (
        "phone",
        _compile_entity_pattern(r"(?<!\w)\+1[ .-]?", r"[0-9]{3} ?[0-9]{3} ?[0-9]{4}"),
        bool,
    ),
    (
        "phone",
        _compile_entity_pattern(
            r"(?<!\w)\+(?:[2-9][0-9]{0,2}[ .-]|[2-9][0-9])",
            r"[0-9](?:[ -]?[0-9]){6,11}",
        ),
        bool,
    ),
    (
        "ipv4",
        _compile_entity_pattern(
            r"\b(?<![0-9]\.)", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", r"(?!\w|\.[0-9])"
        ),
        _is_ip_address,
    ),
    (
        "ipv6",
        _compile_entity_pattern(
            r"(?<![\w:])", r"[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}"
        ),
        _is_ip_address,
    ),
]
