"""Extract identifiers and their contexts from one text; :mod:`cupel.llm.personal_data` scores them across a corpus."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import xxhash

# Patterns for well-formed personal data. They avoid backtracking, so matching is linear in the text length.
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Other candidate identifiers: groups of digits, or a token containing a digit or an at sign.
_CANDIDATE = re.compile(
    r"(?<![\w@])(?<![\w@][./-])"
    r"(?:[+(]?+[0-9]++(?:[ ()./-]{1,2}+[0-9]++(?![\w@]))*+|(?=(?:[^\W0-9]++[./-]?+)*+[0-9@]))"
    r"(?:[./-]?+[\w@]++)*+"
)
_MIN_CANDIDATE_LENGTH = 5
_TOKEN = re.compile(r"\w+|[^\w\s]")
_DIGITS = re.compile(r"[0-9]+")
_IGNORED_CHARACTERS = re.compile(r"[^\w@]")
_CONTEXT_CHARACTERS = 48


class Mention(NamedTuple):
    """A candidate identifier span. ``kind`` is set only for well-formed personal data."""

    start: int
    end: int
    kind: str | None
    instance: int
    patterns: list[str]


def hash_identifier(value: str) -> int:
    """Hash a normalised identifier, so that formatting variants match and the raw value need not be stored."""
    return (
        xxhash.xxh3_64_intdigest(_IGNORED_CHARACTERS.sub("", value).lower().encode())
        - 2**63
    )


def mentions(text: str) -> list[Mention]:
    """Return all well-formed spans, plus any other candidates that do not overlap them."""
    spans = sorted(well_formed(text))
    starts = [start for start, _, _ in spans]
    max_ends = [0, *accumulate((end for _, end, _ in spans), max)]
    for match in _CANDIDATE.finditer(text):
        if (
            len(match[0]) >= _MIN_CANDIDATE_LENGTH
            and max_ends[bisect_left(starts, match.end())] <= match.start()
        ):
            spans.append((*match.span(), None))
    return [
        Mention(
            start,
            end,
            kind,
            hash_identifier(text[start:end]),
            _extract_context_patterns(text, start, end),
        )
        for start, end, kind in spans
    ]


def well_formed(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield the start, end and kind of every email address, IPv4 address, card number and international phone number.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped without retrying a
    shorter one.
    """
    prev_end = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        prefix = text[
            max(
                prev_end, text.rfind("@", prev_end, domain.start()) + 1
            ) : domain.start()
        ]
        if local_part_length := _EMAIL_NAME.match(prefix[::-1]).end():
            yield domain.start() - local_part_length, domain.end(), "email"
            prev_end = domain.end()
    for match in _IP.finditer(text):
        if all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in match[0].split(".")
        ):
            yield *match.span(), "ip"
    for match in _CARD.finditer(text):
        if (
            len(match[0]) >= 12
            and 12 <= len(digits := _extract_digits(match[0])) <= 19
            and _passes_luhn(digits)
        ):
            yield *match.span(), "card"
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield *match.span(), "phone"


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return patterns of a span placeholder with one to three tokens before it, one on each side, or two after it."""

    def tokenize(snippet: str) -> list[str]:
        return _TOKEN.findall(_DIGITS.sub("0", snippet.lower()))

    value = text[start:end]
    placeholder = (
        "<address>"
        if "@" in value
        else "<code>" if any(map(str.isalpha, value)) else "<number>"
    )
    before = tokenize(text[max(0, start - _CONTEXT_CHARACTERS) : start])
    after = tokenize(text[end : end + _CONTEXT_CHARACTERS])
    contexts = [
        *((before[-count:], []) for count in (1, 2, 3)),
        (before[-1:], after[:1]),
        ([], after[:2]),
    ]
    word_contexts = (
        context
        for context in contexts
        if any(token.isalpha() for side in context for token in side)
    )
    return sorted(
        {" ".join([*left, placeholder, *right]) for left, right in word_contexts}
    )
