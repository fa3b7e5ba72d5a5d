"""Finding credentials by their known forms and by their randomness. Only built-in functions are used, and no shuffle.

Every long run of token characters is a candidate. It belongs to the narrowest character class that holds it, and is
reported if some window of it reaches that class's Shannon entropy, unless the allow-list knows it as harmless. The
window finds a random stretch even behind a long, regular prefix that would drag down the entropy of the whole.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.corpus import text_or_empty
from cupel.llm.spans import as_spans, let, matches, redact_spans


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet, and the entropy in bits per character from which ``window`` of its characters count as random."""

    alphabet: str
    window: int
    least_entropy: float


# Narrowest first. Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=20, least_entropy=3.0),
    CharacterClass(
        string.digits + string.ascii_uppercase, window=20, least_entropy=3.5
    ),
    CharacterClass(
        string.digits + string.ascii_lowercase, window=20, least_entropy=3.5
    ),
    CharacterClass(
        string.digits + string.ascii_letters + "+/_-", window=20, least_entropy=3.75
    ),
)

# Candidates that look random and are public. A pattern may match anywhere in the candidate.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # subresource integrity hashes
    r"^(iVBORw0KGgo|R0lGOD|/9j/)",  # PNG, GIF and JPEG images in base64
    r"(?i)example|placeholder|changeme|xxxxxx",  # stand-ins in documentation
    r"(?i)01234567|12345678|abcdefgh",  # alphabets
    r"[a-z]{4}[/_-][a-z]{3,}[/_-][a-z]{3}",  # paths and names made of words
)

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "entropy")

# The known forms: a value assigned to a telling name, a cloud access key id, and a long hexadecimal string.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
_HEX = r"[0-9a-f]{24,}"

# Entropies are summed in whole multiples of this many bits, so that no error builds up along a long candidate.
_FIXED_POINT_UNIT = 2.0**-30


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: the spans of all ``KINDS``, ordered by start and then by kind; empty for a null or empty text.

    Spans of different kinds may overlap. The allow-list suppresses only ``entropy`` spans.
    """
    return docs.withColumn(
        "secrets", secret_spans(text_or_empty(), classes, allow_list)
    )


def redact_secrets(docs: DataFrame, replacement: str = "[SECRET]") -> DataFrame:
    """The documents with ``replacement`` in place of everything that :func:`find_secrets` reports."""
    spans = secret_spans(text_or_empty(), CHARACTER_CLASSES, ALLOW_LIST)
    return docs.withColumn(
        "text",
        let(spans, lambda found: redact_spans(F.col("text"), found, replacement)),
    )


def secret_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    """The spans of :func:`find_secrets` in any column of text without nulls."""
    assignments = F.filter(
        matches(text, _ASSIGNMENT),
        lambda match: F.length(F.regexp_extract(match["value"], _ASSIGNMENT, 2))
        >= _MIN_VALUE_LENGTH,
    )
    found = [assignments, matches(text, _ACCESS_KEY), matches(text, _HEX)]
    if classes:
        found.append(_find_high_entropy_candidates(text, classes, allow_list))
    # The sort is stable, so kinds keep their order where starts tie.
    return F.array_sort(
        F.concat(*map(as_spans, found, KINDS)),
        lambda one, other: one["start"] - other["start"],
    )


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` consecutive characters; null if too short.

    With counts c, a window's entropy is log2(window) - sum(c log2 c) / window. Sliding it changes two counts, so the
    sum is carried along and corrected by two look-ups.
    """
    terms = [
        round(count * math.log2(count) / _FIXED_POINT_UNIT) if count else 0
        for count in range(window + 1)
    ]
    rises = F.lit(
        [0, *(after - before for before, after in zip(terms, terms[1:], strict=False))]
    ).cast("array<bigint>")

    def least_sum(codes: Column) -> Column:
        def slide(state: Column, i: Column) -> Column:
            counts = state["counts"]
            entering = F.get(codes, i)
            leaving = F.get(codes, i - window)
            gained = F.get(rises, F.get(counts, entering) + 1)
            lost = F.coalesce(F.get(rises, F.get(counts, leaving)), F.lit(0))
            sum_ = state["sum"] + gained - lost
            moved = F.struct(
                F.transform(
                    counts,
                    lambda count, code: F.when(code == entering, count + 1)
                    .when(code == leaving, count - 1)
                    .otherwise(count),
                ).alias("counts"),
                sum_.alias("sum"),
                F.when(i >= window - 1, F.least(state["least"], sum_)).alias("least"),
            )
            return F.when(entering == leaving, state).otherwise(moved)

        empty = F.struct(
            F.array_repeat(F.lit(0), len(alphabet)), F.lit(0), F.lit(None)
        ).cast("struct<counts: array<int>, sum: bigint, least: bigint>")
        return F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1),
            empty,
            slide,
            lambda state: state["least"],
        )

    codes = F.transform(
        F.split(candidate, ""),
        lambda character: F.position(character, F.lit(alphabet)) - 1,
    )
    return F.when(
        F.length(candidate) >= window,
        math.log2(window) - let(codes, least_sum) * (_FIXED_POINT_UNIT / window),
    )


def _find_high_entropy_candidates(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    def is_random(match: Column) -> Column:
        value = match["value"]
        # Words and numbers are no keys, however varied their characters.
        verdict = F.when(~(value.rlike("[0-9]") & value.rlike("[^0-9]")), False)
        for pattern in allow_list:
            verdict = verdict.when(value.rlike(pattern), False)
        for each in classes:
            entropy = max_window_entropy(value, each.alphabet, each.window)
            verdict = verdict.when(
                value.rlike(f"^{_build_char_class_regex(each.alphabet)}+$"),
                entropy >= each.least_entropy,
            )
        return verdict

    characters = _build_char_class_regex("".join(each.alphabet for each in classes))
    shortest = min(each.window for each in classes)
    return F.filter(
        matches(text, f"(?<!{characters}){characters}{{{shortest},}}"), is_random
    )


def _build_char_class_regex(alphabet: str) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]"
