"""Tests for secret scanning and redaction. All keys and passwords are synthetic."""

import math
import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from cupel.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from cupel.llm.spans import format_spans, filter_by_kind
from tests.comparing import assert_rows
from tests.helpers import get_physical_plan
from tests.llm.documents import frame, collect_documents, with_edge_case_rows

KEY = "q7Zk2LmX9vBt4RwN8cYp3HsJ6d"
HEX = "9f3c07a1be52d846c19e70b3f5a2"


def reference_secret_spans(text):
    assignment_regex = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    by_kind = [
        [match for match in re.finditer(assignment_regex, text) if len(match[2]) >= 6],
        [match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20],
        [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24],
    ]
    spans = sorted(
        (match.start(), rank, match.end())
        for rank, matches in enumerate(by_kind)
        for match in matches
    )
    return ",".join(
        f"{PATTERN_KINDS[rank]}:{start}:{end}" for start, rank, end in spans
    )


def test_known_secret_formats_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "API_key",
        "PassWd",
        "toKen",
        "=",
        ": ",
        " = '",
        '"',
        " ",
        "\n",
        "\U0001f600",
        "é",
        "abc",
        HEX,
    ]
    parts += ["AKIA", "QWERTY12", HEX[:12]]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(150)]
    texts += [
        "token: token: abcdefg",
        "secret=12345",
        "secret=123456",
        f"é {HEX} " * 700,
        "a" * 50_000,
    ]
    rows = with_edge_case_rows(texts, repeated=f"password={HEX}")
    spans_df = find_secrets(frame(spark, rows)).select(
        "doc_id", format_spans(filter_by_kind("secrets", PATTERN_KINDS))
    )
    assert_rows(
        spans_df,
        [(doc_id, reference_secret_spans(text or "")) for doc_id, text in rows],
    )
    assert "Python" not in get_physical_plan(spans_df)


def test_max_window_entropy_matches_brute_force(spark):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(2)
    texts = [
        "".join(rng.choices("abcdef"[: rng.randint(1, 6)], k=rng.randint(1, 40)))
        for _ in range(200)
    ]
    entropy_df = frame(spark, list(enumerate(texts))).select(
        "text", max_window_entropy(F.col("text"), "abcdef", 8)
    )
    expected = [
        max((entropy(text[i : i + 8]) for i in range(len(text) - 7)), default=None)
        for text in texts
    ]
    assert_rows(entropy_df, zip(texts, expected, strict=True))


def test_high_entropy_strings_are_flagged_unless_allow_listed(spark):
    secrets = [KEY, HEX.upper(), "a" * 200 + KEY, "K7QZ2M4XV9BT3RWN8CYP"]
    allowed = [
        "3f2b8c1e-9a47-4d06-b5e3-7c1d0a9f6e24",
        f"sha384-{KEY}",
        f"{KEY}EXAMPLE",
        string.ascii_letters + "0",
    ]
    non_secrets = [
        "Uncopyrightabledermatoglyphics",
        "90817263549081726354019",
        "ab1" * 20,
        KEY[:19],
    ]
    docs = frame(spark, [(0, f"é {text}.") for text in secrets + allowed + non_secrets])

    def collect_flagged(**options):
        spans = F.inline(filter_by_kind("secrets", ["entropy"]))
        return {
            row.text[row.start : row.end]
            for row in find_secrets(docs, **options).select("text", spans).collect()
        }

    assert collect_flagged() == set(secrets)
    assert collect_flagged(allow_list=[]) >= {*secrets, *allowed[1:]}


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = {
        f'\U0001f600 token = "{HEX}" and {KEY}': '\U0001f600 [SECRET]" and [SECRET]',
        "plain": "plain",
        None: None,
    }
    docs = frame(spark, list(enumerate(texts)))
    assert_rows(
        collect_documents(redact_secrets(docs), docs), enumerate(texts.values())
    )
    assert find_secrets(frame(spark, [])).collect() == []
