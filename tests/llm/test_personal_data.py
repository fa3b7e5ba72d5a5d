"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from cupel.llm.mentions import mentions, well_formed
from cupel.llm.personal_data import extract_personal_data
from cupel.llm.spans import format_spans
from tests.comparing import assert_rows
from tests.llm.documents import frame, collect_documents, with_edge_case_rows

LOCAL_PHONE_NUMBERS = [f"020 7946 0{number:03}" for number in range(40)]
ROWS = with_edge_case_rows(
    [
        "\U0001f600 ann@mail.example.org, 192.0.2.7, +4111111111111111 and +378282246310005",
        "Ask for AB-99120, or write 020 7946 0001 down. Total: 4111111111111112",
        "Hotline 0113 496 0999.",
        *(f"Call me on +44 20 7946 0{number:03}." for number in range(100, 300)),
        *(f"Call me on {number}." for number in LOCAL_PHONE_NUMBERS),
        *(f"Hotline {number}." for number in LOCAL_PHONE_NUMBERS),
        *(f"Passport AB-{number}." for number in range(99100, 99121)),
        *(f"Total: {number}." for number in range(50_000, 50_030)),
        *["Copied +1 202 555 0100. Copied 7654321."] * 30,
        "Call me on March3rd.",
    ],
    repeated="bo@mail.example.org",
)


def reference_pii_spans(text):
    def digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def passes_luhn(values):
        return (
            sum(
                sum(divmod(value * (1 + i % 2), 10))
                for i, value in enumerate(reversed(values))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m[0].split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 12 <= len(digits(m)) <= 19 and passes_luhn(digits(m)),
        ),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [
        (*m.span(), kind)
        for kind, (regex, check) in rules.items()
        for m in filter(check, re.finditer(regex, text))
    ]


def collect_discovered_entities(extraction, docs):
    spans = (
        extraction.annotate(docs)
        .select("text", F.inline("personal_data"))
        .filter("kind = 'context'")
        .collect()
    )
    return {(row.text[row.start : row.end], row.entity) for row in spans}


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, ROWS)


@pytest.fixture(scope="module")
def extraction(docs):
    return extract_personal_data(
        docs, {f"ab {number}": "passport" for number in range(99100, 99115)}
    )


def test_well_formed_spans_match_reference_regexes():
    rng, seen_kinds = random.Random(0), set()
    parts = [
        "a",
        "b.c",
        "@",
        ".",
        ".",
        "_",
        "+",
        "-",
        " ",
        "(",
        "1",
        "0255",
        "256",
        "4111",
        "1.2.",
        "é",
        "٣",
    ]
    for _ in range(8000):
        text = "".join(rng.choices(rng.sample(parts, 7), k=25))
        assert list(well_formed(text)) == reference_pii_spans(text), text
        seen_kinds.update(kind for _, _, kind in well_formed(text))
    assert len(seen_kinds) == 4


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1.",
        "1 ",
        "a@",
        "a.",
        "+1",
        "a-",
        "@a.",
        "(1",
        "a@b.c ",
        "1 1a",
        "1  ",
    ],
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    mentions(unit * 20_000 + "1.x @")
    assert time.process_time() - start_time < 5


def test_bootstrapping_discovers_identifiers_from_context_patterns(docs, extraction):
    phones = {(number, "phone") for number in [*LOCAL_PHONE_NUMBERS, "0113 496 0999"]}
    assert collect_discovered_entities(extraction, docs) == phones | {
        (f"AB-{number}", "passport") for number in range(99100, 99121)
    }
    learned_patterns = {row.pattern for row in extraction.patterns.collect()}
    assert {
        "call me on <number>",
        "hotline <number>",
        "passport <code>",
    } <= learned_patterns


def test_single_pass_finds_only_identifiers_in_seed_contexts(docs, strained):
    assert collect_discovered_entities(extract_personal_data(docs, passes=1), docs) == {
        (number, "phone") for number in LOCAL_PHONE_NUMBERS
    }


def test_annotate_uses_code_point_offsets_and_preserves_edge_case_rows(
    docs, extraction
):
    annotated = (
        extraction.annotate(docs)
        .select("doc_id", "text", format_spans("personal_data").alias("spans"))
        .collect()
    )
    assert_rows([row[:2] for row in annotated], ROWS)
    spans = {row.text: row.spans for row in annotated}
    assert spans[ROWS[0][1]] == "email:2:22,ip:24:33,card:36:52,phone:57:73,card:58:73"
    assert (spans[None], spans[""], spans["bo@mail.example.org"]) == (
        "",
        "",
        "email:0:19",
    )


def test_discovered_identifier_is_redacted_in_any_context(docs, extraction):
    texts = dict(collect_documents(extraction.redact(docs, "#"), docs))
    assert (texts[1], texts[9000]) == (
        "Ask for #, or write # down. Total: 4111111111111112",
        None,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        extract_personal_data(frame(spark, [])).annotate(frame(spark, [])).collect()
        == []
    )
