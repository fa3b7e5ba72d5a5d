"""Tests for benchmark decontamination."""

import re

import pytest

from cupel.llm.decontamination import (
    detect_contamination,
    remove_contaminated_spans,
    drop_contaminated,
)
from cupel.session import BROADCAST_BYTES
from tests.comparing import assert_rows
from tests.helpers import STRESS_SETTINGS, get_physical_plan, settings
from tests.llm.documents import (
    frame,
    collect_documents,
    tokenize_words,
    generate_text,
    with_edge_case_rows,
)

QUESTION = generate_text("question", 25).split()
ITEMS = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[12:])),
    (3, "Où est École?"),
    (4, "again again"),
    (None, "nameless item"),
    (5, None),
    (6, "?!"),
]
ROWS = with_edge_case_rows(
    [
        f"{generate_text(1, 30)} {', '.join(QUESTION).upper()}. {generate_text(2, 30)}",
        " ".join(QUESTION[:10]),
        " ".join(QUESTION[:9]),
        " ".join([*QUESTION[:11], "gap", *QUESTION[11:]]),
        "où EST École",
        "où est école",
        "again again again, and again",
        "a nameless_item",
        " ".join(QUESTION * 300),
    ],
    repeated="again again",
)


def reference_contamination(text):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in ITEMS:
        item_words = tokenize_words(item_text)
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) - ngram_size + 1 if ngram_size else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(matched_id) for matched_id in matched_ids - {None}),
    )


@pytest.fixture(scope="module")
def benchmark(spark):
    return frame(spark, ITEMS).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    "limits",
    [{}, {**STRESS_SETTINGS, BROADCAST_BYTES: "48"}],
    ids=["hash set", "bloom filter"],
)
def test_contamination_matches_brute_force_search(spark, benchmark, limits):
    with settings(spark, limits):
        result_df = detect_contamination(frame(spark, ROWS), benchmark).select(
            "doc_id", "n_words", "n_hit", "items"
        )
        assert_rows(
            result_df,
            [(doc_id, *reference_contamination(text)) for doc_id, text in ROWS],
        )
    assert "Python" not in get_physical_plan(result_df)


def test_tokenizer_classifies_characters_without_slow_regex_ranges(spark, benchmark):
    # Synthetic data: each kind of character, including control characters, between the words of a benchmark item.
    rows = [
        (code_point, f"AGAIN{chr(code_point)}again")
        for code_point in (*range(0x180), 0x2028, 0x212A, 0x1F600)
    ]
    result_df = detect_contamination(frame(spark, rows), benchmark).select(
        "doc_id", "n_words", "n_hit", "items"
    )
    assert_rows(
        result_df, [(doc_id, *reference_contamination(text)) for doc_id, text in rows]
    )
    char_classes = re.findall(r"\[\^(.+?)\]\+", get_physical_plan(result_df))
    assert char_classes
    assert not any("-" in char_class for char_class in char_classes)


def test_drops_contaminated_documents(spark, benchmark):
    docs = frame(spark, ROWS)
    clean_rows = [row for row in ROWS if not reference_contamination(row[1])[1]]
    assert_rows(collect_documents(drop_contaminated(docs, benchmark), docs), clean_rows)


def test_removes_only_contaminated_spans(spark, benchmark):
    expected_by_text = {
        f"- Before: {' '.join(QUESTION)}! Between, AGAIN-again. After.": "- Before: Between, After.",
        "again again": "",
        " Again, untouched. ": " Again, untouched. ",
        None: None,
    }
    docs = frame(spark, list(enumerate(expected_by_text)))
    assert_rows(
        collect_documents(remove_contaminated_spans(docs, benchmark), docs),
        enumerate(expected_by_text.values()),
    )


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert detect_contamination(frame(spark, []), benchmark).count() == 0
    assert drop_contaminated(frame(spark, ROWS), benchmark.limit(0)).count() == len(
        ROWS
    )
