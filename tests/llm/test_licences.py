"""Tests for licence detection."""

import random

import pytest

from cupel.llm.licence_templates import FAMILY_NAMES, NOTICES, TEMPLATES, Template
from cupel.llm.licences import scan_licences
from tests.comparing import assert_rows
from tests.llm.documents import (
    frame,
    tokenize_words,
    generate_text,
    with_edge_case_rows,
)


def reference_licence_matches(text):
    words = tokenize_words(text)
    phrases = [
        (tokenize_words(template.text), template.label) for template in FAMILY_NAMES
    ]
    candidates = (
        (i, phrase, label) for i in range(len(words)) for phrase, label in phrases
    )
    return len(words), [
        (i, label)
        for i, phrase, label in candidates
        if words[i : i + len(phrase)] == phrase
    ]


def test_matches_licence_names_as_consecutive_tokens(spark):
    rng = random.Random(0)
    fragments = [
        "GNU general",
        "public",
        "License",
        "license",
        "licenses",
        "Apache",
        "cc",
        "BY",
        "mit",
        "MİT",
        "é",
    ]
    separators = [" ", "-", "\n# ", "_", ""]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(60))
        for _ in range(150)
    ]
    rows = with_edge_case_rows(
        [*texts, "mit", "license", "The GNU General Public License", "cc by " * 5000],
        "MIT license",
    )
    results = (
        scan_licences(frame(spark, rows, partitions=2), FAMILY_NAMES)
        .select("doc_id", "licences.*")
        .collect()
    )
    actual = [
        (row.doc_id, row.n_words, [(match.start, match.label) for match in row.matches])
        for row in results
    ]
    assert_rows(
        actual, [(doc_id, *reference_licence_matches(text)) for doc_id, text in rows]
    )


def test_matches_reworded_notice_only_if_key_phrases_are_intact(spark):
    mit_text = NOTICES[0].text
    reworded = mit_text.replace("this software", "the Cupel program code").replace(
        "sublicense, ", ""
    )
    interleaved = " ".join(
        f"{word} {generate_text(word, 3)}" for word in mit_text.split()
    )
    negative_cases = [
        mit_text.replace("is hereby granted", "is hereby not granted"),
        f"{interleaved} permission is hereby granted without restriction",
        mit_text[:100],
    ]
    texts = [
        *(f"{generate_text(1, 7)}\n * {notice.text}" for notice in NOTICES),
        reworded,
        NOTICES[4].text[3:],
        *negative_cases,
    ]
    results = (
        scan_licences(frame(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    )
    notice_matches = [
        [
            match
            for match in row.licences.matches
            if TEMPLATES[match.template] in NOTICES
        ]
        for row in results
    ]
    for notice, (match,) in zip(NOTICES, notice_matches, strict=False):
        assert (TEMPLATES[match.template], match.label, match.start, match.score) == (
            notice,
            notice.label,
            7,
            1.0,
        )
    (reworded_match,), (truncated_match,), *other_matches = notice_matches[
        len(NOTICES) :
    ]
    assert reworded_match.label == "mit" and 0.8 <= reworded_match.score < 1
    assert (truncated_match.label, truncated_match.start) == (
        "gpl",
        0,
    ) and other_matches == [[], [], []]


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert scan_licences(frame(spark, [])).collect() == []
    for template in (
        Template("x", "?"),
        Template("x", "free for all", ("not for all",)),
    ):
        with pytest.raises(ValueError):
            scan_licences(frame(spark, []), [template])
