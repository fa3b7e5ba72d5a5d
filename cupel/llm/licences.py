"""Licence detection using a positional index of rare terms.

Each template term is weighted by its IDF in the corpus. A match may miss only a small fraction of a template's weight,
so it must contain one of the template's few rarest terms; only these anchors are used to generate candidates. Each
occurrence gives a candidate start, and the postings of the other terms, rarest first, are intersected with the
candidates at their relative offsets. The remaining candidates must also contain the template's key phrases verbatim.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cupel.llm.batches import (
    NOT_SPACE_OR_PUNCTUATION,
    to_list_array,
    counts_to_offsets,
    apply_text_udf,
    split_words,
)
from cupel.llm.licence_templates import TEMPLATES, Template
from cupel.llm.term_counts import TermCounts, compute_idf

_RESULT_SCHEMA = "struct<n_words: bigint, matches: array<struct<template: int, label: string, start: bigint, score: double>>>"

# A position packs the text index into the high bits and the word index into the low bits, so that proximity checks
# never match across texts.
_WORD_BITS = 40


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_score: float = 0.8,
    slack: int = 6,
) -> DataFrame:
    """Add a ``licences`` struct with the text's ``n_words`` and its ``matches``, ordered by start and then by template.

    Each match has its ``template`` index and ``label``, a zero-based ``start`` word offset, and a ``score``: the
    fraction of the template's weight that matched. A template with key phrases must reach ``min_score``, and its words
    may be shifted by up to ``slack`` positions. A null or empty text has no words and no matches.
    """
    if not templates or not 0 < min_score <= 1 or slack < 0:
        raise ValueError(
            "give a template, a least score above 0 and at most 1, and a slack of at least 0"
        )
    vocabulary = split_words(
        pa.array([template.text for template in templates]), NOT_SPACE_OR_PUNCTUATION
    ).vocabulary
    matchers = [
        _TemplateMatcher(template, vocabulary, min_score, slack)
        for template in templates
    ]
    idf = compute_idf(docs, partial(_count_terms, vocabulary), len(vocabulary))
    labels = pa.array([template.label for template in templates])

    def scan_batch(texts: pa.Array) -> pa.Array:
        postings = _Postings(vocabulary, texts)
        starts, scores = zip(
            *(matcher.find(postings, idf) for matcher in matchers), strict=True
        )
        template_ids = np.repeat(
            np.arange(len(matchers), dtype=np.int32), list(map(len, starts))
        )
        order = np.argsort(np.concatenate(starts), kind="stable")
        text_indices, word_offsets = np.divmod(
            np.concatenate(starts)[order], 1 << _WORD_BITS
        )
        fields = [
            template_ids[order],
            labels.take(template_ids[order]),
            word_offsets,
            np.concatenate(scores)[order],
        ]
        flat_matches = pa.StructArray.from_arrays(
            fields, ["template", "label", "start", "score"]
        )
        matches = to_list_array(
            flat_matches, np.bincount(text_indices, minlength=len(texts))
        )
        return pa.StructArray.from_arrays(
            [postings.word_counts, matches], ["n_words", "matches"]
        )

    return docs.withColumn(
        "licences", apply_text_udf(docs.sparkSession, scan_batch, _RESULT_SCHEMA)
    )


class _Postings:
    """Positional index of the template terms in a batch of texts."""

    def __init__(self, vocabulary: pa.Array, texts: pa.Array):
        words = split_words(texts, NOT_SPACE_OR_PUNCTUATION)
        terms = (
            pc.index_in(words.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        hits = np.flatnonzero(terms >= 0)
        offsets = counts_to_offsets(words.counts)
        self.word_counts = words.counts
        self.terms = terms[hits]
        self.owners = np.searchsorted(offsets, hits, side="right") - 1
        self._positions = ((self.owners << _WORD_BITS) + hits - offsets[self.owners])[
            self.terms.argsort(stable=True)
        ]
        self._firsts = counts_to_offsets(
            np.bincount(self.terms, minlength=len(vocabulary))
        )

    def of(self, term: int) -> np.ndarray:
        """Return the positions of a term in ascending order."""
        return self._positions[self._firsts[term] : self._firsts[term + 1]]

    def of_phrase(self, terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
        """Return the start positions of an exact phrase, intersecting postings from the rarest term first."""
        rarest_offset, *other_offsets = np.argsort(-idf[terms], kind="stable")
        starts = self.of(terms[rarest_offset]) - rarest_offset
        for offset in other_offsets:
            starts = starts[
                _has_nearby_position(self.of(terms[offset]), starts + offset, 0)
            ]
        return starts


class _TemplateMatcher:
    """Matcher for one template, stored as term ids along with the offset and term ids of each key phrase."""

    def __init__(
        self, template: Template, vocabulary: pa.Array, min_score: float, slack: int
    ):
        def to_term_ids(text: str) -> list[int | None]:
            words = split_words(pa.array([text]), NOT_SPACE_OR_PUNCTUATION)
            return pc.index_in(words.vocabulary, vocabulary).take(words.ids).to_pylist()

        terms = to_term_ids(template.text)
        self._terms = np.array(terms)
        self._least_score = min_score
        self._slack = slack
        self._verbatim = not template.key_phrases
        self._phrases = []
        for phrase in map(to_term_ids, template.key_phrases or [template.text]):
            offsets = [
                i
                for i in range(len(terms))
                if phrase and terms[i : i + len(phrase)] == phrase
            ]
            if not offsets:
                raise ValueError(
                    f"a template for {template.label} has no words, or a key phrase that is no part of it"
                )
            self._phrases.append((offsets[0], np.array(phrase)))

    def find(
        self, postings: _Postings, idf: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and scores of the template's matches."""
        if self._verbatim:
            starts = postings.of_phrase(self._terms, idf)
            return starts, np.ones(len(starts))
        weights = idf[self._terms] / idf[self._terms].sum()
        by_rarity = np.argsort(-weights, kind="stable")
        max_penalty = 1 - self._least_score
        anchors = by_rarity[
            : np.searchsorted(np.cumsum(weights[by_rarity]), max_penalty, side="right")
            + 1
        ]
        starts = np.unique(
            np.concatenate(
                [postings.of(self._terms[offset]) - offset for offset in anchors]
            )
        )
        penalties = np.zeros(len(starts))
        for offset in by_rarity:
            if not len(starts):
                return starts, penalties
            penalties += weights[offset] * ~_has_nearby_position(
                postings.of(self._terms[offset]), starts + offset, self._slack
            )
            starts = starts[penalties <= max_penalty]
            penalties = penalties[penalties <= max_penalty]
        for offset, phrase in self._phrases:
            has_phrase = _has_nearby_position(
                postings.of_phrase(phrase, idf), starts + offset, self._slack
            )
            starts = starts[has_phrase]
            penalties = penalties[has_phrase]

        # Deduplicate candidates a few words apart, since they match the same passage. A candidate may start before
        # its text does, so clamp it to the start of the text.
        passage_ids = np.cumsum(np.diff(starts, prepend=starts[:1]) > 2 * self._slack)
        best = np.lexsort((penalties, passage_ids))[
            np.unique(passage_ids, return_index=True)[1]
        ]
        text_starts = ((starts[best] + len(self._terms)) >> _WORD_BITS) << _WORD_BITS
        return np.maximum(starts[best], text_starts), 1 - penalties[best]


def _has_nearby_position(
    positions: np.ndarray, targets: np.ndarray, slack: int
) -> np.ndarray:
    """Return whether each target is within ``slack`` of any of ``positions``, which must be sorted ascending."""
    return np.searchsorted(positions, targets - slack) < np.searchsorted(
        positions, targets + slack, side="right"
    )


def _count_terms(vocabulary: pa.Array, texts: pa.Array) -> TermCounts:
    postings = _Postings(vocabulary, texts)
    return TermCounts.of_occurrences(postings.owners, postings.terms, len(texts))
