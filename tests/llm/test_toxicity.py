"""Tests for toxicity scoring. All insults are synthetic."""

import random
from dataclasses import replace

import numpy as np
import pytest

from cupel.llm import block_max
from cupel.llm.block_max import BlockMaxIndex
from cupel.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.comparing import assert_rows
from tests.llm.documents import (
    frame,
    collect_documents,
    generate_text,
    with_edge_case_rows,
)

INSULTS = ["wrzzt", "Qwxxl", "jyyck", "snorkwit", "SNORKFACE"]


def text_of(number):
    rng = random.Random(number)
    words = generate_text(number, 20 + number % 50).split()
    for insult in rng.sample(INSULTS, 3) if number % 5 == 0 else []:
        words.insert(rng.randrange(len(words)), f"“{insult}”!")
    return " ".join(words)


ROWS = with_edge_case_rows(list(map(text_of, range(300))), repeated="wrzzt jyyck")


def build_index(matrix, **options):
    rows, terms = np.nonzero(matrix)
    return BlockMaxIndex(
        np.count_nonzero(matrix, axis=1),
        terms,
        matrix[rows, terms],
        matrix.shape[1],
        **options,
    )


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(0, 0), (1, None), (None, 1), (9000, 0), (7777, 1)]
    rows = [*((doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)), *edge_cases]
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark, labels):
    return fit_toxicity(frame(spark, ROWS), labels, max_examples=120)


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_index_returns_exact_top_k_and_breaks_ties_by_vector_id(k):
    rng = np.random.default_rng(k)
    matrix, queries = (
        rng.integers(1, 4, (n_rows, 30)) * (rng.random((n_rows, 30)) < 0.12) / 4
        for n_rows in (500, 80)
    )
    index = build_index(matrix, block_size=8)
    for query in queries:
        scores = matrix @ query
        expected_ids = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        actual_ids, actual_scores = index.nearest(
            np.flatnonzero(query), query[query > 0], k
        )
        assert (
            actual_ids.tolist() == expected_ids.tolist()
            and actual_scores.tolist() == scores[expected_ids].tolist()
        )


def test_index_prunes_blocks_that_cannot_contain_a_neighbour(monkeypatch):
    index = build_index(np.linspace(0.1, 1, 6400)[:, None])
    reads = []
    ranges = block_max.ranges
    monkeypatch.setattr(
        block_max,
        "ranges",
        lambda starts, counts: reads.append(counts.sum()) or ranges(starts, counts),
    )
    assert index.nearest(np.array([0]), np.ones(1), 3)[0].tolist() == [6399, 6398, 6397]
    assert sum(reads) < 500


def test_classifies_held_out_texts_and_reports_cues_and_neighbours(spark, model):
    scored = (
        score_toxicity(frame(spark, ROWS), model)
        .select("doc_id", "text", "toxicity.*")
        .collect()
    )
    assert_rows([row[:2] for row in scored], ROWS)
    for row in (row for row in scored if row.doc_id in range(200, 300)):
        is_toxic = row.doc_id % 5 == 0
        assert (0.9 < row.score < 1) if is_toxic else (0 < row.score < 0.1)
        assert {insult.lower() for insult in INSULTS if insult in row.text} <= set(
            row.cues
        )
        assert len(row.neighbours) == 10 and row.neighbours[0].toxic == is_toxic == (
            row.neighbours[0].doc_id % 5 == 0
        )
    rows_without_words = [row for row in scored if row.doc_id in (9000, 9001, 9002)]
    assert all(
        row.score == min(other.score for other in scored) and not row.neighbours
        for row in rows_without_words
    )


def test_downsampling_keeps_all_minority_class_examples(model):
    assert model.toxic.sum() == 40 and len(model.toxic) in (119, 120)


def test_drop_toxic_removes_only_toxic_documents(spark, model):
    docs = frame(spark, ROWS)
    expected = [
        (doc_id, text)
        for doc_id, text in ROWS
        if not any(insult in (text or "") for insult in INSULTS)
    ]
    assert_rows(collect_documents(drop_toxic(docs, model), docs), expected)


@pytest.mark.parametrize("usable", ["false", "toxic = 0"])
def test_drops_nothing_without_toxic_training_examples(spark, labels, usable):
    docs = frame(spark, ROWS[:20])
    model = fit_toxicity(docs, labels.filter(usable))
    assert (
        drop_toxic(docs, model).count() == 20
        and score_toxicity(frame(spark, []), model).collect() == []
    )


def test_keeps_texts_without_words_when_model_flags_all_others(spark, model):
    docs = frame(spark, [(1, None), (2, ""), (3, " ?! "), (4, "harmless")])
    filtered_df = drop_toxic(docs, replace(model, slope=0.0, intercept=5.0))
    assert_rows(collect_documents(filtered_df, docs), [(1, None), (2, ""), (3, " ?! ")])
