"""Tests for the n-gram Jaccard similarity join."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm import incidence
from cupel.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.comparing import assert_rows
from tests.llm.documents import (
    lowercase_ascii,
    frame,
    collect_documents,
    generate_text,
    with_edge_case_rows,
)


def generate_variants(seed, num_variants, num_words, max_edits):
    rng = random.Random(seed)
    base_words = generate_text(seed, num_words).split()
    for _ in range(num_variants):
        variant = base_words[: num_words - rng.randint(0, 3)]
        for _ in range(rng.randint(0, max_edits)):
            variant[rng.randrange(len(variant))] = rng.choice(["x", "y"])
        yield " ".join(variant)


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


TEXTS = [
    *generate_variants(1, 50, 70, 2),
    *generate_variants(2, 6, 300, 9),
    *(make_numbered_words(start, start + 40) for start in range(100, 160, 2)),
    *(f"{generate_text(3, 80)} number{suffix}" for suffix in range(8)),
    *(f"{make_numbered_words(500, 523)} a{suffix} b{suffix}" for suffix in range(3)),
    *(f"{make_numbered_words(600, 623)} a{suffix} b{suffix}" for suffix in range(3)),
    make_numbered_words(600, 623),
    *(f"{generate_text(4, 50)} {generate_text(seed, 50)}" for seed in range(10, 16)),
    *[
        "Two Words",
        "two\twords ",
        "two words É",
        "two words é",
        "two words",
        "la " * 9,
        "la " * 30,
    ],
]
ROWS = with_edge_case_rows(TEXTS)


def reference_similar_pairs(rows, ngram_size, threshold):
    ngram_sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))
        ngram_sets.append(
            {
                tuple(words[i : i + ngram_size])
                for i in range(max(len(words) - ngram_size + 1, bool(words)))
            }
        )
    similarities = {}
    for left, right in combinations(range(len(rows)), 2):
        if overlap := len(ngram_sets[left] & ngram_sets[right]):
            similarities[left, right] = Fraction(
                overlap, len(ngram_sets[left]) + len(ngram_sets[right]) - overlap
            )
    return ngram_sets, {
        pair: score
        for pair, score in similarities.items()
        if score >= Fraction(str(threshold))
    }


def reference_clusters(rows, ngram_size, threshold):
    ngram_sets, edges = reference_similar_pairs(rows, ngram_size, threshold)
    components = {index: {index} for index in range(len(rows))}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    for index, (doc_id, _) in enumerate(rows):
        keep_index = min(
            components[index],
            key=lambda member: (rows[member][0] is None, rows[member][0], member),
        )
        yield doc_id, len(ngram_sets[index]), rows[keep_index][0], len(
            components[index]
        ), index == keep_index


def test_groups_match_all_pairs_comparison(spark):
    join, (_, edges) = JaccardJoin(
        frame(spark, ROWS), 4, 0.85
    ), reference_similar_pairs(ROWS, 4, 0.85)
    assert_rows(join.groups().drop("text_key"), reference_clusters(ROWS, 4, 0.85))
    assert_rows(
        join.link_counts(),
        [
            (row[0], sum(index in pair for pair in edges))
            for index, row in enumerate(ROWS)
        ],
    )


def test_groups_match_reference_with_small_blocks_and_salted_joins(spark, strained):
    join = JaccardJoin(frame(spark, ROWS), block_bytes=40_000, block_side=28)
    assert_rows(join.groups().drop("text_key"), reference_clusters(ROWS, 5, 0.8))


def test_dense_cluster_is_exact_without_evaluating_all_tiles(spark, monkeypatch):
    rows = list(enumerate(generate_variants(5, 400, 70, 2)))
    tile_counts = []
    original_links = JaccardJoin._links
    monkeypatch.setattr(
        JaccardJoin,
        "_links",
        lambda join, tiles: tile_counts.append(tiles.count().count())
        or original_links(join, tiles),
    )
    join = JaccardJoin(frame(spark, rows), 4, 0.8, block_side=16)
    assert_rows(join.groups().drop("text_key"), reference_clusters(rows, 4, 0.8))
    assert (
        len(tile_counts) == 2
        and sum(tile_counts) < join._all_tiles().count().count() / 2
    )


def test_class_pairs_cover_all_document_pairs_at_or_above_threshold(spark):
    rows = list(
        enumerate(
            [
                make_numbered_words(0, 20),
                make_numbered_words(0, 23),
                make_numbered_words(0, 24),
                *TEXTS,
            ]
        )
    )
    join = JaccardJoin(frame(spark, rows), 4, 0.85)
    class_by_id = dict(join.members().collect())
    similarities = {
        (row.left_class, row.right_class): row.similarity
        for row in join.pairs().collect()
    }
    actual = {
        pair: similarities.get(tuple(sorted(map(class_by_id.get, pair))))
        for pair in combinations(range(len(rows)), 2)
    }
    expected = {
        pair: float(score)
        for pair, score in reference_similar_pairs(rows, 4, 0.85)[1].items()
    }
    assert {pair: score for pair, score in actual.items() if score} == pytest.approx(
        expected
    )
    assert actual[0, 1] == 0.85 and actual[0, 2] is None


def test_keeps_one_document_per_group(spark):
    rows = with_edge_case_rows(TEXTS[50:])
    docs = frame(spark, rows)
    expected = [
        row
        for row, group in zip(rows, reference_clusters(rows, 5, 0.8), strict=True)
        if group[-1]
    ]
    assert_rows(collect_documents(drop_near_duplicates(docs), docs), expected)


def test_sparse_matrix_product_matches_dense_product(monkeypatch):
    monkeypatch.setattr(incidence, "_PANEL_CELLS", 1000)
    monkeypatch.setattr(incidence, "_EXPANDED_ENTRIES", 50)
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((num_rows, 400)) < np.linspace(0, 1, 400) ** 6
        for num_rows in (90, 120)
    )
    sparse_matrices = (
        pa.array(list(map(np.flatnonzero, matrix)), pa.list_(pa.int64()))
        for matrix in (left, right)
    )
    assert np.array_equal(
        incidence.count_overlaps(*sparse_matrices),
        left.astype(int) @ right.T.astype(int),
    )


def test_handles_empty_input(spark):
    assert JaccardJoin(frame(spark, [])).groups().count() == 0
