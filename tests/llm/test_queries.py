"""Tests for the predefined corpus queries against the sample tables."""

import hashlib
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cupel.llm import queries
from cupel.llm.personal_data import PATTERN_KINDS
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm import test_licences, test_personal_data, test_secret_scan


@pytest.fixture(scope="module")
def data_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="module")
def documents(data_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    }


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["near_duplicates", "benchmark_contamination", "exact_duplicates"]
)
def test_queries_match_reference_sql(spark, data_dir, name):
    sql = getattr(queries, f"{name.upper()}_SQL")
    assert (
        assert_matches_sql(getattr(queries, name)(spark, data_dir), sql, data_dir) > 0
    )


def test_toxicity_scores_on_held_out_labels(spark, data_dir, documents):
    scored = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert {i: row.held_out for i, row in scored.items()} == {
        i: zlib.crc32(b"%d" % i) % 3 == 1 for i in documents
    }
    assert all(row.predicted == (row.score >= 0.7) for row in scored.values())
    assert not any(
        scored[int(i)].held_out
        for row in scored.values()
        for i in row.neighbours.split(",")
        if i
    )
    labels = [
        row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
        if scored[row["doc_id"]].held_out
    ]
    confusion = Counter(
        (row["toxic"], scored[row["doc_id"]].predicted) for row in labels
    )
    assert (
        confusion[1, 1] >= 3 * confusion[1, 0]
        and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )


def test_language_prediction_accuracy_on_held_out_documents(spark, data_dir, documents):
    actual = queries.language_predictions(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        i: zlib.crc32(b"%d" % i) % 4 == 2 for i in documents
    }
    assert (
        np.mean(
            [
                row.lang_pred == documents[row.doc_id]["lang"]
                for row in actual
                if row.held_out
            ]
        )
        > 0.97
    )


def test_secret_findings_match_reference(spark, data_dir, documents):
    expected = []
    for doc_id, row in documents.items():
        spans = test_secret_scan.reference_secret_spans(row["text"])
        expected.append(
            (doc_id, *map(spans.count, ("assign", "access", "hex")), digest(spans))
        )
    assert_rows(queries.secret_findings(spark, data_dir).drop("spans"), expected)


def test_pii_findings_match_reference_without_context_false_positives(
    spark, data_dir, documents
):
    expected = []
    for doc_id, row in documents.items():
        matches = sorted(
            test_personal_data.reference_pii_spans(row["text"]),
            key=lambda span: span[0],
        )
        spans = ",".join(f"{kind}:{start}:{end}" for start, end, kind in matches)
        expected.append(
            (doc_id, *map(spans.count, PATTERN_KINDS), digest(spans), spans)
        )
    assert_rows(queries.personal_data_findings(spark, data_dir), expected)


def test_licence_findings_match_reference(spark, data_dir, documents):
    expected = []
    for doc_id, row in documents.items():
        n_words, matches = test_licences.reference_licence_matches(row["text"])
        starts = [start for start, _ in matches] or [None]
        labels = sorted({label for _, label in matches})
        expected.append(
            (doc_id, n_words, len(matches), starts[0], starts[-1], ",".join(labels))
        )
    actual = queries.licence_findings(spark, data_dir).collect()
    assert_rows([row[:6] for row in actual], expected)
    assert {
        ("cc-by", "cc-by,cc-by-nc", 1.0),
        ("", "rights-reserved", 1.0),
        ("", "", 0.0),
    } <= {r[5:] for r in actual}


def test_token_output_matches_reference_tokenizer(spark, data_dir, documents):
    tokenizer = Tokenizer.from_file(str(queries.get_tokenizer_path()))
    expected = []
    start = 0
    for doc_id, row in documents.items():
        ids = [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_rows(queries.token_output(spark, data_dir), expected)


def test_source_mix_follows_source_weights(spark, data_dir, documents):
    sizes = dict(
        queries.source_mix(spark, data_dir).groupBy("source").sum("n_chars").collect()
    )
    assert sum(sizes.values()) == pytest.approx(
        sum(row["n_chars"] for row in documents.values()), rel=0.2
    )
    assert sum(map(sizes.get, queries.SOURCE_WEIGHTS)) / sum(
        sizes.values()
    ) == pytest.approx(9 / 26, rel=0.2)
