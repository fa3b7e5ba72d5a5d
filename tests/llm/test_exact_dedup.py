"""Tests for exact deduplication."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cupel.llm import exact_dedup
from cupel.llm.exact_dedup import (
    DigestCollisionError,
    drop_exact_duplicates,
    find_exact_duplicates,
    tree_merge,
)
from tests.comparing import assert_rows
from tests.helpers import get_physical_plan
from tests.llm.documents import frame, collect_documents, with_edge_case_rows

ROWS = with_edge_case_rows(
    ["a", "A", "a ", "a", "é", "é", *["a third of all rows"] * 40]
)


def reference_duplicate_groups(select_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for index, doc_id in enumerate(ids):
            yield doc_id, hashlib.sha256(text.encode()).digest(), keep_id, len(
                ids
            ), index == ids.index(keep_id)


def test_keeps_largest_id_per_text(spark):
    assert_rows(
        find_exact_duplicates(frame(spark, ROWS), "largest"),
        reference_duplicate_groups(max),
    )


def test_groups_match_reference_with_short_runs_and_salted_join(spark, strained):
    assert_rows(
        find_exact_duplicates(
            frame(spark, ROWS, partitions=11), fan_in=2, run_length=5
        ),
        reference_duplicate_groups(min),
    )


def test_keeps_one_row_per_text_even_with_identical_rows(spark):
    rows = [
        (3, "a"),
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (2, "c"),
        (5, None),
        (6, ""),
    ]
    docs = frame(spark, rows)
    assert_rows(
        collect_documents(drop_exact_duplicates(docs), docs),
        [(2, "a"), (None, "b"), (2, "c"), (5, None)],
    )


def test_tree_merge_combines_entries_only_when_both_digests_match(spark):
    entries_df = spark.range(64).selectExpr(
        "int(id) AS lane",
        "7L AS digest",
        "id % 2 AS text_key",
        "struct(id) AS best",
        "1 AS group_size",
    )
    merged_df = tree_merge(entries_df, least_lanes=8, fan_in=2)
    assert get_physical_plan(merged_df).count(
        "shufflepartitionidpassthrough"
    ) == 3 and "HashAggregate" not in get_physical_plan(merged_df)
    assert_rows(
        merged_df.select("lane", "text_key", "best.id", "group_size"),
        [(7, 0, 0, 32), (7, 1, 1, 32)],
    )


def test_text_comparison_detects_collision_of_both_digests(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "text_key", lambda: F.lit(b"same"))
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(1))
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(frame(spark, [(1, "a"), (2, "b")]))


def test_handles_empty_input(spark):
    assert (
        find_exact_duplicates(frame(spark, [])).count()
        == drop_exact_duplicates(frame(spark, [])).count()
        == 0
    )
