"""Tests for the corpus pipeline. All documents and insults are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cupel.llm.token_files import read_documents
from tests.comparing import assert_rows
from tests.llm.documents import (
    frame,
    collect_documents,
    generate_text,
    with_edge_case_rows,
)

QUESTION = generate_text("question", 12)
STORY = generate_text("story", 200)
TOXIC = [
    f"{STORY} wrzzt jyyck",
    *(f"wrzzt {generate_text(seed, 30)} jyyck" for seed in range(100, 115)),
]
ROWS = with_edge_case_rows(
    [
        *TOXIC,
        f"{STORY} end",
        STORY.upper(),
        f"{generate_text('leak', 40)} {QUESTION}",
        *(generate_text(n, 40) for n in range(1, 40)),
    ]
)


def tables(spark, directory, rows):
    docs = frame(spark, rows).withColumn(
        "source", F.expr("nullif(concat('src', pmod(doc_id, 4)), 'src3')")
    )
    docs.write.parquet(f"{directory}/documents.parquet")
    labels = spark.range(1, min(50, 1 + len(rows))).selectExpr(
        "id AS doc_id", f"int(id < {len(TOXIC)}) AS toxic"
    )
    labels.write.parquet(f"{directory}/labels.parquet")
    spark.range(1).select(
        F.col("id").alias("item_id"), F.lit(QUESTION).alias("text")
    ).write.parquet(f"{directory}/benchmark.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return tables(spark, tmp_path_factory.mktemp("corpus"), ROWS)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = stage_outputs[name] = spark.read.parquet(f"{data_dir}/{name}")
    return stage_outputs


def test_each_filter_stage_removes_expected_rows(results):
    removed_by_stage = {
        "toxicity": ROWS[: len(TOXIC)],
        "near_duplicates": [
            ROWS[len(TOXIC) + 1],
            (None, "once more"),
            (9005, "once more"),
            ROWS[-1],
        ],
        "decontamination": [ROWS[len(TOXIC) + 2]],
    }
    remaining = Counter(ROWS)
    for name, rows in removed_by_stage.items():
        remaining -= Counter(rows)
        assert Counter(collect_documents(results[name], results["input"])) == remaining


def test_token_files_preserve_shuffled_order_of_mixed_documents(results):
    mixed_df = results["mixing"]
    assert set(collect_documents(mixed_df, results["input"])) <= set(
        collect_documents(results["decontamination"], mixed_df)
    )
    order = (
        mixed_df.orderBy("_metadata.file_name", "_metadata.row_index")
        .select("doc_id")
        .collect()
    )
    assert (
        len(set(order)) < len(order)
        and results["token_output"].orderBy("start").select("doc_id").collect() == order
    )


def test_full_run_matches_staged_run_and_writes_token_files(
    spark, data_dir, results, tmp_path
):
    expected = results["token_output"].collect()
    assert_rows(corpus_pipeline.run(spark, data_dir, str(tmp_path)), expected)
    assert_rows(read_documents(spark, tmp_path), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(spark, tables(spark, tmp_path, []))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.count() == 0
    )
