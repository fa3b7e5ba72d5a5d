"""Queries that run each operator on a directory of Parquet tables with production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and ``benchmark``
(item_id, text). Where all or part of a result can be expressed in SQL, the equivalent DuckDB SQL follows the query.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm import (
    decontamination,
    exact_dedup,
    jaccard,
    language,
    licences,
    mixing,
    personal_data,
    secret_scan,
    token_files,
    toxicity,
)
from cupel.llm.licence_templates import FAMILY_NAMES, TEMPLATES
from cupel.llm.spans import format_spans, filter_by_kind
from cupel.sources.archive import read_raw
from cupel.sources.scratch import new_scratch_folder

END_ID = 0

# The training mix: three upweighted sources, with equal weight for each of the others.
SOURCE_WEIGHTS = {"src0": 4.0, "src1": 3.0, "src2": 2.0}
OTHER_SOURCE_WEIGHT = 1.0


def get_tokenizer_path() -> Path:
    """Return the production tokenizer's path, in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its size, at a Jaccard threshold of 0.85 on 4-word shingles."""
    groups = jaccard.JaccardJoin(
        read_raw(spark, data_dir, "documents"), width=4, threshold=0.85
    ).groups()
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS MATERIALIZED (
    SELECT doc, doc_id, list_distinct([
        array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2)) IF len(words) > 0
    ]) AS shingles FROM worded),
entries AS MATERIALIZED (SELECT doc, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc, b.doc AS other FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.doc <> b.doc
    GROUP BY a.doc, b.doc, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc, doc AS origin, doc_id FROM sets
    UNION SELECT links.other, origin, reached.doc_id FROM reached JOIN links USING (doc))
SELECT doc_id, len(shingles) AS n_shingles, component_id, group_size
FROM sets JOIN (SELECT doc, min(doc_id) AS component_id, count(*) AS group_size FROM reached GROUP BY doc) USING (doc)
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, with a third of the labels held out from training."""
    docs = read_raw(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = toxicity.fit_toxicity(
        docs, read_raw(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.array_join("toxicity.cues", ",").alias("cues"),
        F.array_join(
            F.col("toxicity.neighbours.doc_id").cast("array<string>"), ","
        ).alias("neighbours"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by known pattern, a digest of those spans, and all detected spans."""
    annotated = secret_scan.find_secrets(read_raw(spark, data_dir, "documents"))
    return annotated.select(
        "doc_id", *_span_report_columns("secrets", secret_scan.PATTERN_KINDS)
    )


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files in id order, then read back each document's position, length and checksum."""
    output_dir = new_scratch_folder(spark).path
    token_files.write_token_files(
        read_raw(spark, data_dir, "documents"),
        output_dir,
        get_tokenizer_path(),
        end_id=END_ID,
    )
    return token_files.read_documents(spark, output_dir)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by a benchmark 10-gram, and which items match."""
    docs, benchmark = (
        read_raw(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT row_number() OVER () AS doc, doc_id, text FROM documents
          UNION ALL BY NAME SELECT item_id::VARCHAR AS item, text FROM benchmark)),
windows AS (
    SELECT item, least(len(words), 10) AS size, array_to_string(words[i:i + 9], ' ') AS passage
    FROM texts, unnest(range(1, greatest(len(words) - 8, 2))) AS starts(i) WHERE doc IS NULL AND len(words) > 0),
scanned AS (
    SELECT doc, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM texts, (SELECT DISTINCT size FROM windows) WHERE doc IS NOT NULL),
hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT doc, item, unnest(range(start, start + size)) AS word FROM scanned JOIN windows USING (size, passage))
    GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc) WHERE texts.doc IS NOT NULL
"""


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's well-formed identifier counts by kind, a digest of those spans, and all detected spans."""
    docs = read_raw(spark, data_dir, "documents")
    annotated = personal_data.extract_personal_data(docs).annotate(docs)
    return annotated.select(
        "doc_id", *_span_report_columns("personal_data", personal_data.PATTERN_KINDS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled corpus of about the same size, resampled to the target source weights."""
    docs = read_raw(spark, data_dir, "documents")
    return mixing.mix_sources(
        docs, SOURCE_WEIGHTS, default_weight=OTHER_SOURCE_WEIGHT, with_details=True
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family match positions, all matched labels, and the best match score."""

    def format_labels(match_array: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(match_array["label"])), ",")

    matches = F.col("licences.matches")
    family_matches = F.filter(
        matches,
        lambda match: match["template"].isin(*map(TEMPLATES.index, FAMILY_NAMES)),
    )
    return licences.scan_licences(read_raw(spark, data_dir, "documents")).select(
        "doc_id",
        "licences.n_words",
        F.size(family_matches).cast("bigint").alias("n_base"),
        F.array_min(family_matches["start"]).alias("first_word"),
        F.array_max(family_matches["start"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, with a quarter of the documents held out from training."""
    docs = read_raw(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    groups = exact_dedup.find_exact_duplicates(
        read_raw(spark, data_dir, "documents"), keep="largest"
    )
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("text_key")).alias("text_sha256"),
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the id's CRC32 modulo ``of`` equals ``fold``. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _span_report_columns(spans_col: str, pattern_kinds: Sequence[str]) -> list[Column]:
    """Build columns for the per-kind counts and digest of fixed-pattern spans, plus the list of all spans."""
    counts = (
        F.size(filter_by_kind(spans_col, [kind])).cast("bigint").alias(f"n_{kind}")
        for kind in pattern_kinds
    )
    digest = F.sha2(format_spans(filter_by_kind(spans_col, pattern_kinds)), 256)
    return [
        *counts,
        digest.alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    ]
