"""Shared helpers for document DataFrames. Only built-in Spark functions are used."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.columns import named, make_unique_name
from cupel.operators.joins import lookup_join
from cupel.sources.scratch import store


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid bytes replaced, since Python and Arrow require valid UTF-8."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def text_key() -> Column:
    """Return the SHA-256 hash of a document's text, which identifies it even when ids are null or duplicated."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a pseudorandom number in [0, 1), so task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(2**53)


def estimate_num_partitions(
    spark: SparkSession, total_size: float, partition_size: float
) -> int:
    """Return the partition count for a target ``partition_size``, but at least enough to keep every core busy."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / partition_size)
    )


def join_findings(
    docs: DataFrame, findings_df: DataFrame, output_col: str
) -> DataFrame:
    """Join ``findings_df`` on ``text_key``, adding its other columns as the struct ``output_col`` (null if unmatched)."""
    join_key = make_unique_name("_text_key", [*docs.columns, output_col])
    findings_struct = F.struct(
        *(column for column in findings_df.columns if column != "text_key")
    )
    lookup_df = findings_df.select(
        F.col("text_key").alias(join_key), findings_struct.alias(output_col)
    )
    return lookup_join(
        docs.drop(output_col).withColumn(join_key, text_key()), lookup_df, [join_key]
    ).drop(join_key)


def filter_duplicates(docs: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Deduplicate documents using ``duplicates_df``, which has each cluster member's ``text_key``, ``doc_id`` and ``kept``.

    Documents not listed there are kept. If several rows share a kept document's id and text, only the row whose JSON
    representation sorts first is kept.
    """
    join_key, status_col = (
        make_unique_name(name, docs.columns) for name in ("_row_key", "_verdict")
    )

    def build_row_key(text_hash: Column) -> Column:
        return F.concat(
            text_hash, F.encode(F.concat_ws("", F.col("doc_id")), "UTF-8")
        ).alias(join_key)

    status_expr = (
        F.when(~F.bool_or("kept"), "dropped")
        .when(F.count("*") > 1, "tied")
        .alias(status_col)
    )
    status_lookup = store(
        duplicates_df.groupBy(build_row_key(F.col("text_key")))
        .agg(status_expr)
        .dropna()
    )
    joined_df = lookup_join(
        docs.select("*", build_row_key(text_key())), status_lookup, [join_key]
    )
    columns = [named(column) for column in docs.columns]
    retained_df = joined_df.filter(F.isnull(status_col)).select(*columns)
    if status_lookup.frame.filter(F.col(status_col) == "tied").isEmpty():
        return retained_df
    first_row = F.min_by(F.struct(*columns), F.to_json(F.struct(*columns))).alias(
        "first"
    )
    return retained_df.union(
        joined_df.filter(F.col(status_col) == "tied")
        .groupBy(join_key)
        .agg(first_row)
        .select("first.*")
    )
