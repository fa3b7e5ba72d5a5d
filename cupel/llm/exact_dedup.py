"""Exact deduplication by tree-merging sorted runs of digests, using only built-in Spark functions.

Input digests are sorted into one run per logical partition (the ``lane`` column). Each digest is routed to its target
partition along a binomial tree: every round replaces one digit of the partition id with the target's digit, so a
partition only exchanges and merges runs with the few peers that differ in that digit. Different digests have different
tree roots, so partitions stay balanced through the last round, and a text costs at most one entry per partition
however many duplicates it has.

Runs are ordered by a 64-bit digest. At every level, entries are merged only if their SHA-256 also matches.
"""

from __future__ import annotations

import math
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.errors import CupelError
from cupel.llm.corpus import (
    filter_duplicates,
    estimate_num_partitions,
    text_key,
    text_or_empty,
)
from cupel.operators.joins import lookup_join
from cupel.sources.scratch import MaterializedResult, store

KeepStrategy = Literal["smallest", "largest"]

_RUN_ORDER = ("lane", "digest", "text_key")


class DigestCollisionError(CupelError):
    """Raised when different texts have the same digests."""


def find_exact_duplicates(
    docs: DataFrame,
    keep: KeepStrategy = "smallest",
    *,
    fan_in: int = 4,
    run_length: int = 2_000_000,
    compare_texts: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``text_key`` (SHA-256), ``keep_id``, ``group_size`` and ``kept`` for each document.

    Exactly one row per distinct text is marked ``kept``: the one with the smallest or largest id, depending on
    ``keep``. Null ids rank last, and only one of several identical rows is kept. Null and empty texts form one group.

    Each round merges up to ``fan_in`` runs of about ``run_length`` entries. If ``compare_texts`` is set, the texts in
    each group are then compared byte for byte, which requires a second scan.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    digests = store(
        docs.select(
            "doc_id", *_digest_columns(), F.spark_partition_id().alias("lane")
        ).withColumn("row", F.monotonically_increasing_id())
    )
    rank = F.col("doc_id") if keep == "smallest" else F.bitwise_not("doc_id")
    entries = digests.frame.withColumns(
        {
            "best": F.struct(F.isnull("doc_id"), rank.alias("rank"), "row", "doc_id"),
            "group_size": F.lit(1),
        }
    )
    merged = tree_merge(
        entries,
        estimate_num_partitions(docs.sparkSession, digests.rows, run_length),
        fan_in,
    )
    duplicate_groups = store(
        merged.filter("group_size > 1").selectExpr(
            "digest",
            "text_key",
            "group_size",
            "best.doc_id AS keep_id",
            "best.row AS keep_row",
        )
    )
    if compare_texts and duplicate_groups.rows:
        _check_digest_collisions(docs, duplicate_groups)
    is_unique = F.isnull("group_size")
    return lookup_join(digests.frame, duplicate_groups, ["digest", "text_key"]).select(
        "doc_id",
        "text_key",
        F.when(is_unique, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("row") == F.col("keep_row"))).alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Deduplicate documents by text, keeping the row selected by :func:`find_exact_duplicates`."""
    return filter_duplicates(
        docs, find_exact_duplicates(docs, keep).filter("group_size > 1")
    )


def tree_merge(entries: DataFrame, least_lanes: int, fan_in: int) -> DataFrame:
    """Aggregate to one row per ``digest`` and ``text_key``, with the minimum ``best`` and total ``group_size``."""
    num_rounds = max(1, math.ceil(math.log(least_lanes, fan_in)))
    radix = next(
        base for base in range(2, fan_in + 1) if base**num_rounds >= least_lanes
    )
    num_partitions = radix**num_rounds

    def get_place_value(col_name: str, position: int) -> Column:
        return F.pmod(col_name, F.lit(radix ** (position + 1))) - F.pmod(
            col_name, F.lit(radix**position)
        )

    runs = _merge(entries.withColumn("lane", F.col("lane") % num_partitions))
    # Start with the most significant digit, which rebalances immediately if only the first few partitions have data.
    for position in reversed(range(num_rounds)):
        next_partition = (
            F.col("lane")
            - get_place_value("lane", position)
            + get_place_value("digest", position)
        ).cast("int")
        runs = _merge(
            runs.withColumn("lane", next_partition).repartitionById(
                num_partitions, "lane"
            )
        )
    return runs


def _digest_columns() -> list[Column]:
    return [F.xxhash64(text_or_empty()).alias("digest"), text_key().alias("text_key")]


def _merge(runs: DataFrame) -> DataFrame:
    """Merge entries by key. ``min`` on a struct is a sort-based aggregate, which streams sorted runs and can spill."""
    return runs.groupBy(*_RUN_ORDER).agg(
        F.min("best").alias("best"), F.sum("group_size").alias("group_size")
    )


def _check_digest_collisions(
    docs: DataFrame, duplicate_groups: MaterializedResult
) -> None:
    """Raise if a duplicate group contains different texts. Each task shuffles a group's text only once."""
    texts = docs.select(*_digest_columns(), text_or_empty().alias("text"))
    duplicates = lookup_join(
        texts, duplicate_groups, ["digest", "text_key"], "left_semi"
    )
    if duplicates.distinct().count() != duplicate_groups.rows:
        raise DigestCollisionError(
            "a group of copies holds different texts, or the documents changed while being read"
        )
