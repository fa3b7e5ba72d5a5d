"""Small DataFrame helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that holds the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns and block predicate pushdown so that downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expression at every reference. It does not
    push one below a generator, so the columns are produced by a generator that emits exactly one row per input row.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the ``order_by`` columns of each key's maximum row (nulls sort lowest), plus any extra aggregates.

    Partial aggregation keeps one row per key and task before the shuffle, so hot keys do not cause skew.
    """
    extra_aggregates = (aggregate.alias(name) for name, aggregate in aggregates.items())
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("_greatest"), *extra_aggregates
    )
    return max_rows.select(*keys, "_greatest.*", *aggregates)


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces from the given columns. Other whitespace is preserved."""
    return df.withColumns({column: F.trim(column) for column in columns})


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few metrics or log entries, without starting Python workers."""
    parsed = F.from_json(
        F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
