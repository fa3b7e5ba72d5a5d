"""Row comparisons within and between tables. Using groupBy makes them null-safe and keeps duplicates cheap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.frames import union_with_label


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated key as ``row_id``, with its ``row_count`` and number of distinct ``versions``."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(F.col(key).alias("row_id"))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("versions"))
        .filter("row_count > 1")
        .withColumn("conflicting", F.col("versions") > 1)
    )


def diff_rows(
    left: DataFrame, right: DataFrame, left_count_column: str, right_count_column: str
) -> DataFrame:
    """Return the distinct rows whose counts differ between two tables, with both counts in the given columns."""
    counts = (
        F.count_if(F.col("_side") == side).alias(side)
        for side in (left_count_column, right_count_column)
    )
    combined = union_with_label(
        "_side", {left_count_column: left, right_count_column: right}
    )
    columns = [name for name in combined.columns if name != "_side"]
    return (
        combined.groupBy(*columns)
        .agg(*counts)
        .filter(F.col(left_count_column) != F.col(right_count_column))
    )
