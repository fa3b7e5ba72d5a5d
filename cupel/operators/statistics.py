"""Column profiles, percentiles and distribution tests that avoid collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from cupel.functions.columns import named
from cupel.operators.windows import (
    running_frame,
    unbounded_frame,
    with_running_aggregates,
)

# 2^14 HyperLogLog registers give a standard error below 1% using a few kilobytes per column.
_SKETCH_BITS = 14
_PERCENTILE_ACCURACY = 10_000


def column_profile(df: DataFrame) -> DataFrame:
    """Compute row, null, blank and approximate distinct counts for every column in a single scan."""

    def profile_field(field: StructField) -> Column:
        column = named(field.name)
        is_blank = (
            F.ltrim(column) == ""
            if isinstance(field.dataType, StringType)
            else F.lit(False)
        )
        # Hash the values first because the HLL sketch supports few types and ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), _SKETCH_BITS
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(column.isNull()).alias("null_count"),
            F.count_if(is_blank).alias("blank_count"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    return df.agg(F.array(*map(profile_field, df.schema)).alias("columns")).select(
        F.inline("columns")
    )


def heavy_keys(df: DataFrame, key: str, one_in: int = 500) -> DataFrame:
    """Return exact counts for hot keys, which account for at least ``1 / one_in`` of rows with a non-null ``key``."""
    counts_df = (
        df.filter(F.isnotnull(key)).groupBy(key).agg(F.count("*").alias("row_count"))
    )
    with_total_df = counts_df.withColumn(
        "total_rows", counts_df.agg(F.sum("row_count")).scalar()
    )
    return with_total_df.filter(F.col("row_count") * one_in >= F.col("total_rows"))


def approximate_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return an observed value per key and ``percentile``, with a relative rank error of at most about 0.01%."""
    estimates = F.percentile_approx(
        value_col,
        [percentile / 100 for percentile in percentiles],
        _PERCENTILE_ACCURACY,
    ).alias("found")
    estimates_df = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"), estimates)
    )
    exploded_cols = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "found")
    ).alias("percentile", value_col)
    return estimates_df.select(*keys, "row_count", exploded_cols)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``row_count`` and each named percentile per key, using the nearest rank ``ceil(p * n / 100)``.

    Uses a cumulative count over each key's distinct values. Null values are ignored.
    """
    histogram_df = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
    )
    cumulative_df = with_running_aggregates(
        histogram_df,
        keys,
        [value_col],
        lambda window: {
            "up_to": F.sum("copies").over(running_frame(window)),
            "of": F.sum("copies").over(unbounded_frame(window)),
        },
        carry={"copies": F.sum},
    )
    percentile_aggs = (
        F.min(
            F.when(F.col("up_to") * 100 >= F.col("of") * percentile, F.col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("copies").alias("row_count"), *percentile_aggs
    )


def compute_distribution_drift(
    df: DataFrame, period_col: str, next_period: Column, value_col: str
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` between each period's values and the previous period's.

    ``next_period`` evaluates to the period after the row's own. The distance is null when ``previous_count`` is 0.
    """
    period_entries = F.array(
        F.struct(F.col(period_col), F.lit(1).alias("now"), F.lit(0).alias("before")),
        F.struct(
            next_period.alias(period_col),
            F.lit(0).alias("now"),
            F.lit(1).alias("before"),
        ),
    )
    histogram_df = (
        df.dropna(subset=[period_col, value_col])
        .select(value_col, F.inline(period_entries))
        .groupBy(period_col, value_col)
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )

    def compute_cdf_gap(window: WindowSpec) -> dict[str, Column]:
        sums = (F.sum("now"), F.sum("before"))
        current_cdf, previous_cdf = (
            F.try_divide(
                agg.over(running_frame(window)), agg.over(unbounded_frame(window))
            )
            for agg in sums
        )
        return {"gap": F.abs(current_cdf - previous_cdf)}

    return (
        with_running_aggregates(
            histogram_df,
            [period_col],
            [value_col],
            compute_cdf_gap,
            carry={"now": F.sum, "before": F.sum},
        )
        .groupBy(period_col)
        .agg(
            F.sum("now").alias("row_count"),
            F.sum("before").alias("previous_count"),
            F.max("gap").alias("distance"),
        )
        .filter("row_count > 0")
    )
