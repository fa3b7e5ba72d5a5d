"""Customer and order analytics for consumers of the summary and for threshold tuning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.functions.times import week_start
from cupel.operators.changes import compute_transitions
from cupel.operators.clustering import assign_ntiles, k_means, standardize
from cupel.operators.frames import union_with_label
from cupel.operators.joins import lookup_join
from cupel.operators.statistics import approximate_percentiles, exact_percentiles
from cupel.operators.windows import running_frame
from cupel.plans.retail import (
    CUSTOMER_CHANGES,
    GRAND_TOTAL_TYPE,
    REGION_CITIES,
    UNKNOWN_REGION,
    aggregate_order_totals,
    map_city_to_region,
    fill_missing_totals,
)
from cupel.sources.scratch import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def roll_up(summary: DataFrame) -> DataFrame:
    """Roll up the summary to city, region and total ``grain``. The total row is returned even for empty input."""
    measures = {
        "customers": (F.lit(1), "bigint"),
        "customers_without_orders": (F.expr("int(order_count = 0)"), "bigint"),
        "order_count": (F.col("order_count"), "bigint"),
        "total_amount": (F.col("total_amount"), GRAND_TOTAL_TYPE),
    }
    cities_df = summary.groupBy("region", "city").agg(
        *(total(*measure).alias(name) for name, measure in measures.items())
    )
    sums = [
        total(name, data_type).alias(name) for name, (_, data_type) in measures.items()
    ]
    return union_with_label(
        "grain",
        {
            "city": cities_df,
            "region": cities_df.groupBy("region").agg(*sums),
            "total": cities_df.agg(*sums),
        },
    )


def amount_percentiles(silver_orders: DataFrame) -> DataFrame:
    """Compute approximate order amount percentiles per region and overall (region ``ALL``)."""
    exploded_df = silver_orders.select(
        "amount", F.explode(F.array("region", F.lit("ALL"))).alias("region")
    )
    percentiles_df = approximate_percentiles(
        exploded_df, ["region"], "amount", PERCENTILES
    )
    return percentiles_df.select(
        "region", "percentile", F.col("row_count").alias("order_count"), "amount"
    )


def amount_outliers(
    silver_orders: DataFrame, factor: int = 20, min_orders: int = 5
) -> DataFrame:
    """Return orders above ``factor`` times the customer's exact lower median, considering only positive amounts."""
    orders_df = silver_orders.filter("amount > 0").select(
        "order_id", "customer_id", "amount"
    )
    stats_df = exact_percentiles(
        orders_df, ["customer_id"], "amount", {"usual_amount": 50, "largest": 100}
    )
    threshold = F.col("usual_amount") * factor
    outlier_customers_df = stats_df.filter(
        (F.col("row_count") >= min_orders) & (F.col("largest") > threshold)
    ).drop("largest")
    return (
        lookup_join(orders_df, outlier_customers_df, ["customer_id"], "inner")
        .filter(F.col("amount") > threshold)
        .select(
            *orders_df.columns,
            "usual_amount",
            F.col("row_count").alias("customer_orders"),
        )
    )


def segment_customers(
    silver_customers: DataFrame, silver_orders: DataFrame, segments: int = 5
) -> DataFrame:
    """Return each customer ID with its totals and ``segment``, using k-means on log order count and log total amount.

    Clusters are initialized from equal-sized buckets by total amount, as an analyst would segment them manually.
    """
    features = {
        "frequency": F.log1p("order_count"),
        "spend": F.log1p(F.greatest(F.col("total_amount").cast("double"), F.lit(0.0))),
    }
    ids_df = silver_customers.select("customer_id").distinct()
    totals_df = fill_missing_totals(
        ids_df.join(aggregate_order_totals(silver_orders), "customer_id", "left")
    )
    initial_segments_df = materialize(
        assign_ntiles(totals_df, ["total_amount", "customer_id"], segments, "segment")
    )
    return k_means(
        standardize(initial_segments_df, features), list(features), "segment", segments
    ).drop(*features)


def live_customers_by_week(events: DataFrame) -> DataFrame:
    """Count customers per region in the current-state table at the end of each week in which usable events landed.

    Uses a running sum of weekly deltas instead of building snapshots: +1 for a customer's new region, -1 for the old.
    """
    dated_df = events.withColumn("week_start", week_start(F.col("landed_at")))
    transitions_df = compute_transitions(dated_df, CUSTOMER_CHANGES, "week_start")

    def count_in_region(state_col: str) -> Column:
        return F.count_if(
            F.isnotnull(state_col)
            & (map_city_to_region(F.trim(f"{state_col}.city")) == F.col("region"))
        )

    growth_df = (
        transitions_df.withColumn(
            "region", F.explode(F.lit([*REGION_CITIES, UNKNOWN_REGION]))
        )
        .groupBy("week_start", "region")
        .agg((count_in_region("after") - count_in_region("before")).alias("growth"))
    )
    running_total = F.sum("growth").over(
        running_frame(Window.partitionBy("region").orderBy("week_start"))
    )
    return growth_df.select(
        "week_start", "region", running_total.alias("live_customers")
    )
