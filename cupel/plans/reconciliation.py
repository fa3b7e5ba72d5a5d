"""Reconciliation beyond row-level rules: orders missing from the summary, double counting and source mismatches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.operators.changes import IS_DELETED
from cupel.operators.entities import Entity
from cupel.operators.frames import max_per_key, union_all
from cupel.operators.joins import lookup_join
from cupel.plans.retail import (
    CUSTOMERS,
    GRAND_TOTAL_TYPE,
    ORDERS,
    order_measures,
    trim_customers,
)

# Deduplication ordering columns per entity. For each id, the row with the greatest values is kept.
_DEDUP_ORDER = {
    CUSTOMERS.name: ["customer_name", "city"],
    ORDERS.name: ["amount", "customer_id"],
}


def deduplicate_by_id(silver: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate a silver table by id, choosing rows by value alone so that redelivery is idempotent."""
    order_by = _DEDUP_ORDER[entity.name]
    tiebreakers = [
        name for name in silver.columns if name not in (entity.key, *order_by)
    ]
    return max_per_key(silver, [entity.key], order_by + tiebreakers).select(
        *silver.columns
    )


def orphans(bronze_customers: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Return valid orders without a valid customer, with the ``cause``: customer_rejected or customer_unknown."""
    joined = lookup_join(
        silver_orders, _count_valid_rows_per_customer(bronze_customers), ["customer_id"]
    )
    cause = F.when(F.isnull("valid_rows"), "customer_unknown").otherwise(
        "customer_rejected"
    )
    return joined.filter("valid_rows IS NULL OR valid_rows = 0").select(
        *silver_orders.columns, cause.alias("cause")
    )


def account_for_orders(
    bronze_customers: DataFrame, bronze_orders: DataFrame
) -> DataFrame:
    """Reconcile order counts and totals from bronze to the summary by ``bucket``, scanning each table once.

    bronze = rejected + orphaned + matched, and summary = matched + double_counted.
    """
    # Group all rejected orders under a null customer id.
    customer_key = F.when(ORDERS.rules.accepts(), F.col("customer_id")).alias(
        "customer_id"
    )
    order_totals = bronze_orders.groupBy(customer_key).agg(*order_measures())
    joined = order_totals.join(
        _count_valid_rows_per_customer(bronze_customers), "customer_id", "left"
    ).fillna(0, ["valid_rows"])
    bucket_weights = {
        "bronze": "1",
        "rejected": "int(customer_id IS NULL)",
        "orphaned": "int(customer_id IS NOT NULL AND valid_rows = 0)",
        "matched": "least(valid_rows, 1)",
        "summary": "valid_rows",
        "double_counted": "greatest(valid_rows - 1, 0)",
    }

    def aggregate_bucket(name: str, weight: Column) -> Column:
        return F.struct(
            F.lit(name).alias("bucket"),
            total(weight * F.col("order_count")).alias("order_count"),
            total(weight * F.col("total_amount"), GRAND_TOTAL_TYPE).alias(
                "total_amount"
            ),
        )

    buckets = F.array(
        *(
            aggregate_bucket(name, F.expr(weight))
            for name, weight in bucket_weights.items()
        )
    )
    return joined.agg(buckets.alias("buckets")).select(F.inline("buckets"))


def compare_customer_sources(
    silver_customers: DataFrame, latest_events: DataFrame
) -> DataFrame:
    """Compare each customer's export rows with its latest event in the change feed.

    Both sides are grouped by value instead of joined, so heavily duplicated ids in the export do not cause skew.
    """
    columns = CUSTOMERS.schema.names
    combined = union_all(
        [
            silver_customers.select(*columns),
            trim_customers(latest_events).select(*columns, IS_DELETED),
        ]
    )
    per_version = combined.groupBy(*columns).agg(
        F.count_if(F.isnull(IS_DELETED)).alias("exported"),
        F.max(IS_DELETED).alias("deleted"),
    )
    per_customer = per_version.groupBy("customer_id").agg(
        F.sum("exported").alias("export_rows"),
        F.max("deleted").alias("deleted"),
        F.expr("bool_or(exported > 0 AND deleted IS NOT NULL) AS agree"),
    )
    status = (
        F.when(F.col("export_rows") == 0, "feed_only")
        .when(F.isnull("deleted"), "export_only")
        .when(F.col("deleted"), "deleted_in_feed")
        .when(F.col("agree"), "match")
        .otherwise("differs")
    )
    existing_customers = per_customer.filter("export_rows > 0 OR NOT deleted")
    return existing_customers.select(
        "customer_id", status.alias("status"), "export_rows"
    )


def _count_valid_rows_per_customer(bronze_customers: DataFrame) -> DataFrame:
    customers_with_id = CUSTOMERS.prepare(bronze_customers).filter(
        "customer_id IS NOT NULL"
    )
    return customers_with_id.groupBy("customer_id").agg(
        F.count_if(CUSTOMERS.rules.accepts()).alias("valid_rows")
    )
