"""Data profiling queries: column profiles, percentiles, outliers, hot keys, clusters and inferred quality rules."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.frames import union_with_label, union_all
from cupel.operators.statistics import column_profile, heavy_keys
from cupel.parallel import run_in_parallel
from cupel.plans import analytics, links
from cupel.plans.rejections import suggested_rules
from cupel.plans.retail import CUSTOMERS, ENTITIES, ORDERS
from cupel.queries import raw
from cupel.queries.medallion import ORDERS_SILVER_SQL
from cupel.sources.archive import read_raw


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null, blank and approximate distinct counts for each source column."""
    tables = ("raw_customers", "raw_orders", "customer_cdc_feed")
    return union_with_label(
        "table_name",
        {
            t: column_profile(read_raw(spark, data_dir, t).drop("landed_at"))
            for t in tables
        },
    )


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of valid order amounts, per region and overall."""
    return analytics.amount_percentiles(raw.read_validated(spark, data_dir, ORDERS))


def amount_outlier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid orders that exceed 20 times their customer's median positive order amount."""
    return analytics.amount_outliers(raw.read_validated(spark, data_dir, ORDERS))


AMOUNT_OUTLIER_ORDERS_SQL = f"""
WITH used AS (SELECT order_id, customer_id, amount FROM ({ORDERS_SILVER_SQL}) WHERE amount > 0)
SELECT * FROM used
JOIN (
    SELECT customer_id, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS usual_amount, count(*) AS customer_orders
    FROM used GROUP BY customer_id
) USING (customer_id)
WHERE customer_orders >= 5 AND amount > 20 * usual_amount::DECIMAL(18,2)
"""


def hot_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids that account for at least 0.2% of orders or of CDC events. The counts are exact."""
    tables = ("raw_orders", "customer_cdc_feed")
    hot_keys_df = union_with_label(
        "table_name",
        {
            t: heavy_keys(read_raw(spark, data_dir, t), "customer_id", one_in=500)
            for t in tables
        },
    )
    return hot_keys_df.withColumnRenamed("row_count", "estimated_rows")


HOT_CUSTOMER_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, customer_id, count(*) AS estimated_rows,
    sum(count(*)) OVER ()::BIGINT AS total_rows
    FROM {table} WHERE customer_id IS NOT NULL GROUP BY customer_id QUALIFY estimated_rows >= 0.002 * total_rows"""
    for table in ("raw_orders", "customer_cdc_feed")
)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer id to an identity cluster based on shared current or historical email addresses."""
    customer_records_df = union_all(
        [raw.export(spark, data_dir, CUSTOMERS), raw.read_change_feed(spark, data_dir)]
    )
    return links.identity_clusters(customer_records_df)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid customer id to one of five segments by order frequency and spend."""
    return analytics.segment_customers(
        *(raw.read_validated(spark, data_dir, entity) for entity in ENTITIES)
    )


def quality_rule_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest warning rules for both exports, each with its SQL condition and the rows it would currently flag."""
    suggestions = run_in_parallel(
        spark,
        (
            partial(suggested_rules, raw.export(spark, data_dir, entity))
            for entity in ENTITIES
        ),
    )
    return union_with_label(
        "table_name",
        {
            entity.bronze_table: rules_df
            for entity, rules_df in zip(ENTITIES, suggestions, strict=True)
        },
    )
