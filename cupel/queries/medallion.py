"""Medallion queries for the customer and order exports: silver, rejected and gold tables, and intermediate steps."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.compare import diff_rows
from cupel.parallel import run_in_parallel
from cupel.plans import retail
from cupel.plans.analytics import roll_up
from cupel.plans.refresh import (
    publish,
    publish_deduplicated,
    publish_silver,
    publish_current_customer_summary,
)
from cupel.plans.rejections import CANDIDATE_ENTITIES
from cupel.plans.retail import (
    CUSTOMER_CHANGE_JOB,
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    SUMMARY_TABLE,
)
from cupel.queries import raw, sql
from cupel.queries.changes import CURRENT_CUSTOMERS_SQL
from cupel.sources.archive import read_raw
from cupel.sources.tables import Namespace


def standardized_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exported customers with spaces trimmed from name and city."""
    return retail.trim_customers(raw.export(spark, data_dir, CUSTOMERS))


STANDARDIZED_CUSTOMERS_SQL = """
SELECT customer_id, trim(customer_name, ' ') AS customer_name, trim(city, ' ') AS city, customer_email
FROM raw_customers
"""


def orders_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exported orders with a region derived from the untrimmed city."""
    return retail.with_region(raw.export(spark, data_dir, ORDERS))


ORDERS_WITH_REGION_SQL = f"SELECT *, {sql.region('city')} AS region FROM raw_orders"


def customers_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a non-null id and name, trimmed and enriched with region."""
    return raw.read_validated(spark, data_dir, CUSTOMERS)


CUSTOMERS_SILVER_SQL = f"""
SELECT *, {sql.region("city")} AS region
FROM ({STANDARDIZED_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
"""


def orders_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a non-null order id, customer id and amount, enriched with region."""
    return raw.read_validated(spark, data_dir, ORDERS)


ORDERS_SILVER_SQL = f"""
{ORDERS_WITH_REGION_SQL} WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL
"""


def customers_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw customers that fail silver validation, with rejection reasons, severity and rule version."""
    return CUSTOMERS.rejected(raw.export(spark, data_dir, CUSTOMERS))


CUSTOMERS_REJECTED_SQL = f"""
SELECT *, {sql.null_rejection_reason("customer_id", "customer_name")} AS rejection_reason,
       if(customer_id IS NULL, 'critical', 'business_invalid') AS rejection_severity, '1.0' AS rule_version
FROM raw_customers WHERE customer_id IS NULL OR customer_name IS NULL
"""


def orders_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw orders that fail silver validation, with rejection reasons, severity and rule version."""
    return ORDERS.rejected(raw.export(spark, data_dir, ORDERS))


ORDERS_REJECTED_SQL = f"""
SELECT *, {sql.null_rejection_reason("order_id", "customer_id", "amount")} AS rejection_reason,
       if(order_id IS NULL OR customer_id IS NULL, 'critical', 'business_invalid') AS rejection_severity,
       '1.0' AS rule_version
FROM raw_orders WHERE order_id IS NULL OR customer_id IS NULL OR amount IS NULL
"""


def region_lookup_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid orders with the region from the configured city lookup table."""
    city_regions_df = read_raw(spark, data_dir, "city_regions")
    return retail.with_configured_region(
        orders_silver(spark, data_dir), city_regions_df
    )


REGION_LOOKUP_ENRICHMENT_SQL = f"""
SELECT order_id, customer_id, amount, city, coalesce(region_code, 'UNKNOWN') AS region
FROM ({ORDERS_SILVER_SQL}) LEFT JOIN city_regions USING (city)
"""


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count and total amount of valid orders per customer id, including unknown customers."""
    return retail.aggregate_order_totals(orders_silver(spark, data_dir))


ORDER_TOTALS_SQL = f"""
SELECT customer_id, count(*) AS order_count, sum(amount)::DECIMAL(20,2) AS total_amount
FROM ({ORDERS_SILVER_SQL}) GROUP BY ALL
"""


def customers_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join silver customers to their order totals, leaving nulls for customers without orders."""
    return retail.with_order_totals(
        customers_silver(spark, data_dir), orders_silver(spark, data_dir)
    )


CUSTOMERS_WITH_TOTALS_SQL = f"SELECT * FROM ({CUSTOMERS_SILVER_SQL}) LEFT JOIN ({ORDER_TOTALS_SQL}) USING (customer_id)"


def customers_with_zero_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join silver customers to their order totals, defaulting to zero for customers without orders."""
    return retail.fill_missing_totals(customers_with_totals(spark, data_dir))


CUSTOMERS_WITH_ZERO_TOTALS_SQL = f"""
SELECT * REPLACE (coalesce(order_count, 0) AS order_count, coalesce(total_amount, 0) AS total_amount)
FROM ({CUSTOMERS_WITH_TOTALS_SQL})
"""


def summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six gold summary columns directly from the exports without publishing a table."""
    return retail.build_customer_summary(
        customers_silver(spark, data_dir), orders_silver(spark, data_dir)
    )


SUMMARY_PREVIEW_SQL = (
    f"SELECT * EXCLUDE (customer_email) FROM ({CUSTOMERS_WITH_ZERO_TOTALS_SQL})"
)


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the gold table: every valid customer row with the count and total of its valid orders."""
    return raw.stored_to_gold(spark, data_dir).read(SUMMARY_TABLE)


CUSTOMER_ORDER_SUMMARY_SQL = sql.summary(CUSTOMERS_SILVER_SQL, ORDERS_SILVER_SQL)


def deduplicated_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table from silver tables deduplicated by id, so redelivered exports cannot inflate it."""
    namespace = Namespace.throwaway(spark)
    publish_deduplicated(namespace, partial(raw.export, spark, data_dir))
    return namespace.read(SUMMARY_TABLE)


DEDUPLICATED_ORDER_SUMMARY_SQL = sql.summary(
    f"""SELECT * FROM ({CUSTOMERS_SILVER_SQL})
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_name DESC, city DESC NULLS LAST) = 1""",
    f"""SELECT * FROM ({ORDERS_SILVER_SQL})
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY amount DESC, customer_id DESC) = 1""",
)


def current_customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table using current customers from the CDC feed instead of the export."""
    namespace = Namespace.throwaway(spark)
    publish_customers = partial(
        publish,
        namespace,
        CUSTOMER_CHANGE_JOB.current_table,
        raw.read_current_customers(spark, data_dir),
    )
    publish_orders = partial(
        publish_silver, namespace, ORDERS, raw.export(spark, data_dir, ORDERS)
    )
    run_in_parallel(spark, [publish_customers, publish_orders])
    publish_current_customer_summary(namespace)
    return namespace.read(SUMMARY_TABLE)


CURRENT_CUSTOMER_ORDER_SUMMARY_SQL = sql.summary(
    f"""SELECT customer_id, trim(customer_name, ' ') AS customer_name, trim(city, ' ') AS city
    FROM ({CURRENT_CUSTOMERS_SQL}) WHERE customer_name IS NOT NULL""",
    ORDERS_SILVER_SQL,
)


def environment_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the production summary against one built with the candidate rules in a separate namespace."""
    build_tasks = (
        partial(raw.stored_to_gold, spark, data_dir, entities=entities)
        for entities in (ENTITIES, CANDIDATE_ENTITIES)
    )
    prod_df, candidate_df = (
        namespace.read(SUMMARY_TABLE)
        for namespace in run_in_parallel(spark, build_tasks)
    )
    return diff_rows(prod_df, candidate_df, "prod_copies", "candidate_copies")


_CANDIDATE_SUMMARY = sql.summary(
    f"SELECT * FROM ({CUSTOMERS_SILVER_SQL}) WHERE customer_id > 0 AND customer_name <> ''",
    f"SELECT * FROM ({ORDERS_SILVER_SQL}) WHERE order_id > 0 AND customer_id > 0 AND amount >= 0",
)
ENVIRONMENT_DIFF_SQL = f"""
SELECT * EXCLUDE (prod), count(*) FILTER (prod) AS prod_copies, count(*) FILTER (NOT prod) AS candidate_copies
FROM (SELECT *, true AS prod FROM ({CUSTOMER_ORDER_SUMMARY_SQL}) UNION ALL SELECT *, false FROM ({_CANDIDATE_SUMMARY}))
GROUP BY ALL HAVING prod_copies <> candidate_copies
"""


def summary_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the summary to city, region and grand total levels."""
    return roll_up(summary_preview(spark, data_dir))


SUMMARY_REGION_ROLLUP_SQL = f"""
SELECT CASE grouping(region, city) WHEN 0 THEN 'city' WHEN 1 THEN 'region' ELSE 'total' END AS grain, region, city,
       count(*) AS customers, count(*) FILTER (order_count = 0) AS customers_without_orders,
       coalesce(sum(order_count), 0)::BIGINT AS order_count,
       coalesce(sum(total_amount), 0)::DECIMAL(30,2) AS total_amount
FROM ({CUSTOMER_ORDER_SUMMARY_SQL}) GROUP BY ROLLUP (region, city)
"""


def republished_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver customers using the current rules, overwrite using the candidate rules and return the table."""
    namespace = raw.build_temp_namespace(
        spark, data_dir, publish_silver, entities=[CUSTOMERS]
    )
    publish_silver(
        namespace, CANDIDATE_ENTITIES[0], raw.export(spark, data_dir, CUSTOMERS)
    )
    return namespace.read(CUSTOMERS.silver_table)


REPUBLISHED_CUSTOMERS_SQL = f"SELECT * FROM ({CUSTOMERS_SILVER_SQL}) WHERE customer_id > 0 AND customer_name <> ''"


def stored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order export to bronze and read it back by table name, as a downstream step would."""
    return raw.build_temp_namespace(
        spark, data_dir, raw.publish_as_bronze, entities=[ORDERS]
    ).read(ORDERS.bronze_table)


STORED_ORDERS_SQL = "SELECT * FROM raw_orders"
