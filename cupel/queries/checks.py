"""Table-level checks and reconciliations: row counts, health, data contracts, orphan records and duplicates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cupel.operators import contracts
from cupel.operators.checks import compare_row_counts, row_counts
from cupel.operators.compare import duplicate_keys
from cupel.operators.frames import union_with_label, union_all
from cupel.parallel import run_in_parallel
from cupel.plans import operations, reconciliation
from cupel.plans.operations import load_bundled_contract
from cupel.plans.refresh import LINEAGE, publish, publish_rejected
from cupel.plans.retail import (
    CUSTOMER_CHANGE_JOB,
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    SUMMARY_COLUMNS,
    SUMMARY_TABLE,
)
from cupel.queries import medallion, raw
from cupel.queries.changes import (
    CURRENT_CUSTOMERS_SQL,
    WINNING_EVENTS_SQL,
    latest_change_events,
)
from cupel.queries.medallion import (
    CUSTOMER_ORDER_SUMMARY_SQL,
    CUSTOMERS_SILVER_SQL,
    ORDERS_SILVER_SQL,
)
from cupel.sources.tables import Namespace


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the nine stored tables."""
    namespace = _build_all_tables(spark, data_dir)
    return row_counts({table: namespace.read(table) for table in LINEAGE})


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM ({query})"
    for table, query in {
        "customers_bronze": "SELECT * FROM raw_customers",
        "customers_silver": CUSTOMERS_SILVER_SQL,
        "customers_rejected": medallion.CUSTOMERS_REJECTED_SQL,
        "orders_bronze": "SELECT * FROM raw_orders",
        "orders_silver": ORDERS_SILVER_SQL,
        "orders_rejected": medallion.ORDERS_REJECTED_SQL,
        "customer_order_summary": CUSTOMER_ORDER_SUMMARY_SQL,
        "customers_cdc_bronze": "SELECT * FROM customer_cdc_feed",
        "customers_current": CURRENT_CUSTOMERS_SQL,
    }.items()
)


def lossless_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored silver and gold row counts with those expected if no rows were rejected."""
    customer_count, order_count = (
        raw.export(spark, data_dir, entity).count() for entity in ENTITIES
    )
    expected = {
        CUSTOMERS.silver_table: customer_count,
        ORDERS.silver_table: order_count,
        SUMMARY_TABLE: customer_count,
    }
    return compare_row_counts(raw.stored_to_gold(spark, data_dir), expected)


LOSSLESS_LOAD_CHECK_SQL = f"""
SELECT *, if(expected = actual, 'ok', 'mismatch') AS status
FROM (
    SELECT table_name,
           if(table_name = 'orders_silver', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM raw_customers))
               AS expected,
           row_count AS actual
    FROM ({TABLE_ROW_COUNTS_SQL}) WHERE table_name IN ('customers_silver', 'orders_silver', 'customer_order_summary')
)
"""


def health_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored tables required to contain data are not empty."""
    namespace = _build_all_tables(spark, data_dir)
    return operations.build_check_report(namespace, operations.check_volumes(namespace))


HEALTH_CHECKS_SQL = f"""
WITH counted AS ({TABLE_ROW_COUNTS_SQL})
SELECT table_name AS check_name, row_count AS actual, if(
    row_count > 0 OR table_name = 'customer_order_summary'
        AND (SELECT sum(row_count) FROM counted WHERE table_name LIKE '%silver') = 0,
    'passed', 'failed'
) AS status
FROM counted WHERE table_name IN ('customers_bronze', 'orders_bronze', 'customers_current', 'customer_order_summary')
"""


def critical_rejection_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored rejected tables contain no rows with critical severity."""
    namespace = raw.build_temp_namespace(spark, data_dir, publish_rejected)
    return operations.build_check_report(
        namespace, operations.check_rejections(namespace)
    )


CRITICAL_REJECTION_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{entity}_rejected' AS check_name, count(*) AS actual, if(actual = 0, 'passed', 'failed') AS status
    FROM ({query}) WHERE rejection_severity = 'critical'"""
    for entity, query in (
        ("customers", medallion.CUSTOMERS_REJECTED_SQL),
        ("orders", medallion.ORDERS_REJECTED_SQL),
    )
)


def contract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the summary table has every column declared in its data contract."""
    return contracts.check_columns(*_load_summary_and_contract(spark, data_dir))


CONTRACT_COLUMNS_SQL = f"""
SELECT 'column:' || promised AS check_name, count(column_name) AS actual, '= 1' AS expected, actual = 1 AS passed
FROM (SELECT unnest({SUMMARY_COLUMNS}) AS promised)
LEFT JOIN (DESCRIBE {CUSTOMER_ORDER_SUMMARY_SQL}) ON column_name = promised GROUP BY promised
"""


def contract_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the summary table against each row count rule in its data contract."""
    return contracts.check_rules(*_load_summary_and_contract(spark, data_dir))


CONTRACT_RULES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS actual, '{expected}' AS expected, actual {expected} AS passed
    FROM ({CUSTOMER_ORDER_SUMMARY_SQL}) WHERE {condition}"""
    for name, condition, expected in (
        ("has_rows", "true", "> 0"),
        ("null_customer_id", "customer_id IS NULL", "= 0"),
        ("negative_order_count", "order_count < 0", "= 0"),
        ("negative_total_amount", "total_amount < 0", "= 0"),
    )
)


def verify_summary_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all column and rule checks in the summary table's data contract."""
    return contracts.verify_contract(*_load_summary_and_contract(spark, data_dir))


VERIFY_SUMMARY_CONTRACT_SQL = f"{CONTRACT_COLUMNS_SQL} UNION ALL {CONTRACT_RULES_SQL}"


def strict_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the summary and both bronze tables against their declared types and nullability."""
    namespace = raw.stored_to_gold(spark, data_dir, raw.publish_as_bronze)
    tables = [*(entity.bronze_table for entity in ENTITIES), SUMMARY_TABLE]
    return union_all(
        contracts.check_types(namespace.read(table), load_bundled_contract(table))
        for table in tables
    )


STRICT_CONTRACT_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{declared_type}' AS declared_type,
    '{declared_type.replace("integer", "long")}' AS actual_type, count(*) - count({column}) AS null_rows,
    CASE WHEN declared_type <> actual_type THEN 'wrong_type'
         WHEN {column in required} AND null_rows > 0 THEN 'has_nulls' ELSE 'ok' END AS status
    FROM {relation}"""
    for table, relation, required, nullable in (
        (
            "customers_bronze",
            "raw_customers",
            {"customer_id": "long"},
            {"customer_name": "string", "city": "string", "customer_email": "string"},
        ),
        (
            "orders_bronze",
            "raw_orders",
            {"order_id": "long", "customer_id": "long"},
            {"amount": "decimal", "city": "string"},
        ),
        (
            "customer_order_summary",
            f"({CUSTOMER_ORDER_SUMMARY_SQL})",
            {
                "customer_id": "integer",
                "order_count": "long",
                "total_amount": "decimal",
            },
            {"customer_name": "string", "city": "string", "region": "string"},
        ),
    )
    for column, declared_type in (required | nullable).items()
)


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid orders excluded from the summary because their customer is unknown or was rejected."""
    orders_df = raw.read_validated(spark, data_dir, ORDERS).select(*ORDERS.schema.names)
    return reconciliation.orphans(raw.export(spark, data_dir, CUSTOMERS), orders_df)


ORPHAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, amount, city,
       if(customer_id IN (SELECT customer_id FROM raw_customers), 'customer_rejected', 'customer_unknown') AS cause
FROM ({ORDERS_SILVER_SQL}) WHERE customer_id NOT IN (SELECT customer_id FROM ({CUSTOMERS_SILVER_SQL}))
"""


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate customer and order ids in silver, flagging those with conflicting values."""
    return union_with_label(
        "entity",
        {
            e.name: duplicate_keys(raw.read_validated(spark, data_dir, e), e.key)
            for e in ENTITIES
        },
    )


DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{entity}s' AS entity, {entity}_id AS row_id, count(*) AS row_count, count(DISTINCT silver) AS versions,
    versions > 1 AS conflicting FROM ({query}) silver GROUP BY {entity}_id HAVING row_count > 1"""
    for entity, query in (
        ("customer", CUSTOMERS_SILVER_SQL),
        ("order", ORDERS_SILVER_SQL),
    )
)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order counts and amounts from bronze to gold as rejected, orphaned, matched or double-counted."""
    return reconciliation.account_for_orders(
        *(raw.export(spark, data_dir, entity) for entity in ENTITIES)
    )


_LATER_CUSTOMER_ROWS = f"""
SELECT customer_id FROM ({CUSTOMERS_SILVER_SQL}) QUALIFY row_number() OVER (PARTITION BY customer_id) > 1
"""
LAYER_RECONCILIATION_SQL = " UNION ALL ".join(
    f"""SELECT '{bucket}' AS bucket, coalesce(sum({count_expr}), 0)::BIGINT AS order_count,
    coalesce(sum({amount_expr}), 0)::DECIMAL(30,2) AS total_amount FROM {relation}"""
    for bucket, count_expr, amount_expr, relation in (
        ("bronze", 1, "amount", "raw_orders"),
        ("rejected", 1, "amount", f"({medallion.ORDERS_REJECTED_SQL})"),
        ("orphaned", 1, "amount", f"({ORPHAN_ORDERS_SQL})"),
        (
            "matched",
            1,
            "amount",
            f"({ORDERS_SILVER_SQL}) SEMI JOIN ({CUSTOMERS_SILVER_SQL}) USING (customer_id)",
        ),
        ("summary", "order_count", "total_amount", f"({CUSTOMER_ORDER_SUMMARY_SQL})"),
        (
            "double_counted",
            1,
            "amount",
            f"({ORDERS_SILVER_SQL}) JOIN ({_LATER_CUSTOMER_ROWS}) USING (customer_id)",
        ),
    )
)


def customer_truth_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the validated export with the current CDC state for each customer."""
    export_df = raw.read_validated(spark, data_dir, CUSTOMERS)
    return reconciliation.compare_customer_sources(
        export_df, latest_change_events(spark, data_dir)
    )


CUSTOMER_TRUTH_RECONCILIATION_SQL = f"""
SELECT customer_id,
       CASE WHEN count(e.region) = 0 THEN 'feed_only' WHEN count(is_deleted) = 0 THEN 'export_only'
            WHEN bool_or(is_deleted) THEN 'deleted_in_feed'
            WHEN bool_or(e.customer_name = trim(w.customer_name, ' ') AND e.city IS NOT DISTINCT FROM trim(w.city, ' ')
                         AND e.customer_email IS NOT DISTINCT FROM w.customer_email) THEN 'match'
            ELSE 'differs' END AS status,
       count(e.region) AS export_rows
FROM ({CUSTOMERS_SILVER_SQL}) e FULL JOIN ({WINNING_EVENTS_SQL}) w USING (customer_id)
GROUP BY customer_id HAVING export_rows > 0 OR NOT bool_or(is_deleted)
"""


def _load_summary_and_contract(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, contracts.Contract]:
    contract = load_bundled_contract(SUMMARY_TABLE)
    return raw.stored_to_gold(spark, data_dir).read(contract.table), contract


def _build_all_tables(spark: SparkSession, data_dir: str) -> Namespace:
    namespace = raw.stored_to_gold(
        spark, data_dir, raw.publish_as_bronze, publish_rejected
    )
    cdc_tables = {
        CUSTOMER_CHANGE_JOB.log_table: raw.read_change_feed(spark, data_dir).drop(
            "landed_at"
        ),
        CUSTOMER_CHANGE_JOB.current_table: raw.read_current_customers(spark, data_dir),
    }
    run_in_parallel(
        spark,
        (partial(publish, namespace, table, df) for table, df in cdc_tables.items()),
    )
    return namespace
