"""Data quality queries on the two raw exports: rule evaluation, metrics, quarantine and replay."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cupel.errors import UpdateFailedError
from cupel.operators import rules
from cupel.operators.entities import Entity
from cupel.parallel import run_in_parallel
from cupel.plans import rejections
from cupel.plans.recovery import replay_quarantine
from cupel.plans.refresh import publish_rejected, publish_silver
from cupel.plans.rejections import MONITORED_CUSTOMERS, MONITORED_ORDERS
from cupel.plans.retail import ENTITIES, ORDERS
from cupel.plans.run_log import EVENT_LOG_TABLE, PipelineUpdate
from cupel.plans.run_reports import get_update_outcome
from cupel.queries import raw, sql
from cupel.queries.medallion import (
    CUSTOMERS_REJECTED_SQL,
    ORDERS_REJECTED_SQL,
    ORDERS_SILVER_SQL,
)
from cupel.sources.archive import read_raw
from cupel.sources.event_log import rule_results
from cupel.sources.tables import Namespace


def rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with one pass/fail column per rule."""
    return rules.evaluate(raw.export(spark, data_dir, ORDERS), ORDERS.rules)


RULE_EVALUATION_SQL = """
SELECT *, order_id IS NOT NULL AS valid_order_id, customer_id IS NOT NULL AS valid_customer_id,
       amount IS NOT NULL AS valid_amount
FROM raw_orders
"""


def severity_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its failed rules, including warnings, and the action taken in each failure mode."""
    return rules.route(raw.export(spark, data_dir, ORDERS), MONITORED_ORDERS.rules)


SEVERITY_ROUTING_SQL = f"""
SELECT *,
       concat_ws(', ', lower(nullif({sql.null_rejection_reason("order_id", "customer_id", "amount")}, '')),
                 if(amount >= 0, NULL, 'non_negative_amount'), if(city IS NULL, 'has_city', NULL)) AS broken_rules,
       CASE WHEN order_id IS NULL OR customer_id IS NULL OR amount IS NULL THEN 'drop'
            WHEN amount < 0 OR city IS NULL THEN 'warn' ELSE 'keep' END AS drop_mode_action,
       if(order_id IS NULL OR customer_id IS NULL, 'fail', drop_mode_action) AS fail_mode_action
FROM raw_orders
"""


def warning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that violate each warning-level rule. Warnings alone never drop a row."""
    warning_rules = rules.RuleSet(MONITORED_ORDERS.rules.graded(rules.Severity.WARNING))
    return rules.rule_counts(raw.export(spark, data_dir, ORDERS), warning_rules)


WARNING_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS rule_name, 'warning' AS severity, count(*) FILTER ({condition}) AS passed_records,
    count(*) - passed_records AS failed_records, 0::BIGINT AS dropped_records, count(*) AS output_rows
    FROM raw_orders"""
    for name, condition in (
        ("non_negative_amount", "amount >= 0"),
        ("has_city", "city IS NOT NULL"),
    )
)


def accepted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that pass validation, including those that only violate warning-level rules."""
    return rules.filter_valid(
        raw.export(spark, data_dir, ORDERS), MONITORED_ORDERS.rules
    )


ACCEPTED_ORDERS_SQL = f"SELECT * EXCLUDE (region) FROM ({ORDERS_SILVER_SQL})"


def fail_mode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver table's publish status in fail mode, with any failed rules and the fatal row count."""
    log, update_id = _run_silver_update(
        spark, data_dir, ENTITIES, rules.FailureMode.FAIL
    )
    return get_update_outcome(log, update_id).select(
        "table_name", "status", "failed_rules", "fatal_rows"
    )


FAIL_MODE_VERDICTS_SQL = """
SELECT table_name, if(n > 0, 'FAILED', 'COMPLETED') AS status, if(n > 0, broken, NULL) AS failed_rules,
       nullif(n, 0) AS fatal_rows
FROM (
    SELECT 'customers_silver' AS table_name, 'valid_customer_id' AS broken, count(*) AS n
    FROM raw_customers WHERE customer_id IS NULL
    UNION ALL
    SELECT 'orders_silver', concat_ws(', ', if(bool_or(order_id IS NULL), 'valid_order_id', NULL),
                                      if(bool_or(customer_id IS NULL), 'valid_customer_id', NULL)), count(*)
    FROM raw_orders WHERE order_id IS NULL OR customer_id IS NULL
)
"""


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an update's logged metrics: passed/failed rows per rule and dropped/output rows per silver table."""
    log, _ = _run_silver_update(
        spark, data_dir, (MONITORED_CUSTOMERS, ORDERS), rules.FailureMode.DROP
    )
    metric_columns = [
        "passed_records",
        "failed_records",
        "dropped_records",
        "output_rows",
    ]
    return rule_results(log).select(
        "table_name", "rule_name", "severity", *metric_columns
    )


EXPECTATION_METRICS_SQL = " UNION ALL ".join(
    f"""SELECT '{entity}_silver' AS table_name, 'valid_{column}' AS rule_name, '{severity}' AS severity,
    count({column}) AS passed_records, count(*) - count({column}) AS failed_records,
    (SELECT count(*) FROM ({rejected_sql})) AS dropped_records,
    count(*) - (SELECT count(*) FROM ({rejected_sql})) AS output_rows FROM raw_{entity}"""
    for entity, rejected_sql, column, severity in (
        ("customers", CUSTOMERS_REJECTED_SQL, "customer_id", "critical"),
        ("customers", CUSTOMERS_REJECTED_SQL, "customer_name", "business_invalid"),
        ("customers", CUSTOMERS_REJECTED_SQL, "customer_email", "warning"),
        ("orders", ORDERS_REJECTED_SQL, "order_id", "critical"),
        ("orders", ORDERS_REJECTED_SQL, "customer_id", "critical"),
        ("orders", ORDERS_REJECTED_SQL, "amount", "business_invalid"),
    )
)


def quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that violate a rule more severe than a warning."""
    return _quarantine_monitored_orders(spark, data_dir).drop(*rules.DIAGNOSTIC_COLUMNS)


QUARANTINED_ORDERS_SQL = (
    f"SELECT order_id, customer_id, amount, city FROM ({ORDERS_REJECTED_SQL})"
)


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rejection reasons for each quarantined order, excluding warnings."""
    return _quarantine_monitored_orders(spark, data_dir).select(
        "order_id", "rejection_reason"
    )


REJECTION_REASONS_SQL = (
    f"SELECT order_id, rejection_reason FROM ({ORDERS_REJECTED_SQL})"
)


def rejection_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined order's highest severity and the rule version it was validated against."""
    return _quarantine_monitored_orders(spark, data_dir).select(
        "order_id", "rejection_severity", "rule_version"
    )


REJECTION_SEVERITY_SQL = (
    f"SELECT order_id, rejection_severity, rule_version FROM ({ORDERS_REJECTED_SQL})"
)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both stored rejected tables with a common ID column, sorted by entity and ID."""
    return rejections.rejection_list(_build_rejections(spark, data_dir))


REJECTED_ROWS_SQL = f"""
SELECT 'customers' AS entity, customer_id AS row_id, rejection_reason FROM ({CUSTOMERS_REJECTED_SQL})
UNION ALL SELECT 'orders', order_id, rejection_reason FROM ({ORDERS_REJECTED_SQL})
ORDER BY entity, row_id NULLS FIRST
"""


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by entity and full rejection reason, most frequent first."""
    return rejections.ranked_reasons(_build_rejections(spark, data_dir)).drop("place")


REJECTION_SUMMARY_SQL = f"""
SELECT entity, rejection_reason, count(*) AS row_count FROM ({REJECTED_ROWS_SQL})
GROUP BY ALL ORDER BY entity, row_count DESC, rejection_reason
"""


def ranked_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection summary with each reason's rank per entity, so the order can be restored after a write."""
    return rejections.ranked_reasons(_build_rejections(spark, data_dir))


RANKED_REJECTION_REASONS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY entity ORDER BY row_count DESC, rejection_reason)::INTEGER AS place
FROM ({REJECTION_SUMMARY_SQL}) ORDER BY entity, place
"""


def rejections_per_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected rows per rule, and how many of them violate only that rule."""
    return rejections.count_by_rule(_build_rejections(spark, data_dir))


REJECTIONS_PER_RULE_SQL = f"""
SELECT entity, rule_name, count(*) AS rejected_rows, count(*) FILTER (rule_name = rejection_reason) AS sole_cause_rows,
       count(*) / any_value(all_rejects) AS share_of_rejects
FROM (
    SELECT *, unnest(string_split(rejection_reason, ', ')) AS rule_name
    FROM (SELECT *, count(*) OVER (PARTITION BY entity) AS all_rejects FROM ({REJECTED_ROWS_SQL}))
)
GROUP BY ALL
"""


def rule_version_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation results for all exported rows under the current and proposed rule versions."""
    return rejections.candidate_impact(partial(raw.export, spark, data_dir))


RULE_VERSION_IMPACT_SQL = f"""
SELECT entity, if(old = '', 'OK', old) AS old_reason, if(new = '', 'OK', new) AS new_reason, count(*) AS row_count
FROM (
    SELECT 'customers' AS entity, {sql.null_rejection_reason("customer_id", "customer_name")} AS old,
           concat_ws(', ', if(customer_id > 0, NULL, 'VALID_CUSTOMER_ID'),
                     if(trim(customer_name, ' ') <> '', NULL, 'VALID_CUSTOMER_NAME')) AS new
    FROM raw_customers
    UNION ALL
    SELECT 'orders', {sql.null_rejection_reason("order_id", "customer_id", "amount")},
           concat_ws(', ', if(order_id > 0, NULL, 'VALID_ORDER_ID'), if(customer_id > 0, NULL, 'VALID_CUSTOMER_ID'),
                     if(amount >= 0, NULL, 'VALID_AMOUNT'))
    FROM raw_orders
)
GROUP BY ALL
"""


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the resubmitted orders to the stored tables and return the outcome for each quarantined order."""
    namespace = raw.build_temp_namespace(
        spark, data_dir, publish_silver, publish_rejected, entities=[ORDERS]
    )
    return replay_quarantine(
        namespace, ORDERS, read_raw(spark, data_dir, "order_fixes")
    )


QUARANTINE_REPLAY_SQL = f"""
WITH fix AS (
    SELECT * FROM order_fixes QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fixed_at DESC, fix_id DESC) = 1
),
applied AS (
    SELECT q.order_id, if(fix_id IS NULL, q.customer_id, fix.customer_id) AS customer_id,
           if(fix_id IS NULL, q.amount, fix.amount) AS amount, if(fix_id IS NULL, q.city, fix.city) AS city, fix_id
    FROM ({ORDERS_REJECTED_SQL}) q LEFT JOIN fix USING (order_id)
)
SELECT * EXCLUDE (fix_id),
       CASE WHEN fix_id IS NULL THEN 'no_fix' WHEN customer_id IS NULL OR amount IS NULL THEN 'still_rejected'
            ELSE 'recovered' END AS outcome,
       nullif({sql.null_rejection_reason("order_id", "customer_id", "amount")}, '') AS rejection_reason
FROM applied
"""


def _quarantine_monitored_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.quarantine(raw.export(spark, data_dir, ORDERS), MONITORED_ORDERS.rules)


def _build_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejections.all_rejections(
        raw.build_temp_namespace(spark, data_dir, publish_rejected)
    )


def _run_silver_update(
    spark: SparkSession,
    data_dir: str,
    entities: tuple[Entity, ...],
    mode: rules.FailureMode,
) -> tuple[DataFrame, str]:
    """Run an update that attempts to publish the entities' silver tables, and return the event log and update ID."""
    namespace = Namespace.throwaway(spark)
    update = PipelineUpdate(
        namespace, {entity.silver_table: [entity.bronze_table] for entity in entities}
    )

    def run_flow(entity: Entity) -> None:
        bronze_df = raw.export(spark, data_dir, entity)
        update.flow(
            entity.silver_table,
            partial(publish_silver, namespace, entity, bronze_df, mode=mode),
        )

    try:
        with update:
            run_in_parallel(spark, (partial(run_flow, entity) for entity in entities))
    except UpdateFailedError as exc:
        if not exc.by_rules_alone:
            raise
    return namespace.read(EVENT_LOG_TABLE), update.update_id
