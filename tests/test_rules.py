"""Tests for severity-based quality rules and the retail entities and summary that use them. All data is synthetic."""

from decimal import Decimal

import pytest

from cupel.errors import CriticalRuleViolationError
from cupel.operators.rules import (
    Rule,
    RuleSet,
    fail_on_critical,
    filter_valid,
    quarantine,
    route,
    rule_counts,
)
from cupel.plans.retail import (
    CUSTOMERS,
    ORDERS,
    build_customer_summary,
    with_configured_region,
    with_region,
)
from cupel.queries import medallion
from tests.comparing import assert_rows
from tests.helpers import get_physical_plan

RULES = RuleSet(
    [
        Rule("priced", "price > 0", "business_invalid"),
        Rule("keyed", "id IS NOT NULL", "critical"),
        Rule("cheap", "price < 10"),
    ],
    version="7",
)


@pytest.fixture
def items(spark):
    return spark.sql(
        "VALUES (1, 5), (2, 50), (3, NULL), (NULL, 5), (NULL, -1) AS t(id, price)"
    )


def test_each_mode_routes_by_most_severe_violation(items):
    expected = [
        (1, 5, "", "keep", "keep"),
        (2, 50, "cheap", "warn", "warn"),
        (3, None, "priced, cheap", "drop", "drop"),
        (None, 5, "keyed", "drop", "fail"),
        (None, -1, "priced, keyed", "drop", "fail"),
    ]
    assert_rows(route(items, RULES), expected)


def test_rows_are_valid_or_quarantined_with_all_reasons_and_highest_severity(items):
    assert_rows(filter_valid(items, RULES), [(1, 5), (2, 50)])
    expected = [
        (3, None, "PRICED", "business_invalid", "7"),
        (None, 5, "KEYED", "critical", "7"),
        (None, -1, "PRICED, KEYED", "critical", "7"),
    ]
    assert_rows(quarantine(items, RULES), expected)


def test_violations_are_counted_per_rule_and_drops_per_row(items):
    expected = [
        ("priced", "business_invalid", 3, 2),
        ("keyed", "critical", 3, 2),
        ("cheap", "warning", 3, 2),
    ]
    assert_rows(rule_counts(items, RULES), [(*row, 3, 2) for row in expected])


@pytest.mark.parametrize("rules", [RuleSet([]), RuleSet([Rule("never", "false")])])
def test_empty_or_warning_only_rule_set_keeps_all_rows(items, rules):
    fail_on_critical(items, rules, "items")
    assert filter_valid(items, rules).count() == 5
    assert quarantine(items, rules).count() == 0
    assert quarantine(items, rules).dtypes == quarantine(items, RULES).dtypes
    assert rule_counts(items, rules).count() == len(rules.rules)


def test_critical_violation_error_includes_rule_and_sample_row(items):
    fail_on_critical(items.filter("id > 0"), RULES, "items")
    with pytest.raises(
        CriticalRuleViolationError,
        match=r'2 row\(s\) for items break keyed, for example \{"id":null,"price":-1\}',
    ):
        fail_on_critical(items, RULES, "items")


def test_invalid_rule_definitions_raise_on_construction():
    with pytest.raises(ValueError, match="severity"):
        Rule("keyed", "true", "fatal")
    with pytest.raises(ValueError, match="distinct"):
        RULES.plus(Rule("KEYED", "true"))


def test_rules_evaluate_transformed_rows_but_quarantine_keeps_raw_values(spark):
    entity = CUSTOMERS.with_rules(
        RuleSet([Rule("named", "customer_name <> '' AND region = 'NO'", "critical")])
    )
    bronze_df = spark.sql(
        "VALUES (1, '  ', ' Oslo'), (2, ' Nils ', ' Oslo') AS t(customer_id, customer_name, city)"
    )
    assert_rows(entity.silver(bronze_df), [(2, "Nils", "Oslo", "NO")])
    assert_rows(
        entity.rejected(bronze_df), [(1, "  ", " Oslo", "NAMED", "critical", "1.0")]
    )


def test_builtin_and_lookup_region_mappings_require_exact_city_match(spark):
    region_by_city = dict.fromkeys(["Oslo", "Bergen", "Trondheim"], "NO")
    region_by_city |= dict.fromkeys([" Oslo", "oslo", "Lund", None], "UNKNOWN")
    cities_df = spark.createDataFrame(zip(region_by_city), "city string")
    lookup_df = spark.createDataFrame(
        list(region_by_city.items())[:3], "city string, region_code string"
    )
    assert_rows(with_region(cities_df), region_by_city.items())
    assert_rows(with_configured_region(cities_df, lookup_df), region_by_city.items())


def test_summary_keeps_zero_order_and_duplicate_customers_and_excludes_orphans_and_emails(
    spark,
):
    customers = [(1, "Eli", "Oslo", "eli@example.com")] * 2 + [
        (2, " ", None, None),
        (3, None, "Oslo", None),
    ]
    excluded_orders = [
        (2, 1, None, None),
        (3, 3, Decimal(5), None),
        (4, 9, Decimal(5), None),
    ]
    orders = [(1, 1, Decimal("0.10"), None)] * 3 + excluded_orders
    summary_df = build_customer_summary(
        CUSTOMERS.silver(spark.createDataFrame(customers, CUSTOMERS.schema)),
        ORDERS.silver(spark.createDataFrame(orders, ORDERS.schema)),
    )
    assert_rows(
        summary_df,
        [(1, "Eli", "Oslo", "NO", 3, Decimal("0.30"))] * 2
        + [(2, "", None, "UNKNOWN", 0, Decimal(0))],
    )


def test_summary_accepts_inputs_with_only_required_columns(spark):
    customers_df = spark.sql(
        "SELECT 1 AS customer_id, 'Eli' AS customer_name, 'Oslo' AS city, 'NO' AS region"
    )
    orders_df = spark.createDataFrame([], "customer_id int, amount double")
    assert_rows(
        build_customer_summary(customers_df, orders_df),
        [(1, "Eli", "Oslo", "NO", 0, 0)],
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    totals_plan = get_physical_plan(medallion.order_totals(spark, odd_dir))
    assert (
        "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id), IsNotNull(amount)]"
        in totals_plan
    )
    assert (
        "ReadSchema: struct<order_id:bigint,customer_id:bigint,amount:decimal(10,2)>"
        in totals_plan
    )
    rejected_plan = get_physical_plan(medallion.orders_rejected(spark, odd_dir))
    assert (
        "PushedFilters: [Or(Or(IsNull(order_id),IsNull(customer_id)),IsNull(amount))]"
        in rejected_plan
    )
