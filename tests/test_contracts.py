"""Tests for data contracts and row count checks."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from cupel.errors import ChecksFailedError
from cupel.operators.checks import compare_row_counts, assert_checks_pass
from cupel.operators.contracts import (
    Contract,
    ContractColumn,
    CountRule,
    check_types,
    verify_contract,
)
from cupel.sources.settings import read_settings
from tests.comparing import assert_rows
from tests.helpers import write_lines


@pytest.fixture
def items(spark):
    return spark.sql(
        "VALUES (1L, 'a', 1.5), (2L, NULL, NULL), (3L, '{x}', 2.5) AS t(id, label, price)"
    )


def test_reports_all_checks_and_treats_errors_as_failures(items):
    rules = [
        CountRule("has_rows", "> 0"),
        CountRule("few_large", "< 2", where="id > 1"),
        CountRule("unknown_column", "= 0", where="weight < 0"),
        CountRule("fails_at_run_time", "= 0", where="id / (id - 2) > 9"),
        CountRule(
            "by_sql", "= 3", sql="SELECT max(id) FROM {table} WHERE label = '{x}'"
        ),
        CountRule("no_figure", "= 0", sql="SELECT id FROM {table} WHERE false"),
        CountRule("no_sql", "= 0", sql="SELEKT"),
    ]
    contract = Contract(
        "items",
        [ContractColumn("id", "string"), ContractColumn("Label", "string")],
        rules,
    )
    expected = [
        ("column:id", 1, "= 1", True),
        ("column:Label", 0, "= 1", False),
        ("has_rows", 3, "> 0", True),
        ("few_large", 2, "< 2", False),
        ("by_sql", 3, "= 3", True),
        *(
            (name, None, "= 0", False)
            for name in ("unknown_column", "fails_at_run_time", "no_figure", "no_sql")
        ),
    ]
    report_df = verify_contract(items, contract)
    assert_rows(report_df, expected)
    with pytest.raises(ChecksFailedError, match="6 check"):
        assert_checks_pass(report_df, "passed")


@pytest.mark.parametrize("expect", [">= 1", "!= 0", "== 0", "0", "> many"])
def test_rejects_unsupported_comparisons(expect):
    with pytest.raises(ValueError, match="must expect"):
        CountRule("rule", expect)


def test_check_types_validates_types_and_nullability(items):
    columns = [
        ContractColumn("id", "integer", nullable=False),
        ContractColumn("label", "string", nullable=False),
        ContractColumn("price", "decimal"),
        ContractColumn("weight", "long"),
    ]
    expected = [
        ("items", "id", "integer", "long", 0, "wrong_type"),
        ("items", "label", "string", "string", 1, "has_nulls"),
        ("items", "price", "decimal", "decimal", 1, "ok"),
        ("items", "weight", "long", None, None, "missing"),
    ]
    assert_rows(check_types(items, Contract("items", columns)), expected)
    assert_rows(check_types(items, Contract("items", columns[3:])), expected[3:])
    assert_rows(check_types(items, Contract("items")), [])


def test_yaml_contract_names_sql_rules_by_description(spark, items, tmp_path):
    pytest.importorskip("yaml")
    path = write_lines(
        tmp_path / "items.yml",
        "table: items",
        "owner: stock-team",
        "columns: [{name: id, type: long, nullable: false}]",
        "rules:",
        "  - description: Labels are filled",
        "    sql: SELECT COUNT(*) FROM {table} WHERE label IS NULL",
        "    expect: '= 0'",
    )
    contract = Contract.from_settings(read_settings(spark, path))
    assert_rows(
        verify_contract(items, contract),
        [("column:id", 1, "= 1", True), ("Labels are filled", 1, "= 0", False)],
    )


def test_reports_all_row_count_mismatches_and_unreadable_tables(namespace, items):
    for name in ("right", "wrong", "damaged"):
        namespace.table(name).replace(items)
    # Simulate a corrupt Parquet file.
    Path(urlparse(namespace.read("damaged").inputFiles()[0]).path).write_text(
        "no longer Parquet"
    )
    report_df = compare_row_counts(
        namespace, {"right": 3, "wrong": 4, "damaged": 3, "absent": 0}
    )
    unreadable_rows = [
        ("damaged", 3, None, "unreadable"),
        ("absent", 0, None, "unreadable"),
    ]
    assert_rows(
        report_df,
        [("right", 3, 3, "ok"), ("wrong", 4, 3, "mismatch"), *unreadable_rows],
    )


def test_ignores_unknown_contract_keys():
    column = {"name": "id", "type": "long", "description": "The key"}
    settings = {
        "table": "t",
        "sla": "daily",
        "columns": [column],
        "rules": [{"name": "r", "expect": "> 0", "why": ""}],
    }
    assert Contract.from_settings(settings) == Contract(
        "t", [ContractColumn("id", "long")], [CountRule("r", "> 0")]
    )
