"""Tests for the source-to-gold refresh and post-refresh health checks. All records are synthetic."""

from decimal import Decimal

import pytest
from pyspark import TaskContext

from cupel.errors import UpdateFailedError
from cupel.plans.operations import run_health_checks, operate
from cupel.plans.refresh import (
    LINEAGE,
    load_entity,
    publish_silver,
    refresh,
    refresh_exports,
)
from cupel.plans.rejections import MONITORED_ORDERS
from cupel.plans.retail import ORDERS
from cupel.plans.run_log import EVENT_LOG_TABLE, PipelineUpdate, WriteResult
from cupel.plans.run_reports import update_history, get_update_outcome
from cupel.sources.event_log import rule_results
from tests.comparing import assert_rows
from tests.helpers import CHANGE_HEADER, write_lines, write_source

EXPECTED_COUNTS = {
    "customers_bronze": 3,
    "customers_silver": 2,
    "customers_rejected": 1,
    "orders_bronze": 4,
    "orders_silver": 3,
    "orders_rejected": 1,
    "customer_order_summary": 2,
    "customers_cdc_bronze": 3,
    "customers_current": 2,
}
EXPECTED_SUMMARY = [
    (1, "Ingrid", "Oslo", "NO", 1, Decimal(100)),
    (2, "Jonas", "Bergen", "NO", 1, Decimal(300)),
]


def count_table_rows(namespace):
    return {table: namespace.read(table).count() for table in LINEAGE}


def outcome(namespace, update_id):
    return {
        row.table_name: row
        for row in get_update_outcome(
            namespace.read(EVENT_LOG_TABLE), update_id
        ).collect()
    }


def test_refresh_writes_and_logs_all_tables_and_is_idempotent(namespace, tmp_path):
    source_dir = write_source(tmp_path / "source")
    for _ in range(2):
        outcomes = outcome(namespace, refresh(namespace, source_dir))
        assert (
            {table: row.row_count for table, row in outcomes.items()}
            == count_table_rows(namespace)
            == EXPECTED_COUNTS
        )
    drop_counts = {
        table: row.dropped_records
        for table, row in outcomes.items()
        if row.dropped_records is not None
    }
    assert drop_counts == {"customers_silver": 1, "orders_silver": 1}
    assert_rows(namespace.read("customer_order_summary"), EXPECTED_SUMMARY)
    expected_current = [
        (1, "Ingrid", "Bodø", "ingrid@example.com"),
        (4, "Kari", "Tromsø", "kari@example.com"),
    ]
    assert_rows(namespace.read("customers_current"), expected_current)
    regions_df = namespace.read("orders_silver").select("order_id", "region")
    assert_rows(regions_df, [(1, "NO"), (3, "UNKNOWN"), (4, "UNKNOWN")])
    expected_rejected = (
        2,
        2,
        None,
        "Bergen",
        f"file:{source_dir}/orders.csv",
        "VALID_AMOUNT",
        "business_invalid",
        "1.0",
    )
    assert_rows(
        namespace.read("orders_rejected").drop("_ingested_at"), [expected_rejected]
    )
    assert {"_source_file", "_ingested_at", "customer_email"} <= set(
        namespace.read("customers_silver").columns
    )


def test_critical_violation_in_fail_mode_blocks_only_its_silver_table_and_gold(
    namespace, tmp_path
):
    refresh(namespace, write_source(tmp_path / "source"), "fail")
    source_dir = write_source(
        tmp_path / "source",
        customers=[",Nobody,Oslo,", "5,Liv,Oslo,"],
        orders=["5,1,7,Oslo"],
    )
    with pytest.raises(
        UpdateFailedError, match="valid_customer_id.*Nobody"
    ) as exc_info:
        refresh(namespace, source_dir, "fail")

    assert exc_info.value.by_rules_alone
    outcomes = outcome(namespace, exc_info.value.update_id)
    incomplete_flows = [row for row in outcomes.values() if row.status != "COMPLETED"]
    expected_failure = (
        "customers_silver",
        "FAILED",
        None,
        None,
        "valid_customer_id",
        1,
    )
    assert_rows(
        incomplete_flows,
        [
            expected_failure,
            ("customer_order_summary", "SKIPPED", None, None, None, None),
        ],
    )
    updated_counts = {
        "customers_bronze": 5,
        "customers_rejected": 2,
        "orders_bronze": 5,
        "orders_silver": 4,
    }
    assert count_table_rows(namespace) == EXPECTED_COUNTS | updated_counts
    assert_rows(namespace.read("customer_order_summary"), EXPECTED_SUMMARY)
    history = update_history(namespace.read(EVENT_LOG_TABLE)).collect()
    assert [row.final_state for row in history] == ["FAILED", "COMPLETED"]


def test_missing_export_fails_update_with_non_rule_error(namespace, tmp_path):
    write_lines(tmp_path / "source" / "orders.csv", "header", "1,1,1,Oslo")
    with pytest.raises(UpdateFailedError, match="customers_bronze") as exc_info:
        refresh_exports(namespace, str(tmp_path / "source"))
    assert not exc_info.value.by_rules_alone
    skipped_tables = {
        table
        for table, row in outcome(namespace, exc_info.value.update_id).items()
        if row.status == "SKIPPED"
    }
    assert skipped_tables == {
        "customers_silver",
        "customers_rejected",
        "customer_order_summary",
    }


def test_invalid_mode_raises_before_any_write(namespace, tmp_path):
    with pytest.raises(ValueError, match="Fail"):
        refresh(namespace, str(tmp_path), "Fail")
    assert not namespace.root.exists()


def test_refresh_resumes_after_interruption_at_any_write(
    namespace, tmp_path, despite_stops, monkeypatch
):
    monkeypatch.setattr("cupel.plans.run_log.new_update_id", lambda: "same-update")
    source_dir = write_source(tmp_path / "source")
    assert despite_stops(lambda: refresh(namespace, source_dir)) >= 3
    assert count_table_rows(namespace) == EXPECTED_COUNTS


def test_task_retries_do_not_duplicate_rows_or_metrics(spark, namespace):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    orders_df = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "id AS order_id",
        "id AS customer_id",
        "nullif(pmod(id, 4), 0) AS amount",
        "'Oslo' AS city",
    )
    write_result = publish_silver(
        namespace, ORDERS, orders_df.mapInArrow(fail_first_attempt, orders_df.schema)
    )
    assert (write_result.rows, write_result.dropped_records) == (45_000, 15_000)
    assert namespace.read(ORDERS.silver_table).count() == 45_000


def test_long_running_update_logs_progress_before_finishing(namespace, monkeypatch):
    monkeypatch.setattr("cupel.plans.run_log.SECONDS_BETWEEN_SAVES", 0)
    with pytest.raises(KeyboardInterrupt), PipelineUpdate(
        namespace, {"first": [], "second": ["first"]}
    ) as update:
        update.flow("first", lambda: WriteResult(7))
        assert outcome(namespace, update.update_id)["first"].row_count == 7
        assert (
            update_history(namespace.read(EVENT_LOG_TABLE)).first().final_state
            == "RUNNING"
        )
        raise KeyboardInterrupt
    assert (
        update_history(namespace.read(EVENT_LOG_TABLE)).first().final_state
        == "CANCELED"
    )


def test_warnings_are_logged_without_dropping_rows(namespace, tmp_path):
    load_entity(
        namespace,
        MONITORED_ORDERS,
        f"{write_source(tmp_path / 'source', orders=['5,1,-1,Oslo'])}/orders.csv",
    )
    failures_df = rule_results(namespace.read(EVENT_LOG_TABLE)).filter(
        "failed_records > 0"
    )
    warnings = [("non_negative_amount", "warning", 2), ("has_city", "warning", 1)]
    expected = [("valid_amount", "business_invalid", 1), *warnings]
    assert_rows(failures_df.select("rule_name", "severity", "failed_records"), expected)
    assert namespace.read("orders_silver").count() == 4


def test_contract_is_verified_only_when_health_checks_pass(spark, namespace, tmp_path):
    def get_non_passing_checks(report_df):
        assert report_df.count() == 7
        return report_df.filter("status <> 'passed'")

    source_dir = tmp_path / "source"
    assert_rows(
        get_non_passing_checks(operate(namespace, write_source(source_dir))), []
    )
    assert_rows(
        get_non_passing_checks(
            operate(namespace, write_source(source_dir, orders=["5,1,-101,"]))
        ),
        [("contract", 1, "failed")],
    )

    write_lines(
        source_dir / "cdc" / "second.csv",
        CHANGE_HEADER,
        "1,,,,DELETE,9",
        "4,,,,DELETE,9",
    )
    expected = [
        ("customers_current", 0, "failed"),
        ("orders_rejected", 1, "failed"),
        ("contract", None, "skipped"),
    ]
    assert_rows(
        get_non_passing_checks(
            operate(namespace, write_source(source_dir, orders=[",1,1,"]))
        ),
        expected,
    )

    def truncate_table(table):
        namespace.table(table).replace(namespace.read(table).limit(0))

    truncate_table("customer_order_summary")
    truncate_table("customers_silver")
    assert_rows(
        get_non_passing_checks(run_health_checks(namespace)),
        [*expected, ("customer_order_summary", 0, "failed")],
    )
    truncate_table("orders_silver")
    assert_rows(get_non_passing_checks(run_health_checks(namespace)), expected)


def test_health_checks_fail_for_every_unreadable_table(namespace):
    assert_rows(
        run_health_checks(namespace),
        [
            *((table, None, "failed") for table in LINEAGE),
            ("contract", None, "skipped"),
        ],
    )
