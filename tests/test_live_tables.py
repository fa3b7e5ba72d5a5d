"""Tests that streaming tables match a full recomputation regardless of event order, batching and restarts."""

import json
import os
from datetime import date, datetime, timedelta
from functools import partial

import pytest

from cupel.errors import CriticalRuleViolationError
from cupel.operators.changes import build_tracked_history, steps, usable_events
from cupel.operators.rules import rule_counts
from cupel.plans.live_tables import CurrentOrders, DailyTotals, LiveSummary
from cupel.plans.retail import CITY_HISTORY, CUSTOMER_CHANGES, ORDERS
from cupel.plans.run_watch import FailureAlerts, HourlyThroughput, StalledUpdates
from cupel.queries import medallion, raw
from cupel.sources.event_log import LOG_SCHEMA
from cupel.streaming import state
from cupel.streaming.quality import running_rule_counts, validate_stream
from tests.comparing import assert_matches_sql, assert_rows
from tests.helpers import FEED_HEADER, stream_in_random_batches, write_lines

NOON = datetime(2025, 1, 6, 12)


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(state, "BATCHES_BEFORE_COMPACTION", 2)


@pytest.fixture
def deliver(spark, namespace, despite_stops):
    """Return a function that logs events, updates a monitor with simulated interruptions and returns its output."""
    log_table = namespace.table("log")

    def append_and_update(monitor, *events):
        log_table.append(
            spark.createDataFrame(events, LOG_SCHEMA).coalesce(1),
            str(len(log_table.batches())),
        )
        despite_stops(lambda: monitor.update(log_table.read_stream()))
        return monitor.read()

    return append_and_update


def at(minute):
    return NOON + timedelta(minutes=minute)


def make_event(minute, update_id, table=None, **details):
    event_type = "update_progress" if "state" in details else "flow_progress"
    return (
        minute,
        at(minute),
        event_type,
        ("prod", update_id, table),
        json.dumps({event_type: details}),
    )


def test_validate_stream_writes_each_row_exactly_once(
    spark, namespace, odd_dir, tmp_path, despite_stops
):
    orders_df = raw.export(spark, odd_dir, ORDERS)
    for stream in stream_in_random_batches(orders_df, tmp_path / "orders", 3):
        assert despite_stops(partial(validate_stream, stream, namespace, ORDERS))
    assert_matches_sql(
        namespace.read(ORDERS.silver_table), medallion.ORDERS_SILVER_SQL, odd_dir
    )
    assert_matches_sql(
        namespace.read(ORDERS.rejected_table), medallion.ORDERS_REJECTED_SQL, odd_dir
    )
    assert_rows(
        running_rule_counts(namespace, ORDERS.silver_table),
        rule_counts(orders_df, ORDERS.rules).collect(),
    )


def test_stream_resumes_after_failure_between_quarantine_and_silver_writes(
    spark, namespace, odd_dir, tmp_path
):
    [stream] = stream_in_random_batches(
        raw.export(spark, odd_dir, ORDERS), tmp_path / "orders", 1
    )
    with pytest.raises(CriticalRuleViolationError):
        validate_stream(stream, namespace, ORDERS, "fail")
    assert (
        namespace.table(ORDERS.rejected_table).exists()
        and not namespace.table(ORDERS.silver_table).exists()
    )
    validate_stream(stream, namespace, ORDERS, "drop")
    assert_matches_sql(
        namespace.read(ORDERS.silver_table), medallion.ORDERS_SILVER_SQL, odd_dir
    )
    assert_matches_sql(
        namespace.read(ORDERS.rejected_table), medallion.ORDERS_REJECTED_SQL, odd_dir
    )


def test_live_summary_matches_full_recomputation(
    spark, namespace, odd_dir, tmp_path, despite_stops
):
    order_streams = stream_in_random_batches(
        raw.export(spark, odd_dir, ORDERS), tmp_path / "orders", 3
    )
    change_streams = stream_in_random_batches(
        raw.read_change_feed(spark, odd_dir), tmp_path / "changes", 3
    )
    for streams in zip(order_streams, change_streams, strict=True):
        assert despite_stops(partial(LiveSummary(namespace).update, *streams))
    assert_matches_sql(
        LiveSummary(namespace).read(),
        medallion.CURRENT_CUSTOMER_ORDER_SUMMARY_SQL,
        odd_dir,
    )


def test_late_events_split_extend_and_merge_scd2_intervals(
    spark, namespace, odd_dir, tmp_path, despite_stops
):
    for stream in stream_in_random_batches(
        raw.read_change_feed(spark, odd_dir), tmp_path / "changes", 3
    ):
        assert despite_stops(partial(CITY_HISTORY.update, stream, namespace))
    effective_changes_df = steps(
        raw.read_change_events(spark, odd_dir), CUSTOMER_CHANGES
    )
    assert_rows(
        CITY_HISTORY.read(namespace),
        build_tracked_history(
            effective_changes_df, CUSTOMER_CHANGES, ["city"]
        ).collect(),
    )


def test_scd2_history_with_late_events_for_many_customers_matches_batch(
    spark, namespace, tmp_path
):
    feed_df = spark.range(6000).selectExpr(
        "pmod(id, 600) * 7 AS customer_id",
        "string(pmod(hash(id, 1), 3)) AS customer_name",
        "string(nullif(pmod(hash(id, 2), 3), 0)) AS city",
        "'' AS customer_email",
        "if(pmod(hash(id, 3), 8) = 0, 'DELETE', 'UPDATE') AS change_type",
        "bigint(pmod(hash(id, 4), 12)) AS sequence_num",
    )
    for stream in stream_in_random_batches(feed_df, tmp_path / "changes", 3):
        CITY_HISTORY.update(stream, namespace)
    effective_changes_df = steps(
        usable_events(feed_df, CUSTOMER_CHANGES), CUSTOMER_CHANGES
    )
    assert_rows(
        CITY_HISTORY.read(namespace),
        build_tracked_history(
            effective_changes_df, CUSTOMER_CHANGES, ["city"]
        ).collect(),
    )


def test_current_orders_keeps_latest_record_regardless_of_processing_order(
    namespace, tmp_path, despite_stops
):
    landing_dir = tmp_path / "landing"
    orders = CurrentOrders(namespace)
    for day, records in {
        2: ["O1,,1,", "O1,,2,"],
        1: ["O1,C1,9,", "o1,C1,9,"],
        3: ["O1,C1,pending,"],
    }.items():
        os.utime(
            write_lines(landing_dir / f"{day}.csv", FEED_HEADER, *records),
            (0, 86_400 * day),
        )
        assert despite_stops(partial(orders.update, str(landing_dir)))
    expected = [
        ("O1", None, 2, None, datetime(1970, 1, 3), 3),
        ("o1", "C1", 9, None, datetime(1970, 1, 2), 1),
    ]
    assert_rows(orders.read(), expected)


def test_daily_totals_restate_past_days_and_group_by_new_region_column(
    namespace, tmp_path, despite_stops
):
    landing_dir = tmp_path / "landing"
    totals = DailyTotals(namespace)
    write_lines(
        landing_dir / "1.csv",
        FEED_HEADER,
        "O1,,1,2025-01-06",
        "O2,,,",
        ",,5,2025-01-06",
    )
    assert despite_stops(partial(totals.update, str(landing_dir)))
    write_lines(
        landing_dir / "2.csv",
        f"region,{FEED_HEADER}",
        ",O3,,2,2025-01-06",
        "COAST,O4,,4,2025-01-06",
    )
    assert despite_stops(partial(totals.update, str(landing_dir)))
    assert_rows(
        totals.read(),
        [
            (date(2025, 1, 6), None, 2, 3),
            (date(2025, 1, 6), "COAST", 1, 4),
            (None, None, 1, 0),
        ],
    )


def test_alert_is_raised_once_and_updated_by_late_events(namespace, deliver):
    alerts = FailureAlerts(namespace)
    failure_event = make_event(9, "u1", state="FAILED")
    failed_flows = [
        make_event(3, "u1", "silver", status="FAILED"),
        make_event(4, "u2", "silver", status="FAILED"),
    ]
    assert_rows(deliver(alerts, *failed_flows), [])
    assert_rows(
        deliver(alerts, failure_event, make_event(10, "u1", state="FAILED")),
        [("prod", "u1", at(9), "silver", 1, 0)],
    )
    late_events = [
        make_event(1, "u1", None, status="FAILED"),
        make_event(2, "u1", "zinc", status="FAILED"),
    ]
    skip_events = [
        make_event(minute, "u1", "gold", status="SKIPPED") for minute in (5, 6)
    ]
    assert_rows(
        deliver(alerts, failure_event, *late_events, *skip_events),
        [("prod", "u1", at(9), "zinc", 2, 1)],
    )


def test_stall_detection_uses_event_time_and_ignores_finished_updates(
    namespace, deliver
):
    monitor = StalledUpdates(namespace)
    assert_rows(
        deliver(
            monitor,
            make_event(0, "u1", state="RUNNING"),
            make_event(5, "u1", "silver"),
            make_event(65, "u2"),
        ),
        [],
    )
    assert_rows(
        deliver(monitor, make_event(66, None)),
        [("prod", "u1", at(0), at(5), "RUNNING")],
    )
    assert_rows(deliver(monitor, make_event(4, "u1", state="CANCELED")), [])
    stalled_df = deliver(
        monitor, make_event(70, "u1", state="RUNNING"), make_event(500, None)
    )
    assert_rows(stalled_df, [("prod", "u2", at(65), at(65), None)])


def test_throughput_deduplicates_events_regardless_of_lateness(namespace, deliver):
    def make_completed_event(minute, table, **extra_details):
        return make_event(
            minute,
            "u1",
            table,
            status="COMPLETED",
            metrics={"num_output_rows": 10},
            **extra_details,
        )

    throughput = HourlyThroughput(namespace)
    first_event = make_completed_event(0, "silver", data_quality={"dropped_records": 2})
    deliver(
        throughput,
        first_event,
        first_event,
        make_completed_event(1, "pipelines.timing"),
    )
    deliver(throughput, make_completed_event(60_000, "silver"))
    totals_df = deliver(throughput, first_event, make_completed_event(59, "silver"))
    assert_rows(
        totals_df, [(NOON, "silver", 2, 20, 2), (at(60_000), "silver", 1, 10, 0)]
    )
