"""Edge case tests for event log reports, using logs small enough to verify by hand."""

import json
from datetime import datetime, timedelta

import pytest

from cupel.plans import links, run_models, run_reports, run_trends
from cupel.sources.event_log import LOG_SCHEMA, decode
from tests.comparing import assert_rows

START = datetime(2025, 1, 6)
HOUR = 3600


class EventLogBuilder:
    """Build an event log for one deployment, where update n starts n hours after ``START``."""

    def __init__(self, spark):
        self.spark = spark
        self.events = []

    def state(self, update_num, state, second=0):
        self.add(update_num, second, "update_progress", None, {"state": state})

    def flow(
        self, update_num, table, status="COMPLETED", rows=None, second=0, **data_quality
    ):
        details = {
            "status": status,
            "metrics": {"num_output_rows": rows},
            "data_quality": data_quality,
        }
        self.add(update_num, second, "flow_progress", table, details)

    def reads(self, update_num, table, *inputs):
        self.add(update_num, 0, "flow_definition", table, {"input_datasets": inputs})

    def add(self, update_num, second, event_type, table, details):
        origin = ("prod", f"u{update_num}", table)
        details_json = json.dumps({event_type: details})
        self.events.append(
            (len(self.events), at(update_num, second), event_type, origin, details_json)
        )

    def frame(self):
        """Return the events as a DataFrame, in reverse order and with each event duplicated."""
        return self.spark.createDataFrame(self.events[::-1] * 2, LOG_SCHEMA).coalesce(1)


def at(hour, second=0):
    return START + timedelta(hours=hour, seconds=second)


@pytest.fixture
def log(spark):
    return EventLogBuilder(spark)


def test_final_state_comes_from_latest_event_even_if_null(log):
    log.state(0, "RUNNING", second=0.9)
    log.state(0, "FAILED", second=2.1)
    log.state(0, "COMPLETED", second=2.1)
    log.state(1, "COMPLETED")
    log.state(1, None, second=5)
    history_df = run_reports.update_history(log.frame()).drop("started_at", "ended_at")
    assert history_df.collect() == [("u1", 5, None), ("u0", 1, "COMPLETED")]


def test_counts_are_cumulative_and_drops_without_row_count_are_ignored(log):
    log.flow(0, "silver", rows=5, dropped_records=1)
    log.flow(0, "silver", rows=9)
    log.flow(0, "silver", dropped_records=999)
    log.flow(0, "pipelines.timing", rows=1)
    log.flow(0, "pipelines_view", rows=0)
    progress_df = run_reports.table_progress(log.frame())
    assert progress_df.collect() == [
        ("u0", "pipelines_view", 0, None),
        ("u0", "silver", 9, 1),
    ]


def test_escaped_json_keys_are_parsed(spark):
    details = r'{"flow_progress": {"metrics": {"num_output_rows": 4}}}'
    events_df = spark.createDataFrame(
        [(1, START, "flow_progress", ("prod", "u", "t"), details)], LOG_SCHEMA
    )
    assert_rows(run_reports.table_progress(events_df), [("u", "t", 4, None)])


def test_volume_drift_ignores_exactly_20_percent_but_flags_growth_from_zero(log):
    for update_num, rows in enumerate([100, 120, 9999, 95, 0, 1]):
        log.flow(update_num, "silver", rows=rows)
        log.state(update_num, "FAILED" if rows == 9999 else "COMPLETED")
    expected = [
        (100, None, False),
        (120, 0.2, False),
        (95, -25 / 120, True),
        (0, -1.0, True),
        (1, None, True),
    ]
    assert_rows(
        run_trends.volume_drift(log.frame()).select(
            "output_rows", "change_ratio", "drifted"
        ),
        expected,
    )


def test_trailing_pass_rate_covers_last_seven_runs(log):
    for update_num in range(8):
        passed, failed = (0, 4) if update_num == 0 else (1, 0)
        log.flow(
            update_num,
            "silver",
            expectations=[
                {"name": "keyed", "passed_records": passed, "failed_records": failed}
            ],
        )
    rates = dict(
        run_trends.pass_rates(log.frame())
        .select("update_id", "trailing_pass_rate")
        .collect()
    )
    assert (rates["u0"], rates["u6"], rates["u7"]) == (0.0, 0.6, 1.0)


def test_drop_spike_requires_three_prior_runs_and_rate_above_3x_median(log):
    for update_num, dropped in enumerate([1, 2, 32, 6, 13]):
        log.flow(update_num, "silver", rows=64 - dropped, dropped_records=dropped)
    assert_rows(
        run_trends.drop_spikes(log.frame()), [("prod", "u4", "silver", 13 / 64, 4 / 64)]
    )


def test_health_finding_requires_all_input_metrics(log):
    for update_num in range(2):
        log.state(update_num, "COMPLETED")
        log.flow(update_num, "customer_order_summary", rows=0)
        log.flow(update_num, "customers_silver", rows=3, dropped_records=2)
        log.flow(update_num, "orders_rejected", rows=1)
    log.flow(1, "orders_silver", rows=0, dropped_records=0)
    findings_df = run_reports.unhealthy_updates(log.frame()).drop("deployment")
    assert_rows(
        findings_df,
        [
            ("u1", "customer_order_summary", "stale"),
            ("u1", "orders_rejected", "quarantine_mismatch"),
        ],
    )


def test_table_is_stale_after_more_than_one_day(log):
    log.flow(0, "old")
    log.flow(0, "just_fresh", second=0.5)
    log.flow(1, "just_fresh", "FAILED")
    log.flow(1, "never", "SKIPPED")
    log.add(24, 1, "user_action", None, {})
    expected = [
        ("old", "COMPLETED", 86_401, True),
        ("just_fresh", "FAILED", 86_400, False),
        ("never", "SKIPPED", None, True),
    ]
    assert_rows(
        run_reports.freshness(log.frame()).drop("deployment", "last_success_at"),
        expected,
    )


def test_canceled_and_running_updates_do_not_affect_outages(log):
    for update_num, state in enumerate(
        ["COMPLETED", "FAILED", "CANCELED", "FAILED", "COMPLETED", "FAILED", "RUNNING"]
    ):
        log.state(update_num, "RUNNING")
        log.state(update_num, state, second=update_num)
    expected = [
        ("prod", "u1", at(1, 1), 2, at(4, 4), 3 * HOUR + 3),
        ("prod", "u5", at(5, 5), 1, None, None),
    ]
    assert_rows(run_reports.outages(log.frame()), expected)
    assert_rows(run_reports.reliability(log.frame()), [("prod", 7, 2, 3, 1, 1, 0, 4)])


def test_skip_is_attributed_to_nearest_upstream_failure_in_same_update(log):
    log.reads(0, "silver", "a_far", "gold")
    log.reads(0, "gold", "silver", "near_2", "near_1")
    for table in ("a_far", "near_1", "near_2", "gold", "unrelated"):
        log.flow(0, table, "FAILED")
    log.flow(0, "gold", "SKIPPED")
    log.flow(1, "near_1", "FAILED")
    log.flow(1, "gold", "SKIPPED")
    causes_df = links.causes_of_skips(log.frame()).drop("deployment")
    assert_rows(
        causes_df, [("u0", "gold", "near_1", 1, 3), ("u1", "gold", None, None, 0)]
    )


def test_duration_model_fits_linear_data_exactly(log):
    for update_num in range(5):
        log.state(update_num, "RUNNING")
        log.flow(update_num, "orders_bronze", rows=update_num * 1_500_000)
        log.flow(update_num, "customers_bronze", rows=update_num * 500_000)
        log.flow(update_num, "orders_silver", rows=7, second=999)
        log.state(update_num, "COMPLETED", second=30 + 8 * update_num)
    fitted_df = run_models.duration_fit(log.frame()).select(
        "expected_seconds", "seconds_per_million_rows"
    )
    assert_rows(fitted_df, [(30.0 + 8 * update_num, 4.0) for update_num in range(5)])


def test_decode_accepts_duplicate_json_keys_but_not_trailing_text(spark):
    json_prefix = '{"update_progress":{"state":"COMPLETED"},"flow_progress":{"metrics":{"num_output_rows":5}}'
    documents = {
        "valid": json_prefix + ',"note":1,"note":2}',
        "invalid": json_prefix + '},"x":1',
    }
    events = [
        (0, START, event_type, ("prod", update_id, "silver"), details)
        for update_id, details in documents.items()
        for event_type in ("update_progress", "flow_progress")
    ]
    decoded_df = decode(
        spark.newSession().createDataFrame(events, LOG_SCHEMA),
        "update_progress",
        "flow_progress",
    )
    expected = [
        ("valid", "COMPLETED", None),
        ("valid", None, 5),
        *[("invalid", None, None)] * 2,
    ]
    assert_rows(decoded_df.select("update_id", "state", "output_rows"), expected)
