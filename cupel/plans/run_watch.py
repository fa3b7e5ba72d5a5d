"""Streaming monitors for the run event log. Duplicate events are tolerated, and late events are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.times import hour_start
from cupel.sources.event_log import (
    FINAL_STATES,
    FLOW_PROGRESS,
    UPDATE_KEY,
    UPDATE_PROGRESS,
    decode,
    prefilter_by_keywords,
    get_table_events,
    filter_known_updates,
)
from cupel.sources.tables import Namespace
from cupel.streaming.runner import process_available, process_available_aggregates
from cupel.streaming.state import (
    DeduplicatedTable,
    KeyedTable,
    MergedTable,
    make_sum_merger,
)


class FailureAlerts:
    """Maintains one alert per failed update, filling in details as its table events arrive."""

    def __init__(self, namespace: Namespace):
        self.namespace = namespace
        value_columns = [
            "failed_at",
            "first_failed_table",
            "failed_tables",
            "skipped_tables",
        ]
        self._alerts = KeyedTable(
            namespace.table("failure_alerts_state"), UPDATE_KEY, value_columns
        )

    def update(self, log: DataFrame) -> None:
        """Process new events from the log stream."""
        agg_exprs = [
            "min(if(state = 'FAILED', event_time, NULL)) AS failed_at",
            "min(if(status = 'FAILED', (event_time, event_id, table_name), NULL)).table_name AS first_failed_table",
            "bigint(size(collect_set(if(status = 'FAILED', table_name, NULL)))) AS failed_tables",
            "bigint(size(collect_set(if(status = 'SKIPPED', table_name, NULL)))) AS skipped_tables",
        ]
        failure_summaries = (
            decode(
                prefilter_by_keywords(filter_known_updates(log), "FAILED", "SKIPPED"),
                UPDATE_PROGRESS,
                FLOW_PROGRESS,
            )
            .filter(
                "state = 'FAILED' OR (status IN ('FAILED', 'SKIPPED') AND table_name IS NOT NULL)"
            )
            .groupBy(*UPDATE_KEY)
            .agg(*map(F.expr, agg_exprs))
        )
        process_available_aggregates(
            failure_summaries, self.namespace, "failure_alerts", self._apply
        )

    def read(self) -> DataFrame:
        """Return the alerts as of the last call to :meth:`update`."""
        return self._alerts.read()

    def _apply(self, updates: DataFrame, batch_id: str) -> None:
        self._alerts.write(updates.filter("failed_at IS NOT NULL"), batch_id)


class StalledUpdates:
    """Detects unfinished updates that have been inactive for more than ``timeout_seconds`` of event time."""

    def __init__(self, namespace: Namespace, timeout_seconds: int = 3600):
        self.namespace = namespace
        self.patience_seconds = timeout_seconds
        self._open = KeyedTable(
            namespace.table("open_updates_state"),
            UPDATE_KEY,
            ["started_at", "last_event_at", "last_state"],
        )
        self._clock = MergedTable(
            namespace.table("log_clock_state"),
            lambda df: df.agg(F.max("now").alias("now")),
        )

    def update(self, log: DataFrame) -> None:
        """Process new events from the log stream. Events without an update key only advance the event-time clock."""
        agg_exprs = [
            "min(event_time) AS started_at",
            "max(event_time) AS last_event_at",
            "max(if(state IS NOT NULL, struct(event_time, event_id, state), NULL)).state AS last_state",
            f"bool_or(state IN {FINAL_STATES}) AS ended",
        ]
        updates = (
            decode(log, UPDATE_PROGRESS)
            .groupBy(*UPDATE_KEY)
            .agg(*map(F.expr, agg_exprs))
        )
        process_available_aggregates(
            updates, self.namespace, "stalled_updates", self._apply
        )

    def read(self) -> DataFrame:
        """Return the stalled updates as of the last call to :meth:`update`."""
        deadline = F.col("last_event_at") + F.make_dt_interval(
            secs=F.lit(self.patience_seconds)
        )
        return self._open.read().filter(deadline < self._clock.read().scalar())

    def _apply(self, updates: DataFrame, batch_id: str) -> None:
        self._open.write(
            updates.dropna(subset=UPDATE_KEY), batch_id, delete_when="ended"
        )
        self._clock.add(updates.selectExpr("last_event_at AS now"), batch_id)


class HourlyThroughput:
    """Tracks the rows written and dropped by completed flows, per clock hour and table, across all deployments."""

    def __init__(self, namespace: Namespace):
        self.namespace = namespace
        self._counted = DeduplicatedTable(
            namespace.table("hourly_throughput_inputs"), "event_id"
        )
        self._totals = MergedTable(
            namespace.table("hourly_throughput_state"),
            make_sum_merger("hour_start", "table_name"),
        )

    def update(self, log: DataFrame) -> None:
        """Process new events from the log stream."""
        completions = (
            get_table_events(prefilter_by_keywords(log, "COMPLETED"))
            .filter("status = 'COMPLETED' AND output_rows IS NOT NULL")
            .select(
                "event_id",
                hour_start("event_time").alias("hour_start"),
                "table_name",
                F.lit(1).cast("bigint").alias("completed_flows"),
                "output_rows",
                "dropped_records",
            )
        )
        process_available(completions, self.namespace, "hourly_throughput", self._apply)

    def read(self) -> DataFrame:
        """Return the hourly totals as of the last call to :meth:`update`."""
        return self._totals.read()

    def _apply(self, completions: DataFrame, batch_id: str) -> None:
        self._totals.add(
            self._counted.admit(completions, batch_id).drop("event_id"), batch_id
        )
