"""Event log reports on update outcomes and deployment health over time.

Logged counts are cumulative within an update, so they are aggregated with max. Latest values are selected by event
time and ID. Together, these handle duplicate and late events without a separate deduplication step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.times import seconds_between
from cupel.operators.statistics import exact_percentiles
from cupel.operators.windows import preceding_frame, with_running_aggregates
from cupel.plans.retail import (
    CUSTOMER_CHANGE_JOB,
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    SUMMARY_TABLE,
)
from cupel.sources.event_log import (
    FINAL_STATES,
    FLOW_PROGRESS,
    UPDATE_KEY,
    UPDATE_PROGRESS,
    decode,
    get_events_by_type,
    last_value,
    prefilter_by_keywords,
    get_table_events,
    filter_known_updates,
)
from cupel.sources.scratch import materialize


def summarize_updates(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each update's start time, end time, duration and final state, based on its progress events."""
    started_at = F.min("event_time")
    ended_at = F.max("event_time")
    return (
        get_events_by_type(log, UPDATE_PROGRESS)
        .groupBy(*keys)
        .agg(
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            seconds_between(started_at, ended_at).alias("duration_seconds"),
            last_value("state").alias("final_state"),
        )
    )


def update_history(log: DataFrame) -> DataFrame:
    """Return a summary of every update, newest first."""
    return summarize_updates(log, ["update_id"]).orderBy(
        F.desc("started_at"), "update_id"
    )


def get_row_count_events(log: DataFrame) -> DataFrame:
    """Return the progress events that report a table's row count."""
    return get_table_events(prefilter_by_keywords(log, "num_output_rows")).filter(
        "output_rows IS NOT NULL"
    )


def table_progress(log: DataFrame) -> DataFrame:
    """Return output and dropped row counts, grouped and sorted by update and table."""
    return (
        get_row_count_events(log)
        .groupBy("update_id", "table_name")
        .agg(
            F.max("output_rows").alias("output_rows"),
            F.max("dropped_records").alias("dropped_records"),
        )
        .orderBy("update_id", "table_name")
    )


def get_update_outcome(log: DataFrame, update_id: str) -> DataFrame:
    """Return each table's status, row counts and any critical rule violations for one update."""
    return (
        get_table_events(log.filter(F.col("origin.update_id") == update_id))
        .groupBy("table_name")
        .agg(
            last_value("status").alias("status"),
            F.max("output_rows").alias("row_count"),
            *(
                F.max(name).alias(name)
                for name in ("dropped_records", "failed_rules", "fatal_rows")
            ),
        )
    )


def freshness(log: DataFrame, stale_after_seconds: int = 86_400) -> DataFrame:
    """Return the last successful write time per deployment and table. Age is relative to the log's latest event."""
    tables = (
        get_table_events(log)
        .filter("deployment IS NOT NULL AND status IS NOT NULL")
        .groupBy("deployment", "table_name")
        .agg(
            last_value("status").alias("last_status"),
            F.expr(
                "max(event_time) FILTER (WHERE status = 'COMPLETED') AS last_success_at"
            ),
        )
    )
    max_event_time = log.agg(F.max("event_time")).scalar()
    with_age = tables.withColumn(
        "age_seconds", seconds_between(F.col("last_success_at"), max_event_time)
    )
    return with_age.withColumn(
        "stale", F.coalesce(F.col("age_seconds") > stale_after_seconds, F.lit(True))
    )


def reliability(log: DataFrame) -> DataFrame:
    """Return per-deployment update counts by outcome, plus the exact median and p95 duration of completed updates."""
    summaries = summarize_updates(filter_known_updates(log), UPDATE_KEY)
    updates = materialize(
        summaries.select("deployment", "final_state", "duration_seconds")
    )
    state = F.col("final_state")
    outcomes = updates.groupBy("deployment").agg(
        F.count("*").alias("updates"),
        *(F.count_if(state == name).alias(name.lower()) for name in FINAL_STATES),
        (F.count("*") - F.count_if(state.isin(*FINAL_STATES))).alias("unfinished"),
    )
    percentiles = {"median_seconds": 50, "p95_seconds": 95}
    durations = exact_percentiles(
        updates.filter(state == "COMPLETED"),
        ["deployment"],
        "duration_seconds",
        percentiles,
    )
    return outcomes.join(durations.drop("row_count"), "deployment", "left")


def outages(log: DataFrame) -> DataFrame:
    """Group each deployment's consecutive failed updates into outages, with recovery at the next completed update."""
    finished_updates = (
        summarize_updates(filter_known_updates(log), UPDATE_KEY)
        .filter("final_state IN ('COMPLETED', 'FAILED')")
        .selectExpr(
            *UPDATE_KEY, "ended_at", "bigint(final_state = 'COMPLETED') AS success"
        )
    )
    # Gaps and islands: an outage's failed updates and the update that ends it share the same count of prior successes.
    with_success_count = with_running_aggregates(
        finished_updates,
        ["deployment"],
        ["ended_at", "update_id"],
        lambda window: {
            "successes": F.coalesce(
                F.sum("success").over(preceding_frame(window)), F.lit(0)
            )
        },
        carry={"success": F.sum},
    )
    outage_groups = with_success_count.groupBy("deployment", "successes").agg(
        F.min(F.struct("ended_at", "update_id")).alias("first"),
        F.expr("count_if(success = 0) AS failed_updates"),
        F.expr("max(ended_at) FILTER (WHERE success = 1) AS recovered_at"),
    )
    return outage_groups.filter("failed_updates > 0").select(
        "deployment",
        F.col("first.update_id").alias("first_update_id"),
        F.col("first.ended_at").alias("began_at"),
        "failed_updates",
        "recovered_at",
        seconds_between(F.col("first.ended_at"), F.col("recovered_at")).alias(
            "outage_seconds"
        ),
    )


def unhealthy_updates(log: DataFrame) -> DataFrame:
    """Find completed updates whose logged counts show an empty table, a stale summary or a quarantine mismatch."""

    def get_metric(table: str, metric: str = "output_rows") -> Column:
        return F.expr(
            f"max({metric}) FILTER (WHERE table_name = '{table}' AND output_rows IS NOT NULL)"
        )

    silver_rows = get_metric(CUSTOMERS.silver_table).cast("decimal(20,0)") + get_metric(
        ORDERS.silver_table
    )
    ingested_tables = [
        *(entity.bronze_table for entity in ENTITIES),
        CUSTOMER_CHANGE_JOB.current_table,
    ]
    checks = [
        *((table, "empty", get_metric(table) == 0) for table in ingested_tables),
        (SUMMARY_TABLE, "stale", (get_metric(SUMMARY_TABLE) == 0) & (silver_rows > 0)),
    ]
    for entity in ENTITIES:
        dropped_count = get_metric(entity.silver_table, "dropped_records")
        checks.append(
            (
                entity.rejected_table,
                "quarantine_mismatch",
                get_metric(entity.rejected_table) != dropped_count,
            )
        )
    results = (
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(finding).alias("finding"),
            condition.alias("applies"),
        )
        for table, finding, condition in checks
    )
    progress_events = prefilter_by_keywords(
        filter_known_updates(log), "COMPLETED", "num_output_rows"
    )
    return (
        decode(progress_events, UPDATE_PROGRESS, FLOW_PROGRESS)
        .groupBy(*UPDATE_KEY)
        .agg(
            F.expr("bool_or(state = 'COMPLETED') AS completed"),
            F.array(*results).alias("results"),
        )
        .filter("completed")
        .select(*UPDATE_KEY, F.inline("results"))
        .filter("applies")
        .drop("applies")
    )
