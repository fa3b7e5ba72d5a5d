"""Trend reports that compare each update with earlier ones. Updates are ordered by first event time, then by ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from cupel.operators.windows import with_bounded_window
from cupel.plans.run_reports import get_row_count_events
from cupel.sources.event_log import (
    FLOW_PROGRESS,
    UPDATE_KEY,
    UPDATE_PROGRESS,
    decode,
    get_events_by_type,
    prefilter_by_keywords,
    rule_results,
    filter_known_updates,
)

RUN_ORDER = ["started_at", "update_id"]
SERIES_KEY = ["deployment", "table_name"]


def get_update_start_times(log: DataFrame) -> DataFrame:
    """Return each update's ``started_at``, the time of its first event of any type."""
    return (
        filter_known_updates(log)
        .groupBy("origin.deployment", "origin.update_id")
        .agg(F.min("event_time").alias("started_at"))
    )


def get_completed_updates(log: DataFrame) -> DataFrame:
    """Return updates that ever reported completion, with ``started_at`` and their first and last progress times."""
    progress_time = F.when(F.col("event_type") == UPDATE_PROGRESS, F.col("event_time"))
    updates = (
        decode(filter_known_updates(log), UPDATE_PROGRESS)
        .groupBy(*UPDATE_KEY)
        .agg(
            F.min("event_time").alias("started_at"),
            F.min(progress_time).alias("first_progress_at"),
            F.max(progress_time).alias("last_progress_at"),
            F.expr("bool_or(state = 'COMPLETED') AS completed"),
        )
    )
    return updates.filter("completed").drop("completed")


def join_updates(df: DataFrame, updates: DataFrame) -> DataFrame:
    """Inner join ``df`` with ``updates`` on the update key.

    Both sides grow with the log, so the hint forces a sort-merge join. Spark greatly underestimates their size from
    the compressed log and would otherwise collect and broadcast one of them.
    """
    return df.join(updates.hint("merge"), UPDATE_KEY)


def volume_drift(log: DataFrame, tolerance_percent: int = 20) -> DataFrame:
    """Compare each table's row count in each completed update with its count in the previous one."""
    counts = (
        get_row_count_events(log)
        .groupBy(*UPDATE_KEY, "table_name")
        .agg(F.max("output_rows").alias("output_rows"))
    )
    with_previous = with_bounded_window(
        join_updates(
            counts, get_completed_updates(log).select(*UPDATE_KEY, "started_at")
        ),
        SERIES_KEY,
        RUN_ORDER,
        lambda window: {"previous_rows": F.lag("output_rows").over(window)},
        before=1,
    )
    delta = _widen_count("output_rows") - _widen_count("previous_rows")
    previous_count = _widen_count("previous_rows")
    return with_previous.select(
        *counts.columns,
        "previous_rows",
        _ratio(delta, previous_count).alias("change_ratio"),
        F.coalesce(
            F.abs(delta) * 100 > previous_count * tolerance_percent, F.lit(False)
        ).alias("drifted"),
    )


def pass_rates(log: DataFrame, runs: int = 7) -> DataFrame:
    """Return each rule's pass rate per update and its trailing rate over the last ``runs`` updates that reported it."""
    counts = (
        rule_results(log)
        .groupBy(*UPDATE_KEY, "table_name", "rule_name")
        .agg(
            F.max("passed_records").alias("passed_records"),
            F.max("failed_records").alias("failed_records"),
        )
    )
    passed_count = _widen_count("passed_records")
    total_count = _widen_count("passed_records") + _widen_count("failed_records")

    def compute_rates(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rowsBetween(1 - runs, 0)
        trailing_rate = _ratio(
            F.sum(passed_count).over(trailing_window),
            F.sum(total_count).over(trailing_window),
        )
        return {
            "pass_rate": _ratio(passed_count, total_count),
            "trailing_pass_rate": trailing_rate,
        }

    with_start_time = join_updates(counts, get_update_start_times(log))
    return with_bounded_window(
        with_start_time,
        [*SERIES_KEY, "rule_name"],
        RUN_ORDER,
        compute_rates,
        before=runs - 1,
    ).drop("started_at")


def drop_spikes(
    log: DataFrame, factor: float = 3.0, runs: int = 10, least_runs: int = 3
) -> DataFrame:
    """Find updates where a table's drop rate exceeds ``factor`` times its median over the previous ``runs`` updates."""
    dropped_count = F.max(_widen_count("dropped_records"))
    output_count = F.max(_widen_count("output_rows"))
    drop_rates = (
        get_events_by_type(prefilter_by_keywords(log, "dropped_records"), FLOW_PROGRESS)
        .dropna(subset=["table_name", "output_rows", "dropped_records"])
        .groupBy(*UPDATE_KEY, "table_name")
        .agg(
            F.when(
                dropped_count + output_count > 0,
                _ratio(dropped_count, dropped_count + output_count),
            ).alias("drop_share")
        )
        .filter("drop_share IS NOT NULL")
    )
    with_history = with_bounded_window(
        join_updates(drop_rates, get_update_start_times(log)),
        SERIES_KEY,
        RUN_ORDER,
        lambda window: {
            "past": F.sort_array(
                F.collect_list("drop_share").over(window.rowsBetween(-runs, -1))
            )
        },
        before=runs,
    )
    median = F.expr(
        "(get(past, int((size(past) - 1) / 2)) + get(past, int(size(past) / 2))) / 2"
    )
    return (
        with_history.filter(F.size("past") >= least_runs)
        .select(*drop_rates.columns, median.alias("usual_share"))
        .filter(F.col("drop_share") > F.col("usual_share") * factor)
    )


def _widen_count(column: str) -> Column:
    """Cast a count column to decimal so that sums and multiples cannot overflow."""
    return F.col(column).cast("decimal(20,0)")


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
