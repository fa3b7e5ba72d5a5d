"""Audit a CDC feed for problems a merge does not report: unusable, replayed, late, conflicting and implausible events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.operators.changes import ChangeFeed
from cupel.operators.frames import union_all
from cupel.operators.windows import (
    running_frame,
    with_bounded_window,
    with_running_aggregates,
)

# Known operations, highest precedence first. Precedence resolves conflicts on the same key and sequence number.
OPERATIONS = ["DELETE", "INSERT", "UPDATE"]


def audit_deliveries(events: DataFrame, feed: ChangeFeed, period_col: str) -> DataFrame:
    """Count unusable, new and replayed events per delivery period, and how many new ones are late or conflicting.

    Rows that differ only in ``period_col`` are duplicates of one change, which is attributed to its earliest period. A
    change is late if its key had a higher sequence number in an earlier period, and conflicting if another change
    shares its key and sequence number.
    """
    version_keys = [*feed.keys, feed.sequence]
    usable = events.filter(feed.is_usable())
    changes = usable.groupBy(
        *(name for name in usable.columns if name != period_col)
    ).agg(F.min(period_col).alias(period_col))
    # Pre-aggregate so that each window partition has one row per period, however many changes conflict.
    change_counts = (
        changes.groupBy(*version_keys, period_col)
        .agg(F.count("*").alias("new"))
        .withColumn(
            "conflicting", F.sum("new").over(Window.partitionBy(*version_keys)) > 1
        )
    )
    # Rows are sorted by sequence number within a period, so a higher running maximum must be from an earlier period.
    flagged = with_running_aggregates(
        change_counts,
        feed.keys,
        [period_col, feed.sequence],
        lambda window: {
            "late": F.max(feed.sequence).over(running_frame(window))
            > F.col(feed.sequence)
        },
        carry={feed.sequence: F.max},
    )
    return (
        union_all(
            [events.select(period_col, feed.is_usable().alias("usable")), flagged]
        )
        .groupBy(period_col)
        .agg(
            F.count("usable").alias("delivered_events"),
            F.count_if(~F.col("usable")).alias("unusable_events"),
            total("new").alias("new_changes"),
            (F.count_if("usable") - total("new")).alias("replayed_events"),
            total(F.when(F.col("late"), F.col("new"))).alias("late_changes"),
            total(F.when(F.col("conflicting"), F.col("new"))).alias(
                "conflicting_changes"
            ),
        )
    )


def lifecycle_violations(
    events: DataFrame, feed: ChangeFeed, operation: str
) -> DataFrame:
    """Return changes whose ``operation`` is invalid after the key's previous one, which usually indicates lost events."""
    usable = events.filter(feed.is_usable())
    known_ops = F.lit(OPERATIONS)
    min_op_rank = F.min(
        F.nullifzero(F.array_position(known_ops, F.col(operation)))
    ).cast("int")
    resolved_ops = usable.groupBy(*feed.keys, feed.sequence).agg(
        F.coalesce(F.get(known_ops, min_op_rank - 1), F.lit("OTHER")).alias("operation")
    )
    transitions = with_bounded_window(
        resolved_ops,
        feed.keys,
        [feed.sequence],
        lambda window: {"previous_operation": F.lag("operation").over(window)},
        before=1,
        sample_from=usable,
    )
    current_op = F.col("operation")
    is_absent = F.expr("coalesce(previous_operation, 'DELETE') = 'DELETE'")
    violation = (
        F.when(current_op == "OTHER", "unknown_operation")
        .when((current_op == "INSERT") & ~is_absent, "insert_while_live")
        .when((current_op == "UPDATE") & is_absent, "update_while_absent")
        .when((current_op == "DELETE") & is_absent, "delete_while_absent")
    )
    return transitions.withColumn("violation", violation).filter(
        "violation IS NOT NULL"
    )
