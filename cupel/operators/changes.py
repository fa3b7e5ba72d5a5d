"""Change data capture (CDC) operators that derive current state, history and net changes from a change feed.

All operators use the same total ordering of a key's events: the highest sequence number takes precedence, and ties
are broken in favor of deletes, then the greatest payload. Taking the maximum under this ordering is associative,
commutative and idempotent, so results do not depend on arrival order, batching or replays.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import all_of
from cupel.operators.frames import max_per_key, union_all
from cupel.operators.windows import preceding_frame, with_bounded_window
from cupel.sources.scratch import materialize

IS_DELETED = "is_deleted"


@dataclass(frozen=True)
class ChangeFeed:
    """Configuration for a change feed in which each event contains a full row image.

    Only ``keys`` and ``payload`` are published. An event is a delete if the SQL condition ``delete_when`` is true;
    every other event is an upsert, in which a null overwrites an older value.
    """

    keys: Sequence[str]
    sequence: str
    payload: Sequence[str]
    delete_when: str = "false"

    @property
    def ranking(self) -> list[str]:
        """The columns that rank a key's events, in order of precedence."""
        return [self.sequence, IS_DELETED, *self.payload]

    def is_usable(self) -> Column:
        """Return a condition that is true when an event's keys and sequence number are all non-null."""
        return all_of(F.isnotnull(column) for column in (*self.keys, self.sequence))


def usable_events(events: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Drop events with a null key or sequence number and add ``is_deleted``, as the other operators here expect."""
    return events.filter(feed.is_usable()).withColumn(
        IS_DELETED, F.coalesce(F.expr(feed.delete_when), F.lit(False))
    )


def winners(events: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the latest event per key. Deletes are kept as tombstones so a late update cannot restore the key."""
    return max_per_key(events, feed.keys, feed.ranking)


def get_current_rows(state: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the current table (SCD Type 1) from the output of :func:`winners`."""
    return state.filter(~F.col(IS_DELETED)).select(*feed.keys, *feed.payload)


def steps(events: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Deduplicate events, keeping the highest-ranked one per key and sequence number."""
    return max_per_key(events, [*feed.keys, feed.sequence], [IS_DELETED, *feed.payload])


def build_scd2_history(events: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Build an SCD Type 2 history, with each version valid from ``start_sequence`` to ``end_sequence`` (exclusive)."""
    versions = _with_validity_ranges(
        steps(events, feed), feed, sample_from=events
    ).filter(~F.col(IS_DELETED))
    return versions.select(
        *feed.keys,
        *feed.payload,
        "start_sequence",
        "end_sequence",
        F.isnull("end_sequence").alias("is_current"),
    )


def build_tracked_history(
    deduped_events: DataFrame, feed: ChangeFeed, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build a history of ``tracked_columns`` from the output of :func:`steps`, collapsing consecutive equal values."""
    state = F.when(~F.col(IS_DELETED), F.struct(*tracked_columns)).alias("_state")
    states = materialize(deduped_events.select(*feed.keys, feed.sequence, state))
    with_previous = with_bounded_window(
        states,
        feed.keys,
        [feed.sequence],
        lambda window: {"_previous": F.lag("_state").over(window)},
        before=1,
        sample_from=states,
    )
    state_changes = with_previous.filter("NOT _state <=> _previous").drop("_previous")
    versions = _with_validity_ranges(state_changes, feed, sample_from=states).filter(
        "_state IS NOT NULL"
    )
    return versions.select(*feed.keys, "_state.*", "start_sequence", "end_sequence")


def compute_transitions(events: DataFrame, feed: ChangeFeed, period: str) -> DataFrame:
    """Return each key's payload ``before`` and ``after`` every delivery ``period`` in which it has events.

    The payload is null while the key does not exist. Events are first aggregated to one row per key and period, so
    even a hot key's window partition is bounded by the number of periods.
    """
    per_period = events.groupBy(*feed.keys, period).agg(
        F.max(F.struct(*feed.ranking)).alias("best")
    )
    with_previous = per_period.withColumn(
        "known",
        F.max("best").over(
            preceding_frame(Window.partitionBy(*feed.keys).orderBy(period))
        ),
    )

    def extract_payload(event: Column) -> Column:
        return F.when(
            ~event[IS_DELETED],
            F.struct(*(event[name].alias(name) for name in feed.payload)),
        )

    before = extract_payload(F.col("known"))
    after = extract_payload(F.greatest("known", "best"))
    return with_previous.select(
        period, *feed.keys, before.alias("before"), after.alias("after")
    )


def compute_net_changes(events: DataFrame, feed: ChangeFeed, period: str) -> DataFrame:
    """Return the net inserts, updates and deletes applied to the current table in each delivery period."""
    change_type = (
        F.when(F.isnull("before"), "insert")
        .when(F.isnull("after"), "delete")
        .otherwise("update")
    )
    changes = compute_transitions(events, feed, period).filter("NOT before <=> after")
    return changes.select(
        period, *feed.keys, change_type.alias("net_change"), "after.*"
    )


def compact(events: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Keep the latest event per key with all its columns, and count the superseded events in ``events_removed``."""
    other_columns = [
        name for name in events.columns if name not in (*feed.keys, *feed.ranking)
    ]
    return max_per_key(
        events,
        feed.keys,
        [*feed.ranking, *other_columns],
        events_removed=F.count("*") - 1,
    )


def build_initial_state(snapshot: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Build the initial state from a full snapshot: one row per key, flagged ``in_snapshot``, with no sequence."""
    valid_rows = snapshot.filter(all_of(F.isnotnull(key) for key in feed.keys))
    flags = {IS_DELETED: F.lit(False), "in_snapshot": F.lit(True)}
    return max_per_key(valid_rows, feed.keys, feed.payload).withColumns(flags)


def merge_into(state: DataFrame, events: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Merge events into the state returned by :func:`build_initial_state` or by a previous merge."""
    combined = union_all(
        [
            state,
            events.select(*feed.keys, *feed.ranking, F.lit(False).alias("in_snapshot")),
        ]
    )
    return max_per_key(
        combined, feed.keys, feed.ranking, in_snapshot=F.max("in_snapshot")
    )


def get_merged_rows(state: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the non-deleted rows from :func:`merge_into` with their ``merge_action``: kept, updated or inserted."""
    action = (
        F.when(F.isnull(feed.sequence), "kept")
        .when(F.col("in_snapshot"), "updated")
        .otherwise("inserted")
    )
    return state.filter(~F.col(IS_DELETED)).select(
        *feed.keys, *feed.payload, action.alias("merge_action")
    )


def _with_validity_ranges(
    df: DataFrame, feed: ChangeFeed, sample_from: DataFrame
) -> DataFrame:
    with_end_sequence = with_bounded_window(
        df,
        feed.keys,
        [feed.sequence],
        lambda window: {"end_sequence": F.lead(feed.sequence).over(window)},
        after=1,
        sample_from=sample_from,
    )
    return with_end_sequence.withColumnRenamed(feed.sequence, "start_sequence")
