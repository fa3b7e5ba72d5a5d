"""Stream change data capture (CDC) files into a raw log, a current-state table and a history table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.errors import HistoryExpiredError
from cupel.functions.columns import quoted
from cupel.operators.changes import (
    IS_DELETED,
    ChangeFeed,
    compact,
    build_tracked_history,
    steps,
    usable_events,
    winners,
)
from cupel.operators.frames import union_all
from cupel.operators.joins import lookup_join
from cupel.sources.declared_csv import CsvOptions, stream_csv
from cupel.sources.scratch import materialize, store
from cupel.sources.tables import (
    DerivedView,
    Namespace,
    Table,
    TableVersion,
    build_file_stream_reader,
)
from cupel.streaming.runner import append_stream, process_available
from cupel.streaming.state import KeyedTable, MergedTable, build_key_range_filter

# Added by compaction. Null for events ingested after the compaction.
_EVENTS_REMOVED = "events_removed"


@dataclass(frozen=True)
class ChangeJob:
    """Appends incoming CDC files to ``log_table`` and merges the log into one row per key.

    The state table retains tombstones and sequence numbers so that late events cannot overwrite newer data. Each run
    writes only the affected keys. ``current_table`` is a view over the state without tombstones or sequence numbers.
    ``descriptions`` maps the two table names to their catalog descriptions.
    """

    schema: StructType
    feed: ChangeFeed
    log_table: str
    current_table: str
    descriptions: Mapping[str, str] = field(default_factory=dict)

    def run(
        self,
        namespace: Namespace,
        source: str,
        full_refresh: bool = False,
        csv_options: CsvOptions = None,
    ) -> None:
        """Ingest, merge and publish new files from ``source``, or reprocess all files with ``full_refresh``."""
        self.ingest(namespace, source, full_refresh, csv_options)
        self.merge(namespace)
        self.publish(namespace)

    def ingest(
        self,
        namespace: Namespace,
        source: str,
        full_refresh: bool = False,
        csv_options: CsvOptions = None,
    ) -> None:
        """Append all events from new files to the log without validation, adding each file's ``_landed_at``.

        Raises :class:`~cupel.errors.FullRefreshRequiredError` if the source directory differs from earlier runs.
        """
        generation = namespace.following(self.log_table, source, full_refresh)
        output_tables = (self.log_table, self.current_table)
        namespace.describe(
            {
                table: text
                for table, text in self.descriptions.items()
                if table in output_tables
            }
        )
        events_df = stream_csv(
            namespace.spark, source, self.schema, csv_options, with_landing_time=True
        )
        append_stream(events_df, generation, self.log_table)

    def merge(self, namespace: Namespace) -> None:
        """Merge new log events into the state. A compacted log is replayed from the start, which is idempotent."""
        generation = namespace.generation(self.log_table)
        log = generation.table(self.log_table)
        state = MergedTable(
            generation.table(self._state_table), partial(winners, feed=self.feed)
        )
        process_available(
            usable_events(log.read_stream(), self.feed),
            generation,
            f"merge-{log.latest().folder.name}",
            state.add,
        )

    def publish(self, namespace: Namespace) -> None:
        """Publish ``current_table`` as a view of the non-deleted rows merged so far. This only updates metadata."""
        generation = namespace.generation(self.log_table)
        table = namespace.table(self.current_table)
        state = generation.table(self._state_table).latest()
        snapshot_id = f"{generation.identity}-{state.batches()[-1]}"
        if not table.has(snapshot_id):
            keys, ranking = (
                ", ".join(map(quoted, names))
                for names in (self.feed.keys, self.feed.ranking)
            )
            latest_sql = f"SELECT {keys}, max(struct({ranking})) AS _best FROM {{rows}} GROUP BY {keys}"
            deduplicated_sql = (
                f"(SELECT {keys}, _best.* FROM ({latest_sql}))"
                if len(state.batches()) > 1
                else "{rows}"
            )
            current_sql = f"SELECT * EXCEPT ({quoted(self.feed.sequence)}, {IS_DELETED}) FROM {deduplicated_sql} WHERE NOT {IS_DELETED}"
            table.replace(DerivedView(state, current_sql), snapshot_id)

    def compact_log(self, namespace: Namespace) -> DataFrame:
        """Atomically replace the log with the latest event per key and return the compacted log.

        Removed events remain available to :meth:`all_events` until the log's superseded versions are expired.
        """
        log = namespace.find(self.log_table)
        log.replace(
            compact(
                usable_events(log.read().drop(_EVENTS_REMOVED), self.feed), self.feed
            ),
            log.batches()[-1],
        )
        return log.read()

    def all_events(self, namespace: Namespace) -> DataFrame:
        """Return all ingested events, including those removed by compaction.

        Raises :class:`~cupel.errors.HistoryExpiredError` if any version of the log has been expired.
        """
        versions = self._whole_log(namespace).folder.versions()
        return _filter_delivered_events(
            union_all(TableVersion(version).read() for version in versions)
        )

    def stream_all_events(self, namespace: Namespace) -> DataFrame:
        """Return :meth:`all_events` as a stream that is unaffected by compaction."""
        log = self._whole_log(namespace)
        return _filter_delivered_events(
            build_file_stream_reader(namespace.spark)
            .schema(log.latest().schema())
            .parquet(log.folder.path)
        )

    @property
    def _state_table(self) -> str:
        return f"{self.current_table}_state"

    def _whole_log(self, namespace: Namespace) -> Table:
        log = namespace.find(self.log_table)
        if not log.folder.has_all_versions():
            raise HistoryExpiredError(
                f"{log.name} was compacted and its earlier versions are gone; run a full refresh"
            )
        return log


def _filter_delivered_events(log_df: DataFrame) -> DataFrame:
    return (
        log_df.filter(F.isnull(_EVENTS_REMOVED)).drop(_EVENTS_REMOVED, IS_DELETED)
        if _EVENTS_REMOVED in log_df.columns
        else log_df
    )


@dataclass(frozen=True)
class TrackedHistory:
    """Incrementally maintains SCD Type 2 history from a stream whose events may arrive out of order.

    See :func:`~cupel.operators.changes.build_tracked_history`. A late event can split, extend or merge stored validity
    ranges, so the deduplicated events are stored too. Each batch recomputes only the affected keys, starting from each
    key's earliest new event. Both tables are sorted by key, so a batch with few keys reads only nearby Parquet pages.
    """

    name: str
    feed: ChangeFeed
    tracked: Sequence[str]

    def update(self, events_df: DataFrame, namespace: Namespace) -> None:
        """Apply the stream's new events to the history."""
        process_available(
            usable_events(events_df, self.feed),
            namespace,
            self.name,
            partial(self._apply, namespace),
        )

    def read(self, namespace: Namespace) -> DataFrame:
        """Read the history as of the last update."""
        return (
            self._ranges(namespace)
            .read()
            .select(*self.feed.keys, *self.tracked, "start_sequence", "end_sequence")
        )

    def _apply(self, namespace: Namespace, events_df: DataFrame, batch_id: str) -> None:
        keys = self.feed.keys
        sequence = self.feed.sequence
        inputs_table = namespace.table(f"{self.name}_inputs")
        deduplicated_events = MergedTable(
            inputs_table, partial(steps, feed=self.feed), [*keys, sequence]
        )
        deduplicated_events.add(events_df, batch_id)
        history = self._ranges(namespace)
        if not history.table.exists():
            history.write(
                build_tracked_history(
                    deduplicated_events.read(), self.feed, self.tracked
                ),
                batch_id,
            )
            return

        min_sequences = store(
            deduplicated_events.added_by(batch_id)
            .groupBy(*keys)
            .agg(F.min(sequence).alias("_since"))
        )
        key_range_filter = build_key_range_filter(min_sequences, keys[0])

        def filter_affected_keys(df: DataFrame) -> DataFrame:
            """Filter to this batch's keys and add each key's earliest new sequence number as ``_since``."""
            return lookup_join(
                df.filter(key_range_filter), min_sequences, keys, "inner"
            )

        replay_df = deduplicated_events.read(
            lambda df: filter_affected_keys(df).filter(f"{sequence} >= _since")
        )
        stale_df = materialize(
            history.read(filter_affected_keys).filter(
                "end_sequence IS NULL OR end_sequence >= _since"
            )
        )
        # Seed the replay with the range that was open at _since, which summarizes all earlier events.
        seed_df = stale_df.filter("start_sequence < _since").select(
            *keys,
            F.col("start_sequence").alias(sequence),
            F.lit(False).alias(IS_DELETED),
            *self.tracked,
        )
        recomputed_df = build_tracked_history(
            union_all([replay_df, seed_df]), self.feed, self.tracked
        )
        tombstones_df = stale_df.select(*history.keys, F.lit(True).alias("_withdrawn"))
        history.write(
            union_all([recomputed_df, tombstones_df]),
            batch_id,
            delete_when="_withdrawn",
        )

    def _ranges(self, namespace: Namespace) -> KeyedTable:
        table = namespace.table(f"{self.name}_state")
        return KeyedTable(
            table,
            [*self.feed.keys, "start_sequence"],
            [*self.tracked, "end_sequence"],
            ordered=True,
        )
