"""Merge-on-read keyed tables on plain Parquet, with write cost proportional to the micro-batch size.

Parquet has no MERGE, and rewriting a large table for every small batch is too expensive. Instead, each batch appends
one row per updated key, readers merge the rows for each key, and the table is compacted periodically. A job that needs
the current aggregate for each updated key immediately uses Spark's state store, with one of these tables as its sink.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import any_of, total
from cupel.operators.frames import max_per_key
from cupel.sources.scratch import MaterializedResult, materialize
from cupel.sources.tables import Table

Transform = Callable[[DataFrame], DataFrame]

BATCHES_BEFORE_COMPACTION = 16
MOST_BATCHES = 1024

_KEY_RANGES = 256
_SMALL_PAGES = {"parquet.page.row.count.limit": 1000}


class MergedTable:
    """A merge-on-read table of partial aggregates, written by a single stream.

    ``merge`` reduces rows to one per key. It must preserve the schema and give the same result whether it is applied
    once to all rows or reapplied to partial results, as sum, min and max do. If ``sort_columns`` is set, each batch is
    stored sorted and in small pages, so :func:`build_key_range_filter` on the first sort column enables page skipping.
    """

    def __init__(
        self, table: Table, merge: Transform, sort_columns: Sequence[str] = ()
    ):
        self.table = table
        self.merge = merge
        self._order = sort_columns
        self._options = _SMALL_PAGES if sort_columns else {}

    def add(self, rows: DataFrame, batch_label: str) -> None:
        """Merge rows into the table, unless this batch has already been written."""
        self.append(self.merge(rows), batch_label)

    def append(self, rows: DataFrame, batch_label: str) -> None:
        """Like :meth:`add`, but defer all merging to read time. A table with only one batch is read without merging."""
        batches = self.table.batches()
        if batch_label not in batches:
            if len(batches) >= MOST_BATCHES or (
                len(batches) >= BATCHES_BEFORE_COMPACTION
                and self._has_grown(batches[0])
            ):
                self.compact()
            self.table.append(self._sorted(rows), batch_label, **self._options)

    def compact(self) -> None:
        """Rewrite the table with one row per key, keeping the last batch label, the only one that can be replayed."""
        batches = self.table.batches()
        if len(batches) > 1:
            self.table.replace(self._sorted(self.read()), batches[-1], **self._options)

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Return one row per key. ``key_filter`` is applied before the merge, so excluded keys are never shuffled."""
        version = self.table.latest()
        rows = key_filter(version.read()) if key_filter else version.read()
        return self.merge(rows) if len(version.batches()) > 1 else rows

    def added_by(self, batch_label: str) -> DataFrame:
        """Return the rows written by the latest batch, one per updated key."""
        return self.table.read([batch_label])

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.orderBy(*self._order) if self._order else rows

    def _has_grown(self, first_batch: str) -> bool:
        """Check for 25% growth since the first batch, which keeps total compaction cost proportional to the input."""
        version = self.table.latest()
        return version.folder.size() >= 1.25 * version.batch_folder(first_batch).size()


class KeyedTable:
    """A table of keyed upserts and deletes from one stream. ``ordered`` sorts by key, as in :class:`MergedTable`."""

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        values: Sequence[str],
        ordered: bool = False,
    ):
        self.table = table
        self.keys = keys
        self.values = values
        self._writes = MergedTable(table, self._last_writes, keys if ordered else ())

    def write(
        self, rows: DataFrame, batch_label: str, delete_when: str = "false"
    ) -> None:
        """Upsert the rows, treating those that match the SQL condition ``delete_when`` as deletes.

        If a batch both deletes and upserts an existing key, the upsert takes precedence.
        """
        metadata = {
            "_written_by": F.lit(batch_label),
            "_live": F.expr(f"({delete_when}) IS NOT TRUE"),
        }
        self._writes.append(
            rows.withColumns(metadata).select(*self.keys, *metadata, *self.values),
            batch_label,
        )

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Return the current rows, including any columns added by ``key_filter`` (see :meth:`MergedTable.read`)."""
        rows = self._writes.read(key_filter).filter("_live")
        return rows.select(*self.keys, *self._carried(rows))

    def _carried(self, rows: DataFrame) -> list[str]:
        stored_columns = (*self.keys, "_written_by", "_live", *self.values)
        return [
            *self.values,
            *(name for name in rows.columns if name not in stored_columns),
        ]

    def _last_writes(self, rows: DataFrame) -> DataFrame:
        """Keep the latest write per key. Tombstones can be dropped because the input always has all writes of a key."""
        return max_per_key(
            rows, self.keys, ["_written_by", "_live", *self._carried(rows)]
        ).filter("_live")


class DeduplicatedTable:
    """A table that deduplicates a stream by ``key``, assuming rows with the same key are exact duplicates.

    It needs no watermark or state in executor memory. Each batch is compared only with the stored keys in its own key
    range, so when keys increase over time, Parquet statistics let the scan skip nearly all historical data.
    """

    def __init__(self, table: Table, key: str):
        self.table = table
        self.key = key

    def admit(self, rows: DataFrame, batch_label: str) -> DataFrame:
        """Append and return the batch's new, deduplicated rows. A replayed batch returns the same rows."""
        if not self.table.has(batch_label):
            distinct_df = rows.distinct()
            self.table.append(
                (
                    self._unseen(materialize(distinct_df))
                    if self.table.exists()
                    else distinct_df
                ),
                batch_label,
            )
        return self.table.read([batch_label])

    def _unseen(self, rows: DataFrame) -> DataFrame:
        min_key, max_key = rows.agg(F.min(self.key), F.max(self.key)).first()
        existing_keys_df = (
            self.table.read()
            .select(self.key)
            .filter(F.col(self.key).between(min_key, max_key))
        )
        return rows.join(existing_keys_df, self.key, "left_anti")


def build_key_range_filter(keys: MaterializedResult, key: str) -> Column:
    """Build a range predicate that covers all the given keys and supports Parquet page skipping.

    A small key set gets one range per key. A large set gets a single min/max range: few pages could be skipped anyway,
    and evaluating a long list of ranges costs far more than reading the row.
    """
    ranges_df = (
        keys.frame.select(key, key)
        if keys.rows <= _KEY_RANGES
        else keys.frame.agg(F.min(key), F.max(key))
    )
    return any_of(
        F.col(key).between(min_key, max_key) for min_key, max_key in ranges_df.collect()
    )


def make_sum_merger(*keys: str) -> Transform:
    """Return a merge function that groups by ``keys`` and sums each non-key column, preserving its type."""

    def merge(rows: DataFrame) -> DataFrame:
        sums = (
            total(name, data_type).alias(name)
            for name, data_type in rows.dtypes
            if name not in keys
        )
        return rows.groupBy(*keys).agg(*sums)

    return merge
