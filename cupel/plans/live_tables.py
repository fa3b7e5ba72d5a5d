"""Streaming retail tables. Each run processes only new data, and late-arriving data is never dropped."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.operators.changes import IS_DELETED, usable_events
from cupel.operators.frames import max_per_key, union_all
from cupel.plans.feed_reports import get_clean_orders
from cupel.plans.retail import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    ORDERS,
    SUMMARY_COLUMNS,
    TOTAL_TYPE,
)
from cupel.sources.declared_csv import LANDED_AT
from cupel.sources.headed_csv import CsvFileSet, number_lines, stream_lines
from cupel.sources.tables import Namespace
from cupel.streaming.runner import process_available, process_available_aggregates
from cupel.streaming.state import KeyedTable, MergedTable, make_sum_merger

_SINGLE_ORDER_TOTALS = (
    "1L AS order_count",
    f"CAST(amount AS {TOTAL_TYPE}) AS total_amount",
)


class LiveSummary:
    """The gold summary, maintained incrementally from a stream of orders and a stream of customer changes.

    Spark's state store keeps the totals of every customer id, so orders count even if they arrived before their
    customer or while it was deleted.
    """

    def __init__(self, namespace: Namespace):
        self.namespace = namespace
        self._summary = KeyedTable(
            namespace.table("live_summary_state"),
            SUMMARY_COLUMNS[:1],
            SUMMARY_COLUMNS[1:],
        )

    def update(self, orders: DataFrame, changes: DataFrame) -> None:
        """Process new rows from the raw order and customer change streams."""
        events = usable_events(changes, CUSTOMER_CHANGES).select(
            "customer_id", *CUSTOMER_CHANGES.ranking
        )
        combined = union_all(
            [
                events,
                ORDERS.silver(orders).selectExpr("customer_id", *_SINGLE_ORDER_TOTALS),
            ]
        )
        totals = {
            "order_count": total("order_count"),
            "total_amount": total("total_amount", TOTAL_TYPE),
        }
        customers = max_per_key(
            combined, ["customer_id"], CUSTOMER_CHANGES.ranking, **totals
        )
        process_available_aggregates(
            customers, self.namespace, "live_summary", self._apply
        )

    def read(self) -> DataFrame:
        """Return the summary as of the last update."""
        return self._summary.read()

    def _apply(self, customers: DataFrame, batch_id: str) -> None:
        known_customers = customers.filter(F.isnotnull(IS_DELETED))
        validated = CUSTOMERS.prepare(known_customers).withColumn(
            "accepted", CUSTOMERS.rules.accepts()
        )
        self._summary.write(
            validated, batch_id, delete_when=f"{IS_DELETED} OR NOT accepted"
        )


class CurrentOrders:
    """The latest clean record and the delivery count for each order in the evolving feed."""

    def __init__(self, namespace: Namespace):
        self.namespace = namespace
        self._orders = MergedTable(namespace.table("current_orders_state"), self._merge)

    def update(self, landing_path: str, landed_at: Column | None = None) -> None:
        """Process new files in ``landing_path``; see :func:`~cupel.sources.headed_csv.stream_lines` for ``landed_at``."""

        def parse_deliveries(files: CsvFileSet) -> DataFrame:
            return get_clean_orders(files).withColumns(
                {"landed_at": F.col(LANDED_AT), "deliveries": F.lit(1)}
            )

        _stream_files_to_table(
            stream_lines(self.namespace.spark, landing_path, landed_at),
            self.namespace,
            self._orders,
            parse_deliveries,
        )

    def read(self) -> DataFrame:
        """Return the orders as of the last update."""
        return self._orders.read().select(
            "order_id", "customer_id", "amount", "order_date", "landed_at", "deliveries"
        )

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        order_by = ["landed_at", "amount", "order_date", "customer_id"]
        return max_per_key(df, ["order_id"], order_by, deliveries=total("deliveries"))


class DailyTotals:
    """Totals of the evolving feed's clean orders by order date and sales region; late orders restate past days."""

    def __init__(self, namespace: Namespace):
        self.namespace = namespace
        self._totals = MergedTable(
            namespace.table("daily_totals_state"),
            make_sum_merger("order_date", "region"),
        )

    def update(self, landing_path: str) -> None:
        """Process new files in ``landing_path``. Files that predate the region column count under a null region."""

        def parse_orders(files: CsvFileSet) -> DataFrame:
            return get_clean_orders(files, "region").selectExpr(
                "order_date", "region", *_SINGLE_ORDER_TOTALS
            )

        _stream_files_to_table(
            stream_lines(self.namespace.spark, landing_path),
            self.namespace,
            self._totals,
            parse_orders,
        )

    def read(self) -> DataFrame:
        """Return the totals as of the last update."""
        return self._totals.read()


def _stream_files_to_table(
    lines: DataFrame,
    namespace: Namespace,
    target: MergedTable,
    parse_files: Callable[[CsvFileSet], DataFrame],
) -> None:
    def process_batch(new_lines: DataFrame, batch_id: str) -> None:
        target.add(
            parse_files(CsvFileSet.from_lines(number_lines(new_lines))), batch_id
        )

    process_available(lines, namespace, target.table.name, process_batch)
