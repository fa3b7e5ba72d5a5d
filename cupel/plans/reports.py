"""Registry of the reports that run on a namespace's stored tables, keyed by CLI name."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from cupel.operators.change_audit import audit_deliveries, lifecycle_violations
from cupel.operators.changes import usable_events, winners
from cupel.operators.checks import row_counts
from cupel.operators.compare import duplicate_keys
from cupel.operators.entities import Entity
from cupel.operators.frames import union_with_label, union_all
from cupel.operators.statistics import column_profile, heavy_keys
from cupel.plans import (
    analytics,
    feed_reports,
    links,
    reconciliation,
    rejections,
    run_models,
    run_reports,
    run_trends,
)
from cupel.plans.customer_tables import with_landed_date, delivered_changes
from cupel.plans.exports import loaded_files
from cupel.plans.refresh import LINEAGE
from cupel.plans.rejections import all_rejections
from cupel.plans.retail import (
    CUSTOMER_CHANGES,
    CUSTOMERS,
    ENTITIES,
    ORDER_FEED,
    ORDERS,
    SUMMARY_TABLE,
)
from cupel.plans.run_log import EVENT_LOG_TABLE
from cupel.sources.declared_csv import INGESTED_AT, SOURCE_FILE
from cupel.sources.event_log import rule_results
from cupel.sources.tables import Namespace
from cupel.streaming.quality import running_rule_counts


class Report:
    """A report definition: its description, compute function and inputs.

    Each input is either a stored table name or a callable that resolves the argument from the namespace. With no
    inputs, ``compute`` receives the namespace itself.
    """

    def __init__(
        self,
        purpose: str,
        compute: Callable[..., DataFrame],
        *inputs: str | Callable[[Namespace], Any],
    ):
        self.purpose = purpose
        self._compute = compute
        self._inputs = inputs

    def run(self, namespace: Namespace) -> DataFrame:
        """Run the report against a namespace."""
        arguments = [
            namespace.read(source) if isinstance(source, str) else source(namespace)
            for source in self._inputs
        ]
        return self._compute(*arguments) if arguments else self._compute(namespace)


def _bronze(entity: Entity, namespace: Namespace) -> DataFrame:
    return namespace.read(entity.bronze_table).select(*entity.schema.names)


def _silver(entity: Entity, namespace: Namespace) -> DataFrame:
    return namespace.read(entity.silver_table).drop(SOURCE_FILE, INGESTED_AT)


def _read_valid_change_events(namespace: Namespace) -> DataFrame:
    return usable_events(delivered_changes(namespace), CUSTOMER_CHANGES)


def _union_per_entity(
    compute: Callable[[Entity, Namespace], DataFrame],
) -> Callable[[Namespace], DataFrame]:
    return lambda namespace: union_with_label(
        "entity", {entity.name: compute(entity, namespace) for entity in ENTITIES}
    )


_RULE_REPORTS = {
    "rejected-rows": Report(
        "Every quarantined row with its reasons",
        rejections.rejection_list,
        all_rejections,
    ),
    "rejection-summary": Report(
        "The commonest rejection reasons", rejections.ranked_reasons, all_rejections
    ),
    "rejections-per-rule": Report(
        "What meeting each rule would release", rejections.count_by_rule, all_rejections
    ),
    "order-destinations": Report(
        "Where the orders and their money went",
        rejections.order_destinations,
        ORDERS.silver_table,
        ORDERS.rejected_table,
    ),
    "rule-version-impact": Report(
        "How the proposed rules would change the verdicts",
        rejections.candidate_impact,
        lambda namespace: partial(_bronze, namespace=namespace),
    ),
    "suggested-rules": Report(
        "Warning rules learned from bronze",
        _union_per_entity(
            lambda entity, namespace: rejections.suggested_rules(
                _bronze(entity, namespace)
            )
        ),
    ),
}

_BATCH_TABLE_REPORTS = {
    "row-counts": Report(
        "The size of the refresh's nine tables",
        row_counts,
        lambda namespace: {table: namespace.read(table) for table in LINEAGE},
    ),
    "loaded-files": Report(
        "The files that bronze came from",
        _union_per_entity(
            lambda entity, namespace: loaded_files(namespace.read(entity.bronze_table))
        ),
    ),
    "column-profile": Report(
        "Nulls, blanks and distinct values per bronze column",
        _union_per_entity(
            lambda entity, namespace: column_profile(_bronze(entity, namespace))
        ),
    ),
    "duplicate-keys": Report(
        "Ids on several silver rows, and whether they conflict",
        _union_per_entity(
            lambda entity, namespace: duplicate_keys(
                _silver(entity, namespace), entity.key
            )
        ),
    ),
    "hot-customers": Report(
        "Customer ids with an outsized share of the orders",
        partial(heavy_keys, key="customer_id"),
        ORDERS.bronze_table,
    ),
    "orphan-orders": Report(
        "Valid orders that the summary leaves out",
        reconciliation.orphans,
        CUSTOMERS.bronze_table,
        ORDERS.silver_table,
    ),
    "layer-reconciliation": Report(
        "Every order and cent between bronze and gold",
        reconciliation.account_for_orders,
        CUSTOMERS.bronze_table,
        ORDERS.bronze_table,
    ),
    "region-rollup": Report(
        "The summary per city, per region and in total",
        analytics.roll_up,
        SUMMARY_TABLE,
    ),
    "amount-percentiles": Report(
        "A basis for amount thresholds",
        analytics.amount_percentiles,
        ORDERS.silver_table,
    ),
    "amount-outliers": Report(
        "Orders far above a customer's usual",
        analytics.amount_outliers,
        ORDERS.silver_table,
    ),
    "segments": Report(
        "Customers by how often and how much they buy",
        analytics.segment_customers,
        CUSTOMERS.silver_table,
        ORDERS.silver_table,
    ),
}

_CDC_REPORTS = {
    "change-audit": Report(
        "Unusable, replayed, late and conflicting events per day",
        lambda raw_events: audit_deliveries(
            with_landed_date(raw_events), CUSTOMER_CHANGES, "landed_date"
        ),
        delivered_changes,
    ),
    "lifecycle-violations": Report(
        "Events that hint at lost ones",
        partial(lifecycle_violations, feed=CUSTOMER_CHANGES, operation="change_type"),
        delivered_changes,
    ),
    "weekly-customers": Report(
        "Live customers per region and week",
        analytics.live_customers_by_week,
        _read_valid_change_events,
    ),
    "identity-clusters": Report(
        "Customer ids that email addresses tie together",
        lambda bronze, raw_events: links.identity_clusters(
            union_all([bronze, raw_events])
        ),
        CUSTOMERS.bronze_table,
        delivered_changes,
    ),
    "customer-sources": Report(
        "Where the export and the change feed disagree",
        lambda silver, events: reconciliation.compare_customer_sources(
            silver, winners(events, CUSTOMER_CHANGES)
        ),
        CUSTOMERS.silver_table,
        _read_valid_change_events,
    ),
}

_ORDER_FEED_REPORTS = {
    "feed-files": Report(
        "The files that the feed has ingested", loaded_files, ORDER_FEED.bronze_table
    ),
    "feed-rule-counts": Report(
        "The feed records dropped so far",
        partial(running_rule_counts, validated=ORDER_FEED.clean_table),
    ),
    "feed-lateness": Report(
        "When a day's orders are all in", feed_reports.lateness, ORDER_FEED.clean_table
    ),
    "feed-amount-drift": Report(
        "How amounts move between weeks",
        feed_reports.amount_drift,
        ORDER_FEED.clean_table,
    ),
    "feed-customers": Report(
        "Each feed order's customer as known when it landed",
        feed_reports.with_customer_as_known,
        ORDER_FEED.clean_table,
        _read_valid_change_events,
    ),
}

_EVENT_LOG_REPORTS = {
    "runs": Report(
        "Start, duration and outcome of every update",
        run_reports.update_history,
        EVENT_LOG_TABLE,
    ),
    "table-progress": Report(
        "Rows written and dropped per update",
        run_reports.table_progress,
        EVENT_LOG_TABLE,
    ),
    "rule-counts": Report(
        "Passed and failed rows per update and rule", rule_results, EVENT_LOG_TABLE
    ),
    "freshness": Report(
        "When each table was last written", run_reports.freshness, EVENT_LOG_TABLE
    ),
    "reliability": Report(
        "How updates end and how long they take",
        run_reports.reliability,
        EVENT_LOG_TABLE,
    ),
    "outages": Report(
        "Runs of failed updates and the time to recover",
        run_reports.outages,
        EVENT_LOG_TABLE,
    ),
    "unhealthy-runs": Report(
        "Completed updates with unsound counts",
        run_reports.unhealthy_updates,
        EVENT_LOG_TABLE,
    ),
    "row-count-drift": Report(
        "Row counts against the previous update",
        run_trends.volume_drift,
        EVENT_LOG_TABLE,
    ),
    "pass-rates": Report(
        "Each rule's pass rate over time", run_trends.pass_rates, EVENT_LOG_TABLE
    ),
    "drop-spikes": Report(
        "Updates that dropped unusually many rows",
        run_trends.drop_spikes,
        EVENT_LOG_TABLE,
    ),
    "lineage": Report(
        "The tables that a change to another would reach",
        links.downstream_tables,
        EVENT_LOG_TABLE,
    ),
    "skip-causes": Report(
        "The failure behind each skipped table", links.causes_of_skips, EVENT_LOG_TABLE
    ),
    "duration-model": Report(
        "Run time against what the volume suggests",
        run_models.duration_fit,
        EVENT_LOG_TABLE,
    ),
    "volume-forecast": Report(
        "Recent bronze volumes against predicted",
        run_models.volume_forecast,
        EVENT_LOG_TABLE,
    ),
}

REPORTS = (
    _RULE_REPORTS
    | _BATCH_TABLE_REPORTS
    | _CDC_REPORTS
    | _ORDER_FEED_REPORTS
    | _EVENT_LOG_REPORTS
)
