"""Run cupel's jobs, checks and reports. The exit status is 1 if a job or a check has failed, and 2 on wrong usage."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.errors import CupelError
from cupel.operators.checks import assert_checks_pass
from cupel.operators.compare import diff_rows
from cupel.operators.contracts import Contract, check_types, verify_contract
from cupel.operators.rules import FailureMode
from cupel.plans import customer_tables, exports, feed_reports, operations, recovery
from cupel.plans.live_tables import CurrentOrders, DailyTotals, LiveSummary
from cupel.plans.refresh import (
    publish_deduplicated,
    publish_summary,
    publish_current_customer_summary,
    refresh,
    refresh_exports,
)
from cupel.plans.reports import REPORTS
from cupel.plans.retail import (
    CITY_HISTORY,
    CUSTOMER_CHANGE_JOB,
    CUSTOMERS,
    ENTITIES,
    ORDER_FEED,
    ORDERS,
    SUMMARY_TABLE,
)
from cupel.plans.run_log import EVENT_LOG_TABLE
from cupel.plans.run_reports import get_update_outcome
from cupel.plans.run_watch import FailureAlerts, HourlyThroughput, StalledUpdates
from cupel.queries.catalog import QUERIES
from cupel.session import build_session
from cupel.sources.declared_csv import MULTILINE, stream_csv
from cupel.sources.headed_csv import CsvFileSet, extract_file_headers, read_lines
from cupel.sources.scratch import materialize
from cupel.sources.settings import read_settings
from cupel.sources.tables import Namespace
from cupel.streaming.quality import running_rule_counts, validate_stream

Arguments = argparse.Namespace
Handler = Callable[[Arguments], DataFrame | None]

_ENTITIES = {entity.name: entity for entity in ENTITIES}
_FEED_TABLES = {"current-orders": CurrentOrders, "daily-totals": DailyTotals}
_MONITORS = {
    "failures": FailureAlerts,
    "stalls": StalledUpdates,
    "throughput": HourlyThroughput,
}
_FILE_REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "order-parse-loss": lambda spark, path: exports.measure_parse_loss(
        CsvFileSet.from_path(spark, path), ORDERS.schema
    ),
    "feed-schema-history": lambda spark, path: feed_reports.build_schema_history(
        CsvFileSet.from_path(spark, path)
    ),
    "feed-type-proposals": lambda spark, path: feed_reports.propose_types(
        CsvFileSet.from_path(spark, path)
    ),
    "feed-audit": lambda spark, path: feed_reports.audit_files(
        materialize(read_lines(spark, path))
    ),
}

_CHOICES = {
    "report": {name: report.purpose for name, report in REPORTS.items()},
    "query": {name: query.__doc__ for name, query in QUERIES.items()},
}
_ARGUMENTS: dict[str, dict[str, Any]] = {
    "--namespace": {"required": True, "help": "folder of the environment's tables"},
    "--source": {"required": True, "help": "folder of the input files"},
    "--mode": {
        "type": FailureMode,
        "choices": list(FailureMode),
        "default": FailureMode.DROP,
        "help": "what a broken critical rule does",
    },
    "--full-refresh": {
        "action": "store_true",
        "help": "discard stream state and start again from all files",
    },
    "--exports-only": {"action": "store_true", "help": "leave the change files out"},
    "--multiline": {
        "action": "store_const",
        "const": MULTILINE,
        "help": "allow line breaks in quoted fields",
    },
    "--expected-counts": {
        "required": True,
        "help": "file that maps table names to row counts",
    },
    "--contract": {
        "help": "contract file in TOML, JSON or YAML; by default the summary's own"
    },
    "--candidate": {
        "required": True,
        "help": "folder of the other environment's tables",
    },
    "--schema-location": {
        "required": True,
        "help": "folder that keeps the feed's schema between runs",
    },
    "--hints": {
        "default": ORDER_FEED.hints,
        "help": "types of the known columns (default: %(default)s)",
    },
    "--rename": {
        "action": "append",
        "nargs": 2,
        "default": [],
        "metavar": ("HEADER", "COLUMN"),
        "help": "repeatable",
    },
    "--output": {"help": "write the whole result as Parquet to this new folder"},
    "--rows": {
        "type": int,
        "default": 50,
        "help": "how many rows of the result to print (default: %(default)s)",
    },
    "entity": {"choices": list(_ENTITIES)},
    "file_report": {"choices": list(_FILE_REPORTS)},
    "feed_table": {"choices": list(_FEED_TABLES)},
    "monitor": {"choices": list(_MONITORS)},
    "report": {
        "choices": list(REPORTS),
        "metavar": "REPORT",
        "help": "one of those below",
    },
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of those below",
    },
    "table": {},
    "statement": {},
}


@dataclass(frozen=True)
class _Command:
    name: str
    arguments: Sequence[str]
    passes_if: str | None
    run: Handler


_COMMANDS: list[_Command] = []


def _command(
    name: str, arguments: str, passes_if: str | None = None
) -> Callable[[Handler], Handler]:
    """Register a subcommand. For a check, ``passes_if`` is a SQL predicate that every result row must satisfy."""

    def register(handler: Handler) -> Handler:
        _COMMANDS.append(_Command(name, arguments.split(), passes_if, handler))
        return handler

    return register


@_command(
    "refresh", "--source --namespace --mode --full-refresh --exports-only --multiline"
)
def _refresh(args: Arguments) -> DataFrame:
    """Rebuild the bronze, rejected, silver and gold tables and apply new change files."""
    if args.exports_only:
        update_id = refresh_exports(
            args.namespace, args.source, args.mode, args.multiline
        )
    else:
        update_id = refresh(
            args.namespace, args.source, args.mode, args.full_refresh, args.multiline
        )
    return get_update_outcome(args.namespace.read(EVENT_LOG_TABLE), update_id).orderBy(
        "table_name"
    )


@_command(
    "operate", "--source --namespace --mode --multiline", passes_if="status <> 'failed'"
)
def _operate(args: Arguments) -> DataFrame:
    """Refresh incrementally, then run the health checks, then verify the summary's contract."""
    return operations.operate(args.namespace, args.source, args.mode, args.multiline)


@_command(
    "accept",
    "--source --namespace --expected-counts --multiline",
    passes_if="status = 'ok'",
)
def _accept(args: Arguments) -> DataFrame:
    """Rebuild a namespace from scratch and compare actual and expected row counts."""
    return operations.accept(
        args.namespace, args.source, args.expected_counts, args.multiline
    )


@_command("verify-contract", "--namespace --contract", passes_if="passed")
def _verify_contract(args: Arguments) -> DataFrame:
    """Check a stored table's column names and count rules against its contract."""
    contract = _load_summary_contract(args)
    return verify_contract(args.namespace.read(contract.table), contract)


@_command("verify-types", "--namespace --contract", passes_if="status = 'ok'")
def _verify_types(args: Arguments) -> DataFrame:
    """Check a stored table's types and nulls against its contract."""
    contract = _load_summary_contract(args)
    return check_types(args.namespace.read(contract.table), contract)


@_command("diff", "--namespace --candidate")
def _diff(args: Arguments) -> DataFrame:
    """List the summary rows that differ between a namespace and a candidate namespace."""
    candidate_df = Namespace(args.spark, args.candidate).read(SUMMARY_TABLE)
    return diff_rows(
        args.namespace.read(SUMMARY_TABLE), candidate_df, "copies", "candidate_copies"
    )


@_command("deduplicate", "--namespace")
def _deduplicate_silver(args: Arguments) -> None:
    """Rebuild silver from bronze, deduplicated by id, then rebuild the summary."""
    publish_deduplicated(
        args.namespace, lambda entity: args.namespace.read(entity.bronze_table)
    )


@_command("summarize-current", "--namespace")
def _summarize_current(args: Arguments) -> None:
    """Rebuild the summary from the change feed's current customers instead of the export."""
    publish_current_customer_summary(args.namespace)


@_command("replay-quarantine", "--source --namespace")
def _replay_quarantine(args: Arguments) -> DataFrame:
    """Move orders fixed by resubmissions (Parquet) to silver and gold. A refresh undoes this, so rerun it afterwards."""
    replayed_df = recovery.replay_quarantine(
        args.namespace, ORDERS, args.spark.read.parquet(args.source)
    )
    publish_summary(args.namespace)
    return replayed_df.groupBy("outcome").count()


@_command("guard-schema", "entity --source", passes_if="verdict <> 'breaking'")
def _check_schema_drift(args: Arguments) -> DataFrame:
    """Check export file headers for drift from the declared schema before loading."""
    return exports.detect_header_drift(
        extract_file_headers(read_lines(args.spark, args.source)),
        _ENTITIES[args.entity].schema,
    )


@_command("migrate", "entity --source --namespace --rename")
def _migrate(args: Arguments) -> None:
    """Load export files with renamed, reordered or dropped columns into bronze."""
    exports.load_migrated(
        args.namespace, _ENTITIES[args.entity], args.source, dict(args.rename)
    )


@_command("gate-files", "--source --namespace --full-refresh")
def _validate_order_files(args: Arguments) -> DataFrame:
    """Publish each new order file in full, or withhold the file if any record has a fatal error."""
    return exports.validate_order_files(args.namespace, args.source, args.full_refresh)


@_command("inspect-files", "file_report --source")
def _inspect_files(args: Arguments) -> DataFrame:
    """Report on a folder of CSV files without loading them."""
    return _FILE_REPORTS[args.file_report](args.spark, args.source)


@_command("apply-changes", "--source --namespace --full-refresh --multiline")
def _apply_changes(args: Arguments) -> None:
    """Append new change files to the change log and publish the current customers."""
    CUSTOMER_CHANGE_JOB.run(
        args.namespace, args.source, args.full_refresh, args.multiline
    )


@_command("publish-history", "--namespace")
def _publish_history(args: Arguments) -> None:
    """Rebuild the customers' full history and their daily net changes from the change log."""
    changes = customer_tables.delivered_changes(args.namespace)
    customer_tables.publish_history(args.namespace, changes)
    customer_tables.publish_net_changes(args.namespace, changes)


@_command("merge-export", "--namespace")
def _merge_export(args: Arguments) -> DataFrame:
    """Merge the change log into a customer table initialized from the full export."""
    export_df, change_log_df = map(
        args.namespace.read, (CUSTOMERS.bronze_table, CUSTOMER_CHANGE_JOB.log_table)
    )
    return customer_tables.merge_into_export(
        args.namespace,
        export_df,
        change_log_df.select(*CUSTOMER_CHANGE_JOB.schema.names),
    )


@_command("compact-changes", "--namespace")
def _compact_changes(args: Arguments) -> DataFrame:
    """Compact the change log to one event per customer. Retain earlier log versions, as history depends on them."""
    compacted_df = CUSTOMER_CHANGE_JOB.compact_log(args.namespace)
    return compacted_df.selectExpr(
        "count(*) AS events_kept", "sum(events_removed) AS events_removed"
    )


@_command(
    "ingest-feed", "--source --schema-location --namespace --hints --full-refresh"
)
def _ingest_feed(args: Arguments) -> DataFrame:
    """Ingest the order feed's new files into its bronze, clean and rescued tables."""
    replace(ORDER_FEED, hints=args.hints).run(
        args.namespace, args.source, args.schema_location, args.full_refresh
    )
    return running_rule_counts(args.namespace, ORDER_FEED.clean_table)


@_command("repair-feed", "--namespace")
def _repair_feed(args: Arguments) -> DataFrame:
    """Repair rescued feed records in known locale-specific formats and publish them to the clean table."""
    return recovery.repair_rescued(args.namespace).groupBy("outcome").count()


@_command(
    "follow-export", "entity --source --namespace --mode --full-refresh --multiline"
)
def _stream_export(args: Arguments) -> DataFrame:
    """Validate an entity's new CSV files into streamed_<entity>_silver and streamed_<entity>_rejected."""
    entity = replace(_ENTITIES[args.entity], name=f"streamed_{args.entity}")
    generation = args.namespace.following(entity.name, args.source, args.full_refresh)
    validate_stream(
        stream_csv(args.spark, args.source, entity.schema, args.multiline),
        generation,
        entity,
        args.mode,
    )
    return running_rule_counts(generation, entity.silver_table)


@_command("follow-summary", "--source --namespace --full-refresh --multiline")
def _stream_summary(args: Arguments) -> DataFrame:
    """Update the live summary from new order files and from the change log."""
    change_tables = args.namespace.generation(CUSTOMER_CHANGE_JOB.log_table)
    changes = change_tables.table(CUSTOMER_CHANGE_JOB.log_table).read_stream()
    summary = LiveSummary(
        change_tables.following("live_summary", args.source, args.full_refresh)
    )
    summary.update(
        stream_csv(args.spark, args.source, ORDERS.schema, args.multiline), changes
    )
    return summary.read()


@_command("follow-cities", "--namespace")
def _stream_city_history(args: Arguments) -> DataFrame:
    """Update the customers' city history from the change log."""
    generation = args.namespace.generation(CUSTOMER_CHANGE_JOB.log_table)
    CITY_HISTORY.update(
        CUSTOMER_CHANGE_JOB.stream_all_events(args.namespace), generation
    )
    return CITY_HISTORY.read(generation)


@_command("follow-feed", "feed_table --source --namespace --full-refresh")
def _stream_feed(args: Arguments) -> DataFrame:
    """Incrementally update a table from the order feed's files."""
    table = _FEED_TABLES[args.feed_table](
        args.namespace.following(args.feed_table, args.source, args.full_refresh)
    )
    table.update(args.source)
    return table.read()


@_command("watch", "monitor --namespace")
def _update_monitor(args: Arguments) -> DataFrame:
    """Update a monitor from the new events in the namespace's event log."""
    monitor = _MONITORS[args.monitor](args.namespace)
    monitor.update(args.namespace.table(EVENT_LOG_TABLE).read_stream())
    return monitor.read()


@_command("report", "report --namespace")
def _report(args: Arguments) -> DataFrame:
    """Run a report on a namespace's stored tables."""
    return REPORTS[args.report].run(args.namespace)


@_command("show", "table --namespace")
def _show(args: Arguments) -> DataFrame:
    """Read a stored table."""
    return args.namespace.read(args.table)


@_command("sql", "statement --namespace")
def _sql(args: Arguments) -> DataFrame:
    """Run a Spark SQL query with a namespace's tables registered as views."""
    args.namespace.create_views()
    return args.spark.sql(args.statement)


@_command("query", "query --source")
def _query(args: Arguments) -> DataFrame:
    """Run a predefined query on a folder of raw Parquet tables."""
    return QUERIES[args.query](args.spark, args.source)


def _load_summary_contract(args: Arguments) -> Contract:
    if args.contract:
        return Contract.from_settings(read_settings(args.spark, args.contract))
    return operations.load_bundled_contract(SUMMARY_TABLE)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(prog="cupel", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        choices = [
            item
            for argument in command.arguments
            for item in _CHOICES.get(argument, {}).items()
        ]
        choices_help = "\n".join(f"  {name:32}{purpose}" for name, purpose in choices)
        subparser = subparsers.add_parser(
            command.name,
            help=command.run.__doc__,
            description=command.run.__doc__,
            epilog=choices_help,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for argument in (*command.arguments, "--output", "--rows"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(run=command.run, condition=command.passes_if)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    args.spark = build_session()
    if "namespace" in args:
        args.namespace = Namespace(args.spark, args.namespace)
    try:
        result_df = args.run(args)
        if result_df is not None:
            _output_result(result_df, args)
    except CupelError as error:
        print(f"cupel: {error}", file=sys.stderr)
        return 1
    return 0


def _output_result(result_df: DataFrame, args: Arguments) -> None:
    """Print or write a result. For checks, sort failed rows first and output the report before raising on failure."""
    if args.condition:
        result_df = materialize(result_df).orderBy(F.expr(args.condition))
    if args.output:
        result_df.write.parquet(args.output)
    elif args.rows:
        result_df.show(args.rows, truncate=100)
    if args.condition:
        assert_checks_pass(result_df, args.condition)
