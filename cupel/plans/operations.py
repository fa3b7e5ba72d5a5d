"""Jobs that wrap the refresh: an operational run with health checks, and an acceptance run for validating changes."""

from __future__ import annotations

import tomllib
from importlib.resources import files
from os import PathLike
from typing import NamedTuple

from pyspark.sql import DataFrame

from cupel.operators.checks import compare_row_counts, count_stored_rows
from cupel.operators.contracts import Contract, verify_contract
from cupel.operators.frames import create_small_df
from cupel.operators.rules import FailureMode, Severity
from cupel.plans.refresh import LINEAGE, refresh
from cupel.plans.retail import CUSTOMER_CHANGE_JOB, ENTITIES, SUMMARY_TABLE
from cupel.sources.declared_csv import CsvOptions
from cupel.sources.settings import read_settings
from cupel.sources.tables import Namespace


class CheckResult(NamedTuple):
    """The outcome of one check; ``status`` is passed, failed or skipped."""

    check_name: str
    actual: int | None
    status: str

    @classmethod
    def judged(cls, check_name: str, actual: int | None, passed: bool) -> CheckResult:
        """Build the result of an executed check. The check always fails if ``actual`` is None."""
        return cls(
            check_name, actual, "passed" if passed and actual is not None else "failed"
        )


def load_bundled_contract(table: str) -> Contract:
    """Load the data contract bundled with the library for a retail table."""
    return Contract.from_settings(
        tomllib.loads(
            (files(__package__) / "data_contracts" / f"{table}.toml").read_text()
        )
    )


def check_volumes(namespace: Namespace) -> list[CheckResult]:
    """Check that every ingested table has rows, and that the summary does unless both silver tables are empty.

    The silver tables and the change log may be empty, and are reported only if they cannot be read.
    """
    rejected_tables = [entity.rejected_table for entity in ENTITIES]
    row_counts = count_stored_rows(
        namespace, {table: "true" for table in LINEAGE if table not in rejected_tables}
    )
    ingested_tables = [
        *(entity.bronze_table for entity in ENTITIES),
        CUSTOMER_CHANGE_JOB.current_table,
    ]
    passed_by_table = {table: bool(row_counts[table]) for table in ingested_tables}
    passed_by_table[SUMMARY_TABLE] = bool(row_counts[SUMMARY_TABLE]) or all(
        row_counts[entity.silver_table] == 0 for entity in ENTITIES
    )
    passed_by_table |= {
        table: False for table, count in row_counts.items() if count is None
    }
    return [
        CheckResult.judged(table, row_counts[table], passed)
        for table, passed in passed_by_table.items()
    ]


def check_rejections(namespace: Namespace) -> list[CheckResult]:
    """Check that the quarantine has no critical rows, which indicate a broken source rather than routine bad records."""
    critical_filter = f"rejection_severity = '{Severity.CRITICAL}'"
    row_counts = count_stored_rows(
        namespace, {entity.rejected_table: critical_filter for entity in ENTITIES}
    )
    return [
        CheckResult.judged(table, count, count == 0)
        for table, count in row_counts.items()
    ]


def build_check_report(namespace: Namespace, results: list[CheckResult]) -> DataFrame:
    """Convert check results to a DataFrame."""
    rows = [result._asdict() for result in results]
    return create_small_df(
        namespace.spark, rows, "check_name string, actual bigint, status string"
    )


def run_health_checks(
    namespace: Namespace, contract: Contract | None = None
) -> DataFrame:
    """Run all health checks on the stored tables and, only if they pass, count the summary's contract violations."""
    results = check_volumes(namespace) + check_rejections(namespace)
    if any(result.status == "failed" for result in results):
        return build_check_report(
            namespace, [*results, CheckResult("contract", None, "skipped")]
        )
    contract = contract or load_bundled_contract(SUMMARY_TABLE)
    violation_count = (
        verify_contract(namespace.read(contract.table), contract)
        .filter("NOT passed")
        .count()
    )
    return build_check_report(
        namespace,
        [
            *results,
            CheckResult.judged("contract", violation_count, violation_count == 0),
        ],
    )


def operate(
    namespace: Namespace,
    source: str,
    mode: FailureMode | str = FailureMode.DROP,
    csv_options: CsvOptions = None,
) -> DataFrame:
    """Refresh incrementally and return the report from :func:`run_health_checks`."""
    refresh(namespace, source, mode, csv_options=csv_options)
    return run_health_checks(namespace)


def accept(
    namespace: Namespace,
    source: str,
    expected_counts_path: str | PathLike[str],
    csv_options: CsvOptions = None,
) -> DataFrame:
    """Run a full refresh and compare the tables against a file that maps table names to expected row counts."""
    expected_counts = read_settings(namespace.spark, expected_counts_path)
    refresh(namespace, source, full_refresh=True, csv_options=csv_options)
    return compare_row_counts(namespace, expected_counts)
