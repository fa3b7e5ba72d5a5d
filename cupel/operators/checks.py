"""Table-level data quality checks, computed in Spark. A check that cannot run is treated as failed."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.errors import ChecksFailedError, TableNotFoundError
from cupel.operators.frames import create_small_df, union_with_label
from cupel.parallel import run_in_parallel
from cupel.sources.tables import Namespace

T = TypeVar("T")

logger = logging.getLogger(__name__)


def attempt(check_name: str, compute_metric: Callable[[], T]) -> T | None:
    """Call ``compute_metric``. On a missing table or Spark error, log it and return None so other checks still run."""
    try:
        return compute_metric()
    except (TableNotFoundError, PySparkException, Py4JJavaError) as error:
        logger.warning("cannot check %s: %s", check_name, str(error).partition("\n")[0])
        return None


def assert_checks_pass(report: DataFrame, condition: str) -> None:
    """Raise :class:`~cupel.errors.ChecksFailedError` unless every row of ``report`` satisfies the SQL condition."""
    failed_checks = report.filter(f"({condition}) IS NOT TRUE")
    failure_count, example = failed_checks.agg(
        F.count("*"), F.min(F.to_json(F.struct("*")))
    ).first()
    if failure_count:
        raise ChecksFailedError(
            f"{failure_count} check(s) failed, for example {example}"
        )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the ``row_count`` of each table in a single query."""
    return union_with_label(
        "table_name",
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()},
    )


def count_stored_rows(
    namespace: Namespace, conditions: Mapping[str, str]
) -> dict[str, int | None]:
    """Count the rows matching each stored table's SQL condition. Missing or unreadable tables map to None."""

    def count_rows(table: str) -> int:
        return namespace.read(table).filter(conditions[table]).count()

    counts = run_in_parallel(
        namespace.spark,
        (partial(attempt, table, partial(count_rows, table)) for table in conditions),
    )
    return dict(zip(conditions, counts, strict=True))


def compare_row_counts(namespace: Namespace, expected: Mapping[str, int]) -> DataFrame:
    """Report each table's ``expected`` and ``actual`` row count, with a ``status`` of ok, mismatch or unreadable."""
    actual = count_stored_rows(namespace, dict.fromkeys(expected, "true"))
    rows = [
        {"table_name": table, "expected": expected[table], "actual": actual[table]}
        for table in expected
    ]
    status = F.expr(
        "CASE WHEN actual IS NULL THEN 'unreadable' WHEN actual = expected THEN 'ok' ELSE 'mismatch' END"
    )
    counts = create_small_df(
        namespace.spark, rows, "table_name string, expected bigint, actual bigint"
    )
    return counts.withColumn("status", status)
