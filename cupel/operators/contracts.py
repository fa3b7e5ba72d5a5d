"""Data contracts: the columns a table must provide to its consumers and the count rules its rows must satisfy."""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import named
from cupel.operators.checks import attempt
from cupel.operators.frames import create_small_df
from cupel.parallel import run_in_parallel

_COMPARISONS = {">": operator.gt, "=": operator.eq, "<": operator.lt}
_EXPECTATION = re.compile(r"\s*([>=<])\s*(-?[0-9]+)\s*")
_FINDING_SCHEMA = "column_name string, declared_type string, actual_type string, null_rows bigint, nullable boolean"
_REPORT_SCHEMA = "check_name string, actual bigint, expected string, passed boolean"


@dataclass(frozen=True)
class ContractColumn:
    """A required column. ``type`` is the Spark type name without precision, such as long, string or decimal."""

    name: str
    type: str
    nullable: bool = True


@dataclass(frozen=True)
class CountRule:
    """A metric and the expectation it must meet, such as ``> 0``.

    The metric is the result of the ``sql`` query, in which ``{table}`` is a placeholder for the table. Without
    ``sql``, it is the number of rows matching ``where``. Prefer ``where``, since all such rules share a single scan.
    """

    name: str
    expect: str
    where: str = "true"
    sql: str | None = None

    def __post_init__(self) -> None:
        if not _EXPECTATION.fullmatch(self.expect):
            raise ValueError(
                f"rule {self.name} must expect >, = or < and an integer, not {self.expect!r}"
            )

    def verdict(self, actual: int | None) -> dict[str, Any]:
        """Evaluate ``actual`` against the expectation and return the rule's report row."""
        comparison, threshold = _EXPECTATION.fullmatch(self.expect).groups()
        passed = actual is not None and _COMPARISONS[comparison](actual, int(threshold))
        return {
            "check_name": self.name,
            "actual": actual,
            "expected": self.expect,
            "passed": passed,
        }


@dataclass(frozen=True)
class Contract:
    """A data contract between a table's owner and its consumer."""

    table: str
    columns: Sequence[ContractColumn] = ()
    rules: Sequence[CountRule] = ()
    version: str = ""
    owner: str = ""
    consumer: str = ""

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Contract:
        """Build a contract from parsed settings, ignoring unknown keys. Rule names default to their description."""

        def from_dict(target_cls: type, values: Mapping[str, Any]) -> Any:
            return target_cls(
                **{
                    field.name: values[field.name]
                    for field in fields(target_cls)
                    if field.name in values
                }
            )

        parsed = {
            "columns": [
                from_dict(ContractColumn, column)
                for column in settings.get("columns", [])
            ],
            "rules": [
                from_dict(CountRule, {"name": r.get("description"), **r})
                for r in settings.get("rules", [])
            ],
        }
        return from_dict(cls, {**settings, **parsed})


def check_columns(df: DataFrame, contract: Contract) -> DataFrame:
    """Check that each contract column exists (case-sensitive). Extra columns are allowed."""
    actual_columns = df.columns
    results = [
        CountRule(f"column:{c.name}", "= 1").verdict(int(c.name in actual_columns))
        for c in contract.columns
    ]
    return create_small_df(df.sparkSession, results, _REPORT_SCHEMA)


def check_rules(df: DataFrame, contract: Contract) -> DataFrame:
    """Evaluate each count rule. A rule that cannot run fails with a null metric; the other rules still run."""
    where_rules = [rule for rule in contract.rules if rule.sql is None]
    batched_counts = (
        attempt(contract.table, partial(_count_rows, df, where_rules))
        if where_rules
        else None
    )
    metrics = (
        dict(zip(where_rules, batched_counts, strict=True)) if batched_counts else {}
    )
    remaining_rules = [rule for rule in contract.rules if rule not in metrics]
    remaining_metrics = run_in_parallel(
        df.sparkSession,
        (
            partial(attempt, r.name, partial(_compute_rule_metric, df, r))
            for r in remaining_rules
        ),
    )
    metrics.update(zip(remaining_rules, remaining_metrics, strict=True))
    return create_small_df(
        df.sparkSession,
        [rule.verdict(metrics[rule]) for rule in contract.rules],
        _REPORT_SCHEMA,
    )


def verify_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Run all column and rule checks, reporting ``check_name``, ``actual``, ``expected`` and ``passed``."""
    return check_columns(df, contract).unionByName(check_rules(df, contract))


def check_types(df: DataFrame, contract: Contract) -> DataFrame:
    """Report each contract column's type and null count, with a ``status`` of missing, wrong_type, has_nulls or ok.

    Nulls are counted because Spark reads every Parquet column as nullable.
    """
    actual_types = {field.name: field.dataType.typeName() for field in df.schema}

    def profile_column(column: ContractColumn) -> Column:
        null_count = (
            F.count_if(named(column.name).isNull())
            if column.name in actual_types
            else None
        )
        return F.struct(
            *map(
                F.lit,
                (
                    column.name,
                    column.type,
                    actual_types.get(column.name),
                    null_count,
                    column.nullable,
                ),
            )
        )

    status = (
        F.when(F.isnull("actual_type"), "missing")
        .when(F.expr("actual_type <> declared_type"), "wrong_type")
        .when(F.expr("null_rows > 0 AND NOT nullable"), "has_nulls")
        .otherwise("ok")
    )
    profiles = df.agg(
        F.array(*map(profile_column, contract.columns))
        .cast(f"array<struct<{_FINDING_SCHEMA}>>")
        .alias("columns")
    )
    report = profiles.select(
        F.lit(contract.table).alias("table_name"), F.inline("columns")
    )
    return report.withColumn("status", status).drop("nullable")


def _count_rows(df: DataFrame, rules: Sequence[CountRule]) -> Sequence[int]:
    return df.agg(*(F.count_if(F.expr(rule.where)) for rule in rules)).first()


def _compute_rule_metric(df: DataFrame, rule: CountRule) -> int | None:
    if rule.sql is None:
        return _count_rows(df, [rule])[0]
    template = (
        rule.sql.replace("{", "{{").replace("}", "}}").replace("{{table}}", "{table}")
    )
    result = df.sparkSession.sql(template, table=df)
    first_row = result.select(result[0].cast("bigint")).first()
    return first_row[0] if first_row else None
