"""Row-level quality rules, graded by severity. One rule set drives enforcement, quarantine and metrics alike.

==================  ===============  ===============  ===========
severity            drop mode        fail mode        quarantined
==================  ===============  ===============  ===========
critical            drop the row     stop the table   yes
business_invalid    drop the row     drop the row     yes
warning             keep and count   keep and count   no
==================  ===============  ===============  ===========

A condition that is unknown because of a null counts as broken, so no row falls between silver and quarantine.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.errors import CriticalRuleViolationError
from cupel.functions.columns import all_of, any_of

DIAGNOSTIC_COLUMNS = ("rejection_reason", "rejection_severity", "rule_version")
REASON_SEPARATOR = ", "


class Severity(StrEnum):
    """How bad it is to break a rule, worst first."""

    CRITICAL = "critical"
    BUSINESS_INVALID = "business_invalid"
    WARNING = "warning"


class FailureMode(StrEnum):
    """What a broken critical rule does."""

    DROP = "drop"
    FAIL = "fail"


REJECTING_SEVERITIES = (Severity.CRITICAL, Severity.BUSINESS_INVALID)


@dataclass(frozen=True)
class Rule:
    """A named SQL condition that every row should meet."""

    name: str
    condition: str
    severity: Severity | str = Severity.WARNING

    def __post_init__(self) -> None:
        if self.severity not in list(Severity):
            raise ValueError(
                f"rule {self.name} has the unknown severity {self.severity!r}"
            )

    def broken(self) -> Column:
        """Whether a row breaks the rule; never null."""
        return ~F.coalesce(F.expr(self.condition), F.lit(False))


@dataclass(frozen=True)
class RuleSet:
    """Rules in their declared order, and the version that is stamped on the rows they reject."""

    rules: Sequence[Rule]
    version: str = "1.0"

    def __post_init__(self) -> None:
        names = [rule.name.upper() for rule in self.rules]
        if len(set(names)) < len(names) or any(
            not name or REASON_SEPARATOR in name for name in names
        ):
            raise ValueError(
                f"rule names must be distinct, not empty and free of {REASON_SEPARATOR!r}: {names}"
            )

    def plus(self, *rules: Rule) -> RuleSet:
        """This set with further rules at its end."""
        return RuleSet((*self.rules, *rules), self.version)

    def graded(self, *severities: Severity) -> list[Rule]:
        """The rules that have one of these severities."""
        return [rule for rule in self.rules if rule.severity in severities]

    def breaks(self, *severities: Severity) -> Column:
        """Whether a row breaks any rule of these severities."""
        return any_of(rule.broken() for rule in self.graded(*severities))

    def accepts(self) -> Column:
        """Whether a row breaks at most warnings."""
        return ~self.breaks(*REJECTING_SEVERITIES)

    def broken_names(self) -> Column:
        """The names of all rules that a row breaks, warnings included; empty text if there are none."""
        return F.concat_ws(
            REASON_SEPARATOR, *(F.when(rule.broken(), rule.name) for rule in self.rules)
        )

    def reason(self) -> Column:
        """The upper-cased names of all rules that reject a row; null for an accepted row."""
        names = (
            F.when(rule.broken(), rule.name.upper())
            for rule in self.graded(*REJECTING_SEVERITIES)
        )
        return F.nullif(F.concat_ws(REASON_SEPARATOR, *names), F.lit(""))

    def action(self, mode: FailureMode | str) -> Column:
        """What happens to a row in a mode: ``fail``, ``drop``, ``warn`` or ``keep``."""
        return (
            F.when(self.breaks(Severity.CRITICAL), str(FailureMode(mode)))
            .when(self.breaks(Severity.BUSINESS_INVALID), "drop")
            .when(self.breaks(Severity.WARNING), "warn")
            .otherwise("keep")
        )

    def counters(self) -> list[Column]:
        """Aggregates for ``agg`` or ``observe``: ``input_rows``, ``dropped_records`` and ``failures``, one per rule."""
        return [
            F.count("*").alias("input_rows"),
            F.count_if(self.breaks(*REJECTING_SEVERITIES)).alias("dropped_records"),
            F.array(*(F.count_if(rule.broken()) for rule in self.rules))
            .cast("array<bigint>")
            .alias("failures"),
        ]


def evaluate(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add one boolean column per rule, named after it, that is true where the row passes."""
    return df.withColumns({rule.name: ~rule.broken() for rule in rules.rules})


def route(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Add the rules that each row breaks and what each mode would do with it."""
    return df.withColumns(
        {
            "broken_rules": rules.broken_names(),
            **{f"{mode}_mode_action": rules.action(mode) for mode in FailureMode},
        }
    )


def filter_valid(df: DataFrame, rules: RuleSet) -> DataFrame:
    """The rows that break at most warnings. The conditions are used as written, so they reach the scan."""
    return df.filter(
        all_of(F.expr(rule.condition) for rule in rules.graded(*REJECTING_SEVERITIES))
    )


def quarantine(
    df: DataFrame,
    rules: RuleSet,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The rows that :func:`keep_valid` drops, with all their reasons, their worst severity and the rule version.

    With ``prepare``, which must pass unknown columns through, rows are judged in their prepared form but returned
    as they came.
    """
    rows = df.withColumn("_raw", F.struct("*"))
    worst = F.when(rules.breaks(Severity.CRITICAL), str(Severity.CRITICAL)).otherwise(
        str(Severity.BUSINESS_INVALID)
    )
    diagnostics = zip(
        DIAGNOSTIC_COLUMNS, (rules.reason(), worst, F.lit(rules.version)), strict=True
    )
    judged = prepare(rows) if prepare else rows
    return judged.filter(rules.breaks(*REJECTING_SEVERITIES)).select(
        "_raw.*", *(value.alias(name) for name, value in diagnostics)
    )


def rule_counts(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Passed and failed rows per rule, beside the rows that the whole set drops and keeps, from one scan."""
    return counts_per_rule(df.agg(*rules.counters()), rules)


def counts_per_rule(counters: DataFrame, rules: RuleSet) -> DataFrame:
    """The result of :func:`rule_counts` from the one row of :meth:`RuleSet.counters`."""

    def per_rule(values: list[str]) -> Column:
        return F.get(F.lit(values).cast("array<string>"), "position")

    return counters.select(
        "*", F.posexplode("failures").alias("position", "failed_records")
    ).select(
        per_rule([rule.name for rule in rules.rules]).alias("rule_name"),
        per_rule([str(rule.severity) for rule in rules.rules]).alias("severity"),
        F.expr("input_rows - failed_records AS passed_records"),
        "failed_records",
        "dropped_records",
        F.expr("input_rows - dropped_records AS output_rows"),
    )


def fail_on_critical(df: DataFrame, rules: RuleSet, table: str) -> None:
    """Raise :class:`FatalRows` if any row meant for ``table`` breaks a critical rule.

    This is an action of its own, to be run before anything is published: an assertion inside the write could be
    optimized away, and would name only the first rule it met.
    """
    critical = RuleSet(rules.graded(Severity.CRITICAL))
    example = F.min(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).alias(
        "example"
    )
    found = (
        df.filter(critical.breaks(Severity.CRITICAL))
        .agg(*critical.counters(), example)
        .first()
    )
    if found.input_rows:
        broken = [
            rule.name
            for rule, failures in zip(critical.rules, found.failures, strict=True)
            if failures
        ]
        raise CriticalRuleViolationError(table, broken, found.input_rows, found.example)
