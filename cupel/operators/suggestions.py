"""Suggest warning rules by profiling a table for constraints that nearly all of its rows already satisfy.

Suggestions are ordinary :class:`~cupel.operators.rules.Rule` objects that can be added to a rule set after review.
Only ``not_null`` flags nulls and only ``trimmed`` flags leading or trailing spaces, so each defect violates a single
rule.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from cupel.functions.columns import literal, named, quoted
from cupel.operators.frames import create_small_df, union_all
from cupel.operators.rules import Rule, RuleSet, rule_counts
from cupel.operators.windows import preceding_frame
from cupel.parallel import run_in_parallel
from cupel.sources.scratch import materialize

# Minimum number of occurrences for a value or format to count as frequent.
MIN_OCCURRENCES = 3

# Fraction of values that a suggested range may exclude in each tail.
TAIL_FRACTION = 0.001

# In a format mask, "a" represents one or more letters and "9" one or more digits.
_FORMAT_SYMBOL_PATTERNS = {"a": r"[\p{L}\p{M}]+", "9": "[0-9]+"}


@dataclass(frozen=True, kw_only=True)
class Suggestions(RuleSet):
    """Suggested rules, plus the reason for each skipped format or value allowlist, keyed by rule name."""

    withheld: Mapping[str, str]


def suggest_rules(
    df: DataFrame,
    identifiers: Collection[str] = (),
    support: float = 0.95,
    max_list_bytes: int = 32 * 1024,
) -> Suggestions:
    """Suggest not-null, sign, range, length, padding, format and allowed-value rules for a minimum ``support``.

    ``identifiers`` get no range rule, since new IDs would soon fall outside it. All strings are counted, and format
    and value allowlists are never truncated: a list is skipped if it covers too few rows or exceeds ``max_list_bytes``.
    """
    profile_df = df.agg(
        *(
            _profile_column(field, with_range=field.name not in identifiers)
            for field in df.schema
        )
    )
    profile, frequent_df = run_in_parallel(
        df.sparkSession, [profile_df.first, lambda: _find_frequent_values(df)]
    )
    stats_by_field = {
        field: stats
        for field, stats in zip(df.schema, profile, strict=True)
        if stats.filled
    }
    min_rows_by_rule = {
        f"{field.name}_{kind}": support * stats.filled
        for field, stats in stats_by_field.items()
        for kind in ("format", "allowed")
        if isinstance(field.dataType, StringType)
    }
    allow_lists, skip_reasons = (
        _collect_allow_lists(frequent_df, min_rows_by_rule, max_list_bytes)
        if min_rows_by_rule
        else ({}, {})
    )

    rules = []
    for field, stats in stats_by_field.items():
        column = quoted(field.name)
        if stats.filled >= support * stats.rows:
            rules.append(Rule(f"{field.name}_not_null", f"{column} IS NOT NULL"))
        if isinstance(field.dataType, NumericType):
            conditions = _suggest_numeric_conditions(
                column, stats, support * stats.filled
            )
        elif isinstance(field.dataType, StringType):
            conditions = _suggest_string_conditions(
                field.name, stats, support * stats.filled, allow_lists
            )
        else:
            continue
        rules += [
            Rule(f"{field.name}_{kind}", f"{column} IS NULL OR {condition}")
            for kind, condition in conditions
        ]
    return Suggestions(rules, version="suggested", withheld=skip_reasons)


def describe_rules(df: DataFrame, rules: Suggestions) -> DataFrame:
    """Report each rule's condition and pass/fail counts on ``df``. Skipped rules list their reason in ``withheld``."""
    names = [rule.name for rule in rules.rules]
    conditions = [rule.condition for rule in rules.rules]
    condition_by_name = F.map_from_arrays(
        *(F.lit(values).cast("array<string>") for values in (names, conditions))
    )
    suggested_df = rule_counts(df, rules).select(
        "rule_name",
        condition_by_name[F.col("rule_name")].alias("condition"),
        "severity",
        "passed_records",
        "failed_records",
        F.expr(
            "try_divide(passed_records, passed_records + failed_records) AS pass_rate"
        ),
    )
    skipped_rules = [
        {"rule_name": name, "withheld": reason}
        for name, reason in rules.withheld.items()
    ]
    return union_all(
        [
            suggested_df,
            create_small_df(
                df.sparkSession, skipped_rules, "rule_name string, withheld string"
            ),
        ]
    )


def _profile_column(field: StructField, with_range: bool) -> Column:
    column = quoted(field.name)
    agg_exprs = ["count(*) AS rows", f"count({column}) AS filled"]
    if isinstance(field.dataType, NumericType):
        finite_value = f"if(abs(double({column})) < double('inf'), {column}, NULL)"
        agg_exprs += [
            f"count_if({column} > 0) AS positive",
            f"count_if({column} >= 0) AS non_negative",
            (
                f"percentile_approx({finite_value}, array({TAIL_FRACTION}, {1 - TAIL_FRACTION})) AS bounds"
                if with_range
                else "NULL AS bounds"
            ),
        ]
    elif isinstance(field.dataType, StringType):
        agg_exprs += [
            f"count_if({column} = trim({column})) AS trimmed",
            f"percentile_approx(length(trim({column})), array({TAIL_FRACTION}, {1 - TAIL_FRACTION})) AS bounds",
        ]
    return F.expr(f"struct({', '.join(agg_exprs)})")


def _find_frequent_values(df: DataFrame) -> DataFrame:
    """Return each frequent string value and format mask as ``text``, with its ``rule`` and count (``sightings``)."""
    entries = []
    for name in (
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ):
        value = format_mask = F.nullif(F.trim(named(name)), F.lit(""))
        for symbol, pattern in _FORMAT_SYMBOL_PATTERNS.items():
            format_mask = F.regexp_replace(format_mask, pattern, symbol)
        entries += [
            F.struct(F.lit(f"{name}_allowed"), value),
            F.struct(F.lit(f"{name}_format"), format_mask),
        ]
    entries_df = df.select(
        F.inline(F.array(*entries).cast("array<struct<rule: string, text: string>>"))
    ).dropna()
    counts_df = entries_df.groupBy("rule", "text").agg(F.count("*").alias("sightings"))
    # Among values that differ only in case, treat the most frequent as canonical.
    most_frequent = F.min(F.struct(-F.col("sightings"), "text", "sightings")).alias(
        "commonest"
    )
    case_variants = counts_df.filter(F.col("sightings") >= MIN_OCCURRENCES).groupBy(
        "rule", F.upper("text")
    )
    return materialize(
        case_variants.agg(most_frequent).select(
            "rule", "commonest.text", "commonest.sightings"
        )
    )


def _collect_allow_lists(
    frequent_df: DataFrame, min_rows_by_rule: Mapping[str, float], max_bytes: int
) -> tuple[dict[str, list[str]], dict[str, str]]:
    """Return allowlists and skip reasons by rule name. List sizes are checked before collecting to the driver.

    A value list contains all frequent values. A format list contains the most frequent masks needed to cover the
    rule's minimum row count, including ties. The window processes one row per distinct frequency, so at most
    ``sqrt(2 * n)`` rows for ``n`` input rows.
    """
    min_rows = F.create_map(
        *(F.lit(value) for pair in min_rows_by_rule.items() for value in pair)
    )[F.col("rule")]
    preceding_total = F.sum("rows").over(
        preceding_frame(Window.partitionBy("rule").orderBy(F.desc("sightings")))
    )
    list_stats_df = (
        frequent_df.groupBy("rule", "sightings")
        .agg(
            *map(
                F.expr,
                [
                    "count(*) AS texts",
                    "sum(sightings) AS rows",
                    "sum(octet_length(text)) AS bytes",
                ],
            )
        )
        .withColumn("covered_before", F.coalesce(preceding_total, F.lit(0)))
        .filter(
            F.col("rule").endswith("_allowed") | (F.col("covered_before") < min_rows)
        )
        .groupBy("rule")
        .agg(
            F.min("sightings").alias("least"),
            *(F.sum(name).alias(name) for name in ("texts", "rows", "bytes")),
        )
    )
    skip_reasons = dict.fromkeys(
        min_rows_by_rule, f"nothing was seen {MIN_OCCURRENCES} times"
    )
    should_collect = F.lit(False)
    for stats in list_stats_df.collect():
        if stats.rows < min_rows_by_rule[stats.rule]:
            skip_reasons[stats.rule] = (
                f"{stats.texts} usual entries cover only {stats.rows} rows"
            )
        elif stats.bytes > max_bytes:
            skip_reasons[stats.rule] = (
                f"{stats.texts} entries take {stats.bytes} bytes; max_list_bytes is {max_bytes}"
            )
        else:
            del skip_reasons[stats.rule]
            should_collect |= (F.col("rule") == stats.rule) & (
                F.col("sightings") >= stats.least
            )
    return (
        dict(
            frequent_df.filter(should_collect)
            .groupBy("rule")
            .agg(F.sort_array(F.collect_list("text")))
            .collect()
        ),
        skip_reasons,
    )


def _suggest_numeric_conditions(
    column: str, stats: Row, min_rows: float
) -> Iterator[tuple[str, str]]:
    is_non_negative = stats.non_negative >= min_rows
    if stats.positive >= min_rows:
        yield "positive", f"{column} > 0"
    elif is_non_negative:
        yield "non_negative", f"{column} >= 0"
    if stats.bounds:
        lower, upper = stats.bounds
        yield "in_range", f"{column} BETWEEN {max(lower, 0) if is_non_negative else lower} AND {upper}"


def _suggest_string_conditions(
    name: str, stats: Row, min_rows: float, allow_lists: Mapping[str, list[str]]
) -> Iterator[tuple[str, str]]:
    column = quoted(name)
    yield "length", f"length(trim({column})) BETWEEN {stats.bounds[0]} AND {stats.bounds[1]}"
    if stats.trimmed >= min_rows:
        yield "trimmed", f"{column} = trim({column})"
    if format_masks := allow_lists.get(f"{name}_format"):
        pattern = r"\A(?:" + "|".join(map(_format_to_regex, format_masks)) + r")\z"
        yield "format", f"trim({column}) RLIKE {literal(pattern)}"
    if values := allow_lists.get(f"{name}_allowed"):
        yield "allowed", f"trim({column}) IN ({', '.join(map(literal, values))})"


def _format_to_regex(format_mask: str) -> str:
    return "".join(
        _FORMAT_SYMBOL_PATTERNS.get(
            symbol, f"\\{symbol}" if symbol in r"\.^$|?*+()[]{}" else symbol
        )
        for symbol in format_mask
    )
