"""Small expression helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal. The brace in ``${name}`` is escaped to prevent variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def named(name: str) -> Column:
    """Reference a column by its exact name. Unlike with ``col``, a dot does not select a struct field."""
    return F.col(quoted(name))


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``name`` until it no longer collides with ``existing_names``, ignoring case."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name.lower() in lowercase_names:
        name += "_"
    return name


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, as a balanced tree to limit expression depth. Empty input gives false."""
    operands = list(conditions) or [F.lit(False)]
    half = len(operands) // 2
    return any_of(operands[:-half]) | any_of(operands[-half:]) if half else operands[0]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input gives true."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def total(column: Column | str, data_type: str = "bigint") -> Column:
    """Sum a column and cast the result to ``data_type``, defaulting to zero if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(data_type)
