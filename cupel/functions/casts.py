"""Strict casts from strings to typed values.

Spark's built-in casts are lenient: they read ``' 7 '`` as a number and ``'2025'`` as a date, and its CSV reader turns
the amount ``12,50`` into 1250. These casts first require the string to match the target type's format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

# Accepted string format for each base type.
_TYPE_PATTERNS = {
    IntegralType: r"\A[+-]?[0-9]+\z",
    DecimalType: r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z",
    DateType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def parse(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null if the format is invalid or the value does not fit the type.

    Decimals are rounded to the type's scale, with ties rounded away from zero.
    """
    if isinstance(data_type, StringType):
        return text
    value = text.try_cast(data_type.simpleString())
    for base_type, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, base_type):
            return F.when(text.rlike(pattern), value)
    return value


def is_malformed(text: Column, data_type: DataType) -> Column:
    """Return whether ``text`` is non-null but rejected by :func:`parse`."""
    return text.isNotNull() & parse(text, data_type).isNull()
