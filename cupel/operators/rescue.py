"""Parsing of string columns into typed columns, preserving malformed values as rescued data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cupel.functions.casts import parse
from cupel.functions.columns import any_of, named, make_unique_name
from cupel.operators.frames import with_pushdown_barrier

RESCUED_DATA_COLUMN = "_rescued_data"


def parse_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the string columns listed in ``schema`` to their declared types. Malformed values become null."""
    return df.withColumns(
        {field.name: parse(named(field.name), field.dataType) for field in schema}
    )


def parse_with_rescue(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse like :func:`parse_columns`, but keep malformed values in ``_rescued_data`` as JSON keyed by column name.

    ``_rescued_data`` is null for rows with no malformed values.
    """
    non_string_fields = [field for field in schema if field.dataType != StringType()]
    fields_by_alias = {
        make_unique_name(f"_typed_{index}", df.columns): field
        for index, field in enumerate(non_string_fields)
    }
    if not fields_by_alias:
        return df.withColumn(RESCUED_DATA_COLUMN, F.lit(None).cast("string"))
    parsed_df = with_pushdown_barrier(
        df,
        {
            alias: parse(named(field.name), field.dataType)
            for alias, field in fields_by_alias.items()
        },
    )
    malformed = {
        field.name: F.when(F.isnull(alias), named(field.name))
        for alias, field in fields_by_alias.items()
    }
    malformed_json = F.to_json(
        F.struct(*(text.alias(name) for name, text in malformed.items())),
        {"ignoreNullFields": "true"},
    )
    rescued_data = F.when(
        any_of(text.isNotNull() for text in malformed.values()), malformed_json
    )
    parsed_columns = {
        field.name: F.col(alias) for alias, field in fields_by_alias.items()
    }
    return parsed_df.withColumns(
        {**parsed_columns, RESCUED_DATA_COLUMN: rescued_data}
    ).drop(*fields_by_alias)


def drop_rescued_rows(df: DataFrame) -> DataFrame:
    """Return the rows with no malformed values."""
    return df.filter(F.isnull(RESCUED_DATA_COLUMN))


def rescued_rows(df: DataFrame) -> DataFrame:
    """Return the rows with at least one malformed value."""
    return df.filter(F.isnotnull(RESCUED_DATA_COLUMN))


def get_rescued_text(column: str) -> Column:
    """Return the raw text rescued from ``column``, or null if its value was well-formed or empty."""
    return F.try_element_at(
        F.from_json(RESCUED_DATA_COLUMN, "map<string,string>"), F.lit(column)
    )
