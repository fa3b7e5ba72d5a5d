"""Split CSV lines with an unknown number of fields, which ``from_csv`` does not support."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the following field, either quoted (group 1) or unquoted (group 2).
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r',(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'

# A record is a sequence of comma-separated fields, up to the first unquoted line break.
_FIELD_IN_FILE = r'(?:"(?:[^"]++|"")*+"(?=[,\r\n]|\z)|[^,\r\n]*+)'
_RECORD = rf"(?=[^\r\n]){_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Lines without quotes skip the field regex."""
    newline_delimited = F.substr(
        F.regexp_replace(F.concat(F.lit(","), line), _FIELD, "\n$1$2"), F.lit(2)
    )
    unescaped = F.replace(newline_delimited, F.lit('""'), F.lit('"'))
    return F.when(line.contains('"'), F.split(unescaped, "\n")).otherwise(
        F.split(line, ",")
    )


def split_records(content: Column) -> Column:
    """Split a file's content into non-blank records, allowing line breaks in quoted fields."""
    return F.filter(
        F.regexp_extract_all(content, F.lit(_RECORD), 0),
        lambda record: F.ltrim(record) != "",
    )


def split_multiline_fields(record: Column) -> Column:
    """Split a record from :func:`split_records` into fields, like :func:`split_fields` but allowing line breaks."""
    quoted, unquoted = (
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), group)
        for group in (1, 2)
    )
    return F.zip_with(
        quoted,
        unquoted,
        lambda left, right: F.replace(F.concat(left, right), F.lit('""'), F.lit('"')),
    )
