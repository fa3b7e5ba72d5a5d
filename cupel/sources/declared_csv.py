"""Read CSV files with headers, mapping fields by position to an explicit schema, with no shuffle or schema inference.

Lines that are empty or contain only spaces are skipped. Empty, missing or malformed fields become null, extra fields
are dropped, and bad records never fail the load.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cupel.functions.csv_fields import (
    split_fields,
    split_multiline_fields,
    split_records,
)
from cupel.operators.frames import with_pushdown_barrier
from cupel.operators.rescue import parse_columns
from cupel.sources.tables import build_file_stream_reader

# Spark file source options, such as ``pathGlobFilter``, optionally combined with ``MULTILINE``.
CsvOptions = Mapping[str, str] | None

SOURCE_FILE = "_source_file"
LANDED_AT = "_landed_at"
INGESTED_AT = "_ingested_at"

# Spark writer options for this CSV dialect: embedded quotes are doubled, backslashes are literal and whitespace
# is not trimmed.
DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# For files with line breaks inside quoted fields. These files are not splittable; each must fit in one task's memory.
MULTILINE = {"multiLine": "true"}


def read_csv(
    spark: SparkSession, path: str, schema: StructType, options: CsvOptions = None
) -> DataFrame:
    """Read a single CSV file, or all files under a directory recursively."""
    return _records(
        lambda: spark.read.option("recursiveFileLookup", "true"),
        path,
        schema,
        options or {},
        [],
    )


def stream_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    options: CsvOptions = None,
    *,
    with_landing_time: bool = False,
) -> DataFrame:
    """Stream CSV records from a landing directory, optionally adding the source file's ``_landed_at`` timestamp."""
    metadata_columns = [landing_time().alias(LANDED_AT)] if with_landing_time else []
    return _records(
        lambda: build_file_stream_reader(spark),
        folder,
        schema,
        options or {},
        metadata_columns,
    )


def with_lineage(df: DataFrame) -> DataFrame:
    """Add the source file path and an ingestion timestamp, constant for the whole write, to newly read records."""
    path = F.replace(F.input_file_name(), F.lit(":///"), F.lit(":/"))
    return df.withColumns({SOURCE_FILE: path, INGESTED_AT: F.current_timestamp()})


def landing_time() -> Column:
    """Return a newly read record's landing time: its file's modification time as a ``TIMESTAMP_NTZ`` in UTC."""
    since_epoch = (
        "unix_micros(_metadata.file_modification_time) * INTERVAL '0.000001' SECOND"
    )
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01' + {since_epoch}")


def _records(
    reader_factory: Callable[[], DataFrameReader | DataStreamReader],
    path: str,
    schema: StructType,
    options: Mapping[str, str],
    metadata_columns: Sequence[Column],
) -> DataFrame:
    def load(file_format: str, **overrides: object) -> DataFrame:
        reader = (
            reader_factory()
            .format(file_format)
            .schema("value string")
            .options(**{**options, **overrides})
        )
        return reader.load(path).select("value", *metadata_columns)

    normalized_options = {
        name.lower(): str(value).lower() for name, value in options.items()
    }
    if reserved_keys := normalized_options.keys() & {
        "header",
        "sep",
        "delimiter",
        "quote",
        "escape",
    }:
        raise ValueError(
            f"the CSV dialect is fixed, so {', '.join(sorted(reserved_keys))} cannot be set"
        )
    if normalized_options.get("multiline") == "true":
        records = F.filter(split_records(F.col("value")), lambda _, index: index > 0)
        lines = load("text", wholetext=True).withColumn("value", F.explode(records))
        split = split_multiline_fields
    else:
        # Only Spark's CSV reader can drop each file's header, so use it to read whole lines, with a separator and quote
        # that cannot occur in a line. It skips lines of control characters as blank; the text reader recovers those.
        is_control_line = F.col("value").rlike(r"\A *+[\x00-\x1F][\x00-\x20]*+\z")
        lines = load("csv", header=True, sep="\r", quote="\n").union(
            load("text").filter(is_control_line)
        )
        split = split_fields
    field_exprs = (f"nullif(get(_fields, {index}), '')" for index in range(len(schema)))
    raw_df = with_pushdown_barrier(
        lines, {"_fields": split(F.col("value"))}
    ).selectExpr(*field_exprs, *lines.columns[1:])
    return parse_columns(raw_df.toDF(*schema.names, *lines.columns[1:]), schema)
