"""Read CSV files whose headers differ from file to file.

Spark's reader maps fields by position, so files with different headers would silently populate the wrong columns. This
module extracts each file's header into a small lookup table, then joins it to the records in a second pass. Neither
pass shuffles the records as long as the headers can be broadcast, and both split large files across tasks.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.csv_fields import split_fields
from cupel.operators.frames import with_pushdown_barrier
from cupel.operators.joins import lookup_join
from cupel.sources.declared_csv import LANDED_AT, SOURCE_FILE, landing_time
from cupel.sources.scratch import (
    BYTES_PER_VALUE,
    MaterializedResult,
    materialize,
    store,
)
from cupel.sources.tables import build_file_stream_reader

_ORIGIN = {"file_name": SOURCE_FILE, "landed_at": LANDED_AT}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under ``path`` as rows of ``file_name``, ``line_no``, ``line_text`` and ``landed_at``.

    ``line_no`` is only a sort key within a file, and its values may differ between scans.
    """
    return number_lines(
        _with_file_metadata(spark.read.text(path, recursiveFileLookup=True), None)
    )


def stream_lines(
    spark: SparkSession,
    path: str,
    landed_at: Column | None = None,
    one_batch: bool = False,
) -> DataFrame:
    """Stream the lines of files that land under ``path``. Pass each micro-batch through :func:`number_lines`.

    The landing time defaults to the file's modification time in UTC; ``landed_at`` overrides it with an expression
    over ``_metadata``. With ``one_batch``, all new files are processed in a single micro-batch.
    """
    reader = (
        build_file_stream_reader(spark).option("maxFilesPerTrigger", 2**31 - 1)
        if one_batch
        else build_file_stream_reader(spark)
    )
    return _with_file_metadata(reader.text(path), landed_at)


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no``. A micro-batch has fixed partitions, so its values are stable across scans and retries."""
    line_position = F.struct(
        "block_start", F.monotonically_increasing_id().alias("row")
    )
    return lines_df.withColumn("line_no", line_position).drop("block_start")


def filter_non_blank_lines(lines_df: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only spaces."""
    return lines_df.filter("ltrim(line_text) <> ''")


def extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file that has a header.

    The columns are ``file_name``, ``header``, ``header_line``, ``records`` and, if present, ``landed_at``.
    """
    landed_at_aggs = (
        [F.min("landed_at").alias("landed_at")]
        if "landed_at" in lines_df.columns
        else []
    )
    # Spark uses sort aggregation for strings. Adding an always-empty collect_list makes it use hash aggregation.
    empty_list_agg = F.collect_list(F.lit(None).cast("string"))
    return (
        filter_non_blank_lines(lines_df)
        .groupBy("file_name")
        .agg(
            F.concat(
                split_fields(F.min_by("line_text", "line_no")), empty_list_agg
            ).alias("header"),
            F.min("line_no").alias("header_line"),
            (F.count("*") - 1).alias("records"),
            *landed_at_aggs,
        )
    )


def explode_header_columns(headers_df: DataFrame) -> DataFrame:
    """Explode :func:`extract_file_headers` output into one row per file and distinct non-empty ``column_name``.

    ``position`` is the index of the name's first occurrence in the header.
    """
    exploded_df = headers_df.select(
        "*", F.posexplode("header").alias("position", "column_name")
    )
    return exploded_df.filter(
        "column_name <> '' AND array_position(header, column_name) = position + 1"
    )


@dataclass(frozen=True)
class CsvFileSet:
    """A set of CSV files with parsed headers.

    Records include ``_source_file`` and, if the files have a landing time, ``_landed_at``.
    """

    _headers: MaterializedResult
    _lines: DataFrame

    @classmethod
    def from_lines(cls, lines_df: DataFrame) -> CsvFileSet:
        """Build a file set from rows of ``file_name``, ``line_no``, ``line_text`` and optionally ``landed_at``."""
        return cls(
            store(extract_file_headers(lines_df)),
            filter_non_blank_lines(lines_df).drop("landed_at"),
        )

    @classmethod
    def from_path(cls, spark: SparkSession, path: str) -> CsvFileSet:
        """Build a file set from a batch read. Lines are materialized so that both passes see the same line numbers."""
        return cls.from_lines(materialize(read_lines(spark, path)))

    @property
    def headers(self) -> DataFrame:
        """The per-file headers. See :func:`extract_file_headers`."""
        return self._headers.frame

    def by_position(self, names: Sequence[str]) -> DataFrame:
        """Map each record's leading fields to the string columns in ``names``, ignoring the header names."""
        return self._bound(names, F.sequence(F.lit(0), F.lit(len(names) - 1)), {})

    def by_name(
        self,
        columns: Sequence[str] | Mapping[str, Sequence[str]],
        flags: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Map fields to string columns using each file's header. Columns missing from a file are null.

        ``columns`` lists header names, or maps each output column to its header aliases in priority order. ``flags``
        are additional boolean columns, computed once per file from its ``header``.
        """
        aliases = (
            columns
            if isinstance(columns, Mapping)
            else {name: [name] for name in columns}
        )
        alias_arrays = F.from_json(
            F.lit(json.dumps(list(aliases.values()))), "array<array<string>>"
        )
        return self._bound(
            list(aliases), F.transform(alias_arrays, _header_position), flags or {}
        )

    def cells(self) -> DataFrame:
        """Unpivot the records into one row of ``column_name`` and ``text`` per non-empty field."""
        deduplicated_header = F.expr(
            "transform(header, (name, at) -> if(array_position(header, name) = at + 1, name, ''))"
        )
        exploded_df = self._records({"header": deduplicated_header}).select(
            "header", F.posexplode("_fields").alias("at", "text")
        )
        return exploded_df.selectExpr("get(header, at) AS column_name", "text").filter(
            "column_name <> '' AND text <> ''"
        )

    def _bound(
        self, names: Sequence[str], positions: Column, flags: Mapping[str, Column]
    ) -> DataFrame:
        """Select the fields at each file's zero-based ``positions``. Empty and missing fields become null."""
        records_df = self._records(
            {"_positions": positions, **flags}, values_added=len(names) + len(flags)
        )
        field_exprs = [
            f"nullif(get(_fields, _positions[{index}]), '')"
            for index in range(len(names))
        ]
        metadata_columns = {
            name: alias
            for name, alias in _ORIGIN.items()
            if name in self.headers.columns
        }
        return records_df.selectExpr(*field_exprs, *metadata_columns, *flags).toDF(
            *names, *metadata_columns.values(), *flags
        )

    def _records(
        self, file_columns: dict[str, Column], values_added: int = 0
    ) -> DataFrame:
        row_count = self._headers.rows
        size_bytes = self._headers.size
        header_lookup = MaterializedResult(
            self.headers.withColumns(file_columns),
            row_count,
            size_bytes + row_count * values_added * BYTES_PER_VALUE,
        )
        records_df = lookup_join(
            self._lines, header_lookup, ["file_name"], "inner"
        ).filter("line_no > header_line")
        return with_pushdown_barrier(
            records_df, {"_fields": split_fields(F.col("line_text"))}
        )


def _header_position(aliases: Column) -> Column:
    """Return the zero-based index in ``header`` of the first matching alias, or null if none matches."""
    positions = F.transform(aliases, lambda name: F.array_position("header", name))
    return (F.get(F.array_remove(positions, 0), 0) - 1).cast("int")


def _with_file_metadata(text_df: DataFrame, landed_at: Column | None) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line_text"),
        (landing_time() if landed_at is None else landed_at).alias("landed_at"),
    )
