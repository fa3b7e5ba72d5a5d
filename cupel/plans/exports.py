"""Inspect, migrate and validate export files that may not match their declared schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cupel.functions.casts import is_malformed
from cupel.functions.columns import any_of, total
from cupel.operators.entities import Entity
from cupel.operators.frames import with_pushdown_barrier
from cupel.operators.joins import lookup_join
from cupel.operators.rescue import parse_columns
from cupel.operators.rules import Severity, filter_valid
from cupel.parallel import run_in_parallel
from cupel.plans.retail import ORDERS, TOTAL_TYPE
from cupel.sources.declared_csv import INGESTED_AT, LANDED_AT, SOURCE_FILE
from cupel.sources.headed_csv import CsvFileSet, number_lines, stream_lines
from cupel.sources.scratch import materialize, store
from cupel.sources.tables import Namespace
from cupel.streaming.runner import process_available

GATE_JOB = "order_file_gate"
GATE_FILES_TABLE = "gated_order_files"
GATE_SILVER_TABLE = "gated_orders_silver"
GATE_REJECTED_TABLE = "gated_orders_rejected"
GATE_HELD_TABLE = "gated_orders_held"


def detect_header_drift(headers_df: DataFrame, schema: StructType) -> DataFrame:
    """Classify each header as same, safe or breaking. Columns are read by position, so only appended ones are safe."""
    expected = F.lit(schema.names)
    header = F.col("header")
    drift_status = F.when(header == expected, "same").when(
        F.slice(header, 1, len(schema)) == expected, "safe"
    )
    return headers_df.select(
        "file_name",
        drift_status.otherwise("breaking").alias("verdict"),
        F.array_join(F.array_except(expected, header), ", ").alias("missing_columns"),
        F.array_join(F.array_except(F.array_remove(header, ""), expected), ", ").alias(
            "added_columns"
        ),
        "records",
    )


def loaded_files(bronze: DataFrame) -> DataFrame:
    """Count ``records`` and loads per source file from lineage columns. ``load_times`` above 1 indicates a reload."""
    return bronze.groupBy(F.col(SOURCE_FILE).alias("source_file")).agg(
        F.count("*").alias("records"), F.count_distinct(INGESTED_AT).alias("load_times")
    )


def measure_parse_loss(files: CsvFileSet, schema: StructType) -> DataFrame:
    """Count the empty and malformed values that a positional load turns into nulls, per file and non-string column."""
    typed_fields = [field for field in schema if field.dataType != StringType()]
    malformed_cols = {
        f"lost_{f.name}": F.when(is_malformed(F.col(f.name), f.dataType), F.col(f.name))
        for f in typed_fields
    }

    def build_parse_metrics(field: StructField) -> Column:
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("records"),
            F.count_if(F.isnull(field.name)).alias("empty_values"),
            F.count(f"lost_{field.name}").alias("malformed_values"),
            F.min(f"lost_{field.name}").alias("example"),
        )

    return (
        with_pushdown_barrier(files.by_position(schema.names), malformed_cols)
        .groupBy(F.col(SOURCE_FILE).alias("file_name"))
        .agg(F.array(*map(build_parse_metrics, typed_fields)).alias("columns"))
        .select("file_name", F.inline("columns"))
    )


def migrate(
    files: CsvFileSet, schema: StructType, renames: Mapping[str, str]
) -> DataFrame:
    """Parse the files into the declared schema, matching columns by header name.

    ``renames`` maps header aliases to declared names, and applies only to files that lack the declared name.
    The ``migrated`` column flags records from files that needed a rename.
    """
    if unknown_columns := set(renames.values()) - set(schema.names):
        raise ValueError(
            f"cannot rename to the undeclared columns {sorted(unknown_columns)}"
        )
    has_column = partial(F.array_contains, "header")
    candidate_names = {
        name: [name, *(alias for alias in renames if renames[alias] == name)]
        for name in schema.names
    }
    is_migrated = any_of(
        has_column(alias) & ~has_column(name) for alias, name in renames.items()
    )
    return parse_columns(
        files.by_name(candidate_names, flags={"migrated": is_migrated}), schema
    )


def load_migrated(
    namespace: Namespace, entity: Entity, path: str, renames: Mapping[str, str]
) -> None:
    """Overwrite an entity's bronze table with the result of :func:`migrate` for the files at ``path``."""
    migrated_df = migrate(
        CsvFileSet.from_path(namespace.spark, path), entity.schema, renames
    ).drop(LANDED_AT)
    namespace.table(entity.bronze_table).replace(
        migrated_df.withColumn(INGESTED_AT, F.current_timestamp())
    )


def validate_order_files(
    namespace: Namespace,
    landing_path: str,
    full_refresh: bool = False,
    whole_file: Column | None = None,
) -> DataFrame:
    """Publish or hold each new order file independently, and return the validation results for all files so far.

    A file with any critical rule violation is held: none of its records reach silver, and its valid records go to the
    held table. Every rejected record is quarantined, regardless of its file's status.

    A large file may arrive in parts, each with a header. ``whole_file`` then derives the logical file ID from a part's
    ``_source_file``. All parts must land before the same run, which validates them together in a single batch.
    """
    spark = namespace.spark
    generation = namespace.following(GATE_JOB, landing_path, full_refresh)
    file_id = F.col(SOURCE_FILE) if whole_file is None else whole_file

    def process_batch(lines_df: DataFrame, batch_id: str) -> None:
        files = CsvFileSet.from_lines(number_lines(lines_df))
        parsed_df = parse_columns(files.by_name(ORDERS.schema.names), ORDERS.schema)
        records_df = materialize(parsed_df.withColumn(SOURCE_FILE, file_id))
        parts_df = files.headers.withColumnRenamed("file_name", SOURCE_FILE).withColumn(
            SOURCE_FILE, file_id
        )
        generation.table(GATE_FILES_TABLE).append(
            _summarize_file_validation(parts_df, records_df), batch_id
        )
        file_status_df = generation.table(GATE_FILES_TABLE).read([batch_id])
        held_files = store(file_status_df.filter("status = 'held'").select(SOURCE_FILE))
        outputs = {
            GATE_SILVER_TABLE: lookup_join(
                ORDERS.silver(records_df), held_files, [SOURCE_FILE], "left_anti"
            ),
            GATE_HELD_TABLE: lookup_join(
                filter_valid(records_df, ORDERS.rules),
                held_files,
                [SOURCE_FILE],
                "left_semi",
            ),
            GATE_REJECTED_TABLE: ORDERS.rejected(records_df),
        }
        run_in_parallel(
            spark,
            (
                partial(generation.table(table).append, df, batch_id)
                for table, df in outputs.items()
            ),
        )

    process_available(
        stream_lines(spark, landing_path, one_batch=whole_file is not None),
        generation,
        GATE_JOB,
        process_batch,
    )
    return generation.read(GATE_FILES_TABLE)


def _summarize_file_validation(parts_df: DataFrame, records_df: DataFrame) -> DataFrame:
    is_valid = ORDERS.rules.accepts()
    counts_df = records_df.groupBy(SOURCE_FILE).agg(
        F.count_if(ORDERS.rules.breaks(Severity.CRITICAL)).alias("fatal_records"),
        F.count_if(is_valid).alias("sound_rows"),
        total(F.when(is_valid, F.col("amount")), TOTAL_TYPE).alias("sound_amount"),
    )
    return (
        parts_df.groupBy(SOURCE_FILE)
        .agg(F.sum("records").alias("records"))
        .join(counts_df, SOURCE_FILE, "left")
        .fillna(0)
        .selectExpr(
            SOURCE_FILE,
            "if(fatal_records > 0, 'held', 'published') AS status",
            "records",
            "fatal_records",
            "if(fatal_records > 0, 0, sound_rows) AS published_rows",
            "if(fatal_records > 0, 0, sound_amount) AS published_amount",
        )
    )
