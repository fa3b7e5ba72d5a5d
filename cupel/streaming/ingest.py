"""Incremental CSV ingestion with schema evolution."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.operators.evolution import FeedSchema
from cupel.operators.rescue import RESCUED_DATA_COLUMN, rescued_rows, drop_rescued_rows
from cupel.operators.rules import RuleSet, filter_valid
from cupel.parallel import run_in_parallel
from cupel.sources.declared_csv import INGESTED_AT
from cupel.sources.folders import Folder
from cupel.sources.headed_csv import CsvFileSet, number_lines, stream_lines
from cupel.sources.tables import Generation, Namespace
from cupel.streaming.quality import append_valid
from cupel.streaming.runner import process_available


@dataclass(frozen=True)
class EvolvingFeed:
    """Streams files into a bronze table with schema evolution, then routes the rows to silver and rescued tables.

    ``hints`` pin the types of known columns. Records with malformed values go to the rescued table. The rest go to
    silver if they pass ``rules``; those that fail are counted and remain only in bronze.
    """

    name: str
    hints: str
    rules: RuleSet

    @property
    def bronze_table(self) -> str:
        """The name of the bronze table, which holds all records."""
        return f"{self.name}_bronze"

    @property
    def clean_table(self) -> str:
        """The name of the silver table, which holds well-formed records that pass the rules."""
        return f"{self.name}_silver"

    @property
    def rescued_table(self) -> str:
        """The name of the rescued table, which holds records with malformed values."""
        return f"{self.name}_rescued"

    def clean(self, bronze_df: DataFrame) -> DataFrame:
        """Return the bronze rows that have no rescued data and pass the rules."""
        return filter_valid(drop_rescued_rows(bronze_df), self.rules)

    def split(self, bronze_df: DataFrame) -> dict[str, DataFrame]:
        """Split bronze rows into silver and rescued DataFrames, keyed by table name."""
        return {
            self.clean_table: self.clean(bronze_df),
            self.rescued_table: rescued_rows(bronze_df),
        }

    def schema(self, namespace: Namespace) -> FeedSchema:
        """Return the schema as of the last run."""
        return FeedSchema.load(
            _get_schema_folder(namespace.generation(self.name))
        ) or FeedSchema.from_hints(self.hints)

    def run(
        self,
        namespace: Namespace,
        landing_path: str,
        schema_location: str,
        full_refresh: bool = False,
    ) -> None:
        """Update all three tables, or rebuild them and the schema from all files with ``full_refresh``."""
        self.ingest(namespace, landing_path, schema_location, full_refresh)
        self.route(namespace)

    def ingest(
        self,
        namespace: Namespace,
        landing_path: str,
        schema_location: str,
        full_refresh: bool = False,
    ) -> None:
        """Append records from newly landed files to the bronze table.

        Raises :class:`~cupel.errors.FullRefreshRequiredError` if the schema hints or paths differ from earlier runs.
        """
        spark = namespace.spark
        settings = {
            "schema_location": Folder(spark, schema_location).uri,
            "hints": StructType.fromDDL(self.hints).simpleString(),
        }
        generation = namespace.following(
            self.name, landing_path, full_refresh, **settings
        )
        schema_folder = _get_schema_folder(generation)
        display_name = self.name.replace("_", " ")
        namespace.describe(
            {
                self.bronze_table: f"Raw {display_name} records, with malformed values kept in {RESCUED_DATA_COLUMN}",
                self.clean_table: f"Validated {display_name} records without malformed values",
                self.rescued_table: f"The {display_name} records with a malformed value",
            }
        )

        def process_batch(lines_df: DataFrame, batch_id: str) -> None:
            files = CsvFileSet.from_lines(number_lines(lines_df))
            stored_schema = FeedSchema.load(schema_folder)
            schema = (stored_schema or FeedSchema.from_hints(self.hints)).widened(files)
            if schema != stored_schema:
                schema.save(schema_folder)
            records_df = schema.read(files).withColumn(
                INGESTED_AT, F.current_timestamp()
            )
            generation.table(self.bronze_table).append(records_df, batch_id)

        process_available(
            stream_lines(spark, landing_path),
            generation,
            self.bronze_table,
            process_batch,
        )

    def route(self, namespace: Namespace) -> None:
        """Route new bronze rows to the silver and rescued tables using the current schema."""
        generation = namespace.generation(self.name)

        def process_batch(batch_df: DataFrame, batch_id: str) -> None:
            write_clean = partial(
                append_valid,
                generation,
                self.clean_table,
                drop_rescued_rows(batch_df),
                self.rules,
                batch_id,
            )
            write_rescued = partial(
                generation.table(self.rescued_table).append,
                rescued_rows(batch_df),
                batch_id,
            )
            run_in_parallel(namespace.spark, [write_clean, write_rescued])

        process_available(
            generation.table(self.bronze_table).read_stream(),
            generation,
            self.clean_table,
            process_batch,
        )


def _get_schema_folder(generation: Generation) -> Folder:
    """Return the schema directory. Each generation has its own, so a full refresh also resets the schema."""
    return (
        Folder(generation.spark, generation.settings["schema_location"])
        / generation.identity
    )
