"""Named Parquet tables with atomic writes, so an interrupted job never exposes partial output.

Spark writes to a hidden staging directory, which is published with a single rename::

    <namespace>/<table>/v00000002/_batch=<batch_id>/part-....parquet

Replacing a table creates a new version; appending adds a batch to the latest version. This module never deletes
published data. A namespace supports one writer at a time and any number of concurrent readers.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from cupel.errors import (
    FullRefreshRequiredError,
    SourceNotFoundError,
    TableNotFoundError,
)
from cupel.functions.columns import literal, quoted
from cupel.sources.catalog import CatalogSchema
from cupel.sources.folders import Folder
from cupel.sources.scratch import new_scratch_folder

BATCH = "_batch"
FILES_PER_BATCH = 10_000

_SCHEMAS, _SCHEMA_FILE = "_schema", "schema.json"
_DERIVATION_FILE = "_derivation.json"
_JOBS, _SETTINGS_FILE = "_jobs", "settings.json"


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a recursive file stream reader with a bounded number of files per micro-batch.

    Overrides ``maxFileAge``, since by default Spark skips files over a week older than the newest one it has seen.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=FILES_PER_BATCH,
        maxFileAge="365000d",
        recursiveFileLookup=True,
    )


@dataclass(frozen=True)
class DerivedView:
    """A view evaluated on read. In the SQL ``statement``, ``{rows}`` refers to a snapshot of ``source``."""

    source: TableVersion
    statement: str


class TableVersion:
    """One version of a table. Unless it is a :class:`DerivedView`, other tools can read it as plain Parquet."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def batch_folder(self, batch_id: str) -> Folder:
        """Return the partition directory for ``batch_id``, whether or not it exists."""
        return self.folder / f"{BATCH}={batch_id}"

    def batches(self) -> list[str]:
        """Return this version's sorted batch IDs."""
        return [
            name.removeprefix(f"{BATCH}=")
            for name in self.folder.names()
            if name.startswith(f"{BATCH}=")
        ]

    def schema(self) -> StructType:
        """Load the schema, which is stored alongside the data so that readers need not merge file schemas."""
        return StructType.fromJson(
            (self.folder / _SCHEMAS).versions()[-1].read_json(_SCHEMA_FILE)
        )

    def save_schema(self, fields: Sequence[StructField]) -> None:
        """Save ``fields`` as the latest schema."""
        schema = StructType(
            [StructField(field.name, field.dataType) for field in fields]
        )
        with (self.folder / _SCHEMAS).next_version() as staging_dir:
            staging_dir.write_json(_SCHEMA_FILE, schema.jsonValue())

    def read(self, batch_ids: Sequence[str] | None = None) -> DataFrame:
        """Read all rows, or only the given batches. Columns added later are null in older rows."""
        if view_definition := self._derivation():
            source, source_batch_ids, statement = view_definition
            return self.folder.spark.sql(statement, rows=source.read(source_batch_ids))
        reader = self.folder.spark.read.schema(self.schema())
        if batch_ids is None:
            return reader.parquet(self.folder.path).drop(BATCH)
        return reader.parquet(
            *(self.batch_folder(batch_id).path for batch_id in batch_ids)
        )

    def query(self) -> str:
        """Return a SQL query that selects all rows of this version."""
        if view_definition := self._derivation():
            source, source_batch_ids, statement = view_definition
            return statement.format(
                rows=f"({source.query()} WHERE {BATCH} <= {literal(source_batch_ids[-1])})"
            )
        merge_schema_clause = (
            " WITH (mergeSchema = true)"
            if len((self.folder / _SCHEMAS).versions()) > 1
            else ""
        )
        return f"SELECT * EXCEPT ({BATCH}) FROM parquet.{quoted(self.folder.uri)}{merge_schema_clause}"

    def derive(self, view: DerivedView, batch_id: str) -> None:
        """Write a view definition to this new version. The source path is relative, so the namespace can be moved."""
        source_path = posixpath.relpath(view.source.folder.uri, self.folder.uri)
        self.batch_folder(batch_id).create()
        self.folder.write_json(
            _DERIVATION_FILE, [source_path, view.source.batches(), view.statement]
        )

    def _derivation(self) -> tuple[TableVersion, list[str], str] | None:
        if not (self.folder / _DERIVATION_FILE).exists():
            return None
        source_path, source_batch_ids, statement = self.folder.read_json(
            _DERIVATION_FILE
        )
        return TableVersion(self.folder / source_path), source_batch_ids, statement


class Table:
    """A versioned Parquet table."""

    def __init__(self, folder: Folder, catalog: CatalogSchema | None = None):
        self.folder = folder
        self.name = folder.name
        self._catalog = catalog

    def exists(self) -> bool:
        """Return whether the table has been published."""
        return self.folder.latest_version() is not None

    def latest(self) -> TableVersion:
        """Return the latest published version."""
        version = self.folder.latest_version()
        if version is None:
            raise TableNotFoundError(f"no table at {self.folder.path}")
        return TableVersion(version)

    def superseded(self) -> list[str]:
        """Return the paths of older versions, which a retention policy can expire once their readers have finished."""
        return [version.path for version in self.folder.versions()[:-1]]

    def batches(self) -> list[str]:
        """Return the table's sorted batch IDs, or an empty list if it has not been published."""
        return self.latest().batches() if self.exists() else []

    def has(self, batch_id: str) -> bool:
        """Return whether the table contains the given batch."""
        return self.exists() and self.latest().batch_folder(batch_id).exists()

    def read(self, batch_ids: Sequence[str] | None = None) -> DataFrame:
        """Read all rows of the latest version, or only the given batches."""
        return self.latest().read(batch_ids)

    def read_stream(self) -> DataFrame:
        """Stream the latest version's existing rows and subsequent appends."""
        version = self.latest()
        return (
            build_file_stream_reader(self.folder.spark)
            .schema(version.schema())
            .parquet(version.folder.path)
        )

    def replace(
        self,
        rows: DataFrame | DerivedView,
        batch_id: str = "full",
        partition_by: Sequence[str] = (),
        **options: object,
    ) -> None:
        """Atomically replace the table with ``rows``, which may read from it. ``options`` are passed to the writer."""
        with self.folder.next_version() as staging_dir:
            version = TableVersion(staging_dir)
            if isinstance(rows, DerivedView):
                version.derive(rows, batch_id)
                version.save_schema(version.read().schema.fields)
            else:
                # Rebalance to write one file per small partition while splitting large partitions across tasks.
                writer = (
                    rows.hint("rebalance", *partition_by) if partition_by else rows
                ).write
                writer.partitionBy(*partition_by).options(**options).parquet(
                    version.batch_folder(batch_id).path
                )
                version.save_schema(rows.schema.fields)
        self.announce()

    def append(self, df: DataFrame, batch_id: str, **options: object) -> None:
        """Append ``df`` unless ``batch_id`` has already been written, making retries idempotent.

        New columns are added to the schema. A type change raises :class:`~cupel.errors.FullRefreshRequiredError`.
        """
        if not self.exists():
            self.replace(df, batch_id, **options)
            return
        version = self.latest()
        if not version.batch_folder(batch_id).exists():
            self._widen(version, df.schema)
            with self.folder.staging() as staging_dir:
                df.write.options(**options).parquet(staging_dir.path)
                staging_dir.move_to(version.batch_folder(batch_id))
        self.announce()

    def announce(self) -> None:
        """Create or update the table's catalog entry if the table is published and has a description."""
        if (
            self._catalog
            and self.exists()
            and (description := self._catalog.descriptions().get(self.name))
        ):
            version = self.latest()
            self._catalog.point(
                self.name, description, version.query(), version.schema()
            )

    def _widen(self, version: TableVersion, schema: StructType) -> None:
        stored_schema = version.schema()
        stored_types = {
            field.name: field.dataType.simpleString() for field in stored_schema
        }
        for field in schema:
            if (
                field.name in stored_types
                and stored_types[field.name] != field.dataType.simpleString()
            ):
                raise FullRefreshRequiredError(
                    f"{self.name}.{field.name} is stored as {stored_types[field.name]}"
                )
        if new_fields := [field for field in schema if field.name not in stored_types]:
            version.save_schema(stored_schema.fields + new_fields)


class Namespace:
    """The tables and streaming checkpoints of one environment, under a single root directory.

    With ``listed``, tables that have a description are registered in the session catalog as ``<folder name>.<table>``.
    """

    def __init__(
        self, spark: SparkSession, root: str | PathLike[str], listed: bool = True
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.catalog = CatalogSchema(self.root) if listed else None

    @classmethod
    def throwaway(cls, spark: SparkSession) -> Namespace:
        """Create an empty temporary namespace in scratch storage, without catalog registration."""
        return cls(spark, new_scratch_folder(spark).path, listed=False)

    def table(self, name: str) -> Table:
        """Return a handle to the named table directly under the root, whether or not it exists."""
        return Table(self.root / name, self.catalog)

    def describe(self, descriptions: Mapping[str, str]) -> None:
        """Set table descriptions. A table with a description is registered in the catalog once it is published."""
        if self.catalog:
            self.catalog.describe(descriptions)
            for name in descriptions.keys() & self.table_names():
                self.find(name).announce()

    def holder_of(self, name: str) -> Namespace:
        """Return the namespace containing a published table: this one or a streaming job's latest generation."""
        for namespace in self._places():
            if namespace.table(name).exists():
                return namespace
        raise TableNotFoundError(f"no table {name} in {self.root.path}")

    def find(self, name: str) -> Table:
        """Look up a published table in this namespace or in a streaming job's latest generation."""
        return self.holder_of(name).table(name)

    def read(self, name: str) -> DataFrame:
        """Read a published table by name."""
        return self.find(name).read()

    def table_names(self) -> list[str]:
        """Return the sorted names of all published tables."""
        tables = (
            namespace.table(name)
            for namespace in self._places()
            for name in namespace.root.names()
        )
        return sorted({table.name for table in tables if table.exists()})

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view of the same name and update its catalog entry."""
        for name in self.table_names():
            table = self.find(name)
            table.read().createOrReplaceTempView(quoted(name))
            table.announce()

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this namespace."""
        return (self.root / "_checkpoints" / stream_name).path

    def generation(self, job_name: str) -> Generation:
        """Return the latest generation of a streaming job, which must already have run in this namespace."""
        latest = (self.root / _JOBS / job_name).latest_version()
        if latest is None:
            raise TableNotFoundError(f"{job_name} has not run in {self.root.path}")
        return Generation(latest, self.catalog)

    def open_generation(
        self, job_name: str, settings: Mapping[str, str], full_refresh: bool = False
    ) -> Generation:
        """Return a streaming job's current generation, creating an empty one on the first run or a full refresh.

        Tables and checkpoints share a directory so that they are always discarded together: pairing a new checkpoint
        with an old table, or vice versa, would lose or duplicate rows. ``settings`` holds the configuration that the
        stored state depends on; changing it requires a full refresh.
        """
        generations_dir = self.root / _JOBS / job_name
        if full_refresh or generations_dir.latest_version() is None:
            with generations_dir.next_version() as staging_dir:
                staging_dir.write_json(
                    _SETTINGS_FILE, {"id": uuid.uuid4().hex, "settings": dict(settings)}
                )
        generation = self.generation(job_name)
        if generation.settings != dict(settings):
            raise FullRefreshRequiredError(
                f"{job_name} was built with {generation.settings}; {settings} needs a full refresh"
            )
        return generation

    def following(
        self, job_name: str, source: str, full_refresh: bool = False, **settings: str
    ) -> Generation:
        """Check that ``source`` exists before calling :meth:`open_generation`, so a bad path cannot reset state."""
        source_dir = Folder(self.spark, source)
        if not source_dir.exists():
            raise SourceNotFoundError(f"{job_name} cannot read {source_dir.uri}")
        return self.open_generation(
            job_name, {"source": source_dir.uri, **settings}, full_refresh
        )

    def _places(self) -> Iterator[Namespace]:
        yield self
        for job_name in (self.root / _JOBS).names():
            if latest := (self.root / _JOBS / job_name).latest_version():
                yield Generation(latest, self.catalog)


class Generation(Namespace):
    """The tables, checkpoints and settings that a streaming job has stored since its last full refresh."""

    def __init__(self, folder: Folder, catalog: CatalogSchema | None):
        super().__init__(folder.spark, folder.path, listed=False)
        self.catalog = catalog
        metadata = folder.read_json(_SETTINGS_FILE)
        self.identity: str = metadata["id"]
        self.settings: dict[str, str] = metadata["settings"]
