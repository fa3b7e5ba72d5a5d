"""Schema evolution for CSV feeds: start from schema hints and add columns as they appear in file headers."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cupel.errors import CupelError
from cupel.operators.rescue import RESCUED_DATA_COLUMN, parse_with_rescue
from cupel.sources.declared_csv import INGESTED_AT, LANDED_AT, SOURCE_FILE
from cupel.sources.folders import Folder
from cupel.sources.headed_csv import CsvFileSet, explode_header_columns
from cupel.sources.tables import BATCH

# Matches the column limit of Spark's CSV reader. Exceeding it indicates that files are arriving without headers.
MAX_COLUMNS = 20_480

_RESERVED = (
    RESCUED_DATA_COLUMN,
    SOURCE_FILE,
    INGESTED_AT,
    LANDED_AT,
    BATCH,
    "_metadata",
)
_FILE = "schema.json"


@dataclass(frozen=True)
class FeedSchema:
    """A mapping from header names to table columns. Hinted columns use the hinted type; all others are strings.

    Headers are case-sensitive but Spark column names are not, so colliding names get a numeric suffix: ``Region_2``.
    """

    columns: dict[str, StructField]

    @classmethod
    def from_hints(cls, hints: str) -> FeedSchema:
        """The schema before any file, from hints such as ``amount decimal(10,2), order_date date``."""
        return cls({field.name: field for field in StructType.fromDDL(hints)})

    @classmethod
    def load(cls, folder: Folder) -> FeedSchema | None:
        """Load the latest schema version from ``folder``, or return None if there is none."""
        latest = folder.latest_version()
        if latest is None:
            return None
        return cls(
            {
                header: StructField.fromJson(field)
                for header, field in latest.read_json(_FILE).items()
            }
        )

    def save(self, folder: Folder) -> None:
        """Save the schema as a new version in ``folder`` for later runs."""
        with folder.next_version() as staged:
            staged.write_json(
                _FILE,
                {header: field.jsonValue() for header, field in self.columns.items()},
            )

    def widened(self, files: CsvFileSet) -> FeedSchema:
        """Return this schema with any new columns from the files' headers appended in arrival order.

        If the result would exceed ``MAX_COLUMNS``, raise an error naming the offending file. Ingestion can resume
        once that file's header is corrected.
        """
        new_headers = (
            explode_header_columns(files.headers)
            .filter(~F.col("column_name").isin(*self.columns))
            .groupBy("column_name")
            .agg(
                F.min(F.struct("landed_at", "file_name", "position")).alias(
                    "first_seen"
                )
            )
            .orderBy("first_seen")
            .take(MAX_COLUMNS + 1)
        )
        if len(self.columns) + len(new_headers) > MAX_COLUMNS:
            file_name = new_headers[
                max(0, MAX_COLUMNS - len(self.columns))
            ].first_seen.file_name
            raise CupelError(
                f"the header of {file_name} would widen the feed beyond {MAX_COLUMNS} columns; correct it"
            )
        columns = dict(self.columns)
        used_names = {*_RESERVED, *(field.name.lower() for field in columns.values())}
        for header, _ in new_headers:
            candidates = chain([header], (f"{header}_{suffix}" for suffix in count(2)))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            columns[header] = StructField(name, StringType())
            used_names.add(name.lower())
        return FeedSchema(columns)

    def read(self, files: CsvFileSet) -> DataFrame:
        """Read the files with this schema, capturing malformed values in ``_rescued_data``."""
        raw_df = files.by_name(
            {field.name: [header] for header, field in self.columns.items()}
        )
        return parse_with_rescue(raw_df, StructType(list(self.columns.values())))
