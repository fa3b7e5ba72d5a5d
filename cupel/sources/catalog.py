"""Stable catalog names for stored tables, so any Spark SQL client can read the latest version without this library.

A table's directory changes with every version, so the table is exposed as a view that is replaced for each new version.
The views are registered in the session catalog and share its lifetime.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping
from threading import Lock

from pyspark.sql.types import StructType

from cupel.functions.columns import literal, quoted
from cupel.sources.folders import Folder

_FILE = "descriptions.json"
_FINGERPRINT = "cupel.fingerprint"

_ddl_lock = Lock()


class CatalogSchema:
    """A catalog schema named after a namespace's directory. It lists the tables that have a description."""

    def __init__(self, root: Folder):
        self.name = re.sub("[^a-z0-9]", "_", root.uri.rpartition("/")[2].lower())
        self._descriptions = root / "_catalog/descriptions"
        self._location = root / "_catalog/schema"

    def descriptions(self) -> dict[str, str]:
        """Return the stored descriptions, keyed by table name."""
        latest = self._descriptions.latest_version()
        return latest.read_json(_FILE) if latest else {}

    def describe(self, descriptions: Mapping[str, str]) -> None:
        """Upsert table descriptions, which persist across refreshes."""
        existing = self.descriptions()
        if not descriptions.items() <= existing.items():
            with self._descriptions.next_version() as staging_dir:
                staging_dir.write_json(_FILE, {**existing, **descriptions})

    def point(
        self, table: str, description: str, query: str, schema: StructType
    ) -> None:
        """Create or replace the table's view over ``query``, unless it is already up to date."""
        spark = self._location.spark
        view = f"{quoted(self.name)}.{quoted(table)}"
        fingerprint = hashlib.sha256(
            repr((description, query, schema)).encode()
        ).hexdigest()
        with _ddl_lock:
            if not spark.catalog.tableExists(view):
                spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {quoted(self.name)} LOCATION {literal(self._location.uri)}"
                )
            elif (
                spark.sql(f"SHOW TBLPROPERTIES {view} ('{_FINGERPRINT}')").first().value
                == fingerprint
            ):
                return
            spark.sql(
                f"CREATE OR REPLACE VIEW {view} COMMENT {literal(description)} "
                f"TBLPROPERTIES ('{_FINGERPRINT}' = '{fingerprint}') AS {query}"
            )
