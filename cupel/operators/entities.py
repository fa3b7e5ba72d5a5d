"""Entity definitions that route raw (bronze) records to validated (silver) or quarantine (rejected) tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cupel.operators.rules import RuleSet, filter_valid, quarantine


@dataclass(frozen=True)
class Entity:
    """The declared schema, key column, validation rules and preparation step for one record type.

    ``prepare`` standardizes and enriches bronze rows. It must pass every other column through, so that a column
    added to the schema reaches silver without a code change.
    """

    name: str
    key: str
    schema: StructType
    rules: RuleSet
    prepare: Callable[[DataFrame], DataFrame]

    @property
    def bronze_table(self) -> str:
        """The name of the table holding all ingested rows."""
        return f"{self.name}_bronze"

    @property
    def silver_table(self) -> str:
        """The name of the table holding rows that pass validation."""
        return f"{self.name}_silver"

    @property
    def rejected_table(self) -> str:
        """The name of the table holding rows that fail validation."""
        return f"{self.name}_rejected"

    def with_rules(self, rules: RuleSet) -> Entity:
        """Return a copy of this entity with its validation rules replaced."""
        return replace(self, rules=rules)

    def silver(self, bronze: DataFrame) -> DataFrame:
        """Prepare the bronze rows and return those that pass validation."""
        return filter_valid(self.prepare(bronze), self.rules)

    def rejected(self, bronze: DataFrame) -> DataFrame:
        """Return exactly the rows that :meth:`silver` drops, in raw form and with their rejection reasons."""
        return quarantine(bronze, self.rules, self.prepare)
