"""Read small configuration files, such as contracts and expected counts, in TOML, JSON or YAML."""

from __future__ import annotations

import json
import tomllib
from os import PathLike
from typing import Any

from pyspark.sql import SparkSession

from cupel.sources.folders import Folder


def read_settings(spark: SparkSession, path: str | PathLike[str]) -> dict[str, Any]:
    """Parse a settings file on any file system that Spark can access. YAML requires the optional PyYAML package."""
    file = Folder(spark, path)
    text = file.read_text()
    if file.name.endswith((".yml", ".yaml")):
        try:
            import yaml
        except ImportError as error:
            raise ImportError(
                f"install PyYAML to read {path}, or write it as TOML or JSON"
            ) from error
        return yaml.safe_load(text)
    return tomllib.loads(text) if file.name.endswith(".toml") else json.loads(text)
