"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from cupel.functions.columns import quoted
from cupel.sources.folders import Folder

BYTES_PER_VALUE = 8

_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType, VariantType)
_application_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized DataFrame with its row count and estimated uncompressed size in bytes."""

    frame: DataFrame
    rows: int
    size: int


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back, so that it is computed only once.

    Unlike ``checkpoint()``, this allows downstream column pruning and gives Spark size statistics.
    """
    path = new_scratch_folder(df.sparkSession).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(df: DataFrame) -> MaterializedResult:
    """Run :func:`materialize` on ``df``, collecting its row count and estimated size during the write."""
    size_exprs = [
        f"coalesce(octet_length(CAST({quoted(field.name)} AS STRING)), 0)"
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    row_size = " + ".join([f"{BYTES_PER_VALUE * (len(df.columns) + 1)}L", *size_exprs])
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, F.expr("count(*) AS rows"), F.expr(f"sum({row_size}) AS size")
        )
    )
    metrics = observation.get
    return MaterializedResult(materialized_df, metrics["rows"], metrics["size"] or 0)


def new_scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique path, cleaned up when the enclosing :func:`scratch_scope` (if any) or the application exits."""
    return (
        Folder(spark, _scope.get() or _get_application_folder(spark)) / uuid.uuid4().hex
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. Final outputs must be published before the block ends."""
    with Folder(spark, _get_application_folder(spark)).staging() as folder:
        token = _scope.set(folder.path)
        try:
            yield
        finally:
            _scope.reset(token)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = (
            Folder(spark, get_shared_folder(spark)).temporary("cupel").path
        )
    return _application_folders[app_id]
