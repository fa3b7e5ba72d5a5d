"""Readers for raw inputs stored as Parquet tables in a single directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.sources.tables import build_file_stream_reader


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table as a stream. The path is a glob pattern because Spark cannot otherwise stream a single file."""
    return (
        build_file_stream_reader(spark)
        .schema(read_raw(spark, data_dir, name).schema)
        .parquet(f"{data_dir}/{{{name}}}.parquet")
    )
