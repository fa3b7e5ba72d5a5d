"""Strictly typed extraction from JSON. Type mismatches return null without coercion: ``"5"`` is not an integer."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys, keeping the last value.

    They are valid JSON, but Spark only accepts them through this session config.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(
    text: Column | str, checksummed: Column | str | None = None
) -> Column:
    """Parse JSON text as a variant, or return null unless it is exactly one valid value.

    The :func:`parse_with_checksum` expression is referenced twice, so on large tables pass its precomputed result as
    ``checksummed``. See also :func:`allow_duplicate_keys`.
    """
    items = parse_with_checksum(text) if checksummed is None else checksummed
    checksum_matches = F.try_variant_get(items, "$[1]", "bigint") == F.xxhash64(text)
    return F.when(checksum_matches, F.try_variant_get(items, "$[0]", "variant"))


def parse_with_checksum(text: Column | str) -> Column:
    """Parse ``[<text>,<hash of text>]`` as a JSON array, using the hash as a sentinel that the input cannot forge.

    Spark stops parsing after the first complete value. The text is exactly one value only if the second element is
    the hash.
    """
    return F.try_parse_json(
        F.concat(
            F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
        )
    )


def string_at(document: Column | str, path: str = "$") -> Column:
    """Extract the JSON string at ``path`` from a variant.

    It is read as binary because any JSON value casts to string, but only strings cast to binary.
    """
    return F.try_variant_get(document, path, "binary").cast("string")


def integer_at(document: Column | str, path: str = "$") -> Column:
    """Extract the JSON integer at ``path`` from a variant, if it fits in 64 bits."""
    actual_type = F.schema_of_variant(F.try_variant_get(document, path, "variant"))
    return F.when(actual_type == "BIGINT", F.try_variant_get(document, path, "bigint"))


def items_at(document: Column | str, path: str = "$") -> Column:
    """Extract the JSON array at ``path`` from a variant, as an array of variants."""
    return F.try_variant_get(document, path, "array<variant>")
