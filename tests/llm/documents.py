"""Small synthetic document tables with the edge-case rows and columns that every operator must handle."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score count Row text_key words start hash label draw lane size run key_0 rate copy n_hit toxicity language "
    "secrets licences personal_data _text_key _hits _row_key _verdict _spans _salt _ways _key_hash _count _place a.b"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: object, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def with_edge_case_rows(
    texts: Sequence[str | None], repeated: str = "once more"
) -> list[Document]:
    """Number the texts from 0, then add rows with null, blank and very long texts, and null, duplicate and extreme IDs."""
    text_cases = [
        (9000, None),
        (9001, ""),
        (9002, " \t\n"),
        (9003, "\U0001f600 Ünï cödé İ\x00"),
        (9004, generate_text(0, 60_000)),
    ]
    id_cases = [
        (None, repeated),
        (None, "without an id"),
        (9005, repeated),
        (9005, repeated),
        (9005, "same id, other text"),
    ]
    return [
        *enumerate(texts),
        *text_cases,
        *id_cases,
        (-(2**63), "at both ends"),
        (2**63 - 1, "at both ends"),
    ]


def frame(
    spark: SparkSession,
    rows: Sequence[Sequence],
    *extra_columns: str,
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, any extra string columns and all ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_columns], pa.string())}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    docs = spark.createDataFrame(table).repartition(partitions, F.hash("doc_id"))
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def collect_documents(result_df: DataFrame, input_df: DataFrame) -> list[Document]:
    """Collect ``(doc_id, text)`` pairs, asserting that the input schema and pass-through columns are unchanged."""
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)
    return [(row.doc_id, row.text) for row in rows]


def lowercase_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters in the text."""
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def tokenize_words(text: str | None) -> list[str]:
    """Split text into tokens made of lowercased ASCII letters, digits and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
