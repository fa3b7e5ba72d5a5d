"""Helpers for running NumPy code over Arrow batches of text inside Spark tasks."""

from __future__ import annotations

import io
import string
import zipfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cupel.llm.corpus import valid_utf8_text
from cupel.sources.folders import Folder
from cupel.sources.scratch import get_shared_folder

CHUNK_BYTES = 2 * 1024 * 1024
CHUNK_ROWS = 8192

# Lookup masks marking which UTF-8 byte values are part of a word.
NOT_SPACE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
NOT_SPACE_OR_PUNCTUATION = np.array(
    [byte >= 0x80 or chr(byte).isalnum() for byte in range(256)]
)

_ASCII_LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_upload_lock = Lock()
_uploaded_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, so it only needs to be installed on the driver.

    Also cap the Arrow batch size unless the session already sets a limit: the JVM and the Python worker each hold two
    off-heap copies of a batch, and Spark's default is 64 MB.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "6m")

    def iter_modules(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
        for entry in folder.iterdir():
            if entry.is_dir():
                yield from iter_modules(entry, f"{path}/{entry.name}")
            elif entry.name.endswith(".py"):
                yield f"{path}/{entry.name}", entry.read_bytes()

    with _upload_lock:
        if spark.sparkContext.applicationId in _uploaded_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for path, source in iter_modules(resources.files("cupel"), "cupel"):
                archive.writestr(path, source)
        zip_path = (
            Folder(spark, get_shared_folder(spark)).temporary("cupel-code")
            / "cupel-tasks.zip"
        )
        zip_path.write_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.uri)
        _uploaded_app_ids.add(spark.sparkContext.applicationId)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one chunk of texts at a time."""
    prepare_workers(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for _, chunk in iter_chunks(texts)])

    return F.arrow_udf(apply, return_type)(valid_utf8_text())


def iter_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start_row, chunk)`` pairs, limiting chunk size to bound a task's memory usage.

    A text larger than ``max_bytes`` gets its own chunk.
    """
    offsets = buffers(texts)[1]
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + CHUNK_ROWS)
        yield start, texts[start:stop]
        start = stop


def iter_batch_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying :func:`iter_chunks` to their ``text`` column."""
    for batch in batches:
        for start, texts in iter_chunks(batch["text"], max_bytes):
            yield batch.slice(start, len(texts))


def buffers(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string or binary array, which must have no nulls."""
    binary_array = values.cast(pa.large_binary())
    if isinstance(binary_array, pa.ChunkedArray):
        binary_array = binary_array.combine_chunks()
    if not len(binary_array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, sliced at consecutive offsets."""
    arrow_buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, arrow_buffers
    ).cast(pa.binary())


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    """Group consecutive values into an Arrow list array, with list lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to the segment index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: the vocabulary, each word's vocabulary index, and the word count per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray


def split_words(
    texts: pa.Array | pa.ChunkedArray, word_byte_mask: np.ndarray
) -> TokenizedTexts:
    """Tokenize each text into maximal runs of the bytes allowed by ``word_byte_mask``, lowercasing ASCII letters."""
    data, offsets = buffers(texts)
    in_word = np.frombuffer(data.tobytes().translate(word_byte_mask.tobytes()), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_data = data.tobytes().translate(
        _ASCII_LOWERCASE_TABLE,
        np.flatnonzero(~word_byte_mask).astype(np.uint8).tobytes(),
    )
    encoded = to_binary_array(
        np.frombuffer(word_data, np.uint8),
        counts_to_offsets(inclusive_ends - starts + 1),
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, offsets))
    return TokenizedTexts(
        encoded.dictionary.view(pa.string()), encoded.indices.to_numpy(), counts
    )
