"""Store token ids as Arrow IPC files of fixed-length sequences that a trainer can memory-map for random access.

Documents are tokenized, terminated with an end id, concatenated and split into sequences, one per shard row:

- ``input_ids``: a fixed-size list of uint16, or of uint32 for a larger vocabulary;
- ``attention_mask``: a fixed-size list of booleans, false only for the padding of a shard's last sequence;
- ``doc_ids`` and ``doc_ends``: the documents that end in this sequence, and the exclusive end offset of each.

Every task writes its own shards under unique names. The Parquet table ``manifest`` then lists, in order, the shards of
committed task attempts, so failed or retried tasks are safe. Readers must ignore files that are not in the manifest.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.batches import to_list_array, prepare_workers, iter_batch_chunks
from cupel.llm.corpus import estimate_num_partitions, text_or_empty
from cupel.llm.tokenizing import shared_encoder
from cupel.operators.windows import preceding_frame, with_running_aggregates
from cupel.sources.folders import Folder

MANIFEST = "manifest"

_TEXT_BYTES_PER_CALL = 8 * 1024 * 1024
_TOKENS_PER_READING_TASK = 2**26


def write_token_files(
    docs: DataFrame,
    folder: str | PathLike[str],
    tokenizer_file: str | PathLike[str],
    *,
    end_id: int,
    order_by: Sequence[str] = ("doc_id",),
    sequence_length: int = 2048,
    sequences_per_batch: int = 256,
    special_tokens_as_text: bool = False,
) -> DataFrame:
    """Write token shards and their manifest, and return the manifest. The folder must not already contain one.

    The manifest lists each ``file`` with its ``n_documents``, ``n_tokens`` and ``n_sequences``, and its global offsets
    ``first_token`` and ``first_sequence``. Token counts exclude padding.

    Documents are sorted ascending by ``order_by``, with nulls last and ties broken by a hash of the text. If
    ``order_by`` is empty, they keep their stored order and are not shuffled. A null or empty text produces only the end
    id, and empty input produces no shards. The folder must be accessible to PyArrow on the executors.
    """
    if min(sequence_length, sequences_per_batch) < 1 or end_id < 0:
        raise ValueError("lengths must be positive and the end id must not be negative")
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if (target / MANIFEST).exists():
        raise FileExistsError(f"{target.path} already holds token files")
    prepare_workers(spark)
    uri = target.create().uri
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_id, chunks in groupby(
            iter_batch_chunks(_split_batches_by_run(batches), _TEXT_BYTES_PER_CALL),
            lambda c: c["run"][0],
        ):
            encoder = shared_encoder(
                tokenizer_json.value, end_id, special_tokens_as_text
            )
            file_name = f"tokens-{uuid.uuid4().hex}.arrow"
            file_system, path = _resolve_filesystem_path(f"{uri}/{file_name}")
            with file_system.open_output_stream(path) as sink:
                writer = _ShardWriter(
                    sink, encoder.dtype, sequence_length, sequences_per_batch, end_id
                )
                for chunk in chunks:
                    writer.add(chunk["doc_id"], *encoder.encode(chunk["text"]))
                counts = writer.close()
            yield pa.RecordBatch.from_pylist(
                [{"run": run_id.as_py(), "file": file_name, **counts}]
            )

    schema = "run string, file string, n_documents bigint, n_tokens bigint, n_sequences bigint"
    manifest = with_running_aggregates(
        _with_run_ids(docs, order_by).mapInArrow(write_shards, schema),
        [],
        ["run"],
        lambda window: {
            f"first_{unit}": F.coalesce(
                F.sum(f"n_{unit}s").over(preceding_frame(window)), F.lit(0)
            )
            for unit in ("token", "sequence")
        },
        carry={"n_tokens": F.sum, "n_sequences": F.sum},
    )
    manifest.drop("run").write.parquet((target / MANIFEST).path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str | PathLike[str]) -> DataFrame:
    """Read the manifest that :func:`write_token_files` wrote to a folder."""
    return spark.read.parquet((Folder(spark, folder) / MANIFEST).path)


def read_documents(
    spark: SparkSession, folder: str | PathLike[str], *, with_ids: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``ids`` from the shards.

    ``start`` is the document's global token offset. The checksum covers its token ids as little-endian 32-bit integers.
    """
    prepare_workers(spark)
    uri = Folder(spark, folder).uri

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            base_offset = entry["first_token"]
            for doc_ids, ids, offsets in TokenShard(
                f"{uri}/{entry['file']}"
            ).documents():
                ids_uint32 = ids.astype("<u4")
                columns = {
                    "doc_id": doc_ids,
                    "start": base_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": [
                        zlib.crc32(ids_uint32[start:end])
                        for start, end in pairwise(offsets)
                    ],
                }
                if with_ids:
                    columns["ids"] = to_list_array(
                        ids.astype(np.int64), np.diff(offsets)
                    )
                yield pa.record_batch(columns)
                base_offset += offsets[-1]

    manifest = read_manifest(spark, folder)
    num_partitions = estimate_num_partitions(
        spark, manifest.agg(F.sum("n_tokens")).first()[0] or 0, _TOKENS_PER_READING_TASK
    )
    schema = (
        "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
        + ", ids array<bigint>" * with_ids
    )
    return (
        manifest.select("file", "first_token")
        .repartition(num_partitions)
        .mapInArrow(read_shards, schema)
    )


class TokenShard:
    """Random access to the sequences of one shard. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, file: str | PathLike[str]):
        file_system, path = _resolve_filesystem_path(str(file))
        self._reader = pa.ipc.open_file(file_system.open_input_file(path))
        self._batch_count = self._reader.num_record_batches
        self._per_batch = len(self._reader.get_batch(0))
        self._length = (self._batch_count - 1) * self._per_batch + len(
            self._reader.get_batch(self._batch_count - 1)
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of one sequence as views of the file."""
        batch_index, row = divmod(range(self._length)[index], self._per_batch)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield batches of complete documents as ``doc_id`` values, token ids, and offsets into the token ids."""
        pending: list[np.ndarray] = []
        for batch in map(self._reader.get_batch, range(self._batch_count)):
            ids = batch["input_ids"].flatten().to_numpy()
            sequence_indices = pc.list_parent_indices(batch["doc_ends"]).to_numpy()
            ends = (
                sequence_indices * batch["input_ids"].type.list_size
                + batch["doc_ends"].flatten().to_numpy()
            )
            if len(ends):
                offsets = np.concatenate([[0], ends + sum(map(len, pending))])
                yield batch["doc_ids"].flatten(), np.concatenate(
                    [*pending, ids[: ends[-1]]]
                ), offsets
                pending, ids = [], ids[ends[-1] :]
            pending.append(ids)


class _ShardWriter:
    """Packs a stream of documents into record batches with a fixed number of sequences; the last may be smaller."""

    def __init__(
        self,
        sink: pa.NativeFile,
        dtype: np.dtype,
        sequence_length: int,
        batch_size: int,
        pad_id: int,
    ):
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(dtype), sequence_length),
                "attention_mask": pa.list_(pa.bool_(), sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_ends": pa.list_(pa.int32()),
            }
        )
        self._writer = pa.ipc.new_file(sink, self._schema)
        self._length = sequence_length
        self._batch_tokens = sequence_length * batch_size
        self._pad_id = pad_id
        self._ids = np.zeros(0, dtype)
        self._ends = np.zeros(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self._counts = {"n_documents": 0, "n_tokens": 0, "n_sequences": 0}

    def add(self, doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray) -> None:
        self._ends = np.concatenate([self._ends, ends + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        while len(self._ids) >= self._batch_tokens:
            self._write(self._batch_tokens)

    def close(self) -> dict[str, int]:
        if len(self._ids):
            self._write(len(self._ids))
        self._writer.close()
        return self._counts

    def _write(self, n_tokens: int) -> None:
        ids = np.pad(
            self._ids[:n_tokens],
            (0, -n_tokens % self._length),
            constant_values=self._pad_id,
        )
        n_docs = int(np.searchsorted(self._ends, n_tokens, side="right"))
        sequence_indices, positions = np.divmod(self._ends[:n_docs] - 1, self._length)
        docs_per_sequence = np.bincount(
            sequence_indices, minlength=len(ids) // self._length
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, self._length),
            pa.FixedSizeListArray.from_arrays(
                np.repeat([True, False], [n_tokens, len(ids) - n_tokens]), self._length
            ),
            to_list_array(self._doc_ids[:n_docs], docs_per_sequence),
            to_list_array((positions + 1).astype(np.int32), docs_per_sequence),
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._ends, self._doc_ids = (
            self._ids[n_tokens:],
            self._ends[n_docs:] - n_tokens,
            self._doc_ids[n_docs:],
        )
        for name, count in (
            ("n_documents", n_docs),
            ("n_tokens", n_tokens),
            ("n_sequences", len(docs_per_sequence)),
        ):
            self._counts[name] += count


def _with_run_ids(docs: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Tag documents with a ``run`` id shared by consecutive rows of one task. Run ids sort in write order."""
    columns = [F.col("doc_id").cast("bigint"), text_or_empty().alias("text")]
    partition_id = F.format_string("%010d", F.spark_partition_id())
    if order_by:
        keys = [f"key_{i}" for i in range(len(order_by) + 2)]
        # The last key lets the range partitioner split large groups of identical rows.
        keyed = docs.select(
            *columns, *order_by, F.xxhash64(text_or_empty()), F.spark_partition_id()
        )
        order = [F.asc_nulls_last(key) for key in keys]
        ordered = (
            keyed.toDF("doc_id", "text", *keys)
            .repartitionByRange(*order)
            .sortWithinPartitions(*order)
        )
        return ordered.select("doc_id", "text", partition_id.alias("run"))
    try:
        block_id = F.format_string(
            "%s %020d %s", F.input_file_name(), F.input_file_block_start(), partition_id
        )
        return docs.select(*columns, block_id.alias("run"))
    except AnalysisException:
        # Rows combined from multiple tables have no single input file.
        return docs.select(*columns, partition_id.alias("run"))


def _split_batches_by_run(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["run"]).run_ends.to_pylist()]
        ):
            yield batch.slice(start, end - start)


def _resolve_filesystem_path(file: str) -> tuple[fs.FileSystem, str]:
    """Return a file's PyArrow filesystem and path. Hadoop formats local paths as ``file:/path``, without escaping."""
    if "://" in file and not file.startswith("file:"):
        return fs.FileSystem.from_uri(file)
    return fs.LocalFileSystem(use_mmap=True), str(
        Path(file.removeprefix("file:")).absolute()
    )
