"""Tests for writing and reading token files."""

import os
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from cupel.llm.queries import get_tokenizer_path
from cupel.llm.token_files import TokenShard, read_documents, write_token_files
from cupel.llm.tokenizing import Encoder
from tests.comparing import assert_rows
from tests.llm.documents import frame, generate_text, with_edge_case_rows

ROWS = with_edge_case_rows(
    ["Stop! Now!!", "a <|endoftext|> b", *(generate_text(n, n) for n in range(40))]
)
PARTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
    " ",
    "　",
    "the",
    "'s",
    "'",
    "é",
    "…",
    "7",
    "語",
    "!",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("token files")
    options = {"end_id": 0, "sequence_length": 16, "sequences_per_batch": 5}
    manifest = write_token_files(
        frame(spark, ROWS), output_dir, get_tokenizer_path(), **options
    )
    return output_dir, manifest.orderBy("first_token").collect()


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("as_text", [False, True])
def test_cached_encoding_matches_full_text_tokenization(file, as_text):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, 70_000, as_text)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = as_text
    texts = (
        st.lists(st.sampled_from([*PARTS, "<|endoftext|>"]), max_size=25).map("".join)
        | st.text()
    )

    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(st.lists(texts, min_size=1, max_size=4))
    def check_batch(batch):
        ids, end_offsets = encoder.encode(pa.array(["sliced off", *batch])[1:])
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 70_000]
            for text in batch
        ]
        assert [part.tolist() for part in np.split(ids, end_offsets[:-1])] == expected

    check_batch()


def test_documents_round_trip_in_doc_id_order(spark, written, encode):
    actual = read_documents(spark, written[0], with_ids=True).orderBy("start").collect()
    assert_rows(
        [(row.doc_id, row.ids) for row in actual],
        [(doc_id, encode(text)) for doc_id, text in ROWS],
    )
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in ROWS), key=lambda i: (i is None, i)
    )
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]
    assert all(
        row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.ids))
        for row in actual
    )


def test_sequence_reads_are_zero_copy_and_mask_only_padding(spark, written):
    output_dir, manifest = written
    all_ids = [
        i
        for row in read_documents(spark, output_dir, with_ids=True)
        .orderBy("start")
        .collect()
        for i in row.ids
    ]
    for entry in manifest:
        shard = TokenShard(output_dir / entry.file)
        baseline_bytes = pa.total_allocated_bytes()
        shard_tokens = all_ids[entry.first_token : entry.first_token + entry.n_tokens]
        assert len(shard) == entry.n_sequences == -(-entry.n_tokens // 16)
        for i in {0, len(shard) // 2, len(shard) - 1}:
            ids, mask = shard[i]
            assert (
                ids.dtype == np.uint16
                and not ids.flags.writeable
                and pa.total_allocated_bytes() <= baseline_bytes
            )
            assert (
                len(ids) == len(mask) == 16
                and ids[mask.to_pylist()].tolist() == shard_tokens[16 * i : 16 * i + 16]
            )


def test_input_order_is_preserved_across_files(spark, tmp_path):
    frame(spark, ROWS, partitions=13).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    write_token_files(
        docs, tmp_path / "tokens", get_tokenizer_path(), end_id=0, order_by=()
    )
    expected = (
        docs.orderBy("_metadata.file_name", "_metadata.row_index")
        .select("doc_id")
        .collect()
    )
    assert (
        read_documents(spark, tmp_path / "tokens")
        .orderBy("start")
        .select("doc_id")
        .collect()
        == expected
    )


def test_task_retry_does_not_duplicate_documents(spark, tmp_path, encode):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    docs = frame(spark, ROWS[:30]).select("doc_id", "text")
    write_token_files(
        docs.mapInArrow(fail_first_attempt, docs.schema),
        tmp_path,
        get_tokenizer_path(),
        end_id=0,
        order_by=(),
    )
    (tmp_path / "tokens-of-a-lost-task.arrow").write_bytes(b"ARROW1")
    actual_df = read_documents(spark, tmp_path, with_ids=True).select("doc_id", "ids")
    assert_rows(actual_df, [(doc_id, encode(text)) for doc_id, text in ROWS[:30]])


def test_empty_input_writes_no_shards_and_overwrite_raises(spark, tmp_path):
    assert (
        write_token_files(
            frame(spark, []), tmp_path, get_tokenizer_path(), end_id=0
        ).count()
        == 0
    )
    assert read_documents(spark, tmp_path).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(frame(spark, []), tmp_path, get_tokenizer_path(), end_id=0)
