"""Block-level operations on a document-by-shingle incidence matrix, distributed by :mod:`cupel.llm.jaccard`.

Each matrix column is identified by a shingle's 64-bit hash, whose high bits determine the column block.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cupel.llm.batches import (
    NOT_SPACE,
    to_binary_array,
    buffers,
    counts_to_offsets,
    counts_to_segment_ids,
    ranges,
    split_words,
)

REQUESTS = "row_block int, column_block int, columns binary, counts binary"
ANSWERS = "row_block int, column_block int, ranks binary"
ROWS = "doc_id bigint, text_key binary, size bigint, shared bigint, twins binary, anchor bigint, columns array<bigint>"
LINKS = "node bigint, links bigint, root bigint"
PAIRS = "left_class bigint, right_class bigint, similarity double"

_ODD = np.uint64(0x9E3779B97F4A7C15)
# Expanding one pair of sparse entries costs about as much as this many multiplications in a dense product.
_DENSE_ADVANTAGE = 512
_PANEL_CELLS = 2**22
_EXPANDED_ENTRIES = 2**15


@dataclass(frozen=True)
class IncidenceBlock:
    """A row block in sparse coordinate (COO) format.

    ``columns`` holds the distinct shingle hashes in ascending order. For each nonzero entry, ``rows`` holds its row
    index and ``places`` its index into ``columns``.
    """

    columns: np.ndarray
    rows: np.ndarray
    places: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.ChunkedArray, width: int) -> IncidenceBlock:
        """Build a block from each text's distinct shingles. Texts under ``width`` words are padded to one shingle."""
        words = split_words(texts, NOT_SPACE)
        vocabulary = words.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        offsets = counts_to_offsets(words.counts + width)
        padded = np.zeros(offsets[-1] + width, np.uint64)
        padded[ranges(offsets[:-1], words.counts)] = word_hashes[words.ids]
        hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(width):
            hashes ^= padded[shift : shift + len(hashes)]
            hashes *= _ODD
            hashes ^= hashes >> 29
        shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
        columns, col_indices = np.unique(
            hashes[ranges(offsets[:-1], shingle_counts)], return_inverse=True
        )
        entries = np.sort((counts_to_segment_ids(shingle_counts) << 32) | col_indices)
        entries = entries[np.diff(entries, prepend=-1) != 0]
        return cls(columns, entries >> 32, entries & 0xFFFFFFFF)


def request_frequencies(
    block: pa.Table, width: int, num_column_blocks: int
) -> pa.Table:
    """Build one request per column block, with this row block's columns and their local document frequencies.

    Only the low 32 bits of each hash are sent. A collision can only inflate a frequency, which adds work but never
    loses a match.
    """
    matrix = IncidenceBlock.of_texts(block["text"], width)
    target_blocks, sizes = np.unique(
        ((matrix.columns >> 32) * np.uint64(num_column_blocks)) >> 32,
        return_counts=True,
    )
    counts = np.bincount(matrix.places, minlength=len(matrix.columns))
    return pa.table(
        {
            "row_block": pa.repeat(block["row_block"][0], len(target_blocks)),
            "column_block": target_blocks.astype(np.int32),
            "columns": to_binary_array(
                matrix.columns.astype(np.uint32), counts_to_offsets(sizes)
            ),
            "counts": to_binary_array(
                counts.astype(np.uint32), counts_to_offsets(sizes)
            ),
        }
    )


def answer_frequencies(requests: pa.Table) -> pa.Table:
    """Rank each requested column by its log-scaled document frequency in the corpus. Rank 0 means a single row."""
    columns, offsets = buffers(requests["columns"])
    col_indices = np.unique(columns.view(np.uint32), return_inverse=True)[1]
    frequencies = np.bincount(
        col_indices, buffers(requests["counts"])[0].view(np.uint32)
    )
    ranks = np.ceil(4 * np.log2(frequencies)).astype(np.uint8)
    return requests.select(["row_block", "column_block"]).append_column(
        "ranks", to_binary_array(ranks[col_indices], offsets // 4)
    )


def reduce_rows(
    block: pa.Table, responses: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    """Return each row's ``size`` and, if it has enough ``shared`` columns to reach the threshold, those columns.

    Rows with the same size and shared columns get the same ``twins`` signature. They have equal overlap with every
    other row, so only the first stores its ``columns``, rarest first. ``anchor`` is a MinHash blocking key that similar
    rows tend to share.
    """
    matrix = IncidenceBlock.of_texts(block["text"], width)
    ranks = buffers(responses.sort_by("column_block")["ranks"])[0]
    if len(ranks) != len(matrix.columns):
        raise ValueError("the documents changed while being read")
    sizes = np.bincount(matrix.rows, minlength=len(block))
    is_shared = ranks[matrix.places] > 0
    row_indices = matrix.rows[is_shared]
    col_indices = matrix.places[is_shared]
    shared_counts = np.bincount(row_indices, minlength=len(block))
    sorted_columns = matrix.columns[
        np.sort(
            (row_indices << 40)
            | (ranks[col_indices].astype(np.int64) << 32)
            | col_indices
        )
        & 0xFFFFFFFF
    ]

    ends = np.cumsum(shared_counts)
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    signatures, blocking_keys, columns = ([None] * len(block) for _ in range(3))
    seen = set()
    for row in np.flatnonzero((shared_counts >= min_overlaps) & (sizes > 0)):
        row_columns = sorted_columns[ends[row] - shared_counts[row] : ends[row]]
        signatures[row] = xxhash.xxh3_128_digest(
            sizes[row].tobytes() + row_columns.tobytes()
        )
        if signatures[row] not in seen:
            seen.add(signatures[row])
            columns[row] = row_columns.view(np.int64)
            blocking_keys[row] = (
                (row_columns[-min_overlaps[row] :] * _ODD).view(np.int64).min()
            )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text_key": block["text_key"],
            "size": sizes,
            "shared": shared_counts,
            "twins": pa.array(signatures, pa.binary()),
            "anchor": pa.array(blocking_keys, pa.int64()),
            "columns": pa.array(columns, pa.list_(pa.int64())),
        }
    )


@dataclass(frozen=True)
class SimilarityTile:
    """The product of two row blocks, or of one block with itself. ``linked`` flags each matching pair once."""

    left: pa.Table
    right: pa.Table
    overlaps: np.ndarray
    unions: np.ndarray
    linked: np.ndarray

    @classmethod
    def multiply(cls, rows: pa.Table, threshold: Fraction) -> SimilarityTile:
        """Multiply the rows of ``low_block`` by those of ``high_block`` and apply the similarity threshold."""
        left, right = (
            rows.filter(pc.equal(rows["block"], rows[block_col]))
            for block_col in ("low_block", "high_block")
        )
        overlaps = count_overlaps(
            left["columns"].combine_chunks(), right["columns"].combine_chunks()
        )
        unions = (
            np.add.outer(left["size"].to_numpy(), right["size"].to_numpy()) - overlaps
        )
        is_match = overlaps * threshold.denominator >= unions * threshold.numerator
        is_diagonal = rows["low_block"][0] == rows["high_block"][0]
        return cls(
            left,
            right,
            overlaps,
            unions,
            np.triu(is_match, 1) if is_diagonal else is_match,
        )

    def pairs(self) -> pa.Table:
        """Return the matching pairs with their Jaccard similarity."""
        left_idx, right_idx = np.nonzero(self.linked)
        endpoints = np.sort(
            [
                self.left["node"].to_numpy()[left_idx],
                self.right["node"].to_numpy()[right_idx],
            ],
            axis=0,
        )
        similarity = (
            self.overlaps[left_idx, right_idx] / self.unions[left_idx, right_idx]
        )
        return pa.table(
            {
                "left_class": endpoints[0],
                "right_class": endpoints[1],
                "similarity": similarity,
            }
        )

    def links(self) -> pa.Table:
        """Summarise the pairs per matched node: its number of matching documents and its component's smallest node."""
        left_idx, right_idx = np.nonzero(self.linked)
        nodes, node_indices = np.unique(
            np.concatenate([self.left["node"], self.right["node"]]), return_inverse=True
        )
        src = node_indices[left_idx]
        dst = node_indices[len(self.left) + right_idx]
        link_counts = np.bincount(
            src, self.right["members"].to_numpy()[right_idx], len(nodes)
        )
        link_counts += np.bincount(
            dst, self.left["members"].to_numpy()[left_idx], len(nodes)
        )
        roots = nodes[_find_component_roots(src, dst, len(nodes))]
        return pa.table(
            {"node": nodes, "links": link_counts.astype(np.int64), "root": roots}
        ).filter(link_counts > 0)


def count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute ``left @ right.T`` for two sparse binary matrices, each given as a list of distinct columns per row.

    Outer products of sparse columns are accumulated entry by entry. The few dense columns use BLAS, one panel at a time.
    """
    columns, col_indices = np.unique(
        np.concatenate([left.flatten(), right.flatten()]), return_inverse=True
    )
    csc_matrices = []
    for side, side_indices in zip(
        (left, right), np.split(col_indices, [len(left.flatten())]), strict=True
    ):
        counts = np.bincount(side_indices, minlength=len(columns))
        csc_matrices.append(
            (
                counts_to_segment_ids(side.value_lengths().to_numpy())[
                    np.argsort(side_indices)
                ],
                counts_to_offsets(counts),
                counts,
            )
        )
    (left_rows, left_starts, left_counts), (right_rows, right_starts, right_counts) = (
        csc_matrices
    )
    pair_counts = left_counts * right_counts
    is_dense = pair_counts * _DENSE_ADVANTAGE >= len(left) * len(right)
    overlaps = np.zeros((len(left), len(right)), np.int64)

    sparse_columns = np.flatnonzero((pair_counts > 0) & ~is_dense)
    entry_rows = left_rows[
        ranges(left_starts[sparse_columns], left_counts[sparse_columns])
    ]
    entry_columns = np.repeat(sparse_columns, left_counts[sparse_columns])
    for start in range(0, len(entry_rows), _EXPANDED_ENTRIES):
        batch = slice(start, start + _EXPANDED_ENTRIES)
        fan_out = right_counts[entry_columns[batch]]
        flat_indices = np.repeat(entry_rows[batch] * len(right), fan_out)
        flat_indices += right_rows[ranges(right_starts[entry_columns[batch]], fan_out)]
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )

    dense_columns = np.flatnonzero((pair_counts > 0) & is_dense)
    panel_width = max(1, _PANEL_CELLS // max(len(left), len(right), 1))
    for start in range(0, len(dense_columns), panel_width):
        batch = dense_columns[start : start + panel_width]
        panels = [
            np.zeros((len(side), len(batch)), np.float32) for side in (left, right)
        ]
        for panel, (rows, starts, counts) in zip(panels, csc_matrices, strict=True):
            panel[
                rows[ranges(starts[batch], counts[batch])],
                counts_to_segment_ids(counts[batch]),
            ] = 1
        overlaps += (panels[0] @ panels[1].T).astype(np.int64)
    return overlaps


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's connected component, using union-find with pointer jumping."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
