"""Exact nearest neighbours by dot product in a block-max inverted index (Ding and Suel, SIGIR 2011).

The indexed vectors are partitioned into blocks, and every posting list stores its maximum weight per block. This gives
an upper bound on a query's score in a block without reading any postings. Blocks are scored in descending order of
upper bound, until no remaining block can contain a top-k result.
"""

from __future__ import annotations

import numpy as np

from cupel.llm.batches import counts_to_segment_ids, ranges

_FIRST_BLOCKS = 4


class BlockMaxIndex:
    """An index of sparse vectors with positive weights. Pruning works best when similar vectors have adjacent ids."""

    def __init__(
        self,
        sizes: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
        block_size: int = 64,
    ):
        term_order = np.argsort(terms, kind="stable")
        blocks, self._slots = np.divmod(
            counts_to_segment_ids(sizes)[term_order].astype(np.int32), block_size
        )
        self._weights = weights[term_order]
        self._block_size = block_size
        self._block_count = -(-len(sizes) // block_size)

        # A segment is the part of a posting list that falls within one block.
        keys = (terms[term_order].astype(np.int64) << 32) | blocks
        keys, self._segment_starts, self._segment_sizes = np.unique(
            keys, return_index=True, return_counts=True
        )
        self._segment_blocks = keys & 0xFFFFFFFF
        self._segment_maxima = np.maximum.reduceat(self._weights, self._segment_starts)
        self._first_segments = np.searchsorted(keys >> 32, np.arange(term_count + 1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors sharing a term with the query, breaking ties by lowest id.

        Bounds and scores are summed in the same order, so rounding error never makes a score exceed its upper bound.
        """
        first_segments = self._first_segments[terms]
        counts = self._first_segments[terms + 1] - first_segments
        segments = ranges(first_segments, counts)
        query_weights = np.repeat(weights, counts)
        blocks = self._segment_blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self._segment_maxima[segments], self._block_count
        )
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        top_ids = np.zeros(0, np.int64)
        top_scores = np.zeros(0)
        batch_size = _FIRST_BLOCKS
        while len(pending_blocks):
            batch = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            batch_positions = np.full(self._block_count, -1)
            batch_positions[batch] = np.arange(len(batch))
            selected = np.flatnonzero(batch_positions[blocks] >= 0)
            sizes = self._segment_sizes[segments[selected]]
            postings = ranges(self._segment_starts[segments[selected]], sizes)
            score_indices = (
                np.repeat(batch_positions[blocks[selected]] * self._block_size, sizes)
                + self._slots[postings]
            )
            batch_scores = np.bincount(
                score_indices,
                np.repeat(query_weights[selected], sizes) * self._weights[postings],
            )

            candidates = np.flatnonzero(
                batch_scores >= top_scores[-1]
                if len(top_ids) == k
                else batch_scores > 0
            )
            top_ids = np.concatenate(
                [
                    top_ids,
                    batch[candidates // self._block_size] * self._block_size
                    + candidates % self._block_size,
                ]
            )
            top_scores = np.concatenate([top_scores, batch_scores[candidates]])
            order = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[order]
            top_scores = top_scores[order]
            if len(top_ids) == k:
                can_win_tie = (upper_bounds[pending_blocks] == top_scores[-1]) & (
                    pending_blocks * self._block_size < top_ids[-1]
                )
                pending_blocks = pending_blocks[
                    (upper_bounds[pending_blocks] > top_scores[-1]) | can_win_tie
                ]
        return top_ids, top_scores
