"""Exact top-k inner product search over a block-max inverted index."""

from __future__ import annotations

import numpy as np

from millrace.llm.arrays import row_indices, concat_ranges, runs
from millrace.llm.sparse import SparseRows

# Approximate number of entries touched per query chunk; may be exceeded by one query's entries.
_MAX_CHUNK_ENTRIES = 1 << 21


class BlockMaxIndex:
    """An index over sparse rows of positive weights, partitioned into blocks of consecutive rows.

    Each term's postings are grouped by block, and each group stores its maximum weight. This gives
    an upper bound on the score of any row in a block, so a query scans blocks in descending bound
    order and stops once none can change its top k. Placing similar rows next to each other tightens
    the bounds, but results are exact regardless of row order.
    """

    def __init__(self, rows: SparseRows, block_rows: int = 64):
        self._block_rows = block_rows
        self._blocks = len(rows) // block_rows + 1
        order = np.argsort(rows.terms, kind="stable")
        blocks, self._slots = np.divmod(row_indices(rows.counts)[order], block_rows)
        self._weights = rows.weights[order]
        keys = rows.terms[order] * self._blocks + blocks
        self._starts, self._lengths = runs(keys)
        self._keys = keys[self._starts]
        self._maxima = np.maximum.reduceat(self._weights, self._starts)

    def _groups(
        self, start_keys: np.ndarray, end_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the posting groups in each key range, and the range index of each group."""
        starts = np.searchsorted(self._keys, start_keys)
        counts = np.searchsorted(self._keys, end_keys) - starts
        return concat_ranges(starts, counts), row_indices(counts)

    def _bounds(self, queries: SparseRows) -> np.ndarray:
        start_keys = queries.terms * self._blocks
        groups, term_idx = self._groups(start_keys, start_keys + self._blocks)
        flat_idx = (
            row_indices(queries.counts)[term_idx] * self._blocks
            + self._keys[groups] % self._blocks
        )
        products = queries.weights[term_idx] * self._maxima[groups]
        return np.bincount(flat_idx, products, len(queries) * self._blocks).reshape(
            -1, self._blocks
        )

    def _scores(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute the inner products between each query and the rows of its assigned block."""
        query_idx = row_indices(queries.counts)
        start_keys = queries.terms * self._blocks + blocks[query_idx]
        groups, term_idx = self._groups(start_keys, start_keys + 1)
        postings = concat_ranges(self._starts[groups], self._lengths[groups])
        term_idx = np.repeat(term_idx, self._lengths[groups])
        flat_idx = query_idx[term_idx] * self._block_rows + self._slots[postings]
        products = queries.weights[term_idx] * self._weights[postings]
        scores = np.bincount(flat_idx, products, len(queries) * self._block_rows)
        return scores.reshape(-1, self._block_rows)

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k rows and scores, best first, breaking ties by lower row index.

        Rows that share no term with a query are excluded; results are padded with row -1, score 0.
        """
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        cumulative_entries = np.cumsum(queries.counts + 1) * max(
            self._blocks, self._block_rows
        )
        for start, length in zip(*runs(cumulative_entries // _MAX_CHUNK_ENTRIES)):
            chunk = np.arange(start, start + length)
            rows[chunk], scores[chunk] = self._search_part(queries.take(chunk), k)
        return rows, scores

    def _search_part(
        self, queries: SparseRows, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        upper_bounds = self._bounds(queries)
        ranked_blocks = np.argsort(-upper_bounds, axis=1, kind="stable")
        best_rows = np.full((len(queries), k), -1)
        best_scores = np.zeros((len(queries), k))
        active = np.arange(len(queries))
        for rank in range(self._blocks):
            bound = upper_bounds[active, ranked_blocks[active, rank]]
            active = active[(bound > 0) & (bound >= best_scores[active, -1])]
            if not len(active):
                break
            blocks = ranked_blocks[active, rank]
            candidate_rows = blocks[:, None] * self._block_rows + np.arange(
                self._block_rows
            )
            rows = np.hstack([best_rows[active], candidate_rows])
            scores = np.hstack(
                [best_scores[active], self._scores(queries.take(active), blocks)]
            )
            top_idx = np.lexsort((rows, -scores))[:, :k]
            best_rows[active] = np.take_along_axis(rows, top_idx, axis=1)
            best_scores[active] = np.take_along_axis(scores, top_idx, axis=1)
        return best_rows, best_scores
