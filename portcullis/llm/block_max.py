"""Exact nearest neighbour search on sparse vectors with a block-max index (Ding and Suel, 2011)."""

from dataclasses import dataclass

import numpy as np

from portcullis.llm.batches import offsets_to_segment_ids, concat_ranges

_INITIAL_BLOCK_BATCH_SIZE = 4


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: row i has ascending ``terms[bounds[i]:bounds[i + 1]]``, with positive weights."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def unit_vectors(self, term_weights: np.ndarray) -> tuple["SparseRows", np.ndarray]:
        """Return the term-weighted, L2-normalized rows and their pre-normalization squared norms.

        Terms with zero weight are dropped.
        """
        nonzero = np.flatnonzero(term_weights[self.terms] > 0)
        terms = self.terms[nonzero]
        row_ids = offsets_to_segment_ids(self.bounds)[nonzero]
        weights = self.weights[nonzero] * term_weights[terms]
        squared_norms = np.bincount(row_ids, weights**2, len(self))
        offsets = np.searchsorted(nonzero, self.bounds)
        return (
            SparseRows(terms, weights / np.sqrt(squared_norms[row_ids]), offsets),
            squared_norms,
        )

    def take(self, row_ids: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        lengths = np.diff(self.bounds)[row_ids]
        indices = concat_ranges(self.bounds[row_ids], lengths)
        return SparseRows(
            self.terms[indices], self.weights[indices], np.append(0, lengths.cumsum())
        )


class BlockMaxIndex:
    """Inverted index with posting lists split into row blocks, each storing its maximum weight.

    Summed over the query terms, these maxima give an upper bound on every row score in a block.
    Search scores blocks by descending upper bound and prunes those that cannot reach the top k.
    """

    def __init__(self, vectors: SparseRows, n_terms: int, block_rows: int = 32) -> None:
        row_ids = offsets_to_segment_ids(vectors.bounds)
        order = np.lexsort((row_ids, vectors.terms))
        self._n_blocks = len(vectors) // block_rows + 1
        self._rows = row_ids[order]
        self._weights = vectors.weights[order]

        # Each entry covers the postings of one (term, block) pair.
        keys = (
            vectors.terms[order].astype(np.int64) * self._n_blocks
            + self._rows // block_rows
        )
        keys, self._starts, self._lengths = np.unique(
            keys, return_index=True, return_counts=True
        )
        self._blocks = keys % self._n_blocks
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._term_bounds = np.searchsorted(
            keys // self._n_blocks, np.arange(n_terms + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the top k row IDs and scores by positive dot product. Ties go to the lower ID."""
        n_entries = self._term_bounds[terms + 1] - self._term_bounds[terms]
        entries = concat_ranges(self._term_bounds[terms], n_entries)
        query_weights = weights.repeat(n_entries)
        blocks = self._blocks[entries]
        upper_bounds = np.bincount(
            blocks, query_weights * self._maxima[entries], self._n_blocks
        )
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        row_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = _INITIAL_BLOCK_BATCH_SIZE
        while len(pending_blocks):
            block_mask = np.zeros(self._n_blocks, bool)
            block_mask[pending_blocks[:batch_size]] = True
            entry_mask = block_mask[blocks]
            new_ids, new_scores = self._score(
                entries[entry_mask], query_weights[entry_mask]
            )
            row_ids = np.concatenate([row_ids, new_ids])
            scores = np.concatenate([scores, new_scores])
            top_k = np.lexsort((row_ids, -scores))[:k]
            row_ids, scores = row_ids[top_k], scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(row_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
        return row_ids, scores

    def _score(
        self, entries: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._lengths[entries]
        postings = concat_ranges(self._starts[entries], lengths)
        products = query_weights.repeat(lengths) * self._weights[postings]
        scores = np.bincount(self._rows[postings], products)
        row_ids = np.flatnonzero(scores > 0)
        return row_ids, scores[row_ids]
