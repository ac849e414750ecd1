"""Exact top-k cosine search over sparse vectors with a block-max inverted index."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from quadrat.llm.batches import lengths_to_offsets, concat_ranges

QUERY_BATCH_SIZE = 512


class SparseVectors(NamedTuple):
    """``size`` sparse vectors with positive weights, in COO format sorted by row and term."""

    size: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def take(self, indices: np.ndarray) -> SparseVectors:
        """Return the vectors at ``indices``, in that order."""
        offsets = np.searchsorted(self.rows, np.arange(self.size + 1))
        lengths = np.diff(offsets)[indices]
        entries = concat_ranges(offsets[indices], lengths)
        rows = np.repeat(np.arange(len(indices)), lengths)
        return SparseVectors(
            len(indices), rows, self.terms[entries], self.weights[entries]
        )


class BlockMaxIndex:
    """Inverted index with posting lists split into blocks of ``block_size`` consecutive vectors.

    A block's maximum term weights give an upper bound on the score of every vector in it. A search
    scans blocks by descending upper bound, until no remaining block can reach the k-th best score.
    """

    def __init__(
        self, vectors: SparseVectors, terms: int, block_size: int = 64
    ) -> None:
        self.block_size = block_size
        blocks = vectors.rows // block_size
        self.block_max = np.zeros((vectors.size // block_size + 1, terms))
        np.maximum.at(self.block_max, (blocks, vectors.terms), vectors.weights)
        posting_keys = blocks * terms + vectors.terms
        order = np.argsort(posting_keys, kind="stable")
        self.bounds = lengths_to_offsets(
            np.bincount(posting_keys, minlength=self.block_max.size)
        )
        self.slots = vectors.rows[order] % block_size
        self.weights = vectors.weights[order]

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` vectors for each query.

        Ties are broken by lowest index. Vectors that share no term with the query never match;
        results with fewer than ``k`` matches are padded with index -1 and score 0.
        """
        batches = np.array_split(
            np.arange(queries.size), queries.size // QUERY_BATCH_SIZE + 1
        )
        top_ids, top_scores = zip(
            *(self._search(queries.take(batch), k) for batch in batches)
        )
        return np.vstack(top_ids), np.vstack(top_scores)

    def block_scores(self, queries: SparseVectors, blocks: np.ndarray) -> np.ndarray:
        """Score each query against all vectors in its given block, using that block's postings."""
        posting_keys = blocks[queries.rows] * self.block_max.shape[1] + queries.terms
        lengths = self.bounds[posting_keys + 1] - self.bounds[posting_keys]
        postings = concat_ranges(self.bounds[posting_keys], lengths)
        flat_indices = (
            np.repeat(queries.rows, lengths) * self.block_size + self.slots[postings]
        )
        products = np.repeat(queries.weights, lengths) * self.weights[postings]
        scores = np.bincount(flat_indices, products, queries.size * self.block_size)
        return scores.reshape(-1, self.block_size)

    def _search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        upper_bounds = np.column_stack(
            [
                np.bincount(
                    queries.rows,
                    queries.weights * max_weights[queries.terms],
                    queries.size,
                )
                for max_weights in self.block_max
            ]
        )
        top_ids = np.full((queries.size, k), -1)
        top_scores = np.zeros((queries.size, k))
        active = np.arange(queries.size)
        for next_blocks in np.argsort(-upper_bounds, axis=1).T:
            upper_bound = upper_bounds[active, next_blocks[active]]
            active = active[(upper_bound > 0) & (upper_bound >= top_scores[active, -1])]
            if not len(active):
                break
            blocks = next_blocks[active]
            vector_ids = blocks[:, None] * self.block_size + np.arange(self.block_size)
            candidate_ids = np.hstack([top_ids[active], vector_ids])
            candidate_scores = np.hstack(
                [top_scores[active], self.block_scores(queries.take(active), blocks)]
            )
            top_k = np.lexsort((candidate_ids, -candidate_scores))[:, :k]
            top_ids[active] = np.take_along_axis(candidate_ids, top_k, axis=1)
            top_scores[active] = np.take_along_axis(candidate_scores, top_k, axis=1)
        return top_ids, top_scores
