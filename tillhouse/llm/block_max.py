"""Exact nearest neighbour search over sparse unit vectors using a block-max inverted index (Ding and Suel, 2011).

Each term's posting list is split into blocks of consecutive rows, and each block's maximum weight is stored. These
maxima give an upper bound on the cosine similarity between a query and any row in a block. Blocks are scored in
descending order of upper bound, and the search terminates at the first block that cannot improve the current top k.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    ranges,
    find_run_offsets,
)

# Candidates are packed into sortable integers: cosine quantized to 2^-38 (high bits), inverted row index (low bits).
_ROW_BITS = 24
_MAX_ROW_INDEX = 2**_ROW_BITS - 1
_QUANTIZATION_STEPS = 2**38
_MAX_CELLS_PER_BATCH = 2**21


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR format. Row ``i`` is ``bounds[i]:bounds[i + 1]`` of ``terms`` and positive ``weights``."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the selected rows in the given order."""
        sizes = np.diff(self.bounds)[row_indices]
        entry_indices = ranges(self.bounds[row_indices], sizes)
        return SparseRows(
            self.terms[entry_indices],
            self.weights[entry_indices],
            sizes_to_offsets(sizes),
        )


class BlockMaxIndex:
    """An inverted index of unit vectors. Pruning is most effective when similar rows are adjacent."""

    def __init__(self, vectors: SparseRows, n_terms: int, block_size: int = 64) -> None:
        if len(vectors) > _MAX_ROW_INDEX - block_size:
            raise ValueError("too many vectors for one index")
        self._block_size = block_size
        self._n_blocks = len(vectors) // block_size + 1
        blocks, slots = np.divmod(offsets_to_row_indices(vectors.bounds), block_size)
        term_block_ids = vectors.terms.astype(np.int64) * self._n_blocks + blocks
        order = np.argsort(term_block_ids, kind="stable")
        self._slots = slots[order].astype(np.int32)
        self._weights = vectors.weights[order]
        self._postings = sizes_to_offsets(
            np.bincount(term_block_ids, minlength=n_terms * self._n_blocks)
        )
        self._maxima = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._maxima.reshape(-1), term_block_ids, vectors.weights)

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of each query's ``k`` nearest neighbours.

        Ties resolve to the lowest row index. Only vectors that share a term with the query are considered. Results
        with fewer than ``k`` matches are padded with row -1 and similarity 0.
        """
        top_k = np.zeros((len(queries), k), np.int64)
        non_empty = np.flatnonzero(np.diff(queries.bounds))
        batch_ids = (
            queries.bounds[non_empty]
            * (self._n_blocks + self._block_size)
            // _MAX_CELLS_PER_BATCH
        )
        for start, end in pairwise(find_run_offsets(batch_ids)):
            top_k[non_empty[start:end]] = self._search(
                queries.take(non_empty[start:end]), k
            )
        scores = top_k[:, ::-1] >> _ROW_BITS
        return np.where(
            scores > 0, _MAX_ROW_INDEX - (top_k[:, ::-1] & _MAX_ROW_INDEX), -1
        ), np.minimum(scores / _QUANTIZATION_STEPS, 1.0)

    def _search(self, queries: SparseRows, k: int) -> np.ndarray:
        """Return the top ``k`` candidates in ascending order. Each iteration scores one block per active query."""
        upper_bounds = np.add.reduceat(
            self._maxima[queries.terms] * queries.weights[:, None], queries.bounds[:-1]
        )
        top_k = np.zeros((len(queries), k), np.int64)
        active = np.arange(len(queries))
        for blocks in np.argsort(-upper_bounds, axis=1).T:
            upper_bound = upper_bounds[active, blocks[active]]
            active = active[
                (upper_bound > 0)
                & (
                    upper_bound * _QUANTIZATION_STEPS + 1
                    >= top_k[active, 0] >> _ROW_BITS
                )
            ]
            if not len(active):
                break
            candidates = self._score(queries.take(active), blocks[active])
            top_k[active] = np.sort(np.hstack([top_k[active], candidates]), axis=1)[
                :, -k:
            ]
        return top_k

    def _score(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Score each query against every row in its block and return packed candidates."""
        query_indices = offsets_to_row_indices(queries.bounds)
        term_block_ids = (
            queries.terms.astype(np.int64) * self._n_blocks + blocks[query_indices]
        )
        sizes = self._postings[term_block_ids + 1] - self._postings[term_block_ids]
        postings = ranges(self._postings[term_block_ids], sizes)
        score_indices = (
            np.repeat(query_indices * self._block_size, sizes) + self._slots[postings]
        )
        products = np.repeat(queries.weights, sizes) * self._weights[postings]
        similarities = np.bincount(
            score_indices, products, len(queries) * self._block_size
        ).reshape(len(queries), -1)
        row_indices = blocks[:, None] * self._block_size + np.arange(self._block_size)
        return (
            np.rint(similarities * _QUANTIZATION_STEPS).astype(np.int64) << _ROW_BITS
            | _MAX_ROW_INDEX - row_indices
        )
