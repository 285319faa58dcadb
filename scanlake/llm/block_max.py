"""Exact nearest neighbours by dot product, using a block-max inverted index (Ding and Suel, 2011).

The indexed vectors are partitioned into blocks. For each term and block, the index stores the
postings and their maximum weight, which gives an upper bound on the score of any vector in that
block. A search scores blocks in descending order of upper bound and terminates early once no
remaining block can change the top k.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from scanlake.llm.arrays import chunk_by_size, sizes_to_offsets, concat_ranges, runs

BLOCK_SIZE = 32
_INITIAL_BLOCKS_TO_SCORE = 8
_DECIMALS = 12
_CELLS_PER_STEP = 2**15


class BlockMaxIndex(NamedTuple):
    """An inverted index of *cells*, each holding one term's postings in one block.

    Cells are sorted by term, then block.
    """

    term_cells: np.ndarray
    cell_block: np.ndarray
    cell_max: np.ndarray
    cell_postings: np.ndarray
    posting_vector: np.ndarray
    posting_weight: np.ndarray

    @classmethod
    def build(
        cls,
        vector_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
    ):
        """Index positive ``weights``. Pruning works best when similar vectors have nearby IDs."""
        order = np.lexsort((vector_ids, terms))
        vector_ids = vector_ids[order]
        terms = terms[order]
        weights = weights[order]
        starts, _ = runs(terms, vector_ids // BLOCK_SIZE)
        return cls(
            term_cells=np.searchsorted(terms[starts], np.arange(n_terms + 1)),
            cell_block=vector_ids[starts] // BLOCK_SIZE,
            cell_max=np.maximum.reduceat(weights, starts),
            cell_postings=np.append(starts, len(terms)),
            posting_vector=vector_ids,
            posting_weight=weights,
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` vector IDs with positive scores, and their scores. Lower IDs win ties."""
        (top_ids,), (scores,) = self.search_each(
            terms, weights, np.array([len(terms)]), k
        )
        return top_ids[scores > 0], scores[scores > 0]

    def search_each(
        self, terms: np.ndarray, weights: np.ndarray, query_sizes: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run :meth:`search` on concatenated queries, returning one zero-padded row per query."""
        top_ids = np.zeros((len(query_sizes), k), np.int64)
        scores = np.zeros((len(query_sizes), k))
        offsets = sizes_to_offsets(query_sizes)
        n_blocks = int(self.cell_block.max(initial=0)) + 1
        n_cells = self.term_cells[terms + 1] - self.term_cells[terms]
        cells_per_query = np.diff(sizes_to_offsets(n_cells)[offsets])
        for start, stop in chunk_by_size(cells_per_query + n_blocks, _CELLS_PER_STEP):
            chunk = slice(offsets[start], offsets[stop])
            cells = concat_ranges(self.term_cells[terms[chunk]], n_cells[chunk])
            top_ids[start:stop], scores[start:stop] = self._in_waves(
                cells,
                np.repeat(weights[chunk], n_cells[chunk]),
                cells_per_query[start:stop],
                n_blocks,
                k,
            )
        return top_ids, scores

    def _in_waves(
        self,
        cells: np.ndarray,
        weights: np.ndarray,
        cells_per_query: np.ndarray,
        n_blocks: int,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search in rounds, each scoring every query's remaining blocks with the highest bounds."""
        n_queries = len(cells_per_query)
        flat_indices = (
            np.repeat(np.arange(n_queries) * n_blocks, cells_per_query)
            + self.cell_block[cells]
        )
        bounds = np.bincount(
            flat_indices, weights * self.cell_max[cells], n_queries * n_blocks
        )
        bounds = bounds.round(_DECIMALS).reshape(n_queries, n_blocks)

        top_ids = np.zeros((n_queries, k), np.int64)
        scores = np.zeros((n_queries, k))
        round_size = _INITIAL_BLOCKS_TO_SCORE
        while len(active := np.flatnonzero(bounds.any(axis=1))):
            blocks = np.argpartition(bounds[active], -min(round_size, n_blocks))[
                :, -round_size:
            ]
            positions = np.full(bounds.shape, -1)
            positions[active[:, None], blocks] = np.arange(blocks.size).reshape(
                blocks.shape
            )
            selected = np.flatnonzero(
                ((positions >= 0) & (bounds > 0)).take(flat_indices)
            )
            new_scores = self._score(
                cells[selected],
                weights[selected],
                positions.take(flat_indices[selected]),
                blocks.size,
            )
            vector_ids = (
                blocks[:, :, None] * BLOCK_SIZE + np.arange(BLOCK_SIZE)
            ).reshape(len(active), -1)
            top_ids[active], scores[active] = _select_top_k(
                np.hstack([top_ids[active], vector_ids]),
                np.hstack([scores[active], new_scores.reshape(vector_ids.shape)]),
                k,
            )
            bounds[(positions >= 0) | (bounds < scores[:, -1:])] = 0
            round_size *= 4
        return top_ids, scores

    def _score(
        self,
        cells: np.ndarray,
        weights: np.ndarray,
        positions: np.ndarray,
        n_positions: int,
    ) -> np.ndarray:
        """Score all vectors in the selected blocks, given the output position of each cell's block."""
        sizes = self.cell_postings[cells + 1] - self.cell_postings[cells]
        postings = concat_ranges(self.cell_postings[cells], sizes)
        output_indices = (
            np.repeat(positions * BLOCK_SIZE, sizes)
            + self.posting_vector[postings] % BLOCK_SIZE
        )
        products = np.repeat(weights, sizes) * self.posting_weight[postings]
        return np.bincount(output_indices, products, n_positions * BLOCK_SIZE).round(
            _DECIMALS
        )


def _select_top_k(
    vector_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    candidates = np.flatnonzero(scores >= np.partition(scores, -k)[:, [-k]])
    rows = candidates // scores.shape[1]
    candidates = candidates[
        np.lexsort((vector_ids.take(candidates), -scores.take(candidates), rows))
    ]
    top_indices = candidates[runs(rows)[0][:, None] + np.arange(k)]
    return vector_ids.take(top_indices) * (scores.take(top_indices) > 0), scores.take(
        top_indices
    )
