"""An inverted index over a block of examples, for batched top-k cosine similarity search.

Frequent terms are scored by dense matrix multiplication and all others through posting lists. The
multiplication runs in single precision and is only used to prune pairs, with a margin for its
worst-case rounding error. Every returned similarity is computed in double precision over all terms.

Each posting list is split into *bundles* of examples with the same term frequency. Bundles have a
fixed width, so each is read in a single gather and one multiplication covers all its examples.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scanlake.llm.arrays import (
    chunk_by_size,
    find_in_sorted,
    sizes_to_offsets,
    concat_ranges,
    runs,
)

DECIMALS = 12
# A term shared by this fraction of all pairs is cheaper in a dense matrix than in posting lists.
_DENSE_MIN_FREQUENCY = 1 / 128
_MAX_DENSE_TERMS = 2**13
_MAX_DENSE_CELLS = 2**23
# The cost of fetching a term's row for the matrix multiplication, measured in additional texts.
_ROW_COST = 16
_BUNDLE_SIZE = 8
_PRODUCTS_PER_STEP = 2**17
_LABEL_COLUMNS = ("doc_id", "toxic", "example")


class Postings(NamedTuple):
    """The ``weight`` of each ``term`` in each ``text``, as parallel arrays sorted by text."""

    text: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def where(self, mask: np.ndarray) -> Postings:
        """Filter the postings by a boolean ``mask``."""
        indices = np.flatnonzero(mask)
        return Postings(*(column.take(indices) for column in self))

    def bounds(self, n_texts: int) -> np.ndarray:
        """Return the start offset of each text's postings, followed by the total count."""
        return np.searchsorted(self.text, np.arange(n_texts + 1, dtype=self.text.dtype))


def pack_block(examples: pa.RecordBatch, ids: np.ndarray, idf: np.ndarray) -> bytes:
    """Build and serialize an inverted index from the examples' ``terms`` and ``counts``.

    The values of ``terms`` are indices into ``ids`` and ``idf``.
    """
    term, count = (examples[name].flatten().to_numpy() for name in ("terms", "counts"))
    indices = np.arange(
        len(examples) + _BUNDLE_SIZE,
        dtype=np.min_scalar_type(len(examples) + _BUNDLE_SIZE),
    )
    example_idx = np.repeat(indices[:-_BUNDLE_SIZE], examples["terms"].value_lengths())
    norm = np.sqrt(np.bincount(example_idx, count * (idf**2)[term], len(examples)))
    terms_by_frequency = np.argsort(
        -np.bincount(term, minlength=len(ids)), kind="stable"
    )
    rank = np.argsort(terms_by_frequency).astype(np.int32)
    order = np.argsort(rank[term].astype(np.int64) << 32 | count)
    term = rank[term[order]]
    count = count.astype(np.min_scalar_type(count.max(initial=0)))[order]
    example_idx = example_idx[order]
    del order

    starts, sizes = runs(term, count)
    n_bundles = -(-sizes // _BUNDLE_SIZE)
    # Pad unused bundle slots with indices past the last example.
    bundles = np.tile(indices[-_BUNDLE_SIZE:], n_bundles.sum())
    bundles[concat_ranges(sizes_to_offsets(n_bundles)[:-1] * _BUNDLE_SIZE, sizes)] = (
        example_idx
    )
    buffer = io.BytesIO()
    np.savez(
        buffer,
        ids=np.sort(ids),
        ranks=rank[np.argsort(ids)],
        sizes=np.bincount(term[starts], n_bundles, len(ids) + 1).astype(
            example_idx.dtype
        ),
        bundles=bundles.reshape(-1, _BUNDLE_SIZE),
        count=np.repeat(count[starts], n_bundles),
        norm=np.where(norm > 0, norm, 1.0),
        **{
            name: examples[name].to_numpy(zero_copy_only=False)
            for name in _LABEL_COLUMNS
        },
    )
    return buffer.getvalue()


class ExampleBlock:
    """A searchable index loaded from :func:`pack_block` output. Terms rank most frequent first."""

    def __init__(self, packed: bytes) -> None:
        arrays = np.load(io.BytesIO(packed))
        self.ids = arrays["ids"]
        self.ranks = arrays["ranks"]
        self.norm = arrays["norm"]
        self.labels = [arrays[name] for name in _LABEL_COLUMNS]
        self.bundles = arrays["bundles"]
        self.sizes = arrays["sizes"]
        count = arrays["count"]
        self.starts = sizes_to_offsets(self.sizes)
        self.roots = np.sqrt(count, dtype=float)

        self.width = len(self) + _BUNDLE_SIZE
        n_dense = min(len(self.ids), _MAX_DENSE_TERMS, _MAX_DENSE_CELLS // self.width)
        self.counts = np.zeros((self.width, n_dense), count.dtype)
        self.matrix = np.zeros((n_dense, self.width), np.float32)
        term = np.repeat(np.arange(n_dense), self.sizes[:n_dense])
        sqrt_counts = self.roots[: len(term)].astype(np.float32)
        for column in self.bundles[: len(term)].T:
            example_idx = column.astype(np.intp)
            self.counts.reshape(-1)[example_idx * n_dense + term] = count[: len(term)]
            self.matrix.reshape(-1)[term * self.width + example_idx] = sqrt_counts

    def __len__(self) -> int:
        return len(self.norm)

    def ranks_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the rank of each term, or one past the last rank if no example contains it."""
        return np.append(self.ranks, np.int32(len(self.ids)))[
            find_in_sorted(self.ids, ids)
        ]

    def contenders(
        self, texts: Postings, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, example index and cosine similarity of each candidate pair.

        Terms in ``texts`` must be given by rank. The candidates include every pair that reaches
        its text's threshold in ``min_scores`` and is in that text's top ``k`` for this block,
        including ties.
        """
        dense_terms = self._dense_terms(texts.term, len(min_scores))
        term_to_column = np.full(len(self.matrix) + 1, -1, np.int16)
        term_to_column[dense_terms] = np.arange(len(dense_terms))
        is_dense = term_to_column.take(texts.term, mode="clip") >= 0
        dense = texts.where(is_dense)
        sparse = texts.where(~is_dense & (texts.term < len(self.ids)))
        query_matrix = np.zeros((len(min_scores), len(dense_terms)), np.float32)
        flat_idx = dense.text.astype(np.int64) * len(dense_terms) + term_to_column.take(
            dense.term
        )
        query_matrix.reshape(-1)[flat_idx] = dense.weight.astype(np.float32)
        approx_dots = query_matrix @ self.matrix.take(dense_terms, axis=0)

        # Products are non-negative, so each rounding adds a relative error of at most 2**-24.
        # Double that to cover both sides of a comparison, and again for higher-order error terms.
        error_factor = 1 - (len(dense_terms) + 3) * 2.0**-22
        tolerance = 10.0**-DECIMALS
        cutoffs = (min_scores - tolerance / 2) * error_factor
        candidates = [np.empty(0, np.int64)]
        scores = [np.empty(0)]
        for start, cosines in self._with_lists(approx_dots, sparse):
            rows = np.flatnonzero(
                cosines.max(axis=1) >= cutoffs[start : start + len(cosines)]
            )
            for row in rows.tolist():
                example_idx = np.flatnonzero(cosines[row] >= cutoffs[start + row])
                row_scores = cosines[row].take(example_idx)
                if len(example_idx) > k:
                    near_top_k = (
                        row_scores
                        >= (np.partition(row_scores, -k)[-k] - tolerance) * error_factor
                    )
                    example_idx = example_idx[near_top_k]
                    row_scores = row_scores[near_top_k]
                candidates.append((start + row) * self.width + example_idx)
                scores.append(row_scores)
        flat_idx = np.concatenate(candidates)
        text_idx, example_idx = np.divmod(flat_idx, self.width)
        cosines = (
            np.concatenate(scores) - approx_dots.take(flat_idx) / self.norm[example_idx]
        )
        cosines += self._exact_sums(
            dense, dense.bounds(len(min_scores)), text_idx, example_idx
        )
        return text_idx, example_idx, cosines.round(DECIMALS)

    def _dense_terms(self, terms: np.ndarray, n_texts: int) -> np.ndarray:
        """Return the terms frequent enough in both texts and examples to favor dense scoring."""
        n_dense = len(self.matrix)
        doc_freq = np.bincount(np.minimum(terms, n_dense), minlength=n_dense)[:n_dense]
        sparse_cost = doc_freq * self.sizes[:n_dense] * _BUNDLE_SIZE
        return np.flatnonzero(
            sparse_cost > (n_texts + _ROW_COST) * len(self) * _DENSE_MIN_FREQUENCY
        )

    def _with_lists(
        self, approx_dots: np.ndarray, sparse: Postings
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Add the sparse terms' scores and divide by the norms, in cache-sized chunks of rows."""
        sizes = self.sizes.take(sparse.term).astype(np.int64)
        offsets = sparse.bounds(len(approx_dots))
        bundle_offsets = sizes_to_offsets(sizes)
        shifts = self.starts.take(sparse.term) - bundle_offsets[:-1]
        row_offsets = bundle_offsets[offsets]
        inverse_norm = np.append(1 / self.norm, np.zeros(_BUNDLE_SIZE))
        for start, stop in chunk_by_size(
            np.diff(row_offsets) + self.width, _PRODUCTS_PER_STEP
        ):
            chunk = slice(offsets[start], offsets[stop])
            sums = approx_dots[start:stop].astype(float)
            bundle_idx = np.repeat(shifts[chunk], sizes[chunk])
            bundle_idx += np.arange(row_offsets[start], row_offsets[stop])
            bundles = self.bundles.take(bundle_idx, axis=0)
            products = self.roots.take(bundle_idx)
            products *= np.repeat(sparse.weight[chunk], sizes[chunk])
            local_offsets = (
                row_offsets[start : stop + 1] - row_offsets[start]
            ).tolist()
            for row, row_start, row_stop in zip(sums, local_offsets, local_offsets[1:]):
                example_idx = bundles[row_start:row_stop].ravel().astype(np.intp)
                np.add.at(
                    row, example_idx, products[row_start:row_stop].repeat(_BUNDLE_SIZE)
                )
            yield start, np.multiply(sums, inverse_norm, out=sums)[:, : len(self)]

    def _exact_sums(
        self,
        dense: Postings,
        offsets: np.ndarray,
        text_idx: np.ndarray,
        example_idx: np.ndarray,
    ) -> np.ndarray:
        sums = np.zeros(len(text_idx))
        all_sizes = np.diff(offsets)[text_idx]
        row_offsets = example_idx * len(self.matrix)
        for start, stop in chunk_by_size(all_sizes, _PRODUCTS_PER_STEP):
            sizes = all_sizes[start:stop]
            posting_idx = concat_ranges(offsets[text_idx[start:stop]], sizes)
            flat_idx = np.repeat(row_offsets[start:stop], sizes) + dense.term.take(
                posting_idx
            )
            products = np.sqrt(
                self.counts.take(flat_idx), dtype=float
            ) * dense.weight.take(posting_idx)
            segment_starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
            sums[start:stop][sizes > 0] = np.add.reduceat(products, segment_starts)
        return sums / self.norm[example_idx]
