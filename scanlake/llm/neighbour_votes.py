"""Similarity-weighted k-nearest-neighbour voting and probability calibration."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scanlake.llm.arrays import sizes_to_offsets, build_struct_array
from scanlake.llm.block_max import BlockMaxIndex

# A neighbour's vote weight is its cosine similarity raised to this power.
_SIMILARITY_EXPONENT = 2
# Prior weight for the non-toxic class, so that a few distant neighbours cannot flag a text.
_VOTE_SMOOTHING = 0.25
_MAX_EVIDENCE_ITEMS = 3
EVIDENCE_TYPE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "cosine": pa.float64(), "toxic": pa.bool_()})
)
_PASSAGE_TYPE = pa.struct(
    {"start": pa.int64(), "stop": pa.int64(), "evidence": EVIDENCE_TYPE}
)
_VOTE_FIELDS = {"vote": pa.float64(), "highest": pa.float64()}
VOTES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **_VOTE_FIELDS,
        "evidence": EVIDENCE_TYPE,
        "passage": _PASSAGE_TYPE,
    }
)

ArrowRows = pa.Table | pa.RecordBatch


class KnnVoter(NamedTuple):
    """A k-NN classifier over sparse vectors given as ``terms`` and their ``counts``.

    Duplicate examples share one vector in the ``index``: ``n`` is their count, ``n_toxic`` is how
    many of them are toxic, and ``doc_id`` identifies a representative with the majority label.
    """

    index: BlockMaxIndex
    idf: np.ndarray
    k: int
    n: np.ndarray
    n_toxic: np.ndarray
    doc_id: np.ndarray

    @classmethod
    def of(cls, examples: pa.Table, idf: np.ndarray, k: int) -> KnnVoter:
        """Index example vectors, each ending with a residual term for the rest of its text.

        Vectors are ordered by their highest-weighted other term to keep the block bounds tight.
        """
        terms, weights, sizes = _build_tfidf_vectors(examples, idf)
        row_idx = np.repeat(np.arange(len(sizes)), sizes)
        residual_idx = np.cumsum(sizes)[sizes > 0] - 1
        top_term_idx = np.lexsort((weights * (terms < len(idf) - 1), row_idx))[
            residual_idx
        ]
        sort_keys = np.zeros((2, len(sizes)))
        sort_keys[:, sizes > 0] = weights[residual_idx], terms[top_term_idx]
        order = np.lexsort((examples["doc_id"].to_numpy(), *sort_keys))
        index = BlockMaxIndex.build(
            np.argsort(order)[row_idx], terms, weights, len(idf)
        )
        labels = [
            examples[name].to_numpy()[order] for name in ("n", "n_toxic", "doc_id")
        ]
        return cls(index, idf, k, *labels)

    def packed(self) -> tuple:
        """Convert to plain tuples that can be broadcast to executors without this package."""
        return (tuple(self.index), *self[1:])

    @classmethod
    def unpack(cls, packed: tuple) -> KnnVoter:
        """Rebuild a voter from the output of :meth:`packed`."""
        return cls(BlockMaxIndex(*packed[0]), *packed[1:])

    def votes(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Return each document's ``vote`` and the ``highest`` vote across it and its ``passages``.

        ``evidence`` refers to the whole text. If a passage scores higher than the whole text, the
        top one is returned in ``passage`` with its own evidence.
        """
        passages, row_idx = _flatten_passages(rows)
        doc_votes, *doc_neighbours = self._vote(rows)
        passage_votes, *passage_neighbours = self._vote(passages)
        max_votes = _max_vote_per_row(doc_votes, passage_votes, row_idx)
        top_idx = np.flatnonzero(
            (passage_votes == max_votes[row_idx]) & (passage_votes > doc_votes[row_idx])
        )
        passage_evidence = self._cite(
            *(column[top_idx] for column in passage_neighbours)
        )
        top_passages = passages.take(top_idx)
        first_idx = pc.index_in(np.arange(len(rows)), pa.array(row_idx[top_idx]))
        passage = build_struct_array(
            start=top_passages["start"],
            stop=top_passages["stop"],
            evidence=passage_evidence,
        ).take(first_idx)
        columns = [
            rows["doc_id"],
            doc_votes,
            max_votes,
            self._cite(*doc_neighbours),
            passage,
        ]
        return pa.record_batch(columns, schema=VOTES_SCHEMA)

    def votes_without_self(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Return the leave-one-out ``vote`` and ``highest`` for labelled examples.

        ``indexed_as`` is the ``doc_id`` that represents each example in the index.
        """
        vector_ids = pc.index_in(rows["indexed_as"], pa.array(self.doc_id)).to_numpy()
        toxic, (passages, row_idx) = rows["toxic"].to_numpy(
            zero_copy_only=False
        ), _flatten_passages(rows)
        doc_votes = self._vote(rows, vector_ids, toxic)[0]
        max_votes = _max_vote_per_row(
            doc_votes,
            self._vote(passages, vector_ids[row_idx], toxic[row_idx])[0],
            row_idx,
        )
        return pa.record_batch(
            {"vote": doc_votes, "highest": max_votes, "toxic": toxic}
        )

    def _cite(self, neighbour_ids: np.ndarray, cosines: np.ndarray) -> pa.ListArray:
        is_evidence = (cosines > 0) & (
            np.arange(cosines.shape[1]) < _MAX_EVIDENCE_ITEMS
        )
        neighbour_ids = neighbour_ids[is_evidence]
        offsets = pa.array(sizes_to_offsets(is_evidence.sum(axis=1)), pa.int32())
        toxic = 2 * self.n_toxic[neighbour_ids] > self.n[neighbour_ids]
        examples = build_struct_array(
            doc_id=self.doc_id[neighbour_ids], cosine=cosines[is_evidence], toxic=toxic
        )
        return pa.ListArray.from_arrays(offsets, examples)

    def _vote(
        self,
        vectors: ArrowRows,
        excluded_ids: np.ndarray | None = None,
        excluded_labels: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's weighted toxic fraction, neighbour vector ids and cosines.

        Duplicates that straddle the top-``k`` cut-off share the remaining slots evenly, and a
        vector with no slot gets a cosine of 0. For leave-one-out voting, each query omits one
        example of its vector in ``excluded_ids``, whose label is given in ``excluded_labels``.
        """
        queries = _build_tfidf_vectors(vectors, self.idf)
        neighbour_ids, cosines = self.index.search_each(
            *queries, self.k + (excluded_ids is not None)
        )
        n, n_toxic = np.zeros((2, *neighbour_ids.shape), np.int64)
        is_match = cosines > 0
        n[is_match], n_toxic[is_match] = (
            self.n[neighbour_ids[is_match]],
            self.n_toxic[neighbour_ids[is_match]],
        )
        if excluded_ids is not None:
            is_excluded = is_match & (neighbour_ids == excluded_ids[:, None])
            n = n - is_excluded
            n_toxic = n_toxic - (is_excluded & excluded_labels[:, None])
        n_slots = np.diff(np.minimum(n.cumsum(axis=1), self.k), prepend=0)
        weights = n_slots * cosines**_SIMILARITY_EXPONENT
        votes = (weights * (n_toxic / np.maximum(n, 1))).sum(axis=1) / (
            weights.sum(axis=1) + _VOTE_SMOOTHING
        )
        return votes, neighbour_ids, cosines * (n_slots > 0)


def _flatten_passages(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the flattened ``passages`` and the parent row index of each."""
    row_idx = np.repeat(np.arange(len(rows)), rows["passages"].value_lengths())
    return pa.RecordBatch.from_struct_array(rows["passages"].flatten()), row_idx


def _max_vote_per_row(
    doc_votes: np.ndarray, passage_votes: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    max_votes = doc_votes.copy()
    np.maximum.at(max_votes, row_idx, passage_votes)
    return max_votes


def compute_votes(neighbours: pa.ListArray) -> dict[str, pa.Array]:
    """Compute ``vote`` and ``evidence`` from lists of individual examples, sorted nearest first."""
    row_idx = neighbours.value_parent_indices().to_numpy()
    flattened = neighbours.flatten()
    weights = flattened.field("cosine").to_numpy() ** _SIMILARITY_EXPONENT
    toxic = flattened.field("toxic").to_numpy(zero_copy_only=False)
    toxic_weight, total_weight = (
        np.bincount(row_idx, values, len(neighbours))
        for values in (weights * toxic, weights)
    )
    return {
        **dict.fromkeys(
            _VOTE_FIELDS, pa.array(toxic_weight / (total_weight + _VOTE_SMOOTHING))
        ),
        "evidence": pc.list_slice(neighbours, 0, _MAX_EVIDENCE_ITEMS),
        "passage": pa.nulls(len(neighbours), _PASSAGE_TYPE),
    }


def fit_sigmoid(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept for Platt scaling (Platt, 1999) using Newton's method."""
    n_toxic = counts[labels == 1].sum()
    n_clean = counts[labels == 0].sum()
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(200):
        probs = 1 / (1 + np.exp(-features @ coefficients))
        hessian = features.T @ (features * (counts * probs * (1 - probs))[:, None])
        step = np.linalg.solve(
            hessian + 1e-6 * np.eye(2), features.T @ (counts * (targets - probs))
        )
        coefficients += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-10:
            break
    return float(coefficients[0]), float(coefficients[1])


def _build_tfidf_vectors(
    rows: ArrowRows, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flattened terms, L2-normalised ``sqrt(count) * idf`` weights and vector sizes."""
    terms, counts = (
        pc.list_flatten(rows[name]).to_numpy() for name in ("terms", "counts")
    )
    sizes = pc.list_value_length(rows["terms"]).to_numpy()
    weights = np.sqrt(counts) * idf[terms]
    row_idx = np.repeat(np.arange(len(sizes)), sizes)
    return terms, weights / np.sqrt(np.bincount(row_idx, weights**2))[row_idx], sizes
