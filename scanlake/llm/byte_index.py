"""Near-duplicate fingerprint search using an inverted byte index and a count filter.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte
positions. The index maps each (position, byte) to a posting list of fingerprints. Matching bytes
are counted per pair from those lists, and the exact distance is only computed for pairs that reach
the threshold.

A single posting list would hold 1/256 of the corpus, so the index is partitioned into *blocks* of
fingerprints that agree on the bytes selected by a *mask*. The masks guarantee that every
near-duplicate pair shares a block and matches on at least one byte outside that block's mask.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

import numpy as np

from scanlake.llm.arrays import chunk_by_size, sizes_to_offsets, concat_ranges, runs

_FINGERPRINT_BYTES = 8
_COUNTS_PER_PASS = 2**20


def build_block_masks(max_distance: int) -> dict[int, list[int]]:
    """Map each blocking mask to the finer masks that replace it when a block is oversized."""
    if not 0 <= max_distance <= _FINGERPRINT_BYTES - 2:
        raise ValueError(f"max_distance must be between 0 and {_FINGERPRINT_BYTES - 2}")
    max_fixed = _FINGERPRINT_BYTES - max_distance - 1
    groups = np.array_split(
        np.arange(_FINGERPRINT_BYTES), min(max(2 * max_distance, 1), _FINGERPRINT_BYTES)
    )
    masks = {}
    for matching_groups in combinations(groups, len(groups) - max_distance):
        fixed = np.concatenate(matching_groups).tolist()[:max_fixed]
        # By the pigeonhole principle, at least one of any d + 1 extra positions must match.
        extra = [pos for pos in range(_FINGERPRINT_BYTES) if pos not in fixed][
            : max_distance + 1
        ]
        refinements = (
            [[*fixed, pos] for pos in extra] if len(fixed) < max_fixed else [fixed]
        )
        masks[_mask(fixed)] = [_mask(positions) for positions in refinements]
    return masks


def link_within_blocks(
    fingerprints: np.ndarray, masks: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component within its block.

    The input must be sorted by block.
    """
    count = len(fingerprints)
    block_starts, block_sizes = runs(masks, fingerprints & masks)
    is_indexed = (_to_byte_matrix(masks) == 0) & np.repeat(
        block_sizes > 1, block_sizes
    )[:, None]
    min_matches = is_indexed.sum(axis=1) - max_distance

    rows, positions = np.nonzero(is_indexed)
    blocks = np.repeat(block_starts, block_sizes)[rows]
    terms = (blocks * _FINGERPRINT_BYTES + positions) * 256 + _to_byte_matrix(
        fingerprints
    )[rows, positions]
    term_order = np.argsort(terms, kind="stable")
    postings = rows[term_order]
    inverse_order = np.argsort(term_order)
    list_starts, list_sizes = runs(terms[term_order])
    n_successors = (
        np.repeat(list_starts + list_sizes, list_sizes) - np.arange(len(terms)) - 1
    )

    roots = np.arange(count)
    offsets = sizes_to_offsets(is_indexed.sum(axis=1))
    pair_counts = np.bincount(postings, n_successors, count)
    for start, stop in chunk_by_size(pair_counts, _COUNTS_PER_PASS):
        entries = inverse_order[offsets[start] : offsets[stop]]
        left = np.repeat(postings[entries], n_successors[entries])
        right = postings[concat_ranges(entries + 1, n_successors[entries])]
        pairs, match_counts = np.unique(left * count + right, return_counts=True)
        left, right = np.divmod(
            pairs[match_counts >= min_matches[pairs // count]], count
        )
        is_near = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        roots = _union_pairs(roots, left[is_near], right[is_near])
    return roots


def _mask(positions: Iterable[int]) -> int:
    return int(np.uint64(sum(0xFF << 8 * pos for pos in positions)).astype(np.int64))


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.astype("<i8").view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find over the pairs, mapping each item to the minimum of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
