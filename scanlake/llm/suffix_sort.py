"""Suffix mergesort that compares suffixes using polynomial prefix hashes.

Two suffixes are compared by binary searching for their longest common prefix (LCP), with one hash
comparison per probe. The final order is then verified byte by byte, so a hash collision costs time
but never changes the result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from scanlake.llm.arrays import changes, concat_ranges, runs

HASH_BASE = 0x9E3779B97F4A7C15
_PAIRS_PER_BATCH = 2**14

CommonPrefixFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def compute_powers(base: int, count: int) -> np.ndarray:
    """Return ``base`` raised to the powers 1 through ``count``, modulo 2**64."""
    return np.cumprod(np.full(count, base, np.uint64))


def compute_prefix_hashes(data: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Return hashes where element ``i`` sums ``data[j] * powers[j]`` for ``j < i``, mod 2**64."""
    prefix_hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_hashes[1:])
    return prefix_hashes


class HashedText:
    """A byte array with prefix hashes for constant-time substring equality checks."""

    def __init__(self, data: np.ndarray, base: int = HASH_BASE) -> None:
        self._data = data
        self._powers = compute_powers(base, len(data) + 1)
        self._prefixes = compute_prefix_hashes(data, self._powers)

    def sort_suffixes(
        self, starts: np.ndarray, lengths: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Stably sort the suffixes at ``starts``, truncated to ``lengths``, within each bucket.

        A bucket is a run of equal values in ``buckets``. Returns the suffix array, as indices into
        ``starts``, and a boolean mask of the entries that equal their predecessor.
        """
        non_first_idx = np.flatnonzero(~changes(buckets))
        is_duplicate = np.zeros(len(starts), bool)
        if not len(non_first_idx):
            return np.arange(len(starts)), is_duplicate
        padded = np.concatenate([self._data, np.zeros(lengths.max() + 1, np.uint8)])
        bytewise_lcp = _make_bytewise_lcp(padded, int(lengths.max()))

        def compare(
            left: np.ndarray, right: np.ndarray, lcp_fn: CommonPrefixFn
        ) -> np.ndarray:
            left_starts = starts[left]
            right_starts = starts[right]
            limit = np.minimum(lengths[left], lengths[right])
            lcp = lcp_fn(left_starts, right_starts, limit)
            byte_diff = (
                padded[left_starts + lcp].astype(np.int16) - padded[right_starts + lcp]
            )
            return np.where(lcp == limit, lengths[left] - lengths[right], byte_diff)

        for lcp_fn in (self.common_extension, bytewise_lcp):
            order = _mergesort(buckets, lambda a, b, fn=lcp_fn: compare(a, b, fn) < 0)
            previous = order[non_first_idx - 1]
            current = order[non_first_idx]
            comparisons = compare(previous, current, bytewise_lcp)
            if np.all((comparisons < 0) | ((comparisons == 0) & (previous < current))):
                break
        is_duplicate[non_first_idx] = comparisons == 0
        return order, is_duplicate

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the hash-based LCP length for each pair of positions, capped at ``limit``."""
        lcp = limit.copy()
        mismatched = np.flatnonzero(~self._agreement(left, right)(limit))
        if len(mismatched):
            hashes_match = self._agreement(left[mismatched], right[mismatched])
            upper_bound = limit[mismatched] - 1
            lower_bound = np.zeros_like(upper_bound)
            for bit in reversed(range(int(upper_bound.max()).bit_length())):
                probe = np.minimum(lower_bound + (1 << bit), upper_bound)
                np.copyto(lower_bound, probe, where=hashes_match(probe))
            lcp[mismatched] = lower_bound
        return lcp

    def _agreement(
        self, left: np.ndarray, right: np.ndarray
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a predicate testing whether the ``n`` bytes at both positions have equal hashes.

        Cross-multiplying by the powers aligns the hashes of the two positions.
        """
        prefixes = self._prefixes
        left_powers = self._powers[left]
        right_powers = self._powers[right]
        start_diff = prefixes[left] * right_powers - prefixes[right] * left_powers
        return (
            lambda n: prefixes[left + n] * right_powers
            - prefixes[right + n] * left_powers
            == start_diff
        )


def _make_bytewise_lcp(padded: np.ndarray, width: int) -> CommonPrefixFn:
    windows = sliding_window_view(padded, width + 1)

    def compute_lcp(
        left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        lcp = np.empty_like(limit)
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            chunk = slice(start, start + _PAIRS_PER_BATCH)
            is_mismatch = windows[left[chunk]] != windows[right[chunk]]
            is_mismatch[:, -1] = True
            lcp[chunk] = is_mismatch.argmax(axis=1)
        return np.minimum(lcp, limit)

    return compute_lcp


def _mergesort(buckets: np.ndarray, less_than: Callable[..., np.ndarray]) -> np.ndarray:
    """Sort each bucket with a bottom-up mergesort, vectorised across all merges of one width."""
    order = np.arange(len(buckets))
    bucket_starts, sizes = runs(buckets)
    width = 1
    while (unsorted := sizes > width).any():
        bucket_starts = bucket_starts[unsorted]
        sizes = sizes[unsorted]
        n_merges = (sizes + width - 1) // (2 * width)
        low = (
            np.repeat(bucket_starts, n_merges) + concat_ranges(0, n_merges) * 2 * width
        )
        middle = low + width
        high = np.minimum(middle + width, np.repeat(bucket_starts + sizes, n_merges))
        needs_merge = less_than(order[middle], order[middle - 1])
        _merge_runs(
            order, low[needs_merge], middle[needs_merge], high[needs_merge], less_than
        )
        width *= 2
    return order


def _merge_runs(
    order: np.ndarray,
    low: np.ndarray,
    middle: np.ndarray,
    high: np.ndarray,
    less_than: Callable[..., np.ndarray],
) -> None:
    """Merge run pairs in place: binary search places right items, and left items fill the gaps."""
    right_positions = concat_ranges(middle, high - middle)
    left_items = order[concat_ranges(low, middle - low)]
    right_items = order[right_positions]
    lower_bound = np.repeat(low, high - middle)
    upper_bound = np.repeat(middle, high - middle)
    rank = right_positions - upper_bound
    upper_bound[rank == 0] -= 1
    while len(active := np.flatnonzero(lower_bound < upper_bound)):
        probe = (lower_bound[active] + upper_bound[active]) // 2
        is_less = less_than(right_items[active], order[probe])
        upper_bound[active[is_less]] = probe[is_less]
        lower_bound[active[~is_less]] = probe[~is_less] + 1
    # Insertion points only decrease after a hash collision; the result must still be a permutation.
    target_positions = np.maximum.accumulate(lower_bound) + rank
    is_free = np.zeros(len(order), bool)
    is_free[concat_ranges(low, high - low)] = True
    is_free[target_positions] = False
    order[is_free], order[target_positions] = left_items, right_items
