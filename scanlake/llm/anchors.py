"""Minimizer anchors: content-defined keys that match for equal substrings at any position.

A *window* is a fixed-length substring. Its *anchor* (minimizer) is the shorter substring within it
that has the minimum hash, taking the leftmost on ties (Roberts et al., "Reducing storage
requirements for biological sequence comparison", 2004). Adjacent windows usually share an anchor,
and a run of such windows forms a *segment*.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from scanlake.llm.arrays import concat_ranges, runs
from scanlake.llm.suffix_sort import HASH_BASE, compute_powers, compute_prefix_hashes

_WINDOWS_PER_PASS = 2**15
_PASSES_PER_BATCH = 16


class Segments(NamedTuple):
    """Runs of windows that share an anchor. ``lead`` is the anchor's offset from ``start``."""

    key: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    lead: np.ndarray


class AnchorSegmenter:
    """Splits texts into segments for a given window length."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.anchor_length = max(1, length // 3)
        self._powers = compute_powers(HASH_BASE, _WINDOWS_PER_PASS + length)
        self._scales = self._powers[::-1].copy()
        self._places = np.arange(len(self._powers), dtype=np.uint64)
        self._place_bits = np.uint64(2 ** len(self._powers).bit_length() - 1)

    def segments(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Segments]:
        """Yield the segments of concatenated texts in bounded batches. No segment spans two texts."""
        window_counts = np.maximum(np.diff(offsets) - self.length + 1, 0)
        is_window_start = np.ones(len(data), bool)
        is_window_start[
            concat_ranges(
                offsets[:-1] + window_counts, np.diff(offsets) - window_counts
            )
        ] = False
        pass_starts = range(0, len(data) - self.length + 1, _WINDOWS_PER_PASS)
        for first_pass in range(0, len(pass_starts), _PASSES_PER_BATCH):
            parts = [
                self._cut(data, is_window_start, start)
                for start in pass_starts[first_pass : first_pass + _PASSES_PER_BATCH]
            ]
            yield Segments(*map(np.concatenate, zip(*parts)))

    def window_keys(self, windows: np.ndarray) -> np.ndarray:
        """Hash each row of a matrix of full-length windows."""
        return (windows @ self._powers[: self.length]).view(np.int64)

    def _cut(
        self, data: np.ndarray, is_window_start: np.ndarray, start: int
    ) -> Segments:
        text = data[start : start + _WINDOWS_PER_PASS + self.length - 1]
        prefix_hashes = compute_prefix_hashes(text, self._powers)
        hashes = (
            prefix_hashes[self.anchor_length :] - prefix_hashes[: -self.anchor_length]
        )
        hashes *= self._scales[: len(hashes)]

        # Pack each position into the low bits of its hash so the minimum also gives the argmin.
        min_hashes = (hashes & ~self._place_bits) | self._places[: len(hashes)]
        width = 1
        target_width = self.length - self.anchor_length + 1
        while width < target_width:
            step = min(width, target_width - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step

        is_valid = is_window_start[start : start + len(min_hashes)]
        run_starts, sizes = runs(min_hashes, is_valid)
        run_starts, sizes = (
            run_starts[is_valid[run_starts]],
            sizes[is_valid[run_starts]],
        )
        anchors = (min_hashes[run_starts] & self._place_bits).astype(np.int64)
        return Segments(
            hashes[anchors].view(np.int64),
            start + run_starts,
            sizes,
            anchors - run_starts,
        )
