"""A keyed permutation of ``0 .. size - 1`` that needs no lookup table.

A balanced Feistel network permutes the smallest domain with an even bit width that covers all
values. Out-of-range results are re-encrypted until they fall in range (cycle walking), which takes
fewer than four passes on average (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np

from scanlake.llm.arrays import splitmix64_mix


class FeistelPermutation:
    """A pseudo-random permutation seeded by ``key``. Not cryptographically secure."""

    def __init__(self, size: int, key: str) -> None:
        self.size = size
        self._half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
        self._mask = (np.uint64(1) << self._half) - np.uint64(1)
        self._subkeys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def forward(self, values: np.ndarray) -> np.ndarray:
        """Apply the permutation to each value."""
        return self._walk(values, self._encrypt)

    def backward(self, values: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each value."""
        return self._walk(values, self._decrypt)

    def _walk(
        self, values: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Values must lie between 0 and {self.size - 1}")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = cipher(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half
        right = values & self._mask
        for subkey in self._subkeys:
            left, right = right, left ^ (splitmix64_mix(right ^ subkey) & self._mask)
        return (left << self._half) | right

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half
        right = values & self._mask
        for subkey in self._subkeys[::-1]:
            left, right = right ^ (splitmix64_mix(left ^ subkey) & self._mask), left
        return (left << self._half) | right
