"""BPE encoder backed by tiktoken's compiled merge loop.

Produces the same encodings as :mod:`~scanlake.llm.bpe_trie`. It shares no work between words, but
is faster when most words are short and have not been seen before.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import tiktoken

from scanlake.llm.bpe_trie import TrieEncoder

# Words with an end-of-word marker never contain a space, so a trailing space can encode the marker.
_WORD_END_TO_SPACE = [chr(byte) + suffix for suffix in ("", " ") for byte in range(256)]


class RankEncoder:
    """Encodes words with tiktoken, given vocabulary ``ids`` and ``merges`` in priority order."""

    def __init__(
        self, ids: Mapping[str, int], merges: Sequence[tuple[str, str]]
    ) -> None:
        tokens = TrieEncoder(ids, merges).tokens
        ranks = {_symbols_to_bytes(text): rank for rank, text in enumerate(tokens)}
        self._ids = np.array(list(tokens.values()))
        self._ends_word = np.array([text[-1] > "\xff" for text in tokens])
        self._marks_ends = self._ends_word.any()
        word_pattern = "[^ ]+ " if self._marks_ends else "(?s).+"
        self._merger = tiktoken.Encoding(
            "words", pat_str=word_pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Return an iterator of ``(word, token_ids)`` for the non-empty words."""
        words = list(filter(None, words))
        if not self._marks_ends:
            to_ranks = self._merger.encode_ordinary
            return (
                (word, self._ids[to_ranks(_symbols_to_bytes(word).decode())].tolist())
                for word in words
            )
        ranks = self._merger.encode_to_numpy(_symbols_to_bytes("".join(words)).decode())
        ids = self._ids[ranks].tolist()
        ends = (np.flatnonzero(self._ends_word[ranks]) + 1).tolist()
        return zip(
            words, map(ids.__getitem__, map(slice, [0, *ends], ends)), strict=True
        )


def _symbols_to_bytes(symbols: str) -> bytes:
    return symbols.translate(_WORD_END_TO_SPACE).encode("latin-1")
