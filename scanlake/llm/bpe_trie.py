"""Batch byte-pair encoding of words by depth-first traversal of their trie.

A string's encoding is the encoding of a shorter prefix plus one *last token*: the unique token that
is a suffix of the string and is compatible with the last token of that prefix, meaning that BPE
would leave the pair unchanged (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
One token per trie node therefore describes the encodings of all prefixes, and a common prefix is
only encoded once.

Words are strings of *symbols*: ``chr(byte)``, or ``chr(256 + byte)`` for the last byte of a word
if the vocabulary uses an end-of-word marker.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby

_TERMINAL_KEY = ""
_MAX_CACHED_PAIRS = 2**18


class TrieEncoder:
    """Encodes words with a trie, given vocabulary ``ids`` and ``merges`` in priority order."""

    def __init__(
        self, ids: Mapping[str, int], merges: Sequence[tuple[str, str]]
    ) -> None:
        self._n_ids = max(ids.values()) + 1
        self._n_merges = len(merges)
        self._merge_rank: dict[int, int] = {}
        # The (rank, left, right) of the merge that produces each token; base symbols have rank -1.
        self._origin = [(-1, token, token) for token in range(self._n_ids)]
        # Reachable tokens: base symbols first, then merged tokens in rank order.
        self.tokens = {text: token for text, token in ids.items() if len(text) == 1}
        for rank, (left, right) in enumerate(merges):
            self._add_merge(rank, left, right, ids[left + right])
        # Aho-Corasick automaton states, each mapped to the tokens that end there (computed lazily).
        self._endings: dict[str, tuple | None] = dict.fromkeys(
            text[:size] for text in self.tokens for size in range(1, len(text) + 1)
        )
        self._neighbours: dict[int, bool] = {}

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each distinct non-empty word with its token ids, building one subtree at a time."""
        for _, subtree_words in groupby(
            sorted(filter(None, words)), key=lambda word: word[0]
        ):
            if len(self._neighbours) > _MAX_CACHED_PAIRS:
                self._neighbours.clear()
            yield from self._walk(_build_trie(subtree_words))

    def _add_merge(self, rank: int, left: str, right: str, token: int) -> None:
        """Register a merge, unless earlier merges prevent its tokens from ever being adjacent."""
        if left in self.tokens and right in self.tokens:
            pair = self.tokens[left], self.tokens[right]
            if self._stay_apart(*pair):
                self._merge_rank[pair[0] * self._n_ids + pair[1]] = rank
                self._origin[token], self.tokens[left + right] = (rank, *pair), token

    def _walk(self, trie: dict) -> Iterator[tuple[str, list[int]]]:
        suffix_tokens = self._endings
        pair_cache = self._neighbours
        n_ids = self._n_ids
        # For each prefix of the current path: its last token and a backpointer to the prior prefix.
        path = [(0, 0)]
        stack = [(trie, "", 0)]
        while stack:
            node, state, depth = stack.pop()
            if depth:
                while state not in suffix_tokens:
                    state = state[1:]
                del path[depth:]
                for size, token in suffix_tokens[state] or self._tokens_ending(state):
                    if size == depth:
                        break
                    prev = path[depth - size][0]
                    compatible = pair_cache.get(prev * n_ids + token)
                    if compatible is None:
                        compatible = pair_cache[prev * n_ids + token] = (
                            self._stay_apart(prev, token)
                        )
                    if compatible:
                        break
                path.append((token, depth - size))
            for symbol, child in node.items():
                if symbol == _TERMINAL_KEY:
                    yield child, _backtrack_ids(path)
                else:
                    stack.append((child, state + symbol, depth + 1))

    def _tokens_ending(self, state: str) -> tuple[tuple[int, int], ...]:
        suffixes = (state[start:] for start in range(len(state)))
        matches = tuple(
            (len(text), self.tokens[text]) for text in suffixes if text in self.tokens
        )
        self._endings[state] = matches
        return matches

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to the same two tokens.

        Undoes their merges in reverse order, checking for a merge across the token boundary that
        would have been applied earlier. Merges of equal rank are applied left to right.
        """
        rank_limit = self._n_merges
        while (
            self._merge_rank.get(left * self._n_ids + right, rank_limit) >= rank_limit
        ):
            left_rank, _, left_edge = self._origin[left]
            right_rank, right_edge, _ = self._origin[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_edge
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_edge
            else:
                return True
        return False


def _build_trie(words: Iterable[str]) -> dict:
    root: dict = {}
    for word in words:
        node = root
        for symbol in word:
            node = node.get(symbol) or node.setdefault(symbol, {})
        node[_TERMINAL_KEY] = word
    return root


def _backtrack_ids(path: list[tuple[int, int]]) -> list[int]:
    ids, depth = [], len(path) - 1
    while depth:
        token, depth = path[depth]
        ids.append(token)
    ids.reverse()
    return ids
