"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Each n-gram is represented as a row of code points. A model stores only their 64-bit hashes, in
sorted arrays for binary search.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from numpy.lib.stride_tricks import sliding_window_view

from scanlake.llm.arrays import find_in_sorted, sizes_to_offsets, runs, splitmix64_mix

_SPACE_CODE_POINT = ord(" ")
_LETTER_PATTERN = regex.compile(r"\p{L}")
_WORD_CHAR_PATTERN = regex.compile(r"[\p{L}\p{M}]")
_NGRAMS_PER_BATCH = 2**20


class CharNgramModel(NamedTuple):
    """Discounted n-gram probabilities (``shares``) and context backoff weights (``backoffs``).

    P(char | context) is the discounted probability plus the backoff weight times the probability
    of the n-gram without its first character. All orders share the same two sorted tables.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


class NgramBatch(NamedTuple):
    """Dictionary-encoded n-grams in text order.

    For each occurrence, ``which`` indexes into ``distinct`` and ``text`` is its source text index.
    """

    distinct: np.ndarray
    which: np.ndarray
    text: np.ndarray


def extract_ngrams(texts: pa.Array, order: int) -> Iterator[NgramBatch]:
    """Yield all n-grams of the UTF-8 texts in batches of bounded size.

    Texts are lower-cased and padded with spaces, and each run of characters other than letters and
    combining marks is collapsed to one space. A text without any letters has no n-grams.
    """
    strings = [text.decode(errors="replace") for text in texts.to_pylist()]
    strings = [
        f"{text.lower()} " if _LETTER_PATTERN.search(text) else " " for text in strings
    ]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    alphabet = np.flatnonzero(np.bincount(code_points))
    char_map = np.full(alphabet[-1] + 1, _SPACE_CODE_POINT, np.uint32)
    char_map[alphabet] = [
        code if _WORD_CHAR_PATTERN.match(chr(code)) else _SPACE_CODE_POINT
        for code in alphabet
    ]
    symbols = char_map[code_points]

    offsets = sizes_to_offsets(np.array([len(text) for text in strings]))
    keep_mask = symbols != _SPACE_CODE_POINT
    keep_mask[1:] |= keep_mask[:-1].copy()
    sizes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    padded = np.insert(
        symbols[keep_mask],
        np.repeat(sizes_to_offsets(sizes)[:-1], order - 1),
        _SPACE_CODE_POINT,
    )
    text_idx = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    for start in range(0, len(text_idx), _NGRAMS_PER_BATCH):
        batch_text_idx = text_idx[start : start + _NGRAMS_PER_BATCH]
        positions = (
            start + np.arange(len(batch_text_idx)) + batch_text_idx * (order - 1)
        )
        windows = sliding_window_view(
            padded[positions[0] : positions[-1] + order], order
        )
        positions -= positions[0]
        encoded = pa.array(hash_rows(windows)[positions]).dictionary_encode()
        ngram_idx = encoded.indices.to_numpy()
        distinct_positions = np.empty(len(encoded.dictionary), np.int64)
        distinct_positions[ngram_idx] = positions
        yield NgramBatch(windows[distinct_positions], ngram_idx, batch_text_idx)


def hash_rows(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row; rows of different lengths hash differently."""
    hashes = np.zeros(len(ngrams), np.uint64)
    multipliers = splitmix64_mix(
        np.arange(1, ngrams.shape[1] + 1, dtype=np.uint64)
    ) | np.uint64(1)
    for column, multiplier in zip(ngrams.T, multipliers):
        hashes += column * multiplier
    return hashes


def fit_kneser_ney(ngrams: np.ndarray, counts: np.ndarray) -> CharNgramModel:
    """Fit a model from the distinct highest-order n-grams and their counts.

    Lower orders use continuation counts: the number of distinct characters preceding the n-gram.
    """
    levels = []
    while ngrams.shape[1]:
        n_singletons = np.sum(counts == 1)
        n_doubletons = np.sum(counts == 2)
        discount = np.clip(
            n_singletons / max(n_singletons + 2 * n_doubletons, 1), 0.1, 0.9
        )
        contexts, context_idx, n_successors = np.unique(
            hash_rows(ngrams[:, :-1]), return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts)
        discounted_probs = (counts - discount) / totals[context_idx]
        levels.append(
            (
                hash_rows(ngrams),
                discounted_probs,
                contexts,
                discount * n_successors / totals,
            )
        )
        _, first_idx, counts = np.unique(
            hash_rows(ngrams[:, 1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[first_idx, 1:]
    keys, discounted_probs, contexts, backoffs = map(np.concatenate, zip(*levels))
    key_order = np.argsort(keys)
    context_order = np.argsort(contexts)
    return CharNgramModel(
        keys[key_order],
        discounted_probs[key_order],
        contexts[context_order],
        backoffs[context_order],
    )


def compute_probabilities(
    models: Sequence[CharNgramModel], ngrams: np.ndarray
) -> np.ndarray:
    """Return P(last character | preceding characters) for each model and n-gram."""
    if not ngrams.shape[1]:
        return np.full((len(models), len(ngrams)), 1 / (sys.maxunicode + 1))
    keys, first_idx, key_idx = np.unique(
        hash_rows(ngrams), return_index=True, return_inverse=True
    )
    contexts, context_idx = np.unique(
        hash_rows(ngrams[first_idx, :-1]), return_inverse=True
    )
    probs = compute_probabilities(models, ngrams[first_idx, 1:])
    for model, model_probs in zip(models, probs):
        ngram_pos = find_in_sorted(model.grams, keys)
        context_pos = find_in_sorted(model.contexts, contexts)
        model_probs *= np.where(context_pos >= 0, model.backoffs[context_pos], 1.0)[
            context_idx
        ]
        model_probs += np.where(ngram_pos >= 0, model.shares[ngram_pos], 0.0)
    return probs[:, key_idx]


def compute_cross_entropies(
    models: Sequence[CharNgramModel], texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's bits per character under each model, and its scored character count."""
    bits = np.zeros((len(texts), len(models)))
    n_chars = np.zeros(len(texts), np.int64)
    for batch in extract_ngrams(texts, order):
        starts, lengths = runs(batch.text)
        n_chars[batch.text[starts]] += lengths
        for model_bits, neg_log_probs in zip(
            bits.T, -np.log2(compute_probabilities(models, batch.distinct))
        ):
            model_bits[batch.text[starts]] += np.add.reduceat(
                neg_log_probs.take(batch.which), starts
            )
    return bits / np.maximum(n_chars, 1)[:, None], n_chars
