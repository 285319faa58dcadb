"""Term extraction and counting. Terms are lower-cased words and their prefixes, used as stems.

Prefix stems let rare words share features with related words, without a language-specific stemmer.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scanlake.llm.arrays import sizes_to_offsets, concat_ranges, runs

STEM_LENGTHS = (4, 5, 6)
NON_WORD_PATTERN = r"[^\pL\pM\pN]+"


class TermCounts(NamedTuple):
    """Sparse counts per (``text``, ``term``), sorted by text. ``term`` indexes into ``names``."""

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray
    names: pa.Array


def count_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> TermCounts:
    """Count the terms in UTF-8 texts, optionally restricted to a ``vocabulary``."""
    token_lists = pc.ascii_split_whitespace(_decode_utf8(texts))
    tokens = pc.ascii_trim(
        token_lists.flatten(), string.punctuation
    ).dictionary_encode()
    term_token_ids, terms = _extract_terms(tokens.dictionary)
    if vocabulary is None:
        encoded = terms.dictionary_encode()
        names = encoded.dictionary
        term_ids = encoded.indices.to_numpy()
    else:
        names = vocabulary
        term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        term_token_ids = term_token_ids[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]
    term_ids = term_ids[np.argsort(term_token_ids, kind="stable")]
    n_terms = np.bincount(term_token_ids, minlength=len(tokens.dictionary))

    occurrences = np.flatnonzero((n_terms > 0).take(tokens.indices.to_numpy()))
    token_ids = tokens.indices.to_numpy().take(occurrences)
    starts = sizes_to_offsets(n_terms).take(token_ids)
    n_terms = n_terms.take(token_ids)
    # Pack the text and term ids into one sort key; a narrower dtype sorts faster.
    term_bits = len(names).bit_length()
    key_dtype = np.int32 if len(texts) << term_bits < 2**31 else np.int64
    text_ids = (
        token_lists.value_parent_indices()
        .to_numpy()
        .take(occurrences)
        .astype(key_dtype)
    )
    keys = np.sort(
        np.repeat(text_ids << term_bits, n_terms)
        | term_ids.take(concat_ranges(starts, n_terms))
    )
    run_starts, counts = runs(keys)
    keys = keys.take(run_starts).astype(np.int64)
    return TermCounts(
        keys >> term_bits, (keys & (2**term_bits - 1)).astype(np.int32), counts, names
    )


def _decode_utf8(texts: pa.Array) -> pa.Array:
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _extract_words(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split tokens into lower-cased words; return each word's token index and the words.

    Most tokens are a single word, and checking for that is much cheaper than splitting them.
    """
    lowercased = pc.utf8_lower(tokens)
    needs_split = ~pc.ascii_is_alnum(lowercased).to_numpy(zero_copy_only=False)
    needs_split[np.flatnonzero(needs_split)] = pc.match_substring_regex(
        lowercased.filter(needs_split), NON_WORD_PATTERN
    )
    split_words = pc.split_pattern_regex(
        lowercased.filter(needs_split), NON_WORD_PATTERN
    )
    token_ids = np.flatnonzero(needs_split)[
        split_words.value_parent_indices().to_numpy()
    ]
    words = pa.concat_arrays([lowercased.filter(~needs_split), split_words.flatten()])
    return np.append(np.flatnonzero(~needs_split), token_ids), words


def _extract_terms(tokens: pa.Array) -> tuple[np.ndarray, pa.Array]:
    token_ids, words = _extract_words(tokens)
    lengths = pc.utf8_length(words).to_numpy()
    term_token_ids = [token_ids[lengths > 0]]
    terms = [words.filter(lengths > 0)]
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            words.filter(lengths > stem_length), 0, stem_length
        )
        term_token_ids.append(token_ids[lengths > stem_length])
        terms.append(pc.binary_join_element_wise(stems, "", "*"))
    return np.concatenate(term_token_ids), pa.concat_arrays(terms)
