"""Normalization, pre-tokenization and decoding rules for the supported tokenizer files.

A dialect splits texts into *chunks* at boundaries that no word crosses, so each distinct chunk is
only pre-tokenized and encoded once. Words use the symbols defined in :mod:`~scanlake.llm.bpe_trie`.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from scanlake.llm.arrays import build_binary_array, flatten_binary_array
from scanlake.llm.columns import WHITESPACE

_LATIN_PATTERN = regex.compile(r"[\x00-\N{LATIN SMALL LETTER Y WITH STROKE}]*")

# Byte-level files map printable bytes to themselves and all others to code points starting at 256.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_UNPRINTABLE_BYTES = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = dict(zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES)) | dict(
    enumerate(_UNPRINTABLE_BYTES, start=256)
)

# The normalizers and pre-tokenizers that a file with an end-of-word suffix must declare.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN.pattern},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# The standard byte-level pre-tokenization pattern, where each word keeps its leading space.
_SPACED_WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_UNICODE_WHITESPACE = [
    c for c in map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)) if c.isspace()
]
_IS_ASCII_SPACE = np.isin(np.arange(256), list(WHITESPACE.encode()))
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256), [space.encode()[-1] for space in _UNICODE_WHITESPACE]
)


class Dialect(ABC):
    """Base class for the text processing rules of a parsed tokenizer ``file``."""

    def __init__(self, file: dict) -> None:
        self._file = file
        self._suffix = file["model"].get("end_of_word_suffix") or ""

    def demands(self) -> dict[str, bool]:
        """Map each requirement of the dialect to whether the file satisfies it."""
        model = self._file["model"]
        special_tokens = self._file["added_tokens"]
        model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        token_options = ("single_word", "lstrip", "rstrip", "normalized")
        symbols = [
            chr(code) + suffix
            for code in _CHAR_TO_BYTE
            for suffix in ("", self._suffix)
        ]
        special_text = "".join(token["content"] for token in special_tokens)
        return {
            "plain BPE merges": model["type"] == "BPE"
            and not any(map(model.get, model_options)),
            "a token for every byte": all(
                symbol in model["vocab"] for symbol in symbols
            ),
            "plain special tokens": not any(
                t[o] for t in special_tokens for o in token_options
            ),
            "special tokens without white space": set(_UNICODE_WHITESPACE).isdisjoint(
                special_text
            ),
        }

    @abstractmethod
    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split UTF-8 texts into a flat array of chunks, returned with per-text offsets into it."""

    @abstractmethod
    def words(self, chunk: str) -> tuple[str, ...]:
        """Pre-tokenize a chunk that has no special tokens into words, as symbol strings."""

    @abstractmethod
    def piece(self, token: str) -> bytes:
        """Return the bytes that a token contributes to the decoded text."""

    @abstractmethod
    def finish(self, pieces: pa.Array) -> pa.Array:
        """Convert the concatenated token bytes of each text to its decoded string."""

    def symbols(self, token: str) -> str:
        """Convert a vocabulary token to a symbol string."""
        return token.translate(_CHAR_TO_BYTE)

    def _library_words(self, chunk: str) -> list[str]:
        """Pre-tokenize with ``tokenizers``, since Unicode versions disagree on non-Latin text."""
        tokenizer = self._library
        normalized = (
            tokenizer.normalizer.normalize_str(chunk)
            if self._file["normalizer"]
            else chunk
        )
        pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        return [word.translate(_CHAR_TO_BYTE) for word, _ in pre_tokens]

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        return tokenizers.Tokenizer.from_str(
            json.dumps({**self._file, "model": empty_model})
        )


class EndOfWordDialect(Dialect):
    """Lowercases, drops whitespace and marks word ends. Decoding joins tokens with spaces."""

    def demands(self) -> dict[str, bool]:
        normalizer, pre_tokenizer = (
            self._file[step] or {} for step in ("normalizer", "pre_tokenizer")
        )
        return super().demands() | {
            "NFC and lower case": normalizer.get("normalizers") == _NORMALIZERS,
            "byte-level words": pre_tokenizer.get("pretokenizers") == _PRE_TOKENIZERS,
            "no decoder": self._file["decoder"] is None,
        }

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        chunk_lists = pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        )
        offsets = chunk_lists.offsets.to_numpy()
        return chunk_lists.flatten().view(pa.binary()), offsets - offsets[0]

    def words(self, chunk: str) -> tuple[str, ...]:
        if chunk.isascii():
            words = (
                [chunk.lower()]
                if chunk.isalpha()
                else _WORD_PATTERN.findall(chunk.lower())
            )
        elif _LATIN_PATTERN.fullmatch(chunk):
            words = map(_to_byte_symbols, _WORD_PATTERN.findall(chunk.lower()))
        else:
            words = self._library_words(chunk)
        return tuple(map(_mark_word_end, words))

    def symbols(self, token: str) -> str:
        if token.endswith(self._suffix) and token != self._suffix:
            return _mark_word_end(super().symbols(token.removesuffix(self._suffix)))
        return super().symbols(token)

    def piece(self, token: str) -> bytes:
        return f"{token} ".encode()

    def finish(self, pieces: pa.Array) -> pa.Array:
        return pc.binary_slice(pieces, 0, -1).view(pa.string())


class LosslessDialect(Dialect):
    """Preserves every byte, so that text round-trips exactly. Invalid UTF-8 decodes to U+FFFD."""

    def demands(self) -> dict[str, bool]:
        pre_tokenizer, decoder = (
            self._file[step] or {} for step in ("pre_tokenizer", "decoder")
        )
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        return super().demands() | {
            "no normalizer": self._file["normalizer"] is None,
            "the standard byte-level split": expected.items() <= pre_tokenizer.items(),
            "a byte-level decoder": decoder.get("type") == "ByteLevel",
        }

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, text_offsets = flatten_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            _IS_ASCII_SPACE[data[1:]] & ~_IS_WHITESPACE_LAST_BYTE[data[:-1]]
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return build_binary_array(data, chunk_offsets), np.searchsorted(
            chunk_offsets, text_offsets
        )

    def words(self, chunk: str) -> tuple[str, ...]:
        if chunk.isascii():
            return tuple(_SPACED_WORD_PATTERN.findall(chunk))
        if _LATIN_PATTERN.fullmatch(chunk):
            return tuple(map(_to_byte_symbols, _SPACED_WORD_PATTERN.findall(chunk)))
        return tuple(self._library_words(chunk))

    def piece(self, token: str) -> bytes:
        if all(ord(character) in _CHAR_TO_BYTE for character in token):
            return self.symbols(token).encode("latin-1")
        return token.encode()

    def finish(self, pieces: pa.Array) -> pa.Array:
        return pa.array(
            [text.decode(errors="replace") for text in pieces.to_pylist()], pa.string()
        )


def detect_dialect(file: dict) -> Dialect:
    """Return the dialect of a parsed tokenizer file, or raise ``ValueError`` if unsupported."""
    dialect = (
        EndOfWordDialect(file)
        if file["model"].get("end_of_word_suffix")
        else LosslessDialect(file)
    )
    if unmet := [
        requirement for requirement, met in dialect.demands().items() if not met
    ]:
        raise ValueError(
            f"Unsupported tokenizer file; it must have: {', '.join(unmet)}"
        )
    return dialect


def _to_byte_symbols(word: str) -> str:
    return word.encode().decode("latin-1")


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(256 + ord(word[-1]))
