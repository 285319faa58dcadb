"""Byte-level BPE tokenization of Arrow batches of texts, driven by a tokenizer file.

A batch is split on ASCII whitespace into *chunks*. Each distinct chunk is normalised and split into
words once, and all new words are encoded together by :class:`~scanlake.llm.bpe_trie.TrieEncoder`.
"""

from __future__ import annotations

import gc
import json
from array import array
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from scanlake.llm.arrays import build_binary_array, flatten_binary_array
from scanlake.llm.bpe_trie import TrieEncoder
from scanlake.llm.dialects import detect_dialect

_MEMORY_BYTES = 40 * 2**20
_CHUNK_CACHE_SCHEMA = pa.schema({"chunk": pa.binary(), "ids": pa.binary()})


class Tokenizer:
    """A tokenizer that matches the ``tokenizers`` library for the same JSON ``definition``.

    Raises ``ValueError`` unless the definition uses one of the supported
    :mod:`~scanlake.llm.dialects`. The literal text of a special token is encoded as that token.
    ``encoder`` is the class used to encode new words.
    """

    def __init__(self, definition: str, encoder: type = TrieEncoder) -> None:
        self._file = json.loads(definition)
        self._encoder_type = encoder
        self._dialect = detect_dialect(self._file)
        self.special_ids = {
            token["content"]: token["id"] for token in self._file["added_tokens"]
        }
        self.n_ids = max((self._file["model"]["vocab"] | self.special_ids).values()) + 1
        self._known = _CHUNK_CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts into a flat array of token ids and the offsets delimiting each text."""
        pa.default_memory_pool().release_unused()
        chunks, offsets = self._dialect.chunks(texts)
        chunks = chunks.dictionary_encode()
        data, byte_offsets = flatten_binary_array(
            self._packed_ids(chunks.dictionary).take(chunks.indices)
        )
        return data.view(np.int32), byte_offsets[offsets] // 4

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the ids between consecutive offsets into texts, skipping out-of-vocabulary ids."""
        piece_indices = np.where((ids >= 0) & (ids < self.n_ids), ids, self.n_ids)
        data, byte_offsets = flatten_binary_array(self._pieces.take(piece_indices))
        return self._dialect.finish(build_binary_array(data, byte_offsets[offsets]))

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct chunks as bytes, encoding only uncached chunks."""
        hit_indices = pc.index_in(self._known["chunk"], chunks)
        cache_hits = self._known.filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        with _gc_disabled():
            ids = self._encode_chunks(
                chunks.take(miss_indices).to_numpy(zero_copy_only=False).tolist()
            )
        new_entries = pa.table(
            [chunks.take(miss_indices), ids], schema=_CHUNK_CACHE_SCHEMA
        )
        cache = self._known
        if cache.nbytes > _MEMORY_BYTES:
            # Frequent chunks tend to appear early, so evict the newer half of the cache.
            cache = pa.Table.from_batches(
                cache.to_batches()[: len(cache.to_batches()) // 2], _CHUNK_CACHE_SCHEMA
            )
        self._known = pa.concat_tables([cache, new_entries])
        chunk_ids = pa.concat_tables([cache_hits, new_entries])["ids"].combine_chunks()
        return chunk_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        split = self._splitter
        encode = self._encoder.encode
        words_per_chunk = [split(chunk.decode(errors="replace")) for chunk in chunks]
        words = set(chain.from_iterable(words_per_chunk)).difference(self.special_ids)
        encoded = chain(
            encode(words), ((text, [i]) for text, i in self.special_ids.items())
        )
        get_packed_ids = {
            word: array("i", ids).tobytes() for word, ids in encoded
        }.__getitem__
        return [
            b"".join(map(get_packed_ids, chunk_words))
            for chunk_words in words_per_chunk
        ]

    @cached_property
    def _splitter(self) -> Callable[[str], tuple[str, ...]]:
        """A function that splits a chunk into verbatim special tokens and words as BPE symbols."""
        split_plain = self._dialect.words
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        min_special_length = min(map(len, longest_first), default=0)

        def split(chunk: str) -> tuple[str, ...]:
            if len(chunk) < min_special_length or not special_pattern.search(chunk):
                return split_plain(chunk)
            segments = enumerate(special_pattern.split(chunk))
            return tuple(
                chain(*[[text] if i % 2 else split_plain(text) for i, text in segments])
            )

        return split

    @cached_property
    def _encoder(self) -> TrieEncoder:
        model = self._file["model"]
        token_symbols = {
            token: self._dialect.symbols(token) for token in model["vocab"]
        }
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model.pop("merges")
        )
        return self._encoder_type(
            {
                token_symbols[token]: token_id
                for token, token_id in model["vocab"].items()
            },
            [(token_symbols[left], token_symbols[right]) for left, right in merges],
        )

    @cached_property
    def _pieces(self) -> pa.Array:
        pieces = [b""] * (self.n_ids + 1)
        for token, token_id in (
            self._file["model"]["vocab"] | self.special_ids
        ).items():
            pieces[token_id] = self._dialect.piece(token)
        return pa.array(pieces, pa.large_binary())


@contextmanager
def _gc_disabled() -> Iterator[None]:
    """Pause garbage collection, which would keep rescanning a trie's many small acyclic dicts."""
    was_enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_enabled:
            gc.enable()
