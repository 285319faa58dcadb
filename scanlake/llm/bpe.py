"""Shuffle-free byte-pair encoding (BPE) and decoding of documents.

Rows are processed independently, regardless of their id or of duplicates. Null and empty texts
produce no tokens, and long texts are never truncated. With a lossless vocabulary, decoding the
token ids reproduces the original text exactly.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.llm.arrays import (
    Kernel,
    build_binary_array,
    make_binary_udf,
    chunk_by_size,
    sizes_to_offsets,
    build_struct_array,
)
from scanlake.llm.bpe_trie import TrieEncoder
from scanlake.llm.columns import text_bytes, with_struct_fields
from scanlake.llm.tokenizer import Tokenizer

TEXT_BYTES_PER_TRIE = 2**20
_IDS_PER_PASS = 2**20


def default_tokenizer() -> str:
    """Return the path of the word-level BPE file in the ``TOKENIZER_DIR`` directory."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


def broadcast_tokenizer(
    spark: SparkSession, path: str, encoder: type = TrieEncoder
) -> Callable[[], Tokenizer]:
    """Validate and broadcast the tokenizer file at a local ``path``, and return a loader for it.

    Workers reuse their copy of a broadcast variable across tasks, so the tokenizer's lookup tables
    and its cache of encoded words are reused too.
    """
    definition = Path(path).read_text("utf-8")
    Tokenizer(definition)
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def load_tokenizer() -> Tokenizer:
        if "tokenizer" not in broadcast.value:
            broadcast.value["tokenizer"] = Tokenizer(
                broadcast.value["definition"], encoder
            )
        return broadcast.value["tokenizer"]

    return load_tokenizer


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each document into a ``token_ids`` integer array column."""
    load_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def make_kernel() -> Kernel:
        tokenizer = load_tokenizer()

        def kernel(texts: pa.Array) -> pa.Array:
            ids, offsets = tokenizer.encode(texts)
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

        return kernel

    encode_udf = make_binary_udf(make_kernel, "array<int>", TEXT_BYTES_PER_TRIE)
    return docs.withColumn("token_ids", encode_udf(text_bytes()))


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Nulls and unknown ids produce no text."""
    load_tokenizer = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer()
        for id_lists in batches:
            sizes = id_lists.value_lengths().fill_null(0).to_numpy()
            for start, stop in chunk_by_size(sizes, _IDS_PER_PASS):
                ids = id_lists[start:stop].flatten().fill_null(-1).to_numpy()
                yield tokenizer.decode(ids, sizes_to_offsets(sizes[start:stop]))

    return encoded_df.withColumn(
        "decoded", F.arrow_udf(decode_batches, "string")("token_ids")
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Round-trip each document in a single pass, to audit a tokenizer.

    Adds ``token_bytes`` (the ids as little-endian unsigned 32-bit integers) and ``decoded``.
    """
    load_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def make_kernel() -> Kernel:
        tokenizer = load_tokenizer()

        def kernel(texts: pa.Array) -> pa.Array:
            ids, offsets = tokenizer.encode(texts)
            packed = build_binary_array(ids.astype("<u4").view(np.uint8), 4 * offsets)
            return build_struct_array(
                token_bytes=packed, decoded=tokenizer.decode(ids, offsets)
            )

        return kernel

    round_trip_udf = make_binary_udf(
        make_kernel, "token_bytes binary, decoded string", TEXT_BYTES_PER_TRIE
    )
    return with_struct_fields(
        docs, round_trip_udf(text_bytes()), ["token_bytes", "decoded"]
    )
