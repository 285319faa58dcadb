"""Lossless compression for token id sequences that are too short to compress well on their own.

Ids are remapped to their frequency rank in the corpus, which makes their high bytes nearly
constant. Each byte plane is then compressed separately.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake.llm.arrays import flatten_binary_array


def rank_ids_by_frequency(blocks: DataFrame, dtype: str, n_ids: int) -> np.ndarray:
    """Return all vocabulary ids by descending frequency in the binary ``tokens`` column."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, np.int64)
        for batch in batches:
            np.add.at(counts, flatten_binary_array(batch["tokens"])[0].view(dtype), 1)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = blocks.select("tokens").mapInArrow(
        count_tokens, "id bigint, n bigint"
    )
    token_counts = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(n_ids, np.int64)
    totals[token_counts["id"].to_numpy()] = token_counts["n"].to_numpy()
    return np.argsort(-totals, kind="stable").astype(dtype)


class TokenPacker:
    """Compresses tokens using the given ranking of all ``ids``. Any ranking is lossless."""

    def __init__(self, ids: np.ndarray) -> None:
        self._ids = ids
        self._ranks = np.argsort(ids).astype(ids.dtype)
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._expander = zstandard.ZstdDecompressor()

    def pack(self, tokens: np.ndarray) -> bytes:
        """Compress token ids into one Zstandard frame per byte plane."""
        planes = self._ranks[tokens].view(np.uint8).reshape(-1, self._ids.itemsize).T
        return b"".join(self._compressor.compress(plane.tobytes()) for plane in planes)

    def unpack(self, packed: bytes) -> np.ndarray:
        """Decompress the output of :meth:`pack` back into token ids."""
        decompressed = self._expander.decompressobj(read_across_frames=True).decompress(
            packed
        )
        planes = np.frombuffer(decompressed, np.uint8).reshape(self._ids.itemsize, -1)
        return self._ids[np.stack(planes, axis=1).ravel().view(self._ids.dtype)]
