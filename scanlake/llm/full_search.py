"""Exact k-nearest-neighbour search by TF-IDF cosine similarity over the full vocabulary.

Nearly all texts share common words, so every pair is scored. Neither the vocabulary nor the
examples need to fit in memory: both are kept in shared storage and streamed for each query group.

The examples are indexed once, in blocks partitioned by cluster (``kind``), and queries are also
chunked by cluster. Scoring a pair is then cheap unless the two clusters share many terms.
Clustering only affects performance, never the results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlake import filesystem
from scanlake.llm.arrays import (
    chunk_by_size,
    flatten_binary_array,
    sizes_to_offsets,
    concat_ranges,
    build_struct_array,
    runs,
)
from scanlake.llm.example_block import DECIMALS, ExampleBlock, Postings, pack_block
from scanlake.llm.terms import count_terms
from scanlake.llm.text_kinds import N_PROFILE_TERMS, TextClusters
from scanlake.plans.lineage import materialize_as_table, new_scratch_path

_TEXT_BYTES_PER_PASS = 2**21
_TEXTS_PER_GROUP = 2**14
_MAX_POSTINGS_PER_GROUP = 6 * 2**20
_MAX_TEXTS_PER_CHUNK = 2**9
_MAX_POSTINGS_PER_CHUNK = 2**19
_TERM_READ_BATCH_SIZE = 2**20
_EXAMPLES_PER_READ = 2**13
_TEXT_BYTES_PER_BLOCK = 2**24
NEIGHBOURS_SCHEMA = (
    "array<struct<doc_id bigint, cosine double, toxic boolean, example bigint>>"
)


class FullVocabularySearch(NamedTuple):
    """URIs of the term table (id and IDF) and of the example blocks, clustered by ``kinds``.

    Input texts are UTF-8 in the ``bytes`` column. Examples also have a ``doc_id``, a ``toxic``
    label and a unique numeric ``example`` id.
    """

    terms: str
    blocks: str
    kinds: TextClusters

    @classmethod
    def of(cls, examples: DataFrame, idf: DataFrame) -> FullVocabularySearch:
        """Index the examples, given the ``idf`` of every ``term``."""
        spark = examples.sparkSession
        paths = [new_scratch_path(spark, "full-search") for _ in range(2)]
        terms_uri, blocks_uri = (filesystem.qualify_path(spark, path) for path in paths)
        idf = idf.withColumn("id", F.monotonically_increasing_id())
        idf.write.option("parquet.block.size", 2**24).parquet(paths[0])
        terms_by_idf = (
            spark.read.schema(idf.schema).parquet(paths[0]).orderBy("idf", "term")
        )
        profile_terms = (
            terms_by_idf.limit(N_PROFILE_TERMS).toArrow()["term"].combine_chunks()
        )
        clusters = TextClusters.fit(examples, profile_terms.cast(pa.string()))

        def build_blocks(rows: pa.Table) -> pa.Table:
            groups = _iter_query_groups(
                rows.to_batches(), terms_uri, _EXAMPLES_PER_READ
            )
            return pa.table({"packed": [pack_block(*group) for group in groups]})

        grouped = _assign_blocks(examples, clusters).groupBy("kind", "block")
        writer = grouped.applyInArrow(build_blocks, "packed binary").write.option(
            "maxRecordsPerFile", 1
        )
        writer.parquet(paths[1], compression="zstd")
        return cls(terms_uri, blocks_uri, clusters)

    def nearest(
        self, batches: Iterable[pa.RecordBatch], k: int, lacking: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        """Yield the texts with their ``k`` nearest ``neighbours``, breaking ties by lowest id.

        Texts that contain any term in ``lacking`` are skipped.
        """
        for group in _iter_query_groups(
            batches, self.terms, _TEXTS_PER_GROUP, lacking, self.kinds
        ):
            chunks = list(_split_into_chunks(group, k))
            term_ids = group.ids
            del group
            pa.default_memory_pool().release_unused()
            for block_table in _read(self.blocks, 1):
                _search_block(
                    chunks, term_ids, ExampleBlock(block_table["packed"][0].as_py())
                )
            while chunks:
                yield chunks.pop().result()
        pa.default_memory_pool().release_unused()


def _assign_blocks(examples: DataFrame, clusters: TextClusters) -> DataFrame:
    """Add ``kind`` and ``block``, hash-partitioning each cluster into as many blocks as needed."""
    # Leave 10% headroom, since hashing only balances the blocks approximately.
    block_share = F.greatest(
        F.length("bytes") / _TEXT_BYTES_PER_BLOCK, F.lit(1.1 / _EXAMPLES_PER_READ)
    )
    assignments = materialize_as_table(
        examples.select(
            "example",
            block_share.alias("room"),
            clusters.of_bytes(F.col("bytes")).alias("kind"),
        )
    )
    block_counts = assignments.groupBy("kind").agg(
        F.ceil(F.sum("room")).alias("n_blocks")
    )
    block = F.pmod(F.xxhash64("example"), "n_blocks").alias("block")
    assignments = assignments.join(F.broadcast(block_counts), "kind").select(
        "example", "kind", block
    )
    return examples.join(F.broadcast(assignments), "example")


class _QueryGroup(NamedTuple):
    """Texts with ``counts`` of ``terms``, which index into the sorted ``ids`` and their ``idf``."""

    texts: pa.RecordBatch
    ids: np.ndarray
    idf: np.ndarray


class _QueryChunk:
    """Query texts from one cluster, with the running top-k neighbours of each."""

    def __init__(self, texts: pa.RecordBatch, idf: np.ndarray, k: int) -> None:
        term_idx, counts = (
            texts[name].flatten().to_numpy() for name in ("terms", "counts")
        )
        text_idx = texts["terms"].value_parent_indices().to_numpy()
        idf_squared = idf[term_idx] ** 2
        norms = np.sqrt(np.bincount(text_idx, counts * idf_squared, len(texts)))
        # The query weights include the IDF factor for both sides of the dot product.
        self.postings = Postings(
            text_idx.astype(np.int16),
            term_idx,
            np.sqrt(counts) * idf_squared / norms[text_idx],
        )
        self.rows = texts.drop_columns(["terms", "counts", "kind"])
        self.k = k
        self.best = [
            np.empty(0, dtype) for dtype in (np.int64, float, np.int64, bool, np.int64)
        ]
        self.least = np.full(len(texts), 10.0**-DECIMALS)

    def meet(self, block: ExampleBlock, term_ranks: np.ndarray) -> None:
        ranked_postings = self.postings._replace(
            term=term_ranks.take(self.postings.term)
        )
        text_idx, example_idx, cosine = block.contenders(
            ranked_postings, self.least, self.k
        )
        labels = [column[example_idx] for column in block.labels]
        merged = list(map(np.append, self.best, (text_idx, cosine, *labels)))
        text_idx, cosine, doc_id, toxic, _ = merged
        order = np.lexsort((toxic, doc_id, -cosine, text_idx))
        rank = concat_ranges(0, runs(text_idx[order])[1])
        self.best = [column[order[rank < self.k]] for column in merged]
        kth_idx = order[rank == self.k - 1]
        self.least[text_idx[kth_idx]] = cosine[kth_idx]

    def result(self) -> pa.RecordBatch:
        text_idx, cosine, doc_id, toxic, example = self.best
        neighbours = build_struct_array(
            doc_id=doc_id, cosine=cosine, toxic=toxic, example=example
        )
        return self.rows.append_column(
            "neighbours", _to_list_array(text_idx, len(self.rows), neighbours)
        )


def _search_block(
    chunks: list[_QueryChunk], term_ids: np.ndarray, block: ExampleBlock
) -> None:
    term_ranks = block.ranks_of(term_ids)
    for chunk in chunks:
        chunk.meet(block, term_ranks)


def _split_into_chunks(group: _QueryGroup, k: int) -> Iterator[_QueryChunk]:
    cluster_ids = group.texts["kind"].to_numpy()
    sizes = group.texts["terms"].value_lengths().to_numpy()
    order = np.lexsort((sizes, cluster_ids))
    padded_sizes = np.maximum(sizes, _MAX_POSTINGS_PER_CHUNK // _MAX_TEXTS_PER_CHUNK)
    for cluster_rows in np.split(order, runs(cluster_ids[order])[0][1:]):
        for start, stop in chunk_by_size(
            padded_sizes[cluster_rows], _MAX_POSTINGS_PER_CHUNK
        ):
            yield _QueryChunk(group.texts.take(cluster_rows[start:stop]), group.idf, k)


def _iter_query_groups(
    batches: Iterable[pa.RecordBatch],
    terms_uri: str,
    max_texts: int,
    lacking: pa.Array | None = None,
    clusters: TextClusters | None = None,
) -> Iterator[_QueryGroup]:
    """Buffer texts into large groups, so that the term table is scanned once per group."""
    buffer: list[tuple[pa.RecordBatch, pa.Array]] = []
    n_texts = n_postings = 0
    for batch in batches:
        sizes = np.diff(flatten_binary_array(batch["bytes"])[1])
        sizes = np.maximum(sizes, _TEXT_BYTES_PER_PASS // max_texts)
        for start, stop in chunk_by_size(sizes, _TEXT_BYTES_PER_PASS):
            if buffer and (
                n_texts + stop - start > max_texts
                or n_postings > _MAX_POSTINGS_PER_GROUP
            ):
                yield _flush_group(buffer, terms_uri)
                n_texts = n_postings = 0
            rows, vocabulary = _to_term_counts(batch[start:stop], lacking, clusters)
            if len(rows):
                buffer.append((rows, vocabulary))
                n_texts = n_texts + len(rows)
                n_postings = n_postings + len(rows["terms"].flatten())
    if buffer:
        yield _flush_group(buffer, terms_uri)


def _to_term_counts(
    rows: pa.RecordBatch, lacking: pa.Array | None, clusters: TextClusters | None
) -> tuple[pa.RecordBatch, pa.Array]:
    """Replace ``bytes`` with ``counts`` of ``terms``, which index into the returned vocabulary."""
    text_idx, term_idx, counts, vocabulary = count_terms(rows["bytes"])
    for name, values in {"terms": term_idx, "counts": counts.astype(np.int32)}.items():
        rows = rows.append_column(name, _to_list_array(text_idx, len(rows), values))
    rows = rows.drop_columns("bytes")
    if clusters is not None:
        profile_idx = (
            pc.index_in(vocabulary, clusters.terms)
            .fill_null(len(clusters.terms))
            .to_numpy()
        )
        profiles = np.zeros((len(rows), len(clusters.terms) + 1), np.uint8)
        profiles[text_idx, profile_idx[term_idx]] = 1
        rows = rows.append_column(
            "kind", pa.array(clusters.of_profiles(profiles[:, :-1]))
        )
    if lacking is not None:
        is_excluded = pc.is_in(vocabulary, lacking).to_numpy(zero_copy_only=False)
        rows = rows.filter(
            np.bincount(text_idx[is_excluded[term_idx]], minlength=len(rows)) == 0
        )
    return rows, vocabulary


def _flush_group(
    buffer: list[tuple[pa.RecordBatch, pa.Array]], terms_uri: str
) -> _QueryGroup:
    """Merge the batches in ``buffer`` into one query group, leaving the buffer empty."""
    encoded = pa.concat_arrays(
        [vocabulary for _, vocabulary in buffer]
    ).dictionary_encode()
    term_ids, idf = _look_up_terms(encoded.dictionary, terms_uri)
    order = np.argsort(term_ids)
    term_mapping = np.argsort(order).astype(np.int32)[encoded.indices]
    batches = []
    while buffer:
        rows, vocabulary = buffer.pop(0)
        remapped_terms = pa.ListArray.from_arrays(
            rows["terms"].offsets, term_mapping[rows["terms"].values]
        )
        batches.append(
            rows.drop_columns("terms").append_column("terms", remapped_terms)
        )
        term_mapping = term_mapping[len(vocabulary) :]
    return _QueryGroup(pa.concat_batches(batches), term_ids[order], idf[order])


def _look_up_terms(
    vocabulary: pa.Array, terms_uri: str
) -> tuple[np.ndarray, np.ndarray]:
    term_ids = np.zeros(len(vocabulary), np.int64)
    idf = np.zeros(len(vocabulary))
    for term_rows in _read(terms_uri, _TERM_READ_BATCH_SIZE):
        indices = pc.index_in(term_rows["term"], vocabulary)
        term_rows = term_rows.filter(indices.is_valid())
        indices = indices.drop_null().to_numpy()
        term_ids[indices], idf[indices] = (
            term_rows["id"].to_numpy(),
            term_rows["idf"].to_numpy(),
        )
    return term_ids, idf


def _to_list_array(
    parent_idx: np.ndarray, n_lists: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    offsets = sizes_to_offsets(np.bincount(parent_idx, minlength=n_lists))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _read(uri: str, batch_size: int) -> Iterator[pa.Table]:
    """Stream a Parquet table in file order, ``batch_size`` rows at a time or up to twice that."""
    fs, root = FileSystem.from_uri(uri)
    buffer: list[pa.RecordBatch] = []
    for path in sorted(entry.path for entry in fs.get_file_info(FileSelector(root))):
        if path.endswith(".parquet"):
            with pq.ParquetFile(path, filesystem=fs) as file:
                for batch in file.iter_batches(batch_size, use_threads=False):
                    buffer.append(batch)
                    if sum(map(len, buffer)) >= batch_size:
                        yield pa.Table.from_batches(buffer)
                        buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
