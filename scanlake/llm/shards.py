"""Tokenise a corpus and write it as shards of sequences in training order.

Document tokens are concatenated into one stream, which is split into fixed-length sequences. A
keyed Feistel permutation assigns each sequence a slot without a sort or lookup table, and each
range of slots is routed to the task that writes its shard. Text never goes through a Spark shuffle,
and tokens go through only one.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scanlake import filesystem
from scanlake.llm.arrays import (
    chunk_by_size,
    flatten_binary_array,
    build_struct_array,
    runs,
)
from scanlake.llm.bpe import TEXT_BYTES_PER_TRIE, broadcast_tokenizer
from scanlake.llm.bpe_ranks import RankEncoder
from scanlake.llm.columns import text_bytes
from scanlake.llm.feistel import FeistelPermutation
from scanlake.llm.shard_files import ShardLayout, shard_name
from scanlake.llm.token_packing import TokenPacker, rank_ids_by_frequency
from scanlake.llm.tokenizer import Tokenizer
from scanlake.plans.lineage import materialize_as_table, new_scratch_path
from scanlake.plans.sizing import get_shuffle_partitions
from scanlake.sources.raw_files import new_file

_TOKENS_PER_BLOCK = 2**13
_BLOCKS_PER_BATCH = 2**7
_STAGING_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "6",
}
_DOCUMENTS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["doc_id", "start", "n_tokens"], pa.int64()))
)
_BLOCK_SCHEMA = pa.schema(
    {
        "stretch": pa.string(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "tokens": pa.binary(),
        "documents": _DOCUMENTS_TYPE,
    }
)
_FRAGMENT_SCHEMA = "slot bigint, start bigint, piece binary"
_INDEX_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "sequence_id": pa.int64(),
        "shard": pa.string(),
        "byte_offset": pa.int64(),
        "n_tokens": pa.int64(),
        "sha256": pa.string(),
    }
)


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    separator: str = "<|endoftext|>",
    file_order: bool = False,
) -> DataFrame:
    """Write the tokenised corpus to a new ``folder``, in a shuffled order seeded by ``key``.

    The token stream follows the input row order. For a table read directly from files, that order
    depends on how Spark packs the files into tasks. With ``file_order``, the stream is ordered by
    file name instead, so the output is byte-identical for any cluster size.

    Each document with tokens is followed by ``separator``, which also pads the one partial
    sequence. Null texts and texts without tokens are skipped, duplicate rows are preserved, and
    long texts span multiple sequences. Only ``doc_id`` (nullable) and ``text`` are read. Empty
    input produces no shards.

    Returns the index, which is also saved as ``index.parquet``. It has one row per ``slot``, with
    its ``sequence_id`` in the stream, ``shard``, ``byte_offset``, ``n_tokens`` (excluding padding),
    ``sha256`` checksum and the ``documents`` that overlap it. Each document entry has a ``doc_id``,
    plus the ``start`` and ``n_tokens`` to pass to :func:`~scanlake.llm.shard_files.read_tokens` to
    read the full document.
    """
    spark = docs.sparkSession
    if min(sequence_length, sequences_per_shard) < 1:
        raise ValueError("sequence_length and sequences_per_shard must be positive")
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    load_tokenizer = broadcast_tokenizer(spark, tokenizer_path, RankEncoder)
    tokenizer = load_tokenizer()
    dtype = "<u2" if tokenizer.n_ids <= 2**16 else "<u4"
    separator_id = tokenizer.special_ids[separator]

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _tokenize_into_blocks(load_tokenizer(), separator_id, dtype, batches)

    # The permutation depends on the number of sequences, so stage and count all tokens first.
    staging_path = new_scratch_path(spark, "tokens")
    split_key = (
        _file_split_key(docs) if file_order else _zero_pad(F.spark_partition_id())
    )
    texts_df = docs.select(
        split_key.alias("stretch"),
        F.col("doc_id").cast("bigint"),
        text_bytes().alias("bytes"),
    )
    blocks_df = texts_df.mapInArrow(tokenize, from_arrow_schema(_BLOCK_SCHEMA))
    blocks_df.write.options(**_STAGING_WRITE_OPTIONS).parquet(staging_path)
    blocks_df = spark.read.schema(blocks_df.schema).parquet(staging_path)
    ranked_ids = rank_ids_by_frequency(blocks_df, dtype, tokenizer.n_ids)
    blocks_df, n_tokens = _with_stream_offsets(blocks_df)
    layout = ShardLayout(
        n_tokens, sequence_length, sequences_per_shard, dtype, separator_id, key
    )

    output_uri = filesystem.qualify_path(spark, folder)
    num_partitions = max(1, min(layout.n_shards, get_shuffle_partitions(spark)))
    partition_id = F.expr(
        f"cast((slot div {sequences_per_shard}) % {num_partitions} as int)"
    )
    index_df = (
        blocks_df.select((F.col("origin") + F.col("start")).alias("start"), "tokens")
        .mapInArrow(
            partial(_split_into_sequences, layout, ranked_ids), _FRAGMENT_SCHEMA
        )
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("slot", "start")
        .mapInArrow(
            partial(_write_slots, layout, ranked_ids, output_uri),
            from_arrow_schema(_INDEX_SCHEMA),
        )
        .join(
            _group_documents_by_sequence(blocks_df, sequence_length).hint("merge"),
            "sequence_id",
            "left",
        )
        .select(*_INDEX_SCHEMA.names, "documents")
    )
    index_df.write.parquet(f"{folder}/index.parquet")
    layout.save(output_uri)
    return spark.read.schema(index_df.schema).parquet(f"{folder}/index.parquet")


def _file_split_key(docs: DataFrame) -> Column:
    file_metadata = docs.metadataColumn("_metadata")
    return F.concat_ws(
        " ", file_metadata["file_path"], _zero_pad(file_metadata["file_block_start"])
    )


def _zero_pad(number: Column) -> Column:
    return F.lpad(number.cast("string"), 19, "0")


def _with_stream_offsets(blocks_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the blocks with their split's stream offset (``origin``), and the total token count.

    The ``stretch`` column identifies an input split: a partition or a file split. The global window
    and the broadcast have only one row per split, which bounds their size.
    """
    split_sizes_df = blocks_df.groupBy("stretch").agg(F.sum("n_tokens").alias("size"))
    split_offset = F.sum("size").over(Window.orderBy("stretch")) - F.col("size")
    offsets_df = materialize_as_table(split_sizes_df.withColumn("origin", split_offset))
    (n_tokens,) = offsets_df.agg(F.sum("size")).first()
    return (
        blocks_df.join(F.broadcast(offsets_df.drop("size")), "stretch"),
        n_tokens or 0,
    )


def _group_documents_by_sequence(blocks_df: DataFrame, length: int) -> DataFrame:
    """Collect each sequence's ``documents`` in stream order; its token count bounds the list."""
    spans_df = blocks_df.select("origin", F.inline("documents"))
    spans_df = spans_df.withColumn("start", F.col("origin") + F.col("start"))
    sequence_id = F.explode(
        F.expr(f"sequence(start div {length}, (start + n_tokens) div {length})")
    )
    documents = F.sort_array(F.collect_list(F.struct("start", "n_tokens", "doc_id")))
    by_sequence = spans_df.withColumn("sequence_id", sequence_id).groupBy("sequence_id")
    return by_sequence.agg(documents.alias("documents"))


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches by input split, then into chunks small enough to encode in one call."""
    for batch in batches:
        for run_start, run_length in zip(
            *runs(batch["stretch"].dictionary_encode().indices.to_numpy())
        ):
            rows = batch.slice(run_start, run_length)
            text_sizes = np.diff(flatten_binary_array(rows["bytes"])[1])
            for start, stop in chunk_by_size(text_sizes, TEXT_BYTES_PER_TRIE):
                yield rows[start:stop]


def _tokenize_into_blocks(
    tokenizer: Tokenizer,
    separator_id: int,
    dtype: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenise texts into blocks, each with its ``start`` offset within its input split.

    The first block of each slice lists all of the slice's ``documents``.
    """
    split_offsets: Counter[str] = Counter()
    for rows in _slice_batches(batches):
        token_ids, offsets = tokenizer.encode(rows["bytes"])
        if not len(token_ids):
            continue
        split_key = rows["stretch"][0].as_py()
        token_counts = np.diff(offsets)
        non_empty = np.flatnonzero(token_counts)
        stream = np.insert(token_ids, offsets[non_empty + 1], separator_id).astype(
            dtype
        )
        documents = build_struct_array(
            doc_id=rows["doc_id"].take(non_empty),
            start=split_offsets[split_key]
            + offsets[non_empty]
            + np.arange(len(non_empty)),
            n_tokens=token_counts[non_empty],
        )
        starts = np.arange(0, len(stream), _TOKENS_PER_BLOCK)
        columns = [
            [split_key] * len(starts),
            split_offsets[split_key] + starts,
            np.minimum(len(stream) - starts, _TOKENS_PER_BLOCK),
            [stream[start : start + _TOKENS_PER_BLOCK].tobytes() for start in starts],
            pa.ListArray.from_arrays([0] + [len(documents)] * len(starts), documents),
        ]
        yield pa.record_batch(columns, _BLOCK_SCHEMA)
        split_offsets[split_key] += len(stream)


def _split_into_sequences(
    layout: ShardLayout, ranked_ids: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split blocks at sequence boundaries and tag each fragment with its sequence's slot."""
    permutation = FeistelPermutation(layout.n_sequences, layout.key)
    length = layout.sequence_length
    packer = TokenPacker(ranked_ids)
    for batch in batches:
        for chunk_start in range(0, len(batch), _BLOCKS_PER_BATCH):
            starts, fragments = [], []
            for block in batch[
                chunk_start : chunk_start + _BLOCKS_PER_BATCH
            ].to_pylist():
                block_start, tokens = block["start"], np.frombuffer(
                    block["tokens"], layout.dtype
                )
                boundaries = range(length - block_start % length, len(tokens), length)
                starts += [block_start + offset for offset in (0, *boundaries)]
                fragments += map(packer.pack, np.split(tokens, boundaries))
            slots = permutation.forward(np.array(starts) // length)
            yield pa.record_batch({"slot": slots, "start": starts, "piece": fragments})


def _write_slots(
    layout: ShardLayout,
    ranked_ids: np.ndarray,
    folder: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write fragments, already sorted by slot, to shards and yield an index row per sequence."""
    permutation = FeistelPermutation(layout.n_sequences, layout.key)
    packer = TokenPacker(ranked_ids)
    padding = np.full(layout.sequence_length, layout.separator_id, layout.dtype)
    fragments = (
        (slot, packer.unpack(fragment.as_py()).tobytes())
        for batch in batches
        for slot, fragment in zip(batch["slot"].to_pylist(), batch["piece"])
    )
    for shard_id, shard_fragments in groupby(
        fragments, lambda fragment: fragment[0] // layout.sequences_per_shard
    ):
        slots, token_counts, digests = [], [], []
        with new_file(folder, shard_name(shard_id)) as file:
            for slot, slot_fragments in groupby(shard_fragments, itemgetter(0)):
                token_bytes = b"".join(map(itemgetter(1), slot_fragments))
                n_tokens = len(token_bytes) // padding.itemsize
                sequence = token_bytes + padding[n_tokens:].tobytes()
                file.write(sequence)
                slots.append(slot)
                token_counts.append(n_tokens)
                digests.append(hashlib.sha256(sequence).hexdigest())
        file_names = [shard_name(shard_id)] * len(slots)
        offsets = np.arange(len(slots)) * layout.stride
        sequence_ids = permutation.backward(np.array(slots))
        yield pa.record_batch(
            [slots, sequence_ids, file_names, offsets, token_counts, digests],
            _INDEX_SCHEMA,
        )
