from __future__ import annotations

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scanlake.llm import queries
from scanlake.llm.bpe import default_tokenizer
from scanlake.llm.feistel import FeistelPermutation
from scanlake.llm.shard_files import (
    ShardLayout,
    read_sequences,
    read_tokens,
    shard_name,
)
from scanlake.llm.shards import write_shards
from scanlake.llm.token_packing import TokenPacker
from scanlake.sources.raw_files import new_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

EOS_TOKEN_ID = 49407


def reference_token_stream(texts, library_tokenizer) -> list[int]:
    encodings = library_tokenizer.encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [
        token
        for encoding in encodings
        if encoding.ids
        for token in [*encoding.ids, EOS_TOKEN_ID]
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, "k")
    values = np.arange(size)
    slots = permutation.forward(values)
    assert sorted(slots) == list(values)
    assert list(permutation.backward(slots)) == list(values)


def test_different_keys_produce_uncorrelated_permutations():
    values = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(values), key).forward(values) for key in "ab"
    )
    correlations = np.corrcoef([values, first, second, np.roll(first, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.03


def test_permutation_handles_large_domain_without_lookup_table():
    permutation = FeistelPermutation(10**15, "k")
    values = np.array([0, 1, 10**15 - 1])
    assert list(permutation.backward(permutation.forward(values))) == list(values)
    with pytest.raises(ValueError, match="between"):
        permutation.forward(np.array([10**15]))


@pytest.mark.parametrize(("dtype", "n_ids"), [("<u2", 2**16), ("<u4", 200_000)])
def test_token_packing_round_trip(dtype, n_ids):
    np_rng = np.random.default_rng(7)
    packer = TokenPacker(np_rng.permutation(n_ids).astype(dtype))
    for size in (0, 1, 2048, 300_000):
        tokens = np_rng.integers(n_ids, size=size).astype(dtype)
        assert packer.unpack(packer.pack(tokens)).tobytes() == tokens.tobytes()


def test_shards_contain_full_token_stream_in_permuted_order(
    spark, rng, out, library_tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 20_000),
        *(generate_prose(rng, rng.randrange(90)) for _ in range(40)),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs = with_conflicting_columns(
        documents(spark, rows), "bytes", "slot", "part", "stretch", "origin"
    )
    index = (
        write_shards(docs, out, default_tokenizer(), "k", 50, 64)
        .orderBy("slot")
        .collect()
    )

    stream = reference_token_stream([text for _, text in rows], library_tokenizer)
    sequences = list(read_sequences(out))
    slots = FeistelPermutation(len(sequences), "k").forward(np.arange(len(sequences)))
    restored = np.concatenate([sequences[slot] for slot in slots]).tolist()
    assert restored == stream + [EOS_TOKEN_ID] * (-len(stream) % 50)
    assert [slots[row.sequence_id] for row in index] == list(range(len(sequences)))
    assert (
        sum(row.n_tokens for row in index)
        == len(stream)
        == ShardLayout.load(out).n_tokens
    )
    for row in index:
        stored_bytes = Path(out, row.shard).read_bytes()[
            row.byte_offset : row.byte_offset + 100
        ]
        assert hashlib.sha256(stored_bytes).hexdigest() == row.sha256
    for start_slot in (1, 64, 200, len(sequences), 10**6):
        assert np.array_equal(
            list(read_sequences(out, start_slot)), sequences[start_slot:]
        )


def test_shard_files_are_independent_of_partitioning(spark, rng, tmp_path):
    docs = documents(spark, enumerate(generate_prose(rng, 60) for _ in range(30)))
    contents = []
    for n_partitions in (1, 5):
        output_dir = tmp_path / f"in {n_partitions} parts"
        sorted_df = docs.repartitionByRange(
            n_partitions, "doc_id"
        ).sortWithinPartitions("doc_id")
        write_shards(sorted_df, str(output_dir), default_tokenizer(), "k", 32, 16)
        contents.append(
            {path.name: path.read_bytes() for path in output_dir.glob("*.bin")}
        )
    assert contents[0] == contents[1] != {}


def test_file_order_is_independent_of_input_splits(
    spark, rng, tmp_path, configure, library_tokenizer
):
    table_dir = tmp_path / "table"
    texts = [generate_prose(rng, 40) for _ in range(150)]
    table_dir.mkdir()
    for name, ids in {
        "a": range(10),
        "b": range(10, 110),
        "c": range(110, 150),
    }.items():
        table = pa.table({"doc_id": ids, "text": [texts[doc_id] for doc_id in ids]})
        pq.write_table(table, table_dir / f"{name}.parquet", row_group_size=7)
    stream = reference_token_stream(texts, library_tokenizer)
    for split_bytes, open_cost in (("9000", "0"), ("128m", "4m")):
        configure("spark.sql.files.openCostInBytes", open_cost)
        configure("spark.sql.files.maxPartitionBytes", split_bytes)
        docs = spark.read.parquet(str(table_dir))
        output_dir = str(tmp_path / split_bytes)
        docs = with_conflicting_columns(docs, "_metadata")
        write_shards(
            docs, output_dir, default_tokenizer(), "k", 32, 64, file_order=True
        )
        assert read_tokens(output_dir, 0, len(stream)).tolist() == stream


def test_index_maps_sequences_to_readable_document_spans(
    spark, rng, out, library_tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        *(generate_prose(rng, rng.randrange(20)) for _ in range(60)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "x")]
    index = write_shards(
        documents(spark, rows), out, default_tokenizer(), "k", 8, 16
    ).collect()

    expected = [
        (doc_id, reference_token_stream([text], library_tokenizer))
        for doc_id, text in rows
    ]
    expected = [(doc_id, ids) for doc_id, ids in expected if ids]
    spans = sorted({span for row in index for span in row.documents})
    actual = [
        (span.doc_id, [*read_tokens(out, span.start, span.n_tokens), EOS_TOKEN_ID])
        for span in spans
    ]
    assert actual == expected
    span_per_token = [span for span, (_, ids) in zip(spans, expected) for _ in ids]
    for row in index:
        assert row.documents == sorted(set(span_per_token[8 * row.sequence_id :][:8]))
    with pytest.raises(ValueError, match="span"):
        read_tokens(out, 1, len(span_per_token))


def test_read_sequences_supports_strided_reads_and_detects_truncation(spark, rng, out):
    write_shards(
        documents(spark, [(1, generate_prose(rng, 300))]),
        out,
        default_tokenizer(),
        "k",
        8,
        16,
    )
    sequences = list(read_sequences(out))
    for reader_id in range(3):
        reader_sequences = list(read_sequences(out, 20 + reader_id, step=3))
        assert np.array_equal(reader_sequences, sequences[20 + reader_id :: 3])
    with pytest.raises(ValueError, match="negative"):
        read_sequences(out, -1)

    # Simulate a truncated shard by removing its last sequence.
    shard_path = Path(out, shard_name(1))
    shard_path.write_bytes(shard_path.read_bytes()[:-16])
    with pytest.raises(OSError, match="cut short"):
        list(read_sequences(out))


def test_empty_input_writes_valid_output_that_cannot_be_overwritten(spark, out):
    assert (
        write_shards(documents(spark, []), out, default_tokenizer(), "k").collect()
        == []
    )
    assert list(read_sequences(out)) == []
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, []), out, default_tokenizer(), "k")


def test_new_file_writes_atomically(out):
    with pytest.raises(OSError, match="lost"), new_file(out, "shard") as file:
        file.write(b"half")
        raise OSError("lost")
    assert not Path(out, "shard").exists()
    for _ in range(2):
        with new_file(out, "shard") as file:
            file.write(b"whole")
    assert Path(out, "shard").read_bytes() == b"whole"


def test_query_indexes_all_tokens(spark, data_dir, corpus, library_tokenizer):
    index = queries.training_shards(spark, data_dir).collect()
    assert sum(row.n_tokens for row in index) == len(
        reference_token_stream(corpus.values(), library_tokenizer)
    )
    assert sorted(row.slot for row in index) == list(range(len(index)))
