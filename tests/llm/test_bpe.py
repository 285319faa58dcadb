from __future__ import annotations

import hashlib
import itertools
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from scanlake.llm import queries
from scanlake.llm.bpe import decode, default_tokenizer, encode, encode_and_decode
from scanlake.llm.bpe_ranks import RankEncoder
from scanlake.llm.bpe_trie import TrieEncoder
from scanlake.llm.tokenizer import Tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

TRICKY = [
    "It's 2024, isn't IT?! I'LL ''s 'tis",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ ẞ é ́ Å ½ ٣ 각 한국어",
    "x</w> </w></w> ​﻿　 👩‍👩‍👧",
    " lead  two\n\n three \t\r\n  a\xa0 \u2003 b à  c <|endoftext|>  <|endoftext|>\n trail  ",
    "a" * 5001 + " " + "!" * 777 + " " + "ha" * 900,
]


def lossless_tokenizer() -> str:
    return str(Path(default_tokenizer()).with_name("byte_bpe_50k.json"))


@pytest.fixture(scope="module", params=[default_tokenizer, lossless_tokenizer])
def definition(request) -> str:
    return Path(request.param()).read_text("utf-8")


@pytest.fixture(scope="module", params=[TrieEncoder, RankEncoder])
def both_tokenizers(request, definition) -> tuple[Tokenizer, tokenizers.Tokenizer]:
    return Tokenizer(definition, request.param), tokenizers.Tokenizer.from_str(
        definition
    )


def assert_encodings_match(tokenizer, library_tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array([text.encode() for text in texts]))
    expected_encodings = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    for text, actual, expected in zip(
        texts, np.split(ids, offsets[1:-1]), expected_encodings
    ):
        assert actual.tolist() == expected.ids, text


def merge_by_rank(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


def test_trie_encoder_matches_merge_by_rank(rng):
    all_words = [
        "".join(w) for size in range(1, 9) for w in itertools.product("ab", repeat=size)
    ]
    for _ in range(30):
        tokens, merges = ["a", "b"], []
        while len(merges) < 14:
            pair = rng.choice(tokens), rng.choice(tokens)
            if "".join(pair) not in tokens:
                tokens.append("".join(pair))
                merges.append(pair)
        encoded = TrieEncoder(
            {text: i for i, text in enumerate(tokens)}, merges
        ).encode(all_words)
        assert {word: [tokens[i] for i in ids] for word, ids in encoded} == {
            word: merge_by_rank(word, merges) for word in all_words
        }


def test_encode_matches_library_on_all_vocabulary_tokens(both_tokenizers, rng):
    tokenizer, library_tokenizer = both_tokenizers
    tokens = library_tokenizer.decode_batch(
        [[i] for i in range(tokenizer.n_ids)], False
    )
    subwords = sorted(token.removesuffix("</w>") for token in tokens)
    concatenated = ["".join(rng.choices(subwords, k=3)) for _ in range(10_000)]
    assert_encodings_match(
        tokenizer, library_tokenizer, subwords + concatenated + TRICKY
    )


def test_encode_matches_library_across_unicode_scripts(both_tokenizers, rng):
    code_points = [*range(0x3100), *rng.sample(range(0xE000, 0x110000), 3000)]
    texts = [f"A{chr(code)}b {chr(code)} 1{chr(code)}'S" for code in code_points]
    mixed = ["".join(map(chr, rng.choices(range(0x250), k=8))) for _ in range(5000)]
    assert_encodings_match(*both_tokenizers, texts + mixed)


def test_encode_matches_library_on_whitespace_runs(both_tokenizers, rng):
    whitespace = [chr(code) for code in range(0x3100) if chr(code).isspace()]
    fragments = [*whitespace, *" \n" * 10, *"aàр1.'s" * 3, "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(10_000)
    ]
    assert_encodings_match(*both_tokenizers, texts)


def test_decode_matches_library_on_random_ids(both_tokenizers, rng):
    tokenizer, library_tokenizer = both_tokenizers
    limits = [256, tokenizer.n_ids]
    id_lists = [
        [rng.randrange(limit) for limit in rng.choices(limits, k=6)]
        for _ in range(2000)
    ]
    decoded = tokenizer.decode(np.ravel(id_lists), 6 * np.arange(len(id_lists) + 1))
    assert decoded.to_pylist() == library_tokenizer.decode_batch(id_lists, False)


def test_lossless_tokenizer_round_trip(spark, rng):
    texts = [*EDGE_CASE_TEXTS, *TRICKY, generate_prose(rng, 20_000)]
    path = lossless_tokenizer()
    actual = decode(encode(documents(spark, enumerate(texts)), path), path).collect()
    assert [row.decoded for row in actual] == [text or "" for text in texts]


def test_full_cache_does_not_change_encodings(library_tokenizer, rng, monkeypatch):
    monkeypatch.setattr("scanlake.llm.tokenizer._MEMORY_BYTES", 8000)
    small_cache_tokenizer = Tokenizer(Path(default_tokenizer()).read_text("utf-8"))
    for _ in range(20):
        assert_encodings_match(
            small_cache_tokenizer, library_tokenizer, [generate_prose(rng, 150)]
        )


def test_dataframe_encode_and_decode_match_library(spark, rng, library_tokenizer):
    texts = [*EDGE_CASE_TEXTS, *TRICKY, generate_prose(rng, 350_000)]
    rows = [*enumerate(texts), (None, "no id"), (3, "x")]
    docs = with_conflicting_columns(
        documents(spark, rows), "token_ids", "decoded", "_fields"
    )
    actual = decode(encode(docs, default_tokenizer()), default_tokenizer()).collect()
    assert [(row.doc_id, row.text) for row in actual] == rows
    for row in actual:
        ids = library_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library_tokenizer.decode(ids, skip_special_tokens=False)


def test_decode_skips_null_and_unknown_ids(spark):
    rows = [(None,), ([],), ([320, None, -5, 10**6, 49407],)]
    decoded_df = decode(
        spark.createDataFrame(rows, "token_ids array<int>"), default_tokenizer()
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        "",
        "",
        "a</w> <|endoftext|>",
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
@pytest.mark.parametrize("path", [default_tokenizer, lossless_tokenizer])
def test_handles_input_without_tokens(spark, rows, path):
    actual = encode_and_decode(documents(spark, rows), path()).collect()
    assert [(row.token_bytes, row.decoded) for row in actual] == [(b"", "")] * len(rows)


def test_rejects_unsupported_tokenizer_config(definition):
    config = json.loads(definition)
    overrides = [
        {"model": config["model"] | {"dropout": 0.1}},
        {"normalizer": {"type": "NFKC"}},
        {"pre_tokenizer": {"type": "Whitespace"}},
        {"decoder": {"type": "Fuse"}},
        {"added_tokens": [config["added_tokens"][0] | {"content": "end of text"}]},
    ]
    for override in overrides:
        with pytest.raises(ValueError, match="Unsupported tokenizer file"):
            Tokenizer(json.dumps(config | override))


def test_query_matches_library(spark, data_dir, corpus, library_tokenizer):
    rows = queries.token_digests(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus)
    for row in rows:
        ids = library_tokenizer.encode(
            corpus[row.doc_id] or "", add_special_tokens=False
        ).ids
        text = library_tokenizer.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
