from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from scanlake.llm import queries
from scanlake.llm.anchors import AnchorSegmenter
from scanlake.llm.repeats import remove_duplicate_substrings
from scanlake.llm.suffix_sort import HASH_BASE, HashedText
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def brute_force_repeats(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            [run.span() for run in re.finditer(b"\1+", removal_mask)],
            kept_bytes,
        )
    return results


def outcome(result_df) -> dict[int, tuple]:
    rows = result_df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {
        r.doc_id: (r.n_bytes, [tuple(span) for span in r.spans], bytes(r.kept))
        for r in rows
    }


@pytest.mark.parametrize(
    "base", [HASH_BASE, 1, 0], ids=["sound", "anagrams collide", "all collide"]
)
def test_suffix_sort_matches_byte_order_despite_hash_collisions(base):
    np_rng = np.random.default_rng(1)
    data = np_rng.integers(0, 3, 3000).astype(np.uint8)
    starts = np_rng.integers(0, 2980, 2000)
    depths = np_rng.integers(1, 20, 2000)
    buckets = np.sort(np_rng.geometric(0.3, 2000))
    keys = [(b, data[s : s + d].tobytes()) for b, s, d in zip(buckets, starts, depths)]
    order, is_duplicate = HashedText(data, base).sort_suffixes(starts, depths, buckets)
    assert order.tolist() == sorted(range(2000), key=keys.__getitem__)
    assert is_duplicate.tolist() == [False] + [
        keys[a] == keys[b] for a, b in zip(order, order[1:])
    ]


def test_computes_longest_common_extension_from_hashes():
    text = HashedText(np.frombuffer(b"abracadabra abracadabrx", np.uint8))
    left, right, limit = np.array([[0, 0, 0, 1], [7, 12, 12, 2], [9, 11, 6, 5]])
    assert text.common_extension(left, right, limit).tolist() == [4, 10, 6, 0]


def test_segments_cover_every_window_once(rng):
    texts = [generate_prose(rng, size).encode() for size in (3, 9000, 0, 40, 7000)]
    offsets = np.cumsum([0, *map(len, texts)])
    segments = AnchorSegmenter(100).segments(
        np.frombuffer(b"".join(texts), np.uint8), offsets
    )
    covered = [
        pos
        for s in segments
        for start, n in zip(s.start, s.n_windows)
        for pos in range(start, start + n)
    ]
    assert covered == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - 99)
    ]


def test_keeps_first_occurrence_and_removes_overlapping_duplicates(spark):
    rows = [
        (3, "..abcde..abcd"),
        (1, "abcdef"),
        (2, "zzzzzzz"),
        (4, "cdefzzzz"),
        (5, "efzz"),
    ]
    assert outcome(remove_duplicate_substrings(documents(spark, rows), 4)) == {
        1: (6, [], b"abcdef"),
        2: (7, [(1, 7)], b"z"),
        3: (13, [(2, 13)], b".."),
        4: (8, [(0, 8)], b""),
        5: (4, [(0, 4)], b""),
    }


@pytest.mark.parametrize(
    ("length", "crowd"), [(1, 4096), (9, 4096), (12, 3), (100, 4096), (100, 5)]
)
def test_random_overlapping_duplicates_match_brute_force(
    spark, rng, configure, length, crowd
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    passages = [generate_prose(rng, size) for size in (8, 15, 17, 40, 90)] + [
        "ab" * 120,
        "é" * 130,
    ]
    texts = dict(enumerate(EDGE_CASE_TEXTS, start=-3))
    for doc_id in rng.sample(range(10, 500), 80):
        fragments = [
            rng.choice(passages)[rng.randrange(30) :] for _ in range(rng.randrange(4))
        ]
        texts[doc_id] = "".join(rng.choices("ab", k=rng.randrange(40))).join(fragments)
    result_df = remove_duplicate_substrings(
        documents(spark, texts.items()), length, crowd
    )
    assert outcome(result_df) == brute_force_repeats(texts, length)


def test_long_texts_are_deduplicated_without_truncation(spark, rng):
    long_text = generate_prose(rng, 90_000)
    texts = {
        1: long_text + long_text[1000:1300],
        2: "a" * 60_000,
        3: long_text[-5000:] + "!",
    }
    assert outcome(
        remove_duplicate_substrings(documents(spark, texts.items()))
    ) == brute_force_repeats(texts, 100)


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [(1, "abcdef"), (1, "abcdef"), (None, "abcdef"), (2, "xbcdey"), (2, "zzz")]
    docs = with_conflicting_columns(
        documents(spark, rows), "bytes", "key", "spans", "kept", "copy"
    )
    assert outcome(remove_duplicate_substrings(docs, 4)) == {
        1: (6, [], b"abcdef"),
        None: (6, [], b"abcdef"),
        2: (6, [(1, 5)], b"xy"),
    }


def test_query_reuses_text_shuffle_exchange(spark, data_dir):
    result_df = queries.repeated_passages(spark, data_dir)
    result_df.collect()
    assert "ReusedExchange" in result_df._jdf.queryExecution().executedPlan().toString()


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir, corpus):
    expected = {
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in brute_force_repeats(
            corpus, 100
        ).items()
    }
    assert (
        set(map(tuple, queries.repeated_passages(spark, data_dir).collect()))
        == expected
    )
