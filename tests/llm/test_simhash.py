from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from scanlake.llm import queries
from scanlake.llm.byte_index import build_block_masks, link_within_blocks
from scanlake.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)


def reference_fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingle_starts = range(max(len(tokens) - 2, 1)) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(tokens[i : i + 3]), seed=42)
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        queue = [root] if root not in components else []
        components.setdefault(root, root)
        for node in queue:
            for candidate, value in fingerprints.items():
                if (
                    candidate not in components
                    and (value ^ fingerprints[node]).bit_count() <= max_distance
                ):
                    components[candidate] = root
                    queue.append(candidate)
    return components


def test_fingerprint_matches_reference_implementation(rng):
    for text in [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "É a b c",
        "a b a b a b",
        generate_prose(rng, 40_000),
    ]:
        assert fingerprint((text or "").encode(), 3) % 2**64 == reference_fingerprint(
            text
        )


@pytest.mark.parametrize("max_distance", range(7))
def test_near_duplicate_pairs_share_block_and_sub_block(max_distance):
    for positions in combinations(range(8), max_distance):
        flipped_bits = sum(1 << 8 * pos for pos in positions)
        shared_blocks = [
            sub_masks
            for mask, sub_masks in build_block_masks(max_distance).items()
            if not mask & flipped_bits
        ]
        assert shared_blocks
        for sub_masks in shared_blocks:
            mask = next(mask for mask in sub_masks if not mask & flipped_bits)
            roots = link_within_blocks(
                np.array([0, flipped_bits]), np.array([mask] * 2), max_distance
            )
            assert roots.tolist() == [0, 0]


def test_linking_checks_hamming_distance_within_block():
    fingerprints = np.array([0, 0b111, 0b1111, -(2**63)])
    masks = np.full(4, 0xFFFFFFFF0000)
    assert link_within_blocks(fingerprints, masks, 2).tolist() == [0, 1, 1, 0]


@pytest.mark.parametrize(("max_distance", "crowd"), [(2, 256), (2, 2), (3, 2)])
def test_clusters_of_random_edits_match_brute_force(
    spark, rng, configure, max_distance, crowd
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    variants = [words(rng, 300) for _ in range(3)]
    for _ in range(150):
        edited = list(rng.choice(variants))
        edited[rng.randrange(300)] = "changed"
        variants.append(edited)
    texts = dict(
        zip(
            rng.sample(range(-99, 999), 200),
            [*map(" ".join, variants), *EDGE_CASE_TEXTS * 3],
        )
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    actual = cluster_near_duplicates(
        documents(spark, texts.items()), 3, max_distance, crowd
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == reference_components(
        fingerprints, max_distance
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (2, "a b c"),
        (2, "a b c"),
        (None, "A  b c"),
        (2, "x y z"),
        (None, "no id"),
        (5, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "node", "row", "id", "copy"
    )
    clustered_rows = cluster_near_duplicates(docs).collect()
    assert Counter((row.doc_id, row.component_id) for row in clustered_rows) == Counter(
        [(2, 2), (2, 2), (None, 2), (2, 2), (None, None), (5, 5)]
    )
    assert Counter(drop_near_duplicates(docs).collect()) == Counter(
        docs.collect()[i] for i in (0, 3, 4, 5)
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir, corpus):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in corpus.items()
    }
    components = reference_components(fingerprints, 2)
    assert sorted(map(tuple, queries.near_copies(spark, data_dir).collect())) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
