from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from scanlake.llm import queries
from scanlake.llm.exact_dedup import (
    PARTITION_BYTES,
    drop_exact_duplicates,
    mark_duplicates,
    group_equal_texts,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def collect_duplicate_marks(docs, part_bytes=PARTITION_BYTES) -> Counter:
    marked_df = mark_duplicates(docs, part_bytes).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    return Counter(map(tuple, marked_df.collect()))


def test_distinguishes_texts_ending_near_radix_digit_boundaries():
    texts = [b"a" * size for size in (0, 1, 63, 64, 65, 575, 576, 577)] * 2
    assert sorted(group_equal_texts(texts)) == [[i, i + 8] for i in range(8)]


@pytest.mark.parametrize(
    "part_bytes", [PARTITION_BYTES, 20_000], ids=["in tasks", "across tasks"]
)
def test_groups_match_brute_force(spark, rng, configure, part_bytes):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    base_text = generate_prose(rng, 300)
    texts = EDGE_CASE_TEXTS * 5 + ["b" * 64] * 12 + ["b" * 65] * 2 + [base_text] * 40
    texts += [
        base_text[: rng.choice([50, 100, 700, 1500])] + rng.choice("xy \n")
        for _ in range(90)
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    assert collect_duplicate_marks(documents(spark, rows), part_bytes) == Counter(
        (member[1], min(group)[1], len(group), member == min(group))
        for group in groups.values()
        for member in group
    )


@pytest.mark.parametrize("part_bytes", [PARTITION_BYTES, 1])
def test_keeps_one_duplicate_row_and_ranks_null_ids_last(spark, part_bytes):
    rows = [(1, "a b"), (1, "a b"), (None, "a b"), (0, "ab"), (None, "c")]
    assert collect_duplicate_marks(documents(spark, rows), part_bytes) == Counter(
        [
            (1, 1, 4, True),
            (1, 1, 4, False),
            (None, 1, 4, False),
            (0, 1, 4, False),
            (None, None, 1, True),
        ]
    )


def test_distinguishes_long_texts_differing_only_in_suffix(spark, rng):
    long_text = generate_prose(rng, 300_000)
    docs = documents(
        spark, [(1, long_text + "a"), (2, long_text + "b"), (3, long_text + " a")]
    )
    assert collect_duplicate_marks(docs) == Counter(
        [(1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True)]
    )


def test_deduplication_preserves_other_columns(spark):
    column_names = ("kept", "row", "rank", "node", "digit", "others", "a.b")
    docs = with_conflicting_columns(
        documents(spark, [(1, "a"), (2, "a ")]), *column_names
    )
    assert drop_exact_duplicates(docs).collect() == docs.where("doc_id = 2").collect()
    assert mark_duplicates(docs).columns.count("kept") == 1


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir, stated):
    rows = queries.exact_copies(spark, data_dir).collect()
    assert sorted(map(tuple, rows)) == stated("exact_copies")
