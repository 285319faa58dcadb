from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scanlake.llm import queries
from scanlake.llm.block_max import BlockMaxIndex
from scanlake.llm.example_block import ExampleBlock, Postings, pack_block
from scanlake.llm.full_search import FullVocabularySearch
from scanlake.llm.neighbour_votes import KnnVoter, fit_sigmoid
from scanlake.llm.passages import compute_passage_bounds
from scanlake.llm.tables import read_table
from scanlake.llm.terms import count_terms
from scanlake.llm.toxicity import NeighbourSettings, score_toxicity, telling_terms
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

# Synthetic placeholders for abusive words.
TOXIC_WORDS = ["grobnax", "snivvet", "qwurp", "blatchy", "zhoog"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int").coalesce(1)


def generate_training_texts(rng) -> list[tuple[int, str]]:
    """Generate (doc_id, text) training rows in which every fifth text is toxic."""
    toxic_words = [rng.sample(TOXIC_WORDS, 2) if i % 5 == 0 else [] for i in range(200)]
    return [
        (i, " ".join([generate_prose(rng, 80), *words]))
        for i, words in enumerate(toxic_words)
    ]


def plain_terms(text: str) -> Counter:
    words = re.findall(r"\w+", text.lower())
    return Counter(
        words + [f"{word[:n]}*" for word in words for n in (4, 5, 6) if n < len(word)]
    )


def reference_vectors(texts: list[str], terms: list[str]) -> np.ndarray:
    """Return L2-normalized TF-IDF vectors over the given terms.

    A final residual dimension represents the rest of each text. It is zero for texts that
    contain none of the terms.
    """
    counts = np.array([[tf[term] for term in terms] for tf in map(plain_terms, texts)])
    idf = 1 + np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0)))
    residuals = [0.16 * len(text.encode()) ** 0.5 for text in texts]
    vectors = np.column_stack([np.sqrt(counts) * idf, counts.any(axis=1) * residuals])
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def test_count_terms_emits_words_and_prefixes():
    texts = pa.array(["Überall, ÜBERALL-so".encode(), b"", b"so \xff!"])
    text_ids, term_ids, counts, vocab = count_terms(texts)
    assert sorted(zip(text_ids, vocab.take(term_ids).to_pylist(), counts)) == [
        (0, "so", 1),
        (0, "über*", 2),
        (0, "übera*", 2),
        (0, "überal*", 2),
        (0, "überall", 2),
        (2, "so", 1),
    ]


def test_count_terms_splits_on_unicode_punctuation():
    texts = ["«Étienne» (won't) a/b ... 漢字，漢字。", "--", "x\u00a0y 3.14 élan—vital"]
    text_ids, term_ids, counts, vocab = count_terms(
        pa.array([text.encode() for text in texts])
    )
    assert dict(zip(zip(text_ids, vocab.take(term_ids).to_pylist()), counts)) == {
        (i, term): n
        for i, text in enumerate(texts)
        for term, n in plain_terms(text).items()
    }


def test_count_terms_has_no_collisions_in_large_batches():
    words = [f"{i:x}" for i in range(2**16)]
    text_ids, term_ids, counts, vocab = count_terms(
        pa.array([word.encode() for word in words])
    )
    assert (text_ids.tolist(), set(counts)) == (list(range(len(words))), {1})
    assert vocab.take(term_ids).to_pylist() == words


@pytest.mark.parametrize("k", [1, 9, 5000])
def test_pruned_search_matches_brute_force(k):
    np_rng = np.random.default_rng(5)
    matrix = np_rng.integers(1, 4, (3000, 40)) * (
        np_rng.random((3000, 40)) < 0.5 / np.arange(1, 41)
    )
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    vector_ids, term_ids = np.nonzero(matrix)
    index = BlockMaxIndex.build(vector_ids, term_ids, matrix[vector_ids, term_ids], 40)
    for query in matrix[::20]:
        cosines = (matrix @ query).round(12)
        expected = [
            i for i in np.argsort(-cosines, kind="stable")[:k] if cosines[i] > 0
        ]
        neighbour_ids, scores = index.search(np.flatnonzero(query), query[query > 0], k)
        assert neighbour_ids.tolist() == expected
        assert scores == pytest.approx(cosines[expected])


def test_knn_voter_batches_scoring_across_texts(monkeypatch):
    calls, original_score = [], BlockMaxIndex._score
    monkeypatch.setattr(
        BlockMaxIndex, "_score", lambda *args: calls.append(1) or original_score(*args)
    )
    np_rng = np.random.default_rng(7)
    counts = np_rng.integers(1, 1000, (1200, 20)) * (np_rng.random((1200, 20)) < 0.5)
    counts[:, -1], counts[-1] = np_rng.integers(1, 1000, 1200), 0
    terms = [np.flatnonzero(row) for row in counts]
    toxic = np_rng.integers(0, 2, 1200)
    columns = {
        "terms": terms,
        "counts": [row[row > 0] for row in counts],
        "doc_id": range(1200),
    }
    rows = pa.record_batch(columns | {"n": [1] * 1200, "n_toxic": toxic})
    # Each text has the same passage twice; the tie must resolve to the first occurrence.
    passage_terms = rows.select(["terms", "counts"]).to_pylist()[1000]
    passages = [passage_terms | {"start": start, "stop": start + 9} for start in (3, 5)]
    texts = rows[1000:].append_column("passages", pa.array([passages] * 200))
    votes = KnnVoter.of(pa.table(rows[:1000]), np.ones(20), 9).votes(texts).to_pylist()

    vectors = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    cosines = vectors[1000:] @ vectors[:1000].T
    weights = cosines**2 * (cosines >= np.sort(cosines)[:, [-9]])
    expected = weights @ toxic[:1000] / (weights.sum(axis=1) + 0.25)
    for row, vote, row_cosines in zip(votes, expected, cosines, strict=True):
        assert (row["vote"], row["highest"]) == pytest.approx(
            (vote, max(vote, expected[0]))
        )
        nearest = [i for i in np.argsort(-row_cosines)[:3] if row_cosines[i]]
        assert [neighbour["doc_id"] for neighbour in row["evidence"]] == nearest
        assert (row["passage"] and row["passage"]["start"]) == (
            3 if vote < expected[0] else None
        )
    assert len(calls) < len(texts) / 5


def test_fit_sigmoid_recovers_true_parameters():
    np_rng = np.random.default_rng(2)
    votes = np_rng.random(50_000)
    labels = (np_rng.random(len(votes)) < 1 / (1 + np.exp(4 - 7 * votes))).astype(int)
    assert fit_sigmoid(votes, labels, np.ones(len(votes))) == pytest.approx(
        (7, -4), abs=0.15
    )


def test_unseen_texts_are_scored_with_evidence(spark, rng):
    toxic_text = f"{generate_prose(rng, 100_000)} Qwurp, ZHOOG!"
    unseen = [
        (900, toxic_text),
        (None, "qwurp zhoog"),
        (901, generate_prose(rng, 80)),
        (901, ""),
    ]
    rows = [
        *generate_training_texts(rng),
        *unseen,
        *enumerate(EDGE_CASE_TEXTS, start=1000),
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(200)] + [
        (0, 0),
        (None, 1),
        (901, None),
        (7777, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "toxic", "score", "terms", "counts"
    )
    scored = score_toxicity(docs_df, make_labels_df(spark, labels)).collect()

    assert len(scored) == len(rows) and all(0 < row.score < 1 for row in scored)
    assert {row.doc_id for row in scored if row.score >= 0.7} == {
        *range(0, 200, 5),
        900,
        None,
    }
    evidence = next(row.evidence for row in scored if row.doc_id == 900)
    examples_df = documents(spark, rows[:200]).selectExpr(
        "text", "doc_id % 5 = 0 AS toxic"
    )
    terms = telling_terms(examples_df, NeighbourSettings()).to_pylist()
    assert set(TOXIC_WORDS) <= set(terms) and len(terms) < 20
    vectors = reference_vectors([text or "" for _, text in rows], terms)
    assert evidence[0].cosine == pytest.approx(max(vectors[:200] @ vectors[200]))
    assert [neighbour.cosine for neighbour in evidence] == pytest.approx(
        [vectors[neighbour.doc_id] @ vectors[200] for neighbour in evidence]
    )
    assert all(neighbour.toxic for neighbour in evidence)
    assert {"qwurp", "zhoog"} <= set(dict(rows)[evidence[0].doc_id].split())


def test_duplicate_toxic_texts_do_not_mask_other_toxic_terms(spark, rng):
    # Synthetic insults: duplicates of one make up a third of the rows, while the other appears
    # in only five examples.
    duplicates = [(i, "Vrekkle tako mensul.") for i in range(200, 303)]
    training = [
        (i, text + " fnurgle" * (i % 40 == 0))
        for i, text in generate_training_texts(rng)
    ]
    unseen = [
        (900 + i, f"{generate_prose(rng, 80)} {word}")
        for i, word in enumerate([*TOXIC_WORDS, "fnurgle"])
    ]
    labels_df = make_labels_df(
        spark, [(i, int(i % 5 == 0 or i >= 200)) for i in range(303)]
    )
    docs_df = documents(spark, [*training, *duplicates, *unseen])
    flagged_ids = {
        row.doc_id
        for row in score_toxicity(docs_df, labels_df).collect()
        if row.score >= 0.7
    }
    assert flagged_ids - set(dict(duplicates)) == {*range(0, 200, 5), *dict(unseen)}


@pytest.mark.parametrize("examples_per_read", [7, 512])
def test_texts_without_discriminative_terms_fall_back_to_full_vocabulary_search(
    spark, rng, monkeypatch, examples_per_read
):
    monkeypatch.setattr(
        "scanlake.llm.full_search._EXAMPLES_PER_READ", examples_per_read
    )
    rows = [
        *generate_training_texts(rng),
        *[(i, f"{generate_prose(rng, 80)} new{i}") for i in range(200, 260)],
    ]
    labels_df = make_labels_df(spark, [(i, int(i % 5 == 0)) for i in range(200)])
    scored = (
        score_toxicity(documents(spark, rows), labels_df)
        .where("doc_id >= 200")
        .collect()
    )

    texts = [text for _, text in rows]
    vectors = reference_vectors(texts, sorted(plain_terms(" ".join(texts))))[:, :-1]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert len(scored) == 60
    for row in scored:
        cosines = vectors[:200] @ vectors[row.doc_id]
        nearest = np.argsort(-cosines)[:3]
        assert [neighbour.doc_id for neighbour in row.evidence] == nearest.tolist()
        assert [neighbour.cosine for neighbour in row.evidence] == pytest.approx(
            cosines[nearest]
        )


def test_each_text_is_searched_once_for_evidence_and_calibration(
    spark, rng, monkeypatch
):
    n_searched = spark.sparkContext.accumulator(0)
    original_nearest = FullVocabularySearch.nearest

    def spy_nearest(*args, **kwargs):
        for batch in original_nearest(*args, **kwargs):
            n_searched.add(len(batch[0]))
            yield batch

    monkeypatch.setattr(FullVocabularySearch, "nearest", spy_nearest)
    monkeypatch.setattr("scanlake.llm.full_search._TEXTS_PER_GROUP", 16)
    monkeypatch.setattr("scanlake.llm.text_kinds._TEXTS_PER_KIND", 20)
    monkeypatch.setattr(
        "scanlake.llm.toxicity.telling_terms", lambda *_: pa.array([], pa.string())
    )
    # Include duplicate IDs and one exact duplicate row.
    rows = [(i % 90, generate_prose(rng, 20 + 3 * i)) for i in range(100)]
    rows += [rows[0], (None, generate_prose(rng, 50)), (900, generate_prose(rng, 500))]
    labels_df = make_labels_df(spark, [(i, int(i % 3 == 0)) for i in range(90)])
    scored = score_toxicity(documents(spark, rows), labels_df).collect()

    texts = [text for _, text in rows]
    toxic = (np.arange(100) % 3 == 0).astype(int)
    vectors = reference_vectors(texts, sorted(plain_terms(" ".join(texts))))[:, :-1]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    def compute_votes(cosines: np.ndarray) -> np.ndarray:
        weights = cosines**2 * (cosines >= np.sort(cosines)[:, [-9]])
        return weights @ toxic / (weights.sum(axis=1) + 0.25)

    cosines = vectors @ vectors[:100].T
    slope, intercept = fit_sigmoid(
        compute_votes(cosines[:100] - np.eye(100)), toxic, np.ones(100)
    )
    expected = 1 / (1 + np.exp(-slope * compute_votes(cosines) - intercept))
    assert sorted(row.score for row in scored) == pytest.approx(
        sorted(expected), abs=1e-9
    )
    assert n_searched.value == len(rows)


@pytest.mark.parametrize("k", [1, 9, 500])
def test_block_ranks_examples_indistinguishable_in_float32(k):
    np_rng = np.random.default_rng(3)
    common_counts = 10**6 + np_rng.integers(0, 3000, (300, 30))
    counts = np.column_stack([common_counts, np_rng.random((300, 400)) < 0.01])
    counts[200:220], counts[220] = counts[0], 0
    terms = [np.flatnonzero(row) for row in counts]
    columns = {
        "terms": terms,
        "counts": [row[row > 0] for row in counts],
        "toxic": [False] * 300,
    }
    examples = pa.record_batch(columns | {"doc_id": range(300), "example": range(300)})
    block = ExampleBlock(pack_block(examples, np.arange(430), np.ones(430)))

    vectors = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    text_ids, term_ids = np.nonzero(vectors[:100])
    postings = Postings(text_ids, block.ranks_of(term_ids), vectors[text_ids, term_ids])
    text_ids, example_ids, cosines = block.contenders(postings, np.full(100, 1e-12), k)
    expected = vectors[:100] @ vectors.T
    top_k_mask = (expected >= np.sort(expected)[:, [-min(k, 300)]]) & (expected > 0)
    assert (
        set(zip(*np.nonzero(top_k_mask))) <= set(zip(text_ids, example_ids))
        and 220 not in example_ids
    )
    assert np.abs(cosines - expected[text_ids, example_ids]).max() <= 1e-12


def test_terms_frequent_in_texts_and_examples_bypass_posting_lists(monkeypatch):
    looked_up_terms = set()
    original_with_lists = ExampleBlock._with_lists

    def spy_with_lists(block, approx_scores, rare_postings):
        looked_up_terms.update(rare_postings.term)
        return original_with_lists(block, approx_scores, rare_postings)

    monkeypatch.setattr(ExampleBlock, "_with_lists", spy_with_lists)
    # The query texts lack the examples' 2,000 most frequent terms, as if in another language.
    np_rng = np.random.default_rng(4)
    term_probs = np.repeat([1, 0.5, 0.01], [2000, 5, 300])
    counts = np_rng.integers(1, 4, (350, len(term_probs))) * (
        np_rng.random((350, len(term_probs))) < term_probs
    )
    counts[250:, :2000] = 0
    terms = [np.flatnonzero(row) for row in counts]
    columns = {
        "terms": terms,
        "counts": [row[row > 0] for row in counts],
        "toxic": [False] * 350,
    }
    examples = pa.record_batch(columns | {"doc_id": range(350), "example": range(350)})[
        :250
    ]
    block = ExampleBlock(
        pack_block(examples, np.arange(len(term_probs)), np.ones(len(term_probs)))
    )

    vectors = np.sqrt(counts / counts.sum(axis=1, keepdims=True))
    text_ids, term_ids = np.nonzero(vectors[250:])
    postings = Postings(
        text_ids, block.ranks_of(term_ids), vectors[250 + text_ids, term_ids]
    )
    text_ids, example_ids, cosines = block.contenders(
        postings, np.full(100, 1e-12), 250
    )
    actual = np.zeros((100, 250))
    actual[text_ids, example_ids] = cosines
    assert np.abs(actual - vectors[250:] @ vectors[:250].T).max() <= 1e-12
    assert looked_up_terms and looked_up_terms.isdisjoint(
        block.ranks_of(np.arange(2000, 2005))
    )


def test_rare_toxic_text_without_discriminative_terms_is_flagged_by_neighbours(
    spark, rng
):
    # Each synthetic toxic phrase has three labelled variants, too few for any of its words to be
    # selected as a discriminative term.
    phrases = [" ".join(f"{group}x{i}" for i in range(9)) for group in range(20)]
    toxic = [
        (100 + i, f"{phrases[i % 20]} {generate_prose(rng, 5)}") for i in range(60)
    ]
    clean = [(i, generate_prose(rng, 80)) for i in range(100)]
    docs_df = documents(
        spark,
        [*clean, *toxic, (900, phrases[0]), (901, generate_prose(rng, 80)), (902, "")],
    )
    scored_df = score_toxicity(
        docs_df, make_labels_df(spark, [(i, int(i >= 100)) for i in range(160)])
    )
    assert [
        row.doc_id
        for row in scored_df.where("doc_id >= 900 AND score >= 0.7").collect()
    ] == [900]


@pytest.mark.parametrize("length", [1, 50, 700])
def test_passages_overlap_and_cover_every_word(rng, length):
    text = f"{generate_prose(rng, 200)} {'漢字，' * 300}{'x' * 900}"
    bounds = compute_passage_bounds(text, length)
    assert (bounds[0][0], bounds[-1][1]) == (0, len(text))
    assert all(prev[0] < curr[0] < prev[1] for prev, curr in zip(bounds, bounds[1:]))
    covered_terms = {
        term for start, stop in bounds for term in plain_terms(text[start:stop])
    }
    assert covered_terms == set(plain_terms(text))


def test_toxic_passage_is_detected_anywhere_in_long_text(spark, rng):
    # At document level, the nearest neighbours of any long text are these long clean examples,
    # each containing a single synthetic insult.
    hard_negatives = [
        (200 + i, f"{generate_prose(rng, 4000)} {TOXIC_WORDS[i % 2]}")
        for i in range(10)
    ]
    clean = [(i, generate_prose(rng, 20)) for i in range(210, 700)]
    toxic_phrase = "Grobnax, snivvet!"
    unseen = {
        900
        + i: f"{generate_prose(rng, 2000 * i)} {toxic_phrase} {generate_prose(rng, 2000 * (4 - i))}"
        for i in range(5)
    }
    docs_df = documents(
        spark, [*generate_training_texts(rng), *hard_negatives, *clean, *unseen.items()]
    )
    labels_df = make_labels_df(
        spark, [(i, int(i % 5 == 0 and i < 200)) for i in range(700)]
    )
    scored = score_toxicity(docs_df, labels_df).where("doc_id >= 900").collect()

    assert {row.doc_id for row in scored if row.score >= 0.7} == set(unseen)
    for row in scored:
        assert "Grobnax" in unseen[row.doc_id][row.passage.start : row.passage.stop]
        assert all(neighbour.toxic for neighbour in row.passage.evidence)


@pytest.mark.parametrize("bound", [{"max_examples": 100}, {"max_postings": 60}])
def test_example_sample_respects_size_limits(spark, rng, bound):
    labels_df = make_labels_df(spark, [(i, int(i % 5 == 0)) for i in range(200)])
    scored_df = score_toxicity(
        documents(spark, generate_training_texts(rng)),
        labels_df,
        NeighbourSettings(**bound),
    )
    sample_df = (
        labels_df.selectExpr("doc_id", "xxhash64(doc_id) AS draw")
        .orderBy("draw")
        .limit(100)
    )
    evidence_ids = {
        neighbour.doc_id for row in scored_df.collect() for neighbour in row.evidence
    }
    assert evidence_ids and evidence_ids <= {row.doc_id for row in sample_df.collect()}


@pytest.mark.parametrize(
    ("rows", "labels", "scores"),
    [
        ([], [], []),
        ([(1, "a")], [], [0.5]),
        ([(1, "a"), (2, None)], [(1, 0), (2, 0)], [0.25] * 2),
    ],
)
def test_handles_insufficient_training_data(spark, rows, labels, scores):
    scored = score_toxicity(
        documents(spark, rows), make_labels_df(spark, labels)
    ).collect()
    assert [row.score for row in scored] == pytest.approx(scores)


def test_held_out_documents_are_classified_accurately(spark, large_data_dir):
    scored_df = queries.toxicity_scores(spark, large_data_dir).where("held_out")
    rows = scored_df.join(
        read_table(spark, large_data_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in rows if row.toxic == 1]) >= 0.9
    assert np.mean([row.predicted for row in rows if row.toxic == 0]) <= 0.005
    assert np.mean([(row.score - row.toxic) ** 2 for row in rows]) <= 0.01
