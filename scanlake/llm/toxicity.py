"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine.

A few abusive words make a long text toxic, but over the full vocabulary its nearest neighbours
would only share its topic. Vectors therefore use the *discriminative terms*: all terms that a
likelihood-ratio test associates with the toxic examples (Yang and Pedersen, 1997). One extra
out-of-vocabulary (OOV) term represents the rest of the text, so that cosine similarity separates
an isolated word from frequent use. Clean examples containing discriminative terms count as negative
votes. A text with no discriminative terms is compared with the same examples over the full
vocabulary. Those votes are less informative, so they are calibrated separately.

The rest of a long text would dilute a single abusive passage, so overlapping passages, as long as
the median toxic example, are also scored on their discriminative terms. The final score is the
greater of two probabilities: one from the whole-text vote and one from the highest vote.

Document frequencies are computed over the whole corpus. The examples are the distinct texts of a
bounded sample. They are sent to every task, so no other text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from scanlake.llm.arrays import (
    make_binary_udf,
    chunk_by_size,
    flatten_binary_array,
    sizes_to_offsets,
    build_struct_array,
)
from scanlake.llm.columns import text_bytes, text_or_empty, with_struct_fields
from scanlake.llm.full_search import NEIGHBOURS_SCHEMA, FullVocabularySearch
from scanlake.llm.neighbour_votes import (
    VOTES_SCHEMA,
    KnnVoter,
    fit_sigmoid,
    compute_votes,
)
from scanlake.llm.passages import compute_passage_bounds
from scanlake.llm.terms import count_terms
from scanlake.plans.lineage import materialize_as_table
from scanlake.plans.sizing import get_shuffle_partitions

_TEXT_BYTES_PER_BATCH = 2**21
_MIN_LIFT = 20
# IDF of the OOV term, which represents the rest of a text and is counted once per byte.
_OOV_WEIGHT = 0.16
_VECTOR_SCHEMA = "terms array<int>, counts array<bigint>"


@dataclass(frozen=True)
class NeighbourSettings:
    """The number of voting neighbours and the size limits for the labelled sample.

    Examples are sampled in order of their id hash, up to ``max_examples`` and while their
    discriminative-term vectors have at most ``max_postings`` entries in total. This bounds the size
    of the broadcast index.
    """

    k: int = 9
    max_examples: int = 200_000
    max_postings: int = 4_000_000


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: NeighbourSettings = NeighbourSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``score`` (calibrated toxicity probability) and ``evidence`` per row.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for a subset of the documents. Other values and
    null ids are ignored, and conflicting labels resolve to toxic. Duplicate texts form one example
    with their majority label, or toxic on a tie. ``evidence`` lists the nearest examples. If a
    passage gets a higher vote than the whole text, ``passage`` holds its ``start`` and ``stop``
    (zero-based character offsets) and its own ``evidence``; otherwise it is null.

    A row's score depends only on its full text, so duplicate rows and rows with a null id are
    scored like any other, and extra columns are ignored. Ties between neighbours are broken
    deterministically. A text that is null, empty or shares no term with any example has no evidence
    and scores like one with only clean neighbours, or 0.5 if there are no examples at all. Empty
    input produces empty output.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    sampled_labels = F.broadcast(_sample_labels(labels, settings.max_examples))
    labelled = _deduplicate_texts(docs.join(sampled_labels, "doc_id"))
    vocabulary = spark.sparkContext.broadcast(telling_terms(labelled, settings))
    (median_length,) = labelled.where("toxic").agg(F.median(F.length("text"))).first()
    vectorize = partial(
        _with_term_vectors, vocabulary=vocabulary, length=math.ceil(median_length or 1)
    )
    vectors = materialize_as_table(vectorize(docs).drop("text"))
    idf = _compute_idf(vectors, len(vocabulary.value))

    examples = materialize_as_table(vectorize(labelled).drop("text"))
    in_index = _fits_in_index(examples, settings.max_postings)
    distinct_vectors = _deduplicate_vectors(examples.where(in_index))
    voter = spark.sparkContext.broadcast(
        KnnVoter.of(distinct_vectors.toArrow(), idf, settings.k).packed()
    )

    # Vectors are small but expensive to score, so repartition them across all tasks.
    n_partitions = get_shuffle_partitions(spark)
    index_ids = F.broadcast(
        distinct_vectors.select("terms", "counts", F.col("doc_id").alias("indexed_as"))
    )
    indexed_examples = examples.where(in_index).join(index_ids, ["terms", "counts"])
    leave_one_out_votes = indexed_examples.repartition(n_partitions).mapInArrow(
        lambda batches: map(KnnVoter.unpack(voter.value).votes_without_self, batches),
        "vote double, highest double, toxic boolean",
    )
    nonempty_vectors = vectors.where(F.size("terms") > 0)
    votes = nonempty_vectors.repartition(n_partitions).mapInArrow(
        lambda batches: map(KnnVoter.unpack(voter.value).votes, batches),
        from_arrow_schema(VOTES_SCHEMA),
    )
    fallback_scores = _score_with_full_vocabulary(
        docs, labelled.where(in_index), vocabulary, settings.k
    )
    return _calibrate_scores(votes, leave_one_out_votes).unionByName(fallback_scores)


def _score_with_full_vocabulary(
    docs: DataFrame, examples: DataFrame, vocabulary: Broadcast, k: int
) -> DataFrame:
    """Score the documents that contain no term from ``vocabulary``, using all their terms."""
    texts = docs.select("doc_id", text_bytes().alias("bytes"))
    examples = examples.select(
        "doc_id", text_bytes().alias("bytes"), "example", "toxic"
    )
    idf = 1 + F.log((1 + docs.count()) / (1 + F.col("n")))
    terms = _compute_term_frequencies(docs.withColumn("toxic", F.lit(False)))
    search = FullVocabularySearch.of(examples, terms.select("term", idf.alias("idf")))

    # Every example is also a document, so searching for k + 1 neighbours also yields its k
    # leave-one-out neighbours. The digest distinguishes documents that share an id.
    digest = F.unhex(F.sha2("bytes", 256))
    neighbours = materialize_as_table(
        texts.withColumn("digest", digest).mapInArrow(
            lambda batches: search.nearest(batches, k + 1, lacking=vocabulary.value),
            f"doc_id bigint, digest binary, neighbours {NEIGHBOURS_SCHEMA}",
        )
    )
    other_neighbours = F.filter(
        "neighbours", lambda neighbour: neighbour["example"] != F.col("example")
    )
    leave_one_out = (
        examples.select("doc_id", digest.alias("digest"), "example", "toxic")
        .join(neighbours, ["doc_id", "digest"])
        .dropDuplicates(["doc_id", "digest"])
        .withColumn("neighbours", other_neighbours)
    )
    return _calibrate_scores(
        _compute_top_k_votes(neighbours, "doc_id", k),
        _compute_top_k_votes(leave_one_out, "toxic", k),
    )


def _compute_top_k_votes(df: DataFrame, key: str, k: int) -> DataFrame:
    """Return the ``key`` column and the vote of each row's first ``k`` ``neighbours``."""
    voters = F.transform(
        F.slice("neighbours", 1, k), lambda neighbour: neighbour.dropFields("example")
    )
    return df.select(key, voters.alias("voters")).mapInArrow(
        lambda batches: (
            pa.record_batch({key: batch[key], **compute_votes(batch["voters"])})
            for batch in batches
        ),
        StructType([df.schema[key], *from_arrow_schema(VOTES_SCHEMA.remove(0))]),
    )


def _calibrate_scores(votes: DataFrame, leave_one_out_votes: DataFrame) -> DataFrame:
    """Convert votes to probabilities, calibrated on the examples' labels and leave-one-out votes.

    The maximum of many votes is more likely to be high by chance. It gets its own sigmoid so that
    it does not raise the threshold for the whole-text vote.
    """
    vote_counts = (
        leave_one_out_votes.groupBy("vote", "highest", "toxic").count().collect()
    )
    text_votes, max_votes, labels, counts = (
        np.array(sorted(vote_counts), float).reshape(-1, 4).T
    )

    def calibrate(column_name: str, training_votes: np.ndarray) -> Column:
        slope, intercept = fit_sigmoid(training_votes, labels, counts)
        return 1 / (1 + F.exp(-(slope * F.col(column_name) + intercept)))

    score = F.greatest(calibrate("vote", text_votes), calibrate("highest", max_votes))
    return votes.select("doc_id", score.alias("score"), "evidence", "passage")


def telling_terms(examples: DataFrame, settings: NeighbourSettings) -> pa.Array:
    """Return the sorted terms with a high, statistically significant lift in toxic examples.

    The significance threshold grows with the number of examples, as does the number of terms tested.
    """
    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    if not n_toxic or not n_clean:
        return pa.array([], pa.string())
    toxic_with_term = F.col("n_toxic")
    clean_with_term = F.col("n") - F.col("n_toxic")
    g_statistic = 2 * (
        _log_likelihood(toxic_with_term, clean_with_term)
        + _log_likelihood(n_toxic - toxic_with_term, n_clean - clean_with_term)
        - _log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    terms = (
        _compute_term_frequencies(examples)
        .where(toxic_with_term / n_toxic >= _MIN_LIFT * clean_with_term / n_clean)
        .where(g_statistic >= 2 * math.log(n_toxic + n_clean))
    )
    selected_terms = (
        terms.select("term").limit(settings.max_postings + 1).toArrow()["term"]
    )
    if len(selected_terms) > settings.max_postings:
        raise ValueError(
            "The examples have more telling terms than max_postings allows"
        )
    return selected_terms.combine_chunks().cast(pa.string()).sort()


def _log_likelihood(n_toxic: Column, n_clean: Column) -> Column:
    parts = [
        F.when(n > 0, n * F.log(n / (n_toxic + n_clean))).otherwise(0.0)
        for n in (n_toxic, n_clean)
    ]
    return parts[0] + parts[1]


def _sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    distinct_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("boolean").alias("toxic")
    )
    # Prefilter by hash; otherwise every task would send its top ``max_examples`` to the final task.
    id_hash = F.xxhash64("doc_id")
    fraction = (2 * max_examples + 100) / max(distinct_labels.count(), 1)
    candidates = distinct_labels.where(id_hash / 2.0**64 + 0.5 <= fraction)
    return materialize_as_table(candidates.orderBy(id_hash).limit(max_examples))


def _deduplicate_texts(examples: DataFrame) -> DataFrame:
    """Return one row with an ``example`` id per distinct text, so duplicates add no weight."""
    majority_label = 2 * F.count_if("toxic") >= F.count("*")
    distinct_texts = examples.groupBy(text_or_empty().alias("text")).agg(
        majority_label.alias("toxic"), _min_id_for_label(majority_label).alias("doc_id")
    )
    return materialize_as_table(
        distinct_texts.withColumn("example", F.monotonically_increasing_id())
    )


def _min_id_for_label(is_toxic: Column) -> Column:
    """Return an aggregate expression for the lowest id among examples with the given label."""
    min_ids = [
        F.min(F.when(F.col("toxic") == label, F.col("doc_id")))
        for label in (True, False)
    ]
    return F.when(is_toxic, min_ids[0]).otherwise(min_ids[1])


def _compute_term_frequencies(texts: DataFrame) -> DataFrame:
    return (
        texts.select(text_bytes().alias("bytes"), "toxic")
        .mapInArrow(_count_terms_by_label, "term string, n bigint, n_toxic bigint")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    )


def _count_terms_by_label(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["bytes"]
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for start, stop in chunk_by_size(
            np.diff(flatten_binary_array(texts)[1]), _TEXT_BYTES_PER_BATCH
        ):
            text_indices, term_indices, _, terms = count_terms(texts[start:stop])
            n_toxic = np.bincount(
                term_indices[is_toxic[start + text_indices]], minlength=len(terms)
            )
            yield pa.record_batch(
                {"term": terms, "n": np.bincount(term_indices), "n_toxic": n_toxic}
            )


def _with_term_vectors(
    docs: DataFrame, vocabulary: Broadcast, length: int
) -> DataFrame:
    """Add each text's vocabulary ``terms``, followed by the OOV term, and their ``counts``.

    ``passages`` holds the same vectors for each passage of about ``length`` characters that
    contains a vocabulary term.
    """

    def build_vectors(texts: pa.Array) -> dict[str, pa.Array]:
        text_indices, term_indices, counts, terms = count_terms(texts, vocabulary.value)
        sizes = np.bincount(text_indices, minlength=len(texts))
        ends = np.cumsum(sizes)[sizes > 0]
        term_indices = np.insert(term_indices, ends, len(terms))
        counts = np.insert(
            counts, ends, np.diff(flatten_binary_array(texts)[1])[sizes > 0]
        )
        offsets = pa.array(sizes_to_offsets(sizes + (sizes > 0)), pa.int32())
        to_list_array = partial(pa.ListArray.from_arrays, offsets)
        return {"terms": to_list_array(term_indices), "counts": to_list_array(counts)}

    def vectorize_batch(texts: pa.Array) -> pa.Array:
        text_vectors = build_vectors(texts)
        spans = []
        passage_texts = []
        for text_index in np.flatnonzero(text_vectors["terms"].value_lengths()):
            text = texts[text_index].as_py().decode(errors="replace")
            for start, stop in compute_passage_bounds(text, length):
                spans.append((text_index, start, stop))
                passage_texts.append(text[start:stop].encode())
        text_indices, starts, stops = np.array(spans, np.int64).reshape(-1, 3).T
        passage_vectors = build_struct_array(
            start=starts,
            stop=stops,
            **build_vectors(pa.array(passage_texts, pa.binary())),
        )
        has_terms = passage_vectors.field("terms").value_lengths().to_numpy() > 0
        offsets = sizes_to_offsets(
            np.bincount(text_indices[has_terms], minlength=len(texts))
        )
        passages = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), passage_vectors.filter(has_terms)
        )
        return build_struct_array(**text_vectors, passages=passages)

    return_type = f"{_VECTOR_SCHEMA}, passages array<struct<start bigint, stop bigint, {_VECTOR_SCHEMA}>>"
    vector = make_binary_udf(
        lambda: vectorize_batch, return_type, _TEXT_BYTES_PER_BATCH
    )(text_bytes())
    return with_struct_fields(docs, vector, ["terms", "counts", "passages"])


def _compute_idf(vectors: DataFrame, n_terms: int) -> np.ndarray:
    term_counts = (
        vectors.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_frequencies = np.zeros(n_terms + 1)
    doc_frequencies[term_counts["term"].to_numpy()] = term_counts["count"].to_numpy()
    return np.append(
        1 + np.log((1 + vectors.count()) / (1 + doc_frequencies[:-1])), _OOV_WEIGHT
    )


def _fits_in_index(examples: DataFrame, max_postings: int) -> Column:
    """Return a predicate for the examples that fit within ``max_postings``, in id hash order."""
    id_hash = F.xxhash64("doc_id")
    sizes = examples.groupBy(id_hash.alias("draw")).agg(
        F.sum(F.size("terms")).alias("size")
    )
    hashes, sizes = (
        column.to_numpy() for column in sizes.toArrow().sort_by("draw").columns
    )
    overflow_hashes = hashes[np.cumsum(sizes) > max_postings]
    return id_hash < int(overflow_hashes[0]) if len(overflow_hashes) else F.lit(True)


def _deduplicate_vectors(examples: DataFrame) -> DataFrame:
    n, n_toxic = F.count("*"), F.count_if("toxic")
    representative_id = _min_id_for_label(2 * n_toxic > n)
    grouped = examples.groupBy("terms", "counts")
    return materialize_as_table(
        grouped.agg(
            n.alias("n"), n_toxic.alias("n_toxic"), representative_id.alias("doc_id")
        )
    )
