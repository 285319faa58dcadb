"""Queries that run each corpus operator with standard settings on a table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanlake.llm.bpe import default_tokenizer, encode_and_decode
from scanlake.llm.exact_dedup import mark_duplicates, remove_whitespace
from scanlake.llm.mixing import plan_mix
from scanlake.llm.quality import assess_quality
from scanlake.llm.repeats import remove_duplicate_substrings
from scanlake.llm.shards import write_shards
from scanlake.llm.simhash import cluster_near_duplicates
from scanlake.llm.tables import read_table
from scanlake.llm.toxicity import score_toxicity
from scanlake.llm.url_filter import apply_url_rules, create_rules_df
from scanlake.llm.url_rules import ALLOW, BLOCK
from scanlake.plans.lineage import new_scratch_path

TOXICITY_THRESHOLD = 0.7
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what is removed from each document by deduplicating 100-byte substrings."""
    return remove_duplicate_substrings(
        _read_documents(spark, data_dir), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    digest = F.sha2(remove_whitespace(F.col("text")), 256).alias("text_sha256")
    marked = mark_duplicates(_read_documents(spark, data_dir))
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled token sequences and return each one's location and documents."""
    docs = _read_documents(spark, data_dir)
    output_dir = new_scratch_path(spark, "shards")
    return write_shards(
        docs, output_dir, default_tokenizer(), key="epoch-0", file_order=True
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 1, 2, 3."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = plan_mix(_read_documents(spark, data_dir, "source"))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return encode_and_decode(
        _read_documents(spark, data_dir), default_tokenizer()
    ).select(
        "doc_id",
        F.expr("length(token_bytes) div 4").alias("n_tokens"),
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, based on the rule matching its URL or an alias."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate cluster.

    Fingerprints use three-word shingles. Clusters are connected components of documents within a
    Hamming distance of 2.
    """
    clusters = cluster_near_duplicates(
        _read_documents(spark, data_dir), shingle_length=3, max_distance=2
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics and whether it passes the quality filter."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdict_columns = ["base_failed", "kept", "quality", "objections"]
    return assess_quality(_read_documents(spark, data_dir)).select(
        "doc_id", *metric_columns, *verdict_columns
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out a third of labels from training."""
    train_labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(_read_documents(spark, data_dir), train_labels)
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "evidence",
        "passage",
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def _read_documents(spark: SparkSession, data_dir: str, *others: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text", *others)
