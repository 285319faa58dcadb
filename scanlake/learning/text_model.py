"""A text classifier for short descriptions."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.plans.lineage import materialize_and_measure

# Terms are hashed into this many buckets, which bounds the model size for any vocabulary.
_NUM_HASH_FEATURES = 2**16


def terms_of(description: Column) -> Column:
    """Return the lowercase unigrams and bigrams of the full text."""
    unigrams = F.regexp_extract_all(F.lower(description), F.lit(r"\p{L}+"), 0)
    bigrams = F.regexp_extract_all(
        F.lower(description), F.lit(r"(?<!\p{L})(?=(\p{L}+ \p{L}+))"), 1
    )
    return F.concat(unigrams, bigrams)


def with_ranked_labels(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``ranked_labels`` to ``df``: the labels from ``train_df``, most likely first.

    Both DataFrames need a ``description`` column. ``train_df`` also needs a ``label`` column, with
    one row per label for multi-label texts. If ``train_df`` is empty, so is ``ranked_labels``.

    The model is complement naive Bayes (Rennie et al., 2003), which handles class imbalance well.
    Training is a single counting pass, so the result does not depend on row order.
    """
    terms = terms_of(F.col("description"))
    train_df, n_train = materialize_and_measure(
        train_df.select("label", terms.alias("terms")), F.count("*")
    )
    if not n_train:
        return df.withColumn("ranked_labels", F.array().cast("array<string>"))

    indexer = StringIndexer(
        inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
    )
    vectorizer = HashingTF(
        inputCol="terms",
        outputCol="features",
        binary=True,
        numFeatures=_NUM_HASH_FEATURES,
    )
    naive_bayes = NaiveBayes(labelCol="class", modelType="complement")
    model = Pipeline(stages=[indexer, vectorizer, naive_bayes]).fit(train_df)
    indexer_model, _, classifier = model.stages

    scored_df = classifier.transform(
        vectorizer.transform(df.withColumn("terms", terms))
    )
    # Round the scores so that floating-point summation order does not affect tie-breaking.
    label_scores = F.zip_with(
        vector_to_array(F.col("rawPrediction")),
        F.lit(indexer_model.labels),
        lambda score, label: F.struct(F.round(-score, 8), label.alias("label")),
    )
    return scored_df.select(
        *df.columns, F.sort_array(label_scores)["label"].alias("ranked_labels")
    )
