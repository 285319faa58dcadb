"""Coarse text clustering: k-means on the presence of the most frequent terms.

Texts in a cluster tend to be similar in language and length, so they share their frequent terms.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from scanlake.llm.arrays import (
    build_binary_array,
    make_binary_udf,
    flatten_binary_array,
)
from scanlake.llm.terms import count_terms

N_PROFILE_TERMS = 2**9
_MAX_CLUSTERS = 12
_TEXTS_PER_KIND = 2**11
_SAMPLE_SIZE = 2**12
_N_ITERATIONS = 15


class TextClusters(NamedTuple):
    """Frequent ``terms`` and, per cluster, the fraction of its texts that contain each term."""

    terms: pa.Array
    centres: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, terms: pa.Array) -> TextClusters:
        """Fit k-means on a sample of a few thousand texts from the UTF-8 ``bytes`` column.

        Clusters are sorted by the mean number of ``terms`` their texts contain, highest first.
        """
        n_texts = texts.count()
        n_clusters = min(n_texts // _TEXTS_PER_KIND, _MAX_CLUSTERS)
        if n_clusters < 2:
            return cls(terms, np.zeros((1, len(terms)), np.float32))

        def encode_profiles(batch: pa.Array) -> pa.Array:
            offsets = np.arange(len(batch) + 1) * len(terms)
            return build_binary_array(
                _build_term_profiles(batch, terms).reshape(-1), offsets
            )

        sample = texts.sample(min(_SAMPLE_SIZE / n_texts, 1.0), seed=0)
        encoded = sample.select(
            make_binary_udf(lambda: encode_profiles, "binary")("bytes")
        ).toArrow()[0]
        profiles = flatten_binary_array(encoded.combine_chunks())[0].reshape(
            len(encoded), len(terms)
        )
        centroids = profiles[:n_clusters].astype(np.float32)
        for _ in range(_N_ITERATIONS):
            labels = cls(terms, centroids).of_profiles(profiles)
            centroids = np.float32(
                [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        return cls(terms, centroids[np.argsort(-centroids.sum(axis=1))])

    def of_profiles(self, profiles: np.ndarray) -> np.ndarray:
        """Return the nearest cluster for each row, a binary presence vector over ``terms``."""
        return np.argmin(
            (self.centres**2).sum(axis=1) - 2 * (profiles @ self.centres.T), axis=1
        )

    def of_bytes(self, texts: Column) -> Column:
        """Return the cluster index of each UTF-8 text."""

        def assign_clusters(batch: pa.Array) -> pa.Array:
            return pa.array(self.of_profiles(_build_term_profiles(batch, self.terms)))

        return make_binary_udf(lambda: assign_clusters, "bigint")(texts)


def _build_term_profiles(texts: pa.Array, terms: pa.Array) -> np.ndarray:
    text_indices, term_indices, _, _ = count_terms(texts, terms)
    profiles = np.zeros((len(texts), len(terms)), np.uint8)
    profiles[text_indices, term_indices] = 1
    return profiles
