"""Sparse features from final token text.

Feature rows are ``MAP<INT, DOUBLE>`` from bucket (or term index) to value;
an empty map is a valid zero vector, so rows without tokens are never lost.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlearn.functions.hashing import hashed_counts, murmur3_column
from streamlearn.functions.text import vectorizer_words
from streamlearn.operators.dense import BucketVector, dense_vector, with_scaled_features

DEFAULT_NUM_FEATURES = 1 << 20


def hash_features(text: Column, num_features: int = DEFAULT_NUM_FEATURES, normalize: bool = False) -> Column:
    """Counts of the text's words per hashed bucket, without sign flipping.

    Words are runs of two or more Unicode letters, digits or underscores.
    With ``normalize`` the counts are scaled to unit length in the same pass.
    """
    return hashed_counts(vectorizer_words(text), num_features, normalize)


def present_buckets(features: Column) -> Column:
    """Buckets whose value is above zero."""
    return F.map_keys(F.map_filter(features, lambda k, v: v > 0))


def idf_vector(df: DataFrame, features_col: str = "features",
               num_features: int = DEFAULT_NUM_FEATURES) -> BucketVector:
    """Smoothed IDF ``ln((1 + N) / (1 + df_j)) + 1`` per bucket over the rows of ``df``.

    Document frequencies come from one aggregation over the exploded buckets,
    combined map-side; the result has at most one row per bucket.
    """
    counts = (df.select(F.explode(F.map_keys(F.col(features_col))).alias("feature"))
              .groupBy("feature").count())
    n_rows = df.count()
    doc_freq = dense_vector(counts, "feature", "count", num_features)
    idf = np.log((1.0 + n_rows) / (1.0 + doc_freq)) + 1.0
    return BucketVector.from_dense(idf, float(np.log(1.0 + n_rows) + 1.0), where=doc_freq > 0)


def tfidf(df: DataFrame, keep: list[str], features_col: str = "features",
          num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Counts weighted by smoothed IDF over ``df``'s rows, then scaled to unit length."""
    idf = idf_vector(df, features_col, num_features)
    return with_scaled_features(df, features_col, idf, keep, normalize=True, out_col=features_col)


def word_hashes(df: DataFrame, text_col: str) -> DataFrame:
    """Distinct words of the texts in ``df`` with their signed 32-bit hash ``h``."""
    words = df.select(F.explode(vectorizer_words(F.col(text_col))).alias("word")).distinct()
    return words.select("word", murmur3_column(F.col("word")).alias("h"))
