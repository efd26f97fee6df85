"""Text quality as a sparse ensemble of rules over text statistics.

Decision trees on labelled documents propose rules (each path from a root is
a conjunction of conditions), a lasso logistic regression keeps and weighs
few of them, and the result is one Spark column expression over the
statistics: scoring needs no join and no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from streamlearn.llm.storage import saved
from streamlearn.llm.words import mix, split_words, text_chunks, word_hashes
from streamlearn.session import ship_package

#: Labelled documents that a model is fitted on at most.
FIT_DOCUMENTS = 20_000
TREES, DEPTH, LASSO = 20, 3, 0.001

#: Natural logarithm of the word count, bytes per word, then shares of the words or of the bytes other than white space.
STATISTICS = ["words", "word_length", "distinct_words", "repeated_words", "capitals", "digits", "symbols", "symbol_words", "stops"]
BYTES = np.arange(256)
CAPITALS, DIGITS, STOPS = list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), list(b"0123456789"), list(b".?!")
SYMBOLS = list(b"!#$%&*+/<=>?@[\\]^_`{|}~")


def measure(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each whole text; all 0 for a null or blank one."""
    words = split_words(texts, lower=False)
    count, found = np.diff(words.before), np.zeros((len(texts), len(STATISTICS)))
    full = np.flatnonzero(count)
    if not len(full):
        return found
    count, first = count[full], words.before[full]
    ends = np.append(words.starts[1:], len(words.data))
    size = np.diff(np.append(words.starts[first], len(words.data)))
    hashes, text = word_hashes(words), np.repeat(np.arange(len(full)), count)
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    again[first] = False
    distinct = np.unique(mix(hashes + text.astype(np.uint64)) >> np.uint64(32) | text.astype(np.uint64) << np.uint64(32))
    share = lambda kind: np.add.reduceat(np.isin(BYTES, kind)[words.data], words.starts[first], dtype=np.int64) / size
    plain = np.isin(BYTES, SYMBOLS, invert=True)[words.data]
    by_word = lambda flags: np.add.reduceat(flags, first, dtype=np.int64) / count
    found[full] = np.stack([
        np.log1p(count), size / count, np.bincount((distinct >> np.uint64(32)).astype(np.int64), minlength=len(full)) / count,
        by_word(again), share(CAPITALS), share(DIGITS), share(SYMBOLS), by_word(~np.logical_or.reduceat(plain, words.starts)),
        by_word(np.isin(BYTES, STOPS)[words.data[ends - 1]])], axis=1)
    return found


def with_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` with the column ``statistics``, an array in the order of ``STATISTICS``."""
    ship_package(documents.sparkSession)
    kept = [c for c in documents.columns if c != "statistics"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            values = measure(batch["text"])
            offsets = np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.ListArray.from_arrays(offsets, values.ravel())],
                                             [*kept, "statistics"])

    schema = StructType([*(documents.schema[c] for c in kept), StructField("statistics", ArrayType(DoubleType()))])
    return documents.select(*kept).mapInArrow(run, schema)


class Condition(NamedTuple):
    statistic: int
    above: bool
    limit: float


class RuleEnsemble(NamedTuple):
    """A logistic score: ``bias`` and the weight of each rule that holds."""

    bias: float
    rules: list[tuple[tuple[Condition, ...], float]]

    def score(self, statistics: str = "statistics") -> Column:
        """Probability of label 1, from 0 to 1, as an expression over the column of statistics."""
        total = F.lit(self.bias)
        for rule, weight in self.rules:
            total += F.when(holds(rule, statistics), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...], statistics: str) -> Column:
    found = F.lit(True)
    for c in rule:
        value = F.col(statistics)[c.statistic]
        found &= value > c.limit if c.above else value <= c.limit
    return found


def tree_paths(description: str) -> list[tuple[Condition, ...]]:
    """The distinct paths from a root to any node, read from the printed form of Spark's tree models."""
    paths, path = {}, {}
    for line in description.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = {d: c for d, c in path.items() if d < depth} | {depth: Condition(int(m[2]), m[3] == ">", float(m[4]))}
            paths[tuple(sorted(path.values()))] = None
    return list(paths)


def fit(documents: DataFrame, labels: DataFrame, max_documents: int = FIT_DOCUMENTS) -> RuleEnsemble:
    """Learn from the ``documents`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``label`` 0 or 1) names.

    At most ``max_documents`` labels are used, chosen by a hash of their
    ``doc_id``. Null labels, null ids and ids with contradicting labels are
    left out. If all labels agree, the score is that label's share for every
    text; without any label it is one half.
    """
    labels = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(
        F.min("label").cast("double").alias("label"), F.max("label").alias("other")).filter("label = other").drop("other")
    share = max_documents / max(1, labels.count())
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))).limit(max_documents)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = saved(with_statistics(texts).select("label", "statistics"), "quality-fit")
    count, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, count):
        return RuleEnsemble(0.0 if not count else 7.0 if ones else -7.0, [])
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=TREES, maxDepth=DEPTH, seed=1)
    rules = tree_paths(forest.fit(rows.select("label", array_to_vector("statistics").alias("features"))).toDebugString)
    held = F.array(*(holds(r, "statistics").cast("double") for r in rules)).alias("rules")
    # many texts keep the same rules, so the regression runs over few weighted rows
    groups = saved(rows.select("label", held).groupBy("label", "rules").agg(F.count("*").cast("double").alias("n")).coalesce(1), "rules")
    lasso = LogisticRegression(labelCol="label", featuresCol="features", weightCol="n", elasticNetParam=1.0, regParam=LASSO, maxIter=60)
    lasso = lasso.fit(groups.select("label", "n", array_to_vector("rules").alias("features")))
    return RuleEnsemble(float(lasso.intercept), [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w])
