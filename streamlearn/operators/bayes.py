"""Bernoulli naive Bayes over hashed feature rows.

Counts are additive: ``n`` rows per (label, bucket) where the bucket is
present, plus one total per label (``feature`` null). They are aggregated by
Spark (combined map-side, so a very common bucket is no hot spot) and never
depend on how rows are batched, ordered or partitioned.

Scoring follows McCallum and Nigam (1998). With
``p_cj = (N_cj + alpha) / (N_c + 2 alpha)`` and an unsmoothed prior ``N_c / N``:

    score_c(x) = ln(N_c / N) + sum over all D buckets of ln(1 - p_cj)
                             + sum over present buckets of ln(p_cj / (1 - p_cj))

The first two terms are one constant per class; the last is a sparse dot
product against a bucket-indexed vector, applied without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlearn.operators.dense import BucketVector, check_dense_size, with_dots
from streamlearn.operators.evaluate import CLASSES, POSITIVE, judged
from streamlearn.operators.features import present_buckets
from streamlearn.operators.packed import Batch


def nb_counts(df: DataFrame, label_col: str = "label", features_col: str = "features") -> DataFrame:
    """(label, feature, n): rows of each label with each present bucket, plus per-label totals."""
    present = F.coalesce(present_buckets(F.col(features_col)), F.array().cast("array<int>"))
    # every row carries one more entry, null, which counts the rows of its label
    entries = F.concat(present, F.array(F.lit(None).cast("int")))
    return (df.select(F.col(label_col).cast("int").alias("label"), F.explode(entries).alias("feature"))
            .groupBy("label", "feature").agg(F.count(F.lit(1)).alias("n")))


@dataclass
class NaiveBayes:
    """Dense count state: per class, rows seen and rows with each bucket present."""

    num_features: int
    classes: tuple[int, ...] = CLASSES
    totals: dict[int, int] = field(default_factory=dict)
    counts: dict[int, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        check_dense_size(self.num_features)
        for c in self.classes:
            self.totals.setdefault(c, 0)
            self.counts.setdefault(c, np.zeros(self.num_features, dtype=np.float64))

    def __getstate__(self) -> dict:
        """Only the entries that are not 0 travel between tasks."""
        return self.__dict__ | {"counts": {c: BucketVector.from_dense(v) for c, v in self.counts.items()}}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state | {"counts": {c: v.dense() for c, v in state["counts"].items()}})

    @property
    def rows_seen(self) -> int:
        return int(sum(self.totals.values()))

    def add_counts(self, counts) -> "NaiveBayes":
        """Add a (label, feature, n) count table (at most 2 D + 2 rows) to the state.

        ``counts`` is a Spark DataFrame or an already collected pandas one.
        """
        pdf = counts if isinstance(counts, pd.DataFrame) else counts.toPandas()
        for c in self.classes:
            part = pdf[pdf["label"] == c]
            total = part[part["feature"].isna()]["n"].sum()
            self.totals[c] += int(total)
            buckets = part[part["feature"].notna()]
            if len(buckets):
                np.add.at(self.counts[c], buckets["feature"].to_numpy(dtype=np.int64),
                          buckets["n"].to_numpy(dtype=np.float64))
        return self

    def log_tables(self, alpha: float = 1.0) -> tuple[dict[int, float], dict[int, BucketVector]]:
        """Per class: the constant term and the present-bucket log-odds vector.

        Buckets a class has never seen all share one log-odds value, the
        vector's default, so only seen buckets are shipped to tasks.
        """
        n = float(self.rows_seen)
        constants, log_odds = {}, {}
        with np.errstate(divide="ignore"):
            for c in self.classes:
                nc = float(self.totals[c])
                seen = self.counts[c] > 0
                p = (self.counts[c] + alpha) / (nc + 2.0 * alpha)
                log_p, log_q = np.log(p), np.log1p(-p)
                prior = np.log(nc / n) if n > 0 and nc > 0 else -np.inf
                constants[c] = float(prior + log_q.sum())
                p0 = alpha / (nc + 2.0 * alpha)
                unseen = float(np.log(p0) - np.log1p(-p0))
                log_odds[c] = BucketVector.from_dense(log_p - log_q, unseen, where=seen)
        return constants, log_odds


@dataclass
class BayesSteps:
    """Judges each batch by the counts of the batches before it, for batches that a task takes one after the other.

    The constant term of a class depends on how many buckets have which count.
    ``tally`` has these numbers, of which a batch changes only those of its own
    buckets, so a step does not go through all buckets.
    """

    model: NaiveBayes
    alpha: float = 1.0

    def __post_init__(self):
        self.tally = {c: dict(zip(*(x.tolist() for x in np.unique(counts, return_counts=True)))) for c, counts in self.model.counts.items()}

    def __getstate__(self) -> dict:
        return {"model": self.model, "alpha": self.alpha}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def step(self, batch: Batch) -> tuple[dict, None]:
        note = self.judgement(batch)
        self.learn(batch)
        return note, None

    @staticmethod
    def _present(batch: Batch) -> tuple[np.ndarray, np.ndarray]:
        """Row and bucket of every entry above 0."""
        present = batch.values > 0
        return batch.entry_rows[present], batch.buckets[batch.places[present]]

    def judgement(self, batch: Batch) -> dict:
        """How the model, as it is, judges the batch."""
        model, label, (rows, keys) = self.model, batch.label, self._present(batch)
        scores = []
        for c in model.classes:
            total, counts = float(model.totals[c]), model.counts[c]
            sizes, buckets = (np.array(list(x), dtype=np.float64) for x in (self.tally[c], self.tally[c].values()))
            absent = lambda n: np.log1p(-(n + self.alpha) / (total + 2.0 * self.alpha))
            prior = np.log(total / model.rows_seen) if total else -np.inf
            constant = prior + np.dot(absent(sizes), buckets)
            odds = np.log((counts[keys] + self.alpha) / (total + 2.0 * self.alpha)) - absent(counts[keys])
            scores.append(np.round(constant + np.bincount(rows, weights=odds, minlength=len(label)), 9))
        return judged("nb", label == POSITIVE, scores[1] > scores[0])

    def learn(self, batch: Batch) -> None:
        rows, keys = self._present(batch)
        for c in self.model.classes:
            own = batch.label == c
            self.model.totals[c] += int(own.sum())
            counts, tally = self.model.counts[c], self.tally[c]
            found, more = np.unique(keys[own[rows]], return_counts=True)
            for change in (-1, 1):
                for size, buckets in zip(*(x.tolist() for x in np.unique(counts[found], return_counts=True))):
                    tally[size] = tally.get(size, 0) + change * buckets
                    if tally[size] == 0:
                        del tally[size]
                if change < 0:
                    counts[found] += more


def nb_scores(model: NaiveBayes, df: DataFrame, keep: list[str], features_col: str = "features",
              alphas: tuple[float, ...] = (1.0,)) -> DataFrame:
    """``keep`` plus, per alpha and class, the class score; columns ``score_<c>`` for a single
    alpha, ``score_<c>_a<alpha>`` otherwise."""
    vectors, constants = {}, {}
    single = len(alphas) == 1
    for alpha in alphas:
        const, odds = model.log_tables(alpha)
        for c in model.classes:
            name = f"score_{c}" if single else f"score_{c}_a{alpha:g}"
            vectors[name] = odds[c]
            constants[name] = const[c]
    dots = with_dots(df, features_col, vectors, keep, binary=True)
    return dots.select(*keep, *[(F.col(n) + F.lit(constants[n])).alias(n) for n in vectors])


def pick_class(score_neg: str, score_pos: str, negative: int = 0, positive: int = 4) -> tuple:
    """Prediction and its score: the larger score after rounding to 9 decimals, ties to the negative class."""
    pos_wins = F.round(F.col(score_pos), 9) > F.round(F.col(score_neg), 9)
    prediction = F.when(pos_wins, F.lit(positive)).otherwise(F.lit(negative))
    score = F.when(pos_wins, F.col(score_pos)).otherwise(F.col(score_neg))
    return prediction, score


def nb_predict(model: NaiveBayes, df: DataFrame, keep: list[str], features_col: str = "features",
               alpha: float = 1.0) -> DataFrame:
    """``keep`` plus ``prediction`` and ``score`` (the winning class's joint log-likelihood)."""
    scored = nb_scores(model, df, keep, features_col, (alpha,))
    prediction, score = pick_class("score_0", "score_4")
    return scored.select(*keep, prediction.alias("prediction"), score.alias("score"))
