"""The per-batch step shared by table replays and streams.

``learn`` adds the batch's naive Bayes counts, summed by Spark, and runs the
linear models' sequential passes over its shards. ``predictions`` applies
every model to feature rows in one narrow pass. Metrics are aggregated by Spark; only counts reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlearn.operators.bayes import NaiveBayes, nb_counts
from streamlearn.operators.dense import as_bucket_vector, with_dots
from streamlearn.operators.evaluate import POSITIVE, confusion
from streamlearn.operators.linear import LinearModel, apply_linear_updates, batch_updates

METRICS = ("accuracy", "f1", "precision", "recall")

#: The sweep's naive Bayes settings and their smoothing.
SWEEP_ALPHAS = {"nb_alpha_1": 1.0, "nb_alpha_2": 2.0, "nb_alpha_4": 4.0}


def standard_linear(num_features: int, seed: int = 0) -> list[LinearModel]:
    """L2 SGD and passive-aggressive with C = 1."""
    return [LinearModel("sgd", "sgd", num_features, penalty="l2", seed=seed),
            LinearModel("pa", "pa", num_features, c=1.0, seed=seed)]


def sweep_linear(num_features: int, seed: int = 0) -> list[LinearModel]:
    """The sweep's linear settings: SGD with L1 or L2, PA with C = 1 or 5."""
    return [LinearModel("sgd_l1", "sgd", num_features, penalty="l1", seed=seed),
            LinearModel("sgd_l2", "sgd", num_features, penalty="l2", seed=seed),
            LinearModel("pa_c_1", "pa", num_features, c=1.0, seed=seed),
            LinearModel("pa_c_5", "pa", num_features, c=5.0, seed=seed)]


@dataclass
class Trainer:
    """Naive Bayes (scored at one or more smoothings) plus linear models, learned together."""

    num_features: int
    linear: list[LinearModel] = field(default_factory=list)
    nb_ids: dict[str, float] = field(default_factory=lambda: {"nb": 1.0})
    seed: int = 0
    bayes: NaiveBayes = None
    shards: int = 1

    def __post_init__(self):
        if self.bayes is None:
            self.bayes = NaiveBayes(self.num_features)

    @property
    def model_ids(self) -> list[str]:
        return list(self.nb_ids) + [m.model_id for m in self.linear]

    def learn(self, batch: DataFrame, n_rows: int, key_col: str = "row_key") -> None:
        """Update every model with one batch (features L2-normalised, ``label`` 0 or 4)."""
        if n_rows == 0:
            return
        if self.nb_ids:
            self.bayes.add_counts(nb_counts(batch))
        if self.linear:
            updates, shared = batch_updates(self.linear, batch, key_col, n_rows, shards=self.shards, seed=self.seed)
            apply_linear_updates(self.linear, updates.toPandas())
            shared.destroy()

    def _score_vectors(self) -> tuple[dict, dict, set]:
        """Named model vectors, their constant terms, and which are scored on presence only."""
        vectors, constants, binary = {}, {}, set()
        for model_id, alpha in self.nb_ids.items():
            const, odds = self.bayes.log_tables(alpha)
            for c in self.bayes.classes:
                name = f"{model_id}__{c}"
                vectors[name], constants[name] = odds[c], const[c]
                binary.add(name)
        for m in self.linear:
            vectors[m.model_id], constants[m.model_id] = as_bucket_vector(m.weights), m.intercept
        return vectors, constants, binary

    def predictions(self, df: DataFrame, keep: list[str], features_col: str = "features") -> DataFrame:
        """``keep`` plus one ``pred_<model_id>`` column (0 or 4) per model."""
        vectors, constants, binary = self._score_vectors()
        dots = with_dots(df, features_col, vectors, keep, binary=binary)
        preds = []
        for model_id in self.nb_ids:
            s0 = F.round(F.col(f"{model_id}__0") + F.lit(constants[f"{model_id}__0"]), 9)
            s4 = F.round(F.col(f"{model_id}__4") + F.lit(constants[f"{model_id}__4"]), 9)
            preds.append(F.when(s4 > s0, F.lit(4)).otherwise(F.lit(0)).alias(f"pred_{model_id}"))
        for m in self.linear:
            score = F.round(F.col(m.model_id) + F.lit(constants[m.model_id]), 9)
            preds.append(F.when(score > 0, F.lit(4)).otherwise(F.lit(0)).alias(f"pred_{m.model_id}"))
        return dots.select(*keep, *preds)

    def confusion_by(self, df: DataFrame, keys: list[str], label_col: str = "label") -> DataFrame:
        """Per key and model: n, tp, fp, fn, tn, from one aggregation."""
        preds = self.predictions(df, [*keys, label_col])
        aggs = [F.count(F.lit(1)).alias("n")]
        for model_id in self.model_ids:
            counters = confusion(F.col(label_col), F.col(f"pred_{model_id}"), POSITIVE)
            aggs += [c.alias(f"{model_id}__{name}") for c, name in zip(counters, ("tp", "fp", "fn", "tn"))]
        grouped = preds.groupBy(*keys).agg(*aggs) if keys else preds.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(mid).alias("model_id"), F.col(f"{mid}__tp").alias("tp"), F.col(f"{mid}__fp").alias("fp"),
                     F.col(f"{mid}__fn").alias("fn"), F.col(f"{mid}__tn").alias("tn"))
            for mid in self.model_ids]))
        return grouped.select(*keys, "n", stacked.alias("c")).select(*keys, "n", "c.*")


def scores_from_row(tp: int, fp: int, fn: int, tn: int) -> dict[str, float]:
    """accuracy, F1, precision and recall from counts; 0 when undefined."""
    def ratio(a, b):
        return float(a) / float(b) if b else 0.0
    return {"accuracy": ratio(tp + tn, tp + fp + fn + tn), "f1": ratio(2 * tp, 2 * tp + fp + fn),
            "precision": ratio(tp, tp + fp), "recall": ratio(tp, tp + fn)}


def metric_rows(counts: pd.DataFrame, batch_no: int | None = None) -> list[dict]:
    """Long metric rows (batch_no, model_id, metric, value, n) from a collected confusion table."""
    out = []
    for r in counts.itertuples(index=False):
        scores = scores_from_row(r.tp, r.fp, r.fn, r.tn)
        b = batch_no if batch_no is not None else int(r.batch_no)
        for metric in METRICS:
            out.append({"batch_no": b, "model_id": r.model_id, "metric": metric,
                        "value": scores[metric], "n": int(r.n)})
    return out

