"""Versioned model state: every model after every batch, complete or absent.

Layout under the store folder::

    state/version=<v>/     (model_id, slot, feature, value, aux) for every model
    manifest/version=<v>/  one row per model: kind, rows seen, bucket count,
                           scalars, the text and hash settings, and the
                           batch's metrics for that model (JSON)

A version is written state first, manifest last (two writes), and each folder is
replaced whole, so saving a version again replaces it. Readers only trust
versions that have a manifest row for the model, so a version whose state
was written but whose manifest was not is never loaded.

``slot`` is the class label for naive Bayes counts (``feature`` null holds
the class total), the cluster for k-means centres, and 0 for linear
weights (``aux`` holds the L1 penalty already applied).
"""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlearn.session import from_pandas, path_exists

STATE_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("aux", T.DoubleType()),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("rows_seen", T.LongType()),
    T.StructField("d", T.IntegerType()),
    T.StructField("scalars", T.StringType()),
    T.StructField("settings", T.StringType()),
    T.StructField("metrics", T.StringType()),
])

METRIC_SCHEMA = T.StructType([
    T.StructField("batch_no", T.LongType()),
    T.StructField("model_id", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("n", T.LongType()),
])

# Text and hash settings recorded with every version.
FEATURE_SETTINGS = {
    "hash": "murmur3_x86_32 seed 0, abs mod d, no sign flip",
    "words": "[\\p{L}\\p{N}_]{2,} over cleaned, stemmed, lemmatized tokens",
    "normalize": "l2",
}


def _nonzero_frame(model_id: str, slot: int, vector: np.ndarray, aux: np.ndarray | None = None) -> pd.DataFrame:
    idx = np.flatnonzero(vector) if aux is None else np.flatnonzero((vector != 0) | (aux != 0))
    return pd.DataFrame({"model_id": model_id, "slot": slot, "feature": idx.astype(np.int64),
                         "value": vector[idx], "aux": (aux[idx] if aux is not None else np.zeros(len(idx)))})


class ModelStore:
    """Save and load versions of a run's models under one folder."""

    def __init__(self, spark: SparkSession, path: str, run_id: str, num_features: int):
        self.spark = spark
        self.path = path
        self.run_id = run_id
        self.num_features = num_features
        self._complete: set[int] | None = None

    def complete_versions(self) -> set[int]:
        """Versions with a manifest; read once, then kept current as versions are saved."""
        if self._complete is None:
            rows = self.manifest().where(F.col("run_id") == self.run_id).select("version").distinct().collect()
            self._complete = {int(r["version"]) for r in rows}
        return self._complete

    def _folder(self, part: str, version: int) -> str:
        return os.path.join(self.path, part, f"version={version}")

    # ---- state of the model kinds ------------------------------------------------

    @staticmethod
    def trainer_models(trainer) -> list[tuple[str, str, pd.DataFrame, dict, int]]:
        """(model_id, kind, state rows, scalars, rows_seen) for each model of a trainer."""
        out = []
        if trainer.nb_ids:
            nb = trainer.bayes
            frames = []
            for c in nb.classes:
                frames.append(_nonzero_frame("nb", c, nb.counts[c]))
                frames.append(pd.DataFrame({"model_id": ["nb"], "slot": [c], "feature": [None],
                                            "value": [float(nb.totals[c])], "aux": [0.0]}))
            out.append(("nb", "nb", pd.concat(frames, ignore_index=True), {"alphas": trainer.nb_ids},
                        nb.rows_seen))
        for m in trainer.linear:
            scalars = {"intercept": m.intercept, "steps": m.steps, "l1_total": m.l1_total, "penalty": m.penalty,
                       "alpha": m.alpha, "c": m.c, "kind": m.kind}
            out.append((m.model_id, "linear", _nonzero_frame(m.model_id, 0, m.weights, m.l1_applied),
                        scalars, m.rows_seen))
        return out

    @staticmethod
    def kmeans_model(model) -> tuple[str, str, pd.DataFrame, dict, int]:
        frames = [_nonzero_frame(model.model_id, k, model.centres[k]) for k in range(len(model.centres))]
        scalars = {"counts": [int(x) for x in model.counts], "k": len(model.centres)}
        return (model.model_id, "kmeans", pd.concat(frames, ignore_index=True), scalars, model.rows_seen)

    # ---- writing -------------------------------------------------------------------

    def save_models(self, models: list[tuple[str, str, pd.DataFrame, dict, int]], version: int,
                    metrics: list[dict] | None = None) -> None:
        """Write one version of the given models: state, then metrics, then the manifest."""
        state = pd.concat([m[2] for m in models], ignore_index=True) if models else pd.DataFrame(
            columns=STATE_SCHEMA.names)
        state = state.astype({"slot": "int64", "value": "float64", "aux": "float64"})
        state["feature"] = state["feature"].astype("Int64")
        from_pandas(self.spark, state, STATE_SCHEMA).coalesce(1).write.mode("overwrite") \
            .parquet(self._folder("state", version))
        from_pandas(self.spark, self._manifest_rows(models, metrics), MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite") \
            .parquet(self._folder("manifest", version))
        if self._complete is not None:
            self._complete.add(version)

    def save_versions(self, state: DataFrame, versions: dict[int, tuple[list[tuple[str, str, None, dict, int]], list[dict]]]) -> None:
        """:meth:`save_models` for many versions at once, with their ``state`` in one table that has a ``version`` column.

        ``versions`` has the models and the metrics of each. All states are written before the first manifest.
        """
        replace = lambda rows, part: rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("version").parquet(os.path.join(self.path, part))
        replace(state.select("version", *STATE_SCHEMA.names), "state")
        manifest = pd.concat([self._manifest_rows(*saved).assign(version=version) for version, saved in versions.items()], ignore_index=True)
        replace(from_pandas(self.spark, manifest, T.StructType(MANIFEST_SCHEMA.fields + [T.StructField("version", T.LongType())])).coalesce(1), "manifest")
        if self._complete is not None:
            self._complete.update(versions)

    def _manifest_rows(self, models: list[tuple], metrics: list[dict] | None) -> pd.DataFrame:
        by_model: dict[str, list] = {}
        for r in metrics or []:
            by_model.setdefault(r["model_id"], []).append(
                {"model_id": r["model_id"], "metric": r["metric"], "value": r["value"], "n": int(r["n"]),
                 "batch_no": int(r["batch_no"])})
        def metrics_of(mid: str, kind: str, scalars: dict) -> list:
            # One naive Bayes state serves every smoothing setting scored from it.
            ids = [mid] + ([a for a in scalars.get("alphas", {}) if a != mid] if kind == "nb" else [])
            return [m for i in ids for m in by_model.get(i, [])]

        return pd.DataFrame([{
            "run_id": self.run_id, "model_id": mid, "kind": kind, "rows_seen": int(rows),
            "d": self.num_features, "scalars": json.dumps(scalars), "settings": json.dumps(FEATURE_SETTINGS),
            "metrics": json.dumps(metrics_of(mid, kind, scalars))}
            for mid, kind, _, scalars, rows in models], columns=MANIFEST_SCHEMA.names)

    def save(self, trainer, version: int, metrics: list[dict] | None = None, extra: list | None = None) -> None:
        self.save_models(self.trainer_models(trainer) + list(extra or []), version, metrics)

    def publish(self, model_id: str, version: int) -> None:
        """Name the model to use from now on. The newest complete entry counts, so readers see the old one or the new one."""
        newest = self._published().agg(F.max("number")).first()[0]
        entry = self.spark.createDataFrame([(self.run_id, model_id, version)], "run_id string, model_id string, version long")
        entry.coalesce(1).write.parquet(os.path.join(self.path, "published", f"number={0 if newest is None else newest + 1}"))

    def _published(self) -> DataFrame:
        folder, schema = os.path.join(self.path, "published"), "run_id string, model_id string, version long, number long"
        return self.spark.read.schema(schema).parquet(folder) if path_exists(self.spark, folder) else self.spark.createDataFrame([], schema)

    # ---- reading -------------------------------------------------------------------

    def manifest(self) -> DataFrame:
        folder = os.path.join(self.path, "manifest")
        schema = T.StructType(MANIFEST_SCHEMA.fields + [T.StructField("version", T.LongType())])
        if not path_exists(self.spark, folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(folder)

    def latest_versions(self) -> DataFrame:
        """Per model: the newest version with a manifest row and its rows seen."""
        m = self.manifest().where(F.col("run_id") == self.run_id)
        newest = m.groupBy("model_id").agg(F.max("version").alias("version"))
        return newest.join(m, ["model_id", "version"]).select("model_id", "version", "rows_seen", "kind", "scalars")

    def latest_common_version(self, trainer, extra_ids: tuple[str, ...] = ()) -> int | None:
        """The newest version that has a manifest row for every model of the trainer."""
        ids = (["nb"] if trainer.nb_ids else []) + [m.model_id for m in trainer.linear] + list(extra_ids)
        m = self.manifest().where((F.col("run_id") == self.run_id) & F.col("model_id").isin(*ids))
        full = m.groupBy("version").agg(F.countDistinct("model_id").alias("k")).where(F.col("k") == len(ids))
        row = full.agg(F.max("version").alias("v")).collect()
        return None if not row or row[0]["v"] is None else int(row[0]["v"])

    def published(self) -> tuple[str, int]:
        """The published model of the run and its version."""
        row = self._published().where(F.col("run_id") == self.run_id).orderBy(F.desc("number")).first()
        if row is None:
            raise ValueError(f"run {self.run_id!r} has no published model")
        return row["model_id"], row["version"]

    def state(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self._folder("state", version))

    def load_into(self, trainer, version: int) -> None:
        """Restore a trainer's models from one version."""
        manifest = {r["model_id"]: r for r in
                    self.manifest().where(F.col("version") == version).collect()}
        state = self.state(version).toArrow().to_pandas()
        if trainer.nb_ids and "nb" in manifest:
            nb = trainer.bayes
            part = state[state["model_id"] == "nb"]
            for c in nb.classes:
                rows = part[part["slot"] == c]
                totals = rows[rows["feature"].isna()]
                nb.totals[c] = int(totals["value"].sum())
                body = rows[rows["feature"].notna()]
                nb.counts[c] = np.zeros(nb.num_features)
                nb.counts[c][body["feature"].to_numpy(dtype=np.int64)] = body["value"].to_numpy()
        for m in trainer.linear:
            if m.model_id not in manifest:
                continue
            scalars = json.loads(manifest[m.model_id]["scalars"])
            part = state[state["model_id"] == m.model_id]
            idx = part["feature"].to_numpy(dtype=np.int64)
            m.weights = np.zeros(m.num_features)
            m.weights[idx] = part["value"].to_numpy()
            if m.l1_applied is not None:
                m.l1_applied = np.zeros(m.num_features)
                m.l1_applied[idx] = part["aux"].to_numpy()
            m.intercept = float(scalars["intercept"])
            m.steps = int(scalars["steps"])
            m.l1_total = float(scalars["l1_total"])
            m.rows_seen = int(manifest[m.model_id]["rows_seen"])

    def load_kmeans(self, model, version: int) -> None:
        manifest = {r["model_id"]: r for r in self.manifest().where(F.col("version") == version).collect()}
        if model.model_id not in manifest:
            return
        scalars = json.loads(manifest[model.model_id]["scalars"])
        part = self.state(version).where(F.col("model_id") == model.model_id).toArrow().to_pandas()
        for k in range(len(model.centres)):
            rows = part[part["slot"] == k]
            model.centres[k] = np.zeros(model.num_features)
            model.centres[k][rows["feature"].to_numpy(dtype=np.int64)] = rows["value"].to_numpy()
        model.counts = np.array(scalars["counts"], dtype=np.int64)
        model.rows_seen = int(manifest[model.model_id]["rows_seen"])

    def metrics(self) -> DataFrame:
        """Every saved batch metric of the run: batch_no, model_id, metric, value, n."""
        rows = self.manifest().where(F.col("run_id") == self.run_id).select(
            F.explode(F.from_json("metrics", "array<struct<model_id:string,metric:string,value:double,n:long,"
                                             "batch_no:long>>")).alias("m"))
        return rows.select(F.col("m.batch_no").alias("batch_no"), F.col("m.model_id").alias("model_id"),
                           F.col("m.metric").alias("metric"), F.col("m.value").alias("value"),
                           F.col("m.n").alias("n"))

    def read_metrics(self, before: int) -> list[dict]:
        return self.metrics().where(F.col("batch_no") < before).toArrow().to_pandas().to_dict("records")
