"""Linear classifiers learned batch by batch: hinge-loss SGD (L2 or L1) and passive-aggressive.

The per-row algorithms are sequential, so a batch is split into shards by a
seeded hash of the row key (independent of Spark's partitioning). Their
number is a parameter, 1 by default, whatever the size of the batch. Every
shard runs the sequential pass from the same starting weights, in a seeded
hash order, as NumPy over Arrow buffers inside ``applyInArrow``; the shard
results are averaged weighted by shard size (iterative parameter mixing,
McDonald et al. 2010). A shard only touches the buckets of its rows, so it
returns sparse weight changes plus a global scale; Spark sums them per
bucket and the Spark driver applies them to the dense state, whose size is
bounded by the bucket count. With one shard the result is exactly the
sequential algorithm.

Update rules, with ``y`` in {-1, +1}, ``f = w.x + b``:

* SGD (Bottou 2010): ``eta = 1 / (alpha (t0 + t - 1))`` for the t-th row
  overall, ``t0 = alpha^(-3/4)``. L2 first scales ``w`` by ``1 - eta alpha``.
  If ``y f <= 1``: ``w += eta y x``, ``b += 0.01 eta y`` (intercept damping).
  L1 (Tsuruoka et al. 2009) accumulates ``u += eta alpha`` and pulls each of
  the row's weights toward zero by the penalty it still owes, never past 0.
* PA-I (Crammer et al. 2006): ``tau = min(C, max(0, 1 - y f) / |x|^2)``,
  ``w += tau y x``, ``b += 0.01 tau y``; rows with no features are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlearn.operators.dense import BucketVector, check_dense_size, map_buffers
from streamlearn.operators.evaluate import judged
from streamlearn.operators.packed import Batch

INTERCEPT_DECAY = 0.01
DEFAULT_ALPHA = 1e-4


@dataclass
class LinearModel:
    """Dense weights, intercept and step state of one linear classifier."""

    model_id: str
    kind: str  # "sgd" or "pa"
    num_features: int
    penalty: str = "l2"  # for SGD: "l2" or "l1"
    alpha: float = DEFAULT_ALPHA
    c: float = 1.0  # for PA
    seed: int = 0
    weights: np.ndarray = field(default=None)
    l1_applied: np.ndarray = field(default=None)
    intercept: float = 0.0
    steps: int = 0
    l1_total: float = 0.0
    rows_seen: int = 0

    def __post_init__(self):
        check_dense_size(self.num_features)
        if self.weights is None:
            self.weights = np.zeros(self.num_features, dtype=np.float64)
        if self.kind == "sgd" and self.penalty == "l1" and self.l1_applied is None:
            self.l1_applied = np.zeros(self.num_features, dtype=np.float64)

    def __getstate__(self) -> dict:
        """Only the entries that are not 0 travel between tasks."""
        packed = {name: BucketVector.from_dense(v) for name in ("weights", "l1_applied") if (v := getattr(self, name)) is not None}
        return self.__dict__ | packed

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update({name: v.dense() if isinstance(v, BucketVector) else v for name, v in state.items()})

    @property
    def spec(self) -> dict:
        return {"model_id": self.model_id, "kind": self.kind, "penalty": self.penalty,
                "alpha": self.alpha, "c": self.c, "intercept": self.intercept, "steps": self.steps,
                "l1_total": self.l1_total}


def _sgd_pass(w, q, b, steps, u, spec, rows_idx, rows_val, labels):
    """Sequential SGD over the rows; returns (scale, w, q, b, steps, u). ``w`` is in scaled form.

    A row has few features, so plain numbers are faster here than array calls.
    """
    alpha = spec["alpha"]
    t0 = alpha ** -0.75
    l2 = spec["penalty"] == "l2"
    scale = 1.0
    w, q = w.tolist(), q.tolist()
    for idx, val, y in zip(rows_idx, rows_val, labels):
        steps += 1
        eta = 1.0 / (alpha * (t0 + steps - 1))
        f = 0.0
        for j, v in zip(idx, val):
            f += w[j] * v
        f = scale * f + b
        if l2:
            scale *= 1.0 - eta * alpha
        if y * f <= 1.0:
            update = eta * y
            step = update / scale
            for j, v in zip(idx, val):
                w[j] += step * v
            b += update * INTERCEPT_DECAY
        if not l2:
            u += eta * alpha
            for j in idx:
                z = w[j]
                if z > 0:
                    w[j] = max(0.0, z - (u + q[j]))
                elif z < 0:
                    w[j] = min(0.0, z + (u - q[j]))
                q[j] += w[j] - z
    return scale, np.array(w), np.array(q), b, steps, u


def _pa_pass(w, b, spec, rows_idx, rows_val, labels):
    c = spec["c"]
    w = w.tolist()
    for idx, val, y in zip(rows_idx, rows_val, labels):
        norm2 = f = 0.0
        for j, v in zip(idx, val):
            norm2 += v * v
            f += w[j] * v
        if norm2 == 0.0:
            continue
        tau = min(c, max(0.0, 1.0 - y * (f + b)) / norm2)
        if tau != 0.0:
            step = tau * y
            for j, v in zip(idx, val):
                w[j] += step * v
            b += step * INTERCEPT_DECAY
    return np.array(w), b


def _pass(spec, w, q, rows_idx, rows_val, labels):
    """The model's sequential pass over rows whose features index ``w`` and ``q``: (scale, w, q, b, steps, u)."""
    if spec["kind"] == "sgd":
        return _sgd_pass(w, q, spec["intercept"], spec["steps"], spec["l1_total"], spec, rows_idx, rows_val, labels)
    w, b = _pa_pass(w, spec["intercept"], spec, rows_idx, rows_val, labels)
    return 1.0, w, q, b, spec["steps"] + len(labels), 0.0


def _by_row(features, n: int) -> tuple[np.ndarray, list, list]:
    """The buckets present in a MAP column and, per row, the places of its buckets among them and their values."""
    rows, keys, values = map_buffers(features)
    touched, places = np.unique(keys, return_inverse=True)
    places, values, bounds = places.tolist(), values.tolist(), np.searchsorted(rows, np.arange(n + 1)).tolist()
    cut = lambda flat: [flat[start:stop] for start, stop in zip(bounds, bounds[1:])]
    return touched, cut(places), cut(values)


def learn_batch(model: LinearModel, batch: Batch, labels: np.ndarray) -> None:
    """Learn rows in their order, in place; ``labels`` are -1 or 1."""
    touched, bounds = batch.buckets, [0, *np.cumsum(batch.sizes).tolist()]
    rows_idx, rows_val = ([flat[start:stop] for start, stop in zip(bounds, bounds[1:])] for flat in (batch.places.tolist(), batch.values.tolist()))
    q = model.l1_applied[touched] if model.l1_applied is not None else np.zeros(len(touched))
    scale, w, q, model.intercept, model.steps, model.l1_total = _pass(
        model.spec, model.weights[touched], q, rows_idx, rows_val, labels.tolist())
    model.weights *= scale
    model.weights[touched] = scale * w
    if model.l1_applied is not None:
        model.l1_applied[touched] = q
    model.rows_seen += len(labels)


@dataclass
class LinearSteps:
    """:func:`learn_batch` for batches that a task takes one after the other.

    ``judge`` notes how the rows are judged before they are learned, ``history``
    the model's state after each batch.
    """

    model: LinearModel
    judge: bool = False
    history: bool = False
    positive: int = 4

    def step(self, batch: Batch) -> tuple[dict, None]:
        model = self.model
        note = self.judgement(batch) if self.judge else {}
        self.learn(batch)
        if self.history:
            note |= {"model_id": model.model_id, "rows_seen": model.rows_seen, "steps": model.steps, "intercept": model.intercept,
                     "weight_norm": float(np.sqrt(np.dot(model.weights, model.weights))),
                     "nonzero_weights": int(np.count_nonzero(model.weights))}
        return note, None

    def judgement(self, batch: Batch) -> dict:
        """How the model, as it is, judges the batch."""
        model = self.model
        score = batch.sums(batch.values * model.weights[batch.buckets][batch.places]) + model.intercept
        return judged(model.model_id, batch.label == self.positive, np.round(score, 9) > 0)

    def learn(self, batch: Batch) -> None:
        learn_batch(self.model, batch, np.where(batch.label == self.positive, 1.0, -1.0))


UPDATE_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("aux", T.DoubleType()),
    T.StructField("steps", T.LongType()),
])
_ARROW_UPDATE = pa.schema([("model_id", pa.string()), ("feature", pa.int32()),
                           ("value", pa.float64()), ("aux", pa.float64()), ("steps", pa.int64())])

# Marker features carrying a linear model's scalars: -1 holds the weighted
# scale and intercept, -2 the L1 total (max) and the rows learned.
SCALE_MARKER = -1
TOTAL_MARKER = -2


def _shard_pass(state_bc, positive: int, total_rows: int):
    """The per-shard step: every model's sequential pass.

    Linear results are weighted by the shard's share of the batch, so the
    per-bucket sums over shards are the size-weighted average directly.
    """
    def run(table: pa.Table) -> pa.Table:
        specs = state_bc.value
        table = table.sort_by([("__order", "ascending"), ("__key", "ascending")])
        n = table.num_rows
        share = n / float(total_rows)
        raw_labels = table.column("label").to_numpy(zero_copy_only=False)
        out = {name: [] for name in UPDATE_SCHEMA.names}

        def emit(model_id, feats, value, aux, steps):
            m = len(feats)
            out["model_id"] += [model_id] * m
            out["feature"] += np.asarray(feats, dtype=np.int64).tolist()
            out["value"] += np.broadcast_to(np.asarray(value, dtype=np.float64), (m,)).tolist()
            out["aux"] += np.broadcast_to(np.asarray(aux, dtype=np.float64), (m,)).tolist()
            out["steps"] += [steps] * m

        labels = np.where(raw_labels == positive, 1.0, -1.0).tolist()
        touched, rows_idx, rows_val = _by_row(table.column("features"), n)
        for spec, w_vec, q_vec in specs:
            w0 = w_vec.lookup(touched)
            q0 = q_vec.lookup(touched) if q_vec is not None else np.zeros(len(touched))
            scale, w, q, b, steps, u = _pass(spec, w0, q0, rows_idx, rows_val, labels)
            delta, l1_delta = scale * (w - w0), q - q0
            mid = spec["model_id"]
            emit(mid, touched, delta * share, l1_delta * share, None)
            emit(mid, [SCALE_MARKER], scale * share, b * share, steps)
            emit(mid, [TOTAL_MARKER], u, float(n), steps)
        return pa.Table.from_pydict(out, schema=_ARROW_UPDATE)

    return run


def batch_updates(models: list[LinearModel], batch: DataFrame, key_col: str, n_rows: int,
                  label_col: str = "label", features_col: str = "features",
                  positive: int = 4, shards: int = 1, seed: int = 0):
    """Lazy per-(model, bucket) sums of one batch's shard results, and the broadcast to release.

    Columns: model_id, feature, value (sum), aux (sum), steps (max), top (max
    of value). With one shard the batch is learned strictly in sequence, in
    one task; more shards learn side by side and are averaged.
    """
    spark = SparkSession.getActiveSession()
    state = [(m.spec, BucketVector.from_dense(m.weights, 0.0),
              BucketVector.from_dense(m.l1_applied, 0.0) if m.l1_applied is not None else None) for m in models]
    shared = spark.sparkContext.broadcast(state)
    key = F.col(key_col).cast("string")
    rows = batch.select(
        F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(shards)).alias("__shard"),
        F.xxhash64(key, F.lit(seed + 1)).alias("__order"), key.alias("__key"),
        F.col(label_col).cast("int").alias("label"), F.col(features_col).alias("features"))
    shard_pass = _shard_pass(shared, positive, n_rows)
    if shards == 1:
        # One shard: the whole batch goes through one task without a shuffle,
        # and every (model, bucket) key comes out exactly once.
        def single(batches):
            table = pa.Table.from_batches(list(batches))
            if table.num_rows:
                yield from shard_pass(table).to_batches()

        updates = rows.coalesce(1).mapInArrow(single, UPDATE_SCHEMA)
        return updates.withColumn("top", F.col("value")), shared
    updates = rows.groupBy("__shard").applyInArrow(shard_pass, UPDATE_SCHEMA)
    summary = updates.groupBy("model_id", "feature").agg(
        F.sum("value").alias("value"), F.sum("aux").alias("aux"), F.max("steps").alias("steps"),
        F.max("value").alias("top"))
    return summary, shared


def apply_linear_updates(models: list[LinearModel], updates) -> None:
    """Apply collected :func:`batch_updates` rows (a pandas DataFrame) to the models in place."""
    for m in models:
        part = updates[updates["model_id"] == m.model_id]
        scale = part[part["feature"] == SCALE_MARKER]
        total = part[part["feature"] == TOTAL_MARKER]
        if scale.empty:
            continue
        body = part[part["feature"] >= 0]
        idx = body["feature"].to_numpy(dtype=np.int64)
        m.weights *= float(scale["value"].iloc[0])
        m.weights[idx] += body["value"].to_numpy(dtype=np.float64)
        if m.l1_applied is not None:
            m.l1_applied[idx] += body["aux"].to_numpy(dtype=np.float64)
        m.intercept = float(scale["aux"].iloc[0])
        m.steps = int(scale["steps"].iloc[0])
        m.l1_total = float(total["top"].iloc[0] or 0.0)
        m.rows_seen += int(round(float(total["aux"].iloc[0])))