"""Mini-batch k-means over sparse feature rows (Sculley 2010), with k-means++ seeding.

Centres are dense vectors indexed by bucket (bounded by the bucket count),
kept on the Spark driver and broadcast for assignment. Assigning a row is a
narrow pass: ``|x - c|^2 = |x|^2 - 2 x.c + |c|^2`` from the row's dot products
with each centre, clamped at 0, nearest centre with ties to the lower index.
A batch step assigns with the old centres, sums the assigned rows per
(cluster, bucket) in Spark and moves each centre to the running mean
``(n c + s) / (n + m)``; a centre with no rows stays. No decay, no re-seeding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlearn.operators.dense import (BucketVector, as_bucket_vector, check_dense_size, map_buffers,
                                         row_dots, with_dots)
from streamlearn.operators.packed import Batch


@dataclass
class KMeansModel:
    num_features: int
    k: int = 2
    model_id: str = "kmeans"
    centres: list = field(default_factory=list)
    counts: np.ndarray = None
    rows_seen: int = 0

    def __post_init__(self):
        check_dense_size(self.num_features)
        if not self.centres:
            self.centres = [np.zeros(self.num_features) for _ in range(self.k)]
        if self.counts is None:
            self.counts = np.zeros(self.k, dtype=np.int64)

    def __getstate__(self) -> dict:
        """Only the entries that are not 0 travel between tasks."""
        return self.__dict__ | {"centres": [BucketVector.from_dense(c) for c in self.centres]}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state | {"centres": [c.dense() for c in state["centres"]]})

    def copy_centres(self) -> list[np.ndarray]:
        return [c.copy() for c in self.centres]


def assign(model: KMeansModel, df: DataFrame, keep: list[str], features_col: str = "features") -> DataFrame:
    """``keep`` plus ``cluster`` (nearest centre, ties to the lower index) and ``dist2``."""
    vectors = {f"__c{k}": c for k, c in enumerate(model.centres)}
    norms = [float(np.dot(c, c)) for c in model.centres]
    dots = with_dots(df, features_col, vectors, keep, with_norm=True)
    dists = [F.greatest(F.lit(0.0), F.col("sq_norm") - 2.0 * F.col(f"__c{k}") + F.lit(norms[k]))
             for k in range(model.k)]
    best = F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(k).alias("k")) for k, d in enumerate(dists)]))
    return dots.select(*keep, best["k"].alias("cluster"), best["d"].alias("dist2"))


_SUMS_SCHEMA = T.StructType([T.StructField("cluster", T.IntegerType()), T.StructField("feature", T.IntegerType()),
                             T.StructField("s", T.DoubleType())])


def _nearest(rows, keys, values, n: int, centres: list, norms: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centre (ties to the lower index) and its squared distance."""
    sq = np.bincount(rows, weights=values * values, minlength=n)
    dist = np.stack([np.maximum(0.0, sq - 2.0 * row_dots(rows, keys, values, c, n) + norm)
                     for c, norm in zip(centres, norms)])
    cluster = np.argmin(dist, axis=0)
    return cluster, dist[cluster, np.arange(n)]


def _assign_and_sum(shared, num_features: int):
    """Per task: assign each row to its nearest centre and sum the rows per (cluster, bucket) in NumPy."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, norms = shared.value
        k = len(centres)
        totals: dict[int, float] = {}
        counts = np.zeros(k)
        for batch in batches:
            n = batch.num_rows
            rows, keys, values = map_buffers(batch.column(0))
            cluster, _ = _nearest(rows, keys, values, n, centres, norms)
            counts += np.bincount(cluster, minlength=k)
            combined = cluster[rows].astype(np.int64) * num_features + keys
            unique, inverse = np.unique(combined, return_inverse=True)
            sums = np.bincount(inverse, weights=values)
            for key, value in zip(unique.tolist(), sums.tolist()):
                totals[key] = totals.get(key, 0.0) + value
        keys_out = np.array(list(totals.keys()), dtype=np.int64)
        out = {"cluster": (keys_out // num_features).astype(np.int32).tolist() + list(range(k)),
               "feature": (keys_out % num_features).astype(np.int32).tolist() + [-1] * k,
               "s": list(totals.values()) + counts.tolist()}
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([("cluster", pa.int32()), ("feature", pa.int32()),
                                                                ("s", pa.float64())]))
    return run


def batch_sums(model: KMeansModel, batch: DataFrame, features_col: str = "features") -> tuple[DataFrame, Broadcast]:
    """(cluster, feature, s) sums of the batch's rows under the current centres, plus (cluster, -1, rows).

    Each task sums its own rows, so only model-sized sums are shuffled. Also
    returns the centres' broadcast, to release once the sums are collected.
    """
    vectors = [as_bucket_vector(c) for c in model.centres]
    shared = batch.sparkSession.sparkContext.broadcast((vectors, [float(np.dot(c, c)) for c in model.centres]))
    parts = batch.select(features_col).mapInArrow(_assign_and_sum(shared, model.num_features), _SUMS_SCHEMA)
    return parts.groupBy("cluster", "feature").agg(F.sum("s").alias("s")), shared


def update(model: KMeansModel, batch: DataFrame, features_col: str = "features") -> dict:
    """One mini-batch step in place; returns per cluster ``m`` (rows assigned) and ``shift``."""
    sums, shared = batch_sums(model, batch, features_col)
    pdf = sums.toPandas()
    shared.destroy()
    moves = []
    for k in range(model.k):
        part = pdf[pdf["cluster"] == k]
        body = part[part["feature"] >= 0]
        moves.append((int(round(part[part["feature"] == -1]["s"].sum())), body["feature"].to_numpy(dtype=np.int64),
                      body["s"].to_numpy(dtype=np.float64)))
    return _move(model, moves)


def _move(model: KMeansModel, moves: list[tuple[int, np.ndarray, np.ndarray]]) -> dict:
    """Move each centre by its (rows, buckets, their sums), each bucket once; what :func:`update` returns."""
    m, shift = [], []
    for k, (mk, buckets, sums) in enumerate(moves):
        m.append(mk)
        if mk == 0:
            shift.append(0.0)
            continue
        n = float(model.counts[k])
        moved = n * model.centres[k]
        moved[buckets] += sums
        moved /= n + mk
        difference = moved - model.centres[k]
        shift.append(float(np.sqrt(np.dot(difference, difference))))
        model.centres[k] = moved
        model.counts[k] += mk
    model.rows_seen += sum(m)
    return {"m": m, "n": model.counts.tolist(), "shift": shift}


class KMeansSteps:
    """:func:`update` for batches that a task takes one after the other.

    ``measures`` adds what the updated centres make of the batch: ``sse``,
    ``rows``, ``sizes`` and ``agreement`` with the labels; ``keep_rows`` returns
    each row's cluster; ``axes`` are directions on which the centres'
    coordinates are noted.

    A centre is held as the sum of its rows beside their number, with its
    squared length and its products with the axes. A batch changes these only
    by its own buckets, so a step takes as long as its batch is large,
    however many buckets the centres have.
    """

    def __init__(self, model: KMeansModel, measures: bool = False, keep_rows: bool = False, axes: list[BucketVector] = ()):
        self.measures, self.keep_rows = measures, keep_rows
        self.template = replace(model, centres=[np.zeros(1)] * model.k)
        self.counts, self.rows_seen = model.counts.tolist(), model.rows_seen
        self.totals = [c * max(1, n) for c, n in zip(model.centres, self.counts)]
        self.axes = [axis.dense() for axis in axes]
        self._measure()

    def _measure(self) -> None:
        self.squares = [float(np.dot(t, t)) for t in self.totals]
        self.along = [[float(np.dot(t, axis)) for axis in self.axes] for t in self.totals]

    def __getstate__(self) -> dict:
        """Only the entries that are not 0 travel between tasks."""
        return self.__dict__ | {name: [BucketVector.from_dense(v) for v in getattr(self, name)] for name in ("totals", "axes")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state | {name: [v.dense() for v in state[name]] for name in ("totals", "axes")})
        self._measure()

    @property
    def model(self) -> KMeansModel:
        return replace(self.template, centres=[t / max(1, n) for t, n in zip(self.totals, self.counts)],
                       counts=np.array(self.counts, dtype=np.int64), rows_seen=self.rows_seen)

    def _nearest(self, batch: Batch, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest centre (ties to the lower index) and its squared distance."""
        distances = []
        for total, square, n in zip(self.totals, self.squares, self.counts):
            n = max(1, n)
            products = batch.sums(batch.values * total[batch.buckets][batch.places])
            distances.append(np.maximum(0.0, lengths - 2.0 * products / n + square / n / n))
        cluster = np.argmin(distances, axis=0)
        return cluster, np.min(distances, axis=0)

    def _move(self, k: int, m: int, buckets: np.ndarray, sums: np.ndarray) -> float:
        """Add ``m`` rows with the given sums to centre ``k``; how far it moves."""
        if m == 0:
            return 0.0
        n, total, square = self.counts[k], self.totals[k], self.squares[k]
        product, added = float(np.dot(total[buckets], sums)), float(np.dot(sums, sums))
        if n == 0:
            # the start centre counts for nothing once there are rows
            shift = square - 2.0 * product / m + added / m / m
            total = self.totals[k] = np.zeros(len(total))
            square, product, self.along[k] = 0.0, 0.0, [0.0] * len(self.axes)
        else:
            shift = (added - 2.0 * product * m / n + square * (m / n) ** 2) / (n + m) ** 2
        total[buckets] += sums
        self.squares[k] = square + 2.0 * product + added
        self.along[k] = [at + float(np.dot(axis[buckets], sums)) for at, axis in zip(self.along[k], self.axes)]
        self.counts[k] = n + m
        return math.sqrt(max(0.0, shift))

    def step(self, batch: Batch) -> tuple[dict, pa.Table | None]:
        lengths = batch.sums(batch.values * batch.values)
        cluster, _ = self._nearest(batch, lengths)
        entry_cluster, width = np.repeat(cluster, batch.sizes), len(batch.buckets)
        sums = np.bincount(entry_cluster * width + batch.places, weights=batch.values, minlength=len(self.totals) * width).reshape(-1, width)
        m = np.bincount(cluster, minlength=len(self.totals)).tolist()
        shift = [self._move(k, m[k], batch.buckets, sums[k]) for k in range(len(m))]
        self.rows_seen += len(batch)
        note = {"m": m, "n": list(self.counts), "shift": shift, "rows": len(batch),
                "centres": [[at / max(1, n) for at in along] for along, n in zip(self.along, self.counts)]}
        if not self.measures and not self.keep_rows:
            return note, None
        cluster, dist2 = self._nearest(batch, lengths)
        if self.measures:
            agree = ((cluster == 1) & (batch.label == 4)) | ((cluster == 0) & (batch.label == 0))
            note |= {"sse": float(dist2.sum()), "sizes": np.bincount(cluster, minlength=len(m)).tolist(), "agreement": float(agree.mean())}
        rows = {"row_key": batch.row_key, "cluster": cluster.astype(np.int32), "dist2": dist2}
        return note, pa.table(rows) if self.keep_rows else None


def class_mean_centres(df: DataFrame, num_features: int, classes: tuple[int, ...] = (0, 4),
                       label_col: str = "label", features_col: str = "features") -> KMeansModel:
    """Centre k = mean feature vector of the rows whose label is ``classes[k]``; counts start at 0."""
    sums = df.select(F.col(label_col).alias("label"), F.explode(F.col(features_col)).alias("feature", "value")) \
        .groupBy("label", "feature").agg(F.sum("value").alias("s")).toArrow().to_pandas()
    sizes = {r["label"]: r["count"] for r in df.groupBy(F.col(label_col).alias("label")).count().collect()}
    model = KMeansModel(num_features, k=len(classes))
    for k, c in enumerate(classes):
        part = sums[sums["label"] == c]
        model.centres[k][part["feature"].to_numpy(dtype=np.int64)] = part["s"].to_numpy() / sizes.get(c, 1)
    return model


def seed_plus_plus(df: DataFrame, key_col: str, num_features: int, k: int = 2, seed: int = 0,
                   features_col: str = "features") -> KMeansModel:
    """k-means++ (Arthur and Vassilvitskii 2007) over ``df``, one small Spark job per centre.

    The first centre is the row with the smallest seeded hash; each next one
    is drawn with probability proportional to the squared distance to the
    nearest chosen centre, as the row minimising ``-ln(u) / d^2`` for a seeded
    uniform ``u`` (an exponential race), among rows with ``d > 0``.
    """
    model = KMeansModel(num_features, k=k)

    def uniform(salt: int) -> Column:
        h = F.xxhash64(F.col(key_col).cast("string"), F.lit(seed), F.lit(salt))
        return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)

    first = df.select(key_col, features_col).orderBy(F.xxhash64(F.col(key_col).cast("string"), F.lit(seed)),
                                                     key_col).limit(1).collect()
    if not first:
        return model
    model.centres[0] = _dense_row(first[0][features_col], num_features)
    for j in range(1, k):
        partial = KMeansModel(num_features, k=j, centres=model.centres[:j])
        assigned = assign(partial, df, [key_col, features_col])
        race = (-F.log(uniform(j)) / F.col("dist2"))
        pick = assigned.where(F.col("dist2") > 0).select(key_col, features_col, race.alias("r")) \
            .orderBy("r", key_col).limit(1).collect()
        if not pick:
            model.centres[j] = model.centres[0].copy()
            continue
        model.centres[j] = _dense_row(pick[0][features_col], num_features)
    return model


def _dense_row(features: dict, num_features: int) -> np.ndarray:
    out = np.zeros(num_features)
    for key, value in (features or {}).items():
        out[int(key)] = float(value)
    return out


def centre_rows(model: KMeansModel) -> list[tuple[int, int, float]]:
    """(cluster, feature, value) for every non-zero centre entry."""
    out = []
    for k, c in enumerate(model.centres):
        idx = np.flatnonzero(c)
        out.extend((k, int(j), float(c[j])) for j in idx)
    return out
