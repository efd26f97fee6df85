"""Approximate nearest neighbours by largest inner product.

Vectors lie in lists around centres. A query probes the lists whose centres
are nearest. Within a list, distances grow dimension by dimension over
randomly rotated vectors, so a part of the dimensions estimates the whole: a
candidate whose partial distance is already too large for the query's k
nearest, by a hypothesis test, is abandoned (ADSampling, Gao and Long, 2023).

One more dimension makes all stored vectors equally long. A query has 0 there
and is scaled to the same length. The nearest by distance is then the one with
the largest inner product. Scores come from the original vectors in double
precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlearn.llm.storage import saved
from streamlearn.llm.vectors import nearest, to_bytes, to_matrix

#: Most lists, and vectors for each centre that the centres are fitted on.
LISTS, FIT_PER_LIST = 4096, 40
#: Share of the nearest neighbours that the probed lists should hold, and vectors that it is measured on at most.
RECALL, MEASURED = 0.97, 4096
#: Dimensions between two tests, and the test's width: an abandoned candidate was near with a chance of about exp(-WIDTH**2).
BLOCK_DIMENSIONS, WIDTH = 16, 2.1
#: Share of a group's pairs still in the race from which on all its pairs are compared at once, as a matrix product.
DENSE = 0.05
#: Vectors of a list, and queries, that one group compares at most on average.
GROUP_VECTORS, GROUP_QUERIES = 4096, 512


class Index(NamedTuple):
    """Centres and rotation for vectors whose largest squared length is ``longest``; ``sizes`` counts each list.

    ``sample`` holds some of the vectors, rotated. A search probes the ``probes`` nearest lists.
    """

    centres: np.ndarray
    rotation: np.ndarray
    longest: float
    sizes: np.ndarray
    sample: np.ndarray
    probes: int = 1

    def rotated(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """With the added dimension, which holds what is missing to the largest length; or as queries."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, self.longest - (vectors**2).sum(axis=1)))
        rotated = np.column_stack([vectors, rest]) @ self.rotation
        return self.as_queries(rotated) if query else rotated

    def as_queries(self, rotated: np.ndarray) -> np.ndarray:
        """Rotated vectors with 0 in the added dimension, scaled to the largest length."""
        added = self.rotation[-1]
        flat = rotated - np.outer(rotated @ added, added)
        lengths = (flat**2).sum(axis=1)
        return flat * np.sqrt(self.longest / np.where(lengths > 0, lengths, 1))[:, None]

    def distances(self, rotated: np.ndarray) -> np.ndarray:
        """Squared distance to each centre, but for the part that all centres share."""
        return (self.centres**2).sum(axis=1) - 2 * rotated @ self.centres.T

    def limits(self, rotated: np.ndarray, k: int) -> np.ndarray:
        """A squared distance within which each query has ``k`` neighbours: so many are in the sample, besides the query itself."""
        if len(self.sample) <= k:
            return np.full(len(rotated), np.inf)
        return np.partition(squared_distances(rotated, self.sample), k, axis=1)[:, k]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def lists_to_probe(index: Index, sample: np.ndarray, k: int) -> int:
    """Lists that hold ``RECALL`` of the ``k`` nearest to each of the ``sample`` (rotated vectors), as a query, on average."""
    if len(sample) < 2:
        return len(index.centres)
    queries = index.as_queries(sample)
    near = queries @ sample.T
    np.fill_diagonal(near, -np.inf)
    near = np.argpartition(-near, min(k, len(sample) - 1) - 1, axis=1)[:, :k]
    order = index.distances(queries).argsort(axis=1).argsort(axis=1)
    needed = np.take_along_axis(order, index.distances(sample).argmin(axis=1)[near], axis=1)
    return int(np.quantile(needed, RECALL)) + 1


def build(vectors: DataFrame, k: int) -> tuple[Index, DataFrame]:
    """An index over ``vectors`` (``vec_id``, ``vector`` as bytes), and the vectors with their ``list``.

    The centres are fitted on at most 40 vectors for each of up to 4,096
    lists, chosen by a hash of the id. Every vector is put into a list. Up to
    4,096 of the chosen vectors tell how many lists to probe for ``k``
    neighbours.
    """
    vectors = saved(vectors, "vectors")

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = to_matrix(batch["vector"])
                yield pa.RecordBatch.from_arrays([pa.array([(values**2).sum(axis=1).max()]), pa.array([values.shape[1]])], ["longest", "width"])

    count = vectors.count()
    if not count:
        return Index(np.zeros((0, 1)), np.eye(1), 0.0, np.zeros(0, np.int64), np.zeros((0, 1))), vectors.withColumn("list", F.lit(0))
    longest, width = vectors.mapInArrow(lengths, "longest double, width long").agg(F.max("longest"), F.max("width")).first()
    lists = min(LISTS, int(np.ceil(count**0.5)))
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(width + 1, width + 1)))[0]
    index = Index(np.zeros((lists, width + 1)), rotation, longest, np.zeros(lists, np.int64), np.zeros((0, width + 1)))

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = index.rotated(to_matrix(batch["vector"]), query=False)
                offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, values.ravel())], ["values"])

    share = lists * FIT_PER_LIST / count
    chosen = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30) < share)
    sample = saved(chosen.mapInArrow(rotate, "values array<double>").select(array_to_vector("values").alias("features")), "centre-fit")
    found = KMeans(k=lists, maxIter=8, initMode="random", seed=1).fit(sample).clusterCenters() if sample.count() else [np.zeros(width + 1)]
    index = index._replace(centres=np.array(found))
    measured = np.array([row.features.toArray() for row in sample.limit(MEASURED).collect()]).reshape(-1, width + 1)
    index = index._replace(sample=measured, probes=lists_to_probe(index, measured, -(-k * len(measured) // count)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = index.distances(index.rotated(to_matrix(batch["vector"]), query=False)).argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.astype(np.int32))], [*batch.schema.names, "list"])

    listed = saved(vectors.mapInArrow(assign, "vec_id long, vector binary, list int"), "listed")
    sizes = np.zeros(len(found), np.int64)
    for row in listed.groupBy("list").agg(F.count("*").alias("n")).collect():
        sizes[row.list] = row.n
    return index._replace(sizes=sizes), listed


def search(queries: DataFrame, index: Index, listed: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` nearest found.

    ``queries`` has the columns ``vec_id`` and ``vector``; a vector with the
    query's own id is no candidate. Ties go to the smaller ``vec_id``. More
    lists are probed where the nearest hold too few vectors, so a query gets
    all candidates if there are no more than ``k``.
    """
    if not index.sizes.sum():
        return queries.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, GROUP_QUERIES):
                part = batch.slice(start, GROUP_QUERIES)
                rotated = index.rotated(to_matrix(part["vector"]), query=True)
                order = index.distances(rotated).argsort(axis=1)
                filled = np.cumsum(index.sizes[order], axis=1) - index.sizes[order] <= k
                query, at = np.nonzero(filled | (np.arange(order.shape[1]) < index.probes))
                # the first lists give k vectors at any distance, the others only what the sample does not already beat
                limit = np.where(filled[query, at], np.inf, index.limits(rotated, k)[query])
                yield pa.RecordBatch.from_arrays([*part.take(pa.array(query)).columns, pa.array(order[query, at].astype(np.int32)), pa.array(limit)],
                                                 ["query_id", "query", "list", "limit"])

    routed = saved(queries.select("vec_id", "vector").mapInArrow(route, "query_id long, query binary, list int, limit double"), "routed")
    # long lists and often probed ones are cut into parts, and each part of a list meets each part of its queries
    parts = listed.groupBy("list").agg(F.ceil(F.count("*") / GROUP_VECTORS).alias("vector_parts")).join(
        routed.groupBy("list").agg(F.ceil(F.count("*") / GROUP_QUERIES).alias("query_parts")), "list")
    part_of = lambda column, count: F.pmod(F.xxhash64(column), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    left = routed.join(parts, "list").select("list", every("vector_parts").alias("v"), part_of("query_id", "query_parts").alias("q"), "query_id", "query", "limit")
    right = listed.join(parts, "list").select("list", part_of("vec_id", "vector_parts").alias("v"), every("query_parts").alias("q"), "vec_id", "vector")

    def compare(asked: pa.Table, stored: pa.Table) -> pa.Table:
        found = np.zeros((3, 0))
        if len(asked) and len(stored):
            found = scan(index, np.asarray(asked["query_id"]), to_matrix(asked["query"]), np.asarray(asked["limit"]),
                         np.asarray(stored["vec_id"]), to_matrix(stored["vector"]), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)) if len(found[0]) else {
            "query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    keys = ["list", "v", "q"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
    return best(found, k)


def best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scan(index: Index, query_ids: np.ndarray, queries: np.ndarray, limit: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """Query ids, vector ids and inner products of each query's ``k`` nearest within its ``limit``.

    Distances grow by a block of dimensions at a time, and a pair leaves once
    the test finds it too far apart.
    """
    asked, stored = index.rotated(queries, query=True), index.rotated(vectors, query=False)
    width, rounding = asked.shape[1], 1e-9 * index.longest

    def farthest(seen: int) -> np.ndarray:
        return limit * ((1 + WIDTH / seen**0.5)**2 * seen / width if seen < width else 1) + rounding

    near, done = query_ids[:, None] != ids, 0
    partial = np.zeros(near.shape)
    while done < width and near.mean() > DENSE:
        block = slice(done, done + BLOCK_DIMENSIONS)
        partial += squared_distances(asked[:, block], stored[:, block])
        done = min(width, done + BLOCK_DIMENSIONS)
        near &= partial <= farthest(done)[:, None]
    query, vector = np.nonzero(near)
    partial = partial[near]
    while done < width:
        block = slice(done, done + BLOCK_DIMENSIONS)
        partial += ((asked[query, block] - stored[vector, block])**2).sum(axis=1)
        done = min(width, done + BLOCK_DIMENSIONS)
        left = partial <= farthest(done)[query]
        query, vector, partial = query[left], vector[left], partial[left]
    scores = np.einsum("ij,ij->i", queries[query], vectors[vector])
    kept = nearest(query, ids[vector], scores, k)
    return query_ids[query[kept]], ids[vector[kept]], scores[kept]
