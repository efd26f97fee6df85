"""Apply bucket-indexed model vectors to sparse feature rows, partition by partition.

Model state is indexed by bucket, so its size is bounded by the bucket count
D, never by the data. It is aggregated by Spark, brought to the Spark driver
as NumPy vectors (at most D entries each), broadcast as their non-default
entries (:class:`BucketVector`), and applied
to each Arrow record batch of feature rows with vectorized NumPy: the map
column's flat key and value buffers are gathered against the vectors and
summed per row. The rows are never exploded or regrouped, so scoring is a
narrow stage without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Upper bound on a dense model vector that may be broadcast (2^24 doubles = 128 MiB).
MAX_DENSE_SIZE = 1 << 24


def check_dense_size(size: int) -> None:
    if size > MAX_DENSE_SIZE:
        raise ValueError(f"dense model vectors of {size} entries exceed the broadcast bound {MAX_DENSE_SIZE}")


class BucketVector:
    """A bucket-indexed vector shipped as its non-default entries: sorted keys, values, a default.

    Model vectors are mostly one value (0 for weights and centres; the
    unseen-bucket log-odds for naive Bayes), so only the other entries are
    broadcast; tasks look keys up by binary search.
    """

    def __init__(self, size: int, default: float, keys: np.ndarray, values: np.ndarray):
        check_dense_size(size)
        self.size = size
        self.default = float(default)
        self.keys = np.asarray(keys, dtype=np.int64)
        self.values = np.asarray(values, dtype=np.float64)

    @classmethod
    def from_dense(cls, vector: np.ndarray, default: float = 0.0, where: np.ndarray | None = None) -> "BucketVector":
        """Keep the entries that differ from ``default`` (or those flagged in ``where``)."""
        keep = np.flatnonzero(vector != default) if where is None else np.flatnonzero(where)
        return cls(len(vector), default, keep, vector[keep])

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), self.default)
        if len(self.keys) and len(keys):
            pos = np.searchsorted(self.keys, keys)
            pos = np.minimum(pos, len(self.keys) - 1)
            hit = self.keys[pos] == keys
            out[hit] = self.values[pos[hit]]
        return out

    def dense(self) -> np.ndarray:
        out = np.full(self.size, self.default)
        out[self.keys] = self.values
        return out

    def dot(self, other: "BucketVector | np.ndarray") -> float:
        dense = other.dense() if isinstance(other, BucketVector) else other
        return float(np.dot(self.dense(), dense))


def as_bucket_vector(vector):
    """A vector in its cheaper shipping form: sparse when mostly zero, else left dense."""
    if isinstance(vector, BucketVector):
        return vector
    vector = np.asarray(vector, dtype=np.float64)
    check_dense_size(len(vector))
    if np.count_nonzero(vector) * 4 > len(vector):
        return vector
    return BucketVector.from_dense(vector, 0.0)


def dense_vector(df: DataFrame, key_col: str, value_col: str, size: int) -> np.ndarray:
    """Collect a (key, value) table with keys in [0, size) into a dense vector.

    The table is keyed by bucket, so it has at most ``size`` rows.
    """
    check_dense_size(size)
    out = np.zeros(size, dtype=np.float64)
    pdf = df.select(F.col(key_col).cast("long").alias("k"), F.col(value_col).cast("double").alias("v")) \
        .where(F.col("k").isNotNull()).toPandas()
    if len(pdf):
        np.add.at(out, pdf["k"].to_numpy(dtype=np.int64), pdf["v"].to_numpy(dtype=np.float64))
    return out


def map_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row index, key and value of every entry of a MAP<INT, DOUBLE> Arrow column.

    Null maps count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float64)
    if column.null_count:
        column = pa.compute.fill_null(column, pa.scalar([], type=column.type))
    offsets = column.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
    start, stop = offsets[0], offsets[-1]
    keys = column.keys.to_numpy(zero_copy_only=False)[start:stop].astype(np.int64)
    values = column.items.to_numpy(zero_copy_only=False)[start:stop].astype(np.float64)
    rows = np.repeat(np.arange(n, dtype=np.int64), np.diff(offsets))
    return rows, keys, values


def row_dots(rows: np.ndarray, keys: np.ndarray, values: np.ndarray, vector, n: int,
             binary: bool = False) -> np.ndarray:
    """Per row, the sum over its entries of ``value * vector[key]`` (or ``vector[key]`` for
    present entries when ``binary``). ``vector`` is dense or a :class:`BucketVector`."""
    def at(k):
        return vector.lookup(k) if isinstance(vector, BucketVector) else vector[k]

    if binary:
        present = values > 0
        return np.bincount(rows[present], weights=at(keys[present]), minlength=n)
    return np.bincount(rows, weights=values * at(keys), minlength=n)


def with_dots(df: DataFrame, features_col: str, vectors: dict[str, np.ndarray], keep: list[str],
              binary: bool | set[str] = False, with_norm: bool = False) -> DataFrame:
    """``keep`` columns plus one DOUBLE column per named vector: the row's dot product with it.

    For vectors named in ``binary`` (or all, when it is True) the dot product
    counts present entries (value above 0) instead of values. With
    ``with_norm`` a ``sq_norm`` column holds the row's squared Euclidean norm.
    """
    binary_names = set(vectors) if binary is True else set(binary or ())
    spark = SparkSession.getActiveSession()
    shared = spark.sparkContext.broadcast({k: as_bucket_vector(v) for k, v in vectors.items()})
    names = list(vectors)
    source = df.select(*keep, F.col(features_col).alias("__features"))
    fields = [f for f in source.schema.fields if f.name in keep]
    out_schema = T.StructType(fields + [T.StructField(n, T.DoubleType()) for n in names]
                              + ([T.StructField("sq_norm", T.DoubleType())] if with_norm else []))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            n = batch.num_rows
            rows, keys, values = map_buffers(batch.column(batch.schema.get_field_index("__features")))
            columns = [batch.column(batch.schema.get_field_index(k)) for k in keep]
            for name in names:
                columns.append(pa.array(row_dots(rows, keys, values, model[name], n, name in binary_names),
                                        pa.float64()))
            if with_norm:
                columns.append(pa.array(np.bincount(rows, weights=values * values, minlength=n), pa.float64()))
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(
                [pa.field(f.name, batch.schema.field(f.name).type) for f in fields]
                + [pa.field(n_, pa.float64()) for n_ in names]
                + ([pa.field("sq_norm", pa.float64())] if with_norm else [])))

    return source.mapInArrow(apply, out_schema)


def with_scaled_features(df: DataFrame, features_col: str, factor: np.ndarray, keep: list[str],
                         normalize: bool = True, out_col: str = "features") -> DataFrame:
    """``keep`` columns plus ``out_col``: each value times ``factor[key]``, then optionally
    scaled to unit Euclidean length. Empty maps stay empty."""
    spark = SparkSession.getActiveSession()
    shared = spark.sparkContext.broadcast(as_bucket_vector(factor))

    def lookup(weights, keys):
        return weights.lookup(keys) if isinstance(weights, BucketVector) else weights[keys]

    source = df.select(*keep, F.col(features_col).alias("__features"))
    fields = [f for f in source.schema.fields if f.name in keep]
    map_type = T.MapType(T.IntegerType(), T.DoubleType())
    out_schema = T.StructType(fields + [T.StructField(out_col, map_type)])
    arrow_map = pa.map_(pa.int32(), pa.float64())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            n = batch.num_rows
            column = batch.column(batch.schema.get_field_index("__features"))
            if column.null_count:
                column = pa.compute.fill_null(column, pa.scalar([], type=column.type))
            rows, keys, values = map_buffers(column)
            scaled = values * lookup(weights, keys)
            if normalize:
                norms = np.sqrt(np.bincount(rows, weights=scaled * scaled, minlength=n))
                div = norms[rows]
                scaled = np.where(div > 0, scaled / np.where(div > 0, div, 1.0), scaled)
            offsets = column.offsets.to_numpy(zero_copy_only=False).astype(np.int32)
            offsets = offsets - offsets[0]
            mapped = pa.MapArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.astype(np.int32)),
                                             pa.array(scaled, pa.float64()), type=arrow_map)
            columns = [batch.column(batch.schema.get_field_index(k)) for k in keep] + [mapped]
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(
                [pa.field(f.name, batch.schema.field(f.name).type) for f in fields]
                + [pa.field(out_col, arrow_map)]))

    return source.mapInArrow(apply, out_schema)
