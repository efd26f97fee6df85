"""Vectors in DataFrames as rows of bytes that NumPy reads without copying."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlearn.session import ship_package


def read_vectors(table: DataFrame, id_column: str, vector_column: str, allow_zero: bool) -> DataFrame:
    """``vec_id`` and ``vector`` (bytes of doubles) of the usable rows, one for each id.

    Left out are null ids, null or empty vectors, vectors with a null or
    non-finite component, all-zero ones unless ``allow_zero``, and those of
    another length than most. Of rows that repeat an id, the smallest vector
    counts.
    """
    ship_package(table.sparkSession)
    vector = F.col(vector_column).cast("array<double>")
    usable = F.col(id_column).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    if not allow_zero:
        usable &= F.exists(vector, lambda x: x != 0)
    rows = table.filter(F.coalesce(usable, F.lit(False))).select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"))
    common = rows.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "n").first()
    rows = rows.filter(F.size("vector") == (common.n if common else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.asarray(batch["vector"].flatten()).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], to_bytes(values)], ["vec_id", "vector"])

    return rows.mapInArrow(run, "vec_id long, vector binary")


def to_bytes(values: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    values = np.ascontiguousarray(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * (values.shape[1] * values.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The matrix of doubles whose rows are the binary values."""
    data = b"".join(x.as_buffer() for x in column)
    return np.frombuffer(data, np.float64).reshape(len(column), -1)


def nearest(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` highest scores, ties to the smaller id, by query and rank."""
    order = np.lexsort((ids, -scores, queries))
    ordered = queries[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[rank < k]
