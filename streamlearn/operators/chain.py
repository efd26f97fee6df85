"""Learners that need all batches in order, as a chain of Spark jobs.

What a batch teaches depends on the batches before it. One job per batch
would spend its time on starting jobs, so each job takes a span of batches:
a bounded number of rows, learned in one task. The rows come packed
(:mod:`~streamlearn.operators.packed`), so that this task has nothing else to
do. The next job's task starts from the state that this one returns. Several
learners work side by side, each in its own jobs over its own batches. Only
states and one note per batch reach the Spark driver; rows that a learner has
something to say about are written from its task.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.operators.packed import SCHEMA, pack_batches, unpack_batches
from streamlearn.session import ARROW_TYPES

#: Rows that a task learns before it hands its state on; a larger batch is still learned whole.
SPAN_ROWS = 1_000_000

#: What a learner may say about a batch's rows, or about its own state.
ASSIGNED = "row_key:bigint,cluster:int,dist2:double"
STATE = "slot:int,feature:int,value:double,aux:double"


def _schema(row: str) -> str:
    return f"batch_no long, note binary, state binary, rows array<struct<{row}>>"


def _arrow(row: str) -> pa.Schema:
    items = pa.struct([(name, ARROW_TYPES[kind]) for name, kind in (field.split(":") for field in row.split(","))])
    return pa.schema([("batch_no", pa.int64()), ("note", pa.binary()), ("state", pa.binary()), ("rows", pa.list_(items))])


@dataclass
class Spans:
    """Packed batches in a folder per span, numbered from 0."""

    spark: SparkSession
    path: str
    count: int
    per_span: int

    @classmethod
    def write(cls, rows: DataFrame, path: str, batches: int, size: int, seed: int = 0) -> Spans:
        """Pack ``rows`` (``batch_no``, ``row_key``, ``label``, ``features``) of ``batches`` batches of ``size`` rows."""
        per_span = max(1, SPAN_ROWS // size)
        pack_batches(rows, seed).withColumn("span", F.floor(F.col("batch_no") / per_span)).write.partitionBy("span").parquet(path)
        return cls(rows.sparkSession, path, -(-batches // per_span), per_span)

    def read(self, span: int) -> DataFrame:
        return self.spark.read.schema(SCHEMA).parquet(f"{self.path}/span={span}")


@dataclass
class Course:
    """A learner and the batches it has to take.

    ``learner.step(batch)`` learns a :class:`~streamlearn.operators.packed.Batch`
    and returns a note about it and, or None, a table with the columns
    ``row``. Batches before ``first`` are left out.
    """

    learner: object
    spans: Spans
    row: str = ASSIGNED
    first: int = 0


def _steps(shared, row: str):
    arrow = _arrow(row)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = pickle.loads(shared.value)
        record = lambda **values: pa.RecordBatch.from_pylist([values], schema=arrow)
        for batch_no, batch in unpack_batches(parts):
            note, rows = learner.step(batch)
            out = record(batch_no=batch_no, note=pickle.dumps(note))
            if rows is not None:
                items = rows.combine_chunks().to_struct_array()
                items = items.combine_chunks() if isinstance(items, pa.ChunkedArray) else items
                listed = pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items.cast(arrow.field("rows").type.value_type))
                out = out.set_column(3, arrow.field("rows"), listed)
            yield out
        yield record(state=pickle.dumps(learner))
    return run


def _finish(course: Course, rows_path: str | None, spans: range | None) -> list[dict]:
    """Take a course to its end, or through the given spans, one job per span; its notes in order."""
    spark, notes = course.spans.spark, []
    for span in range(course.spans.count) if spans is None else spans:
        shared = spark.sparkContext.broadcast(pickle.dumps(course.learner))
        done = course.spans.read(span).where(F.col("batch_no") >= course.first).coalesce(1).sortWithinPartitions("batch_no").mapInArrow(
            _steps(shared, course.row), _schema(course.row))
        if rows_path:
            path = f"{rows_path}/span={span}"
            done.write.parquet(path)
            done = spark.read.schema(_schema(course.row)).parquet(path)
        for row in done.select("batch_no", "note", "state").collect():
            if row.state is not None:
                course.learner = pickle.loads(row.state)
            else:
                notes.append({"batch_no": row.batch_no} | pickle.loads(row.note))
        shared.destroy()
    return sorted(notes, key=lambda note: note["batch_no"])


def learn_in_order(courses: list[Course], rows_path: str | None = None, spans: range | None = None) -> list[list[dict]]:
    """Take every course from its first batch to its last; each ends with its learner's final state.

    With ``spans``, only these are taken; the next call goes on with the next.

    Returns each course's notes, with their ``batch_no``. With ``rows_path``,
    what learners return about rows is written there, in a folder per course.

    Every course has jobs of its own, started from a thread of its own. In a
    union of one-task tables, Spark may give them all to the same task.
    """
    if not courses:
        return []
    finish = inheritable_thread_target(courses[0].spans.spark)(_finish)
    with ThreadPoolExecutor(len(courses)) as pool:
        running = [pool.submit(finish, course, rows_path and f"{rows_path}/course={i}", spans) for i, course in enumerate(courses)]
        return [notes.result() for notes in running]
