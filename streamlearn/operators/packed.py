"""Whole batches of feature rows as flat arrays, one table row each.

Learners that take batches one after the other can only be as fast as a single
task. Everything that does not depend on earlier batches is therefore done
before, by all tasks side by side: rows are put in the order in which they are
learned, and their buckets are looked up among those of the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlearn.operators.dense import map_buffers

_TYPES = {"row_key": np.int64, "turn": np.int64, "label": np.int32, "sizes": np.int32, "places": np.int32, "values": np.float64, "buckets": np.int32}
SCHEMA = ", ".join(["batch_no long", *(f"{name} binary" for name in _TYPES)])
_ARROW = pa.schema([("batch_no", pa.int64()), *((name, pa.binary()) for name in _TYPES)])


@dataclass
class Batch:
    """Rows in the order of their ``turn``. Each has ``sizes`` entries: a place among ``buckets``, and a value."""

    row_key: np.ndarray
    turn: np.ndarray
    label: np.ndarray
    sizes: np.ndarray
    places: np.ndarray
    values: np.ndarray
    buckets: np.ndarray

    def __len__(self) -> int:
        return len(self.label)

    @property
    def entry_rows(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Per row, the sum of ``weights``, one for each entry."""
        return np.bincount(self.entry_rows, weights=weights, minlength=len(self))


def joined(parts: list[Batch]) -> Batch:
    """The batch whose rows lie in ``parts``."""
    if len(parts) == 1:
        return parts[0]
    whole = {name: np.concatenate([getattr(part, name) for part in parts]) for name in ("row_key", "turn", "label", "sizes", "values")}
    buckets, places = np.unique(np.concatenate([part.buckets[part.places] for part in parts]), return_inverse=True)
    order = np.lexsort((whole["row_key"], whole["turn"]))
    sizes = whole["sizes"][order]
    starts = (np.cumsum(whole["sizes"]) - whole["sizes"])[order]
    entries = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(places))
    return Batch(whole["row_key"][order], whole["turn"][order], whole["label"][order], sizes, places[entries], whole["values"][entries], buckets)


def _whole_batches(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Rows sorted by ``batch_no`` as one table per number."""
    number, held = None, []
    for part in parts:
        numbers = part.column("batch_no").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)] if len(numbers) else []
        for start, stop in zip(cuts, cuts[1:]):
            if held and numbers[start] != number:
                yield number, pa.Table.from_batches(held)
                held = []
            number = int(numbers[start])
            held.append(part.slice(start, stop - start))
    if held:
        yield number, pa.Table.from_batches(held)


def _pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_no, table in _whole_batches(parts):
        rows, keys, values = map_buffers(table.column("features"))
        buckets, places = np.unique(keys, return_inverse=True)
        arrays = {name: table.column(name).to_numpy() for name in ("row_key", "turn", "label")}
        arrays |= {"sizes": np.bincount(rows, minlength=table.num_rows), "places": places, "values": values, "buckets": buckets}
        yield pa.RecordBatch.from_pydict({"batch_no": [batch_no]} | {
            name: [arrays[name].astype(kind).tobytes()] for name, kind in _TYPES.items()}, schema=_ARROW)


def pack_batches(rows: DataFrame, seed: int = 0) -> DataFrame:
    """``batch_no``, ``row_key``, ``label`` and ``features`` as packed batches, in a seeded hash order of the keys.

    Rows stay in their partition, so a batch that lies in several gets a packed row in each.
    """
    turn = F.xxhash64(F.col("row_key").cast("string"), F.lit(seed + 1)).alias("turn")
    placed = rows.select("batch_no", "row_key", turn, F.col("label").cast("int").alias("label"), "features")
    return placed.sortWithinPartitions("batch_no", "turn", "row_key").mapInArrow(_pack, SCHEMA)


def unpack_batches(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Batch]]:
    """Packed rows sorted by ``batch_no`` as whole batches."""
    number, held = None, []
    for part in parts:
        for i, batch_no in enumerate(part.column("batch_no").to_pylist()):
            if held and batch_no != number:
                yield number, joined(held)
                held = []
            number = batch_no
            held.append(Batch(*(np.frombuffer(part.column(name)[i].as_buffer(), kind) for name, kind in _TYPES.items())))
    if held:
        yield number, joined(held)
