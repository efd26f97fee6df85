"""Counts of 64-bit keys over a whole table, summed as sorted arrays instead of one row per key."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streamlearn.llm.array_files import pack, unpack
from streamlearn.llm.words import text_chunks

#: Keys that a task sums up before it sends them.
BUFFER_KEYS = 1 << 21
BLOBS = "shard int, kind int, keys binary, counts binary"


def hash_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash; shards are ranges, so sorted hashes have ascending shards."""
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def by_shard(shards: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each shard that occurs in the ascending ``shards``, with its places."""
    found, starts = np.unique(shards, return_index=True)
    for shard, start, end in zip(found, starts, [*starts[1:], len(shards)]):
        yield int(shard), slice(start, end)


def blob(shard: int, kind: int, keys: np.ndarray, counts: np.ndarray) -> tuple:
    """A row with ascending keys, as their differences, and their counts."""
    return shard, kind, pack(np.diff(keys, prepend=np.uint64(0))), pack(counts.astype(np.int64))


def blobs(shards: np.ndarray, keys: np.ndarray, counts: np.ndarray, kind: int = 0) -> list[tuple]:
    """A row for each shard with its distinct keys in order and their summed counts."""
    if not len(keys):
        return []
    order = np.argsort(keys)
    # in the narrowest type, as NumPy sorts small integers in linear time
    order = order[np.argsort(shards.astype(np.min_scalar_type(shards.max()))[order], kind="stable")]
    shards, keys = shards[order], keys[order]
    starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (shards[1:] != shards[:-1])]))
    shards, keys, counts = shards[starts], keys[starts], np.add.reduceat(counts[order].astype(np.int64), starts)
    return [blob(shard, kind, keys[part], counts[part]) for shard, part in by_shard(shards)]


def blob_columns(rows: list[tuple]) -> list[pa.Array]:
    return [pa.array([row[i] for row in rows], kind) for i, kind in enumerate((pa.int32(), pa.int32(), pa.binary(), pa.binary()))]


def counted(table: DataFrame, keys_of: Callable) -> DataFrame:
    """Summed counts as blobs for each shard; ``keys_of`` turns texts of the only column into shards, keys and counts."""
    column = table.columns[0]

    def send(buffer: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(blob_columns(blobs(*map(np.concatenate, zip(*buffer)))), ["shard", "kind", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for batch in text_chunks(batches, column):
            buffer.append(keys_of(batch[column]))
            size += len(buffer[-1][1])
            if size >= BUFFER_KEYS:
                yield send(buffer)
                buffer, size = [], 0
        if size:
            yield send(buffer)

    return table.mapInArrow(run, BLOBS)


def merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of a shard's blobs, in order, and their summed counts."""
    if not table.num_rows:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    keys = np.concatenate([np.cumsum(unpack(x.as_buffer(), "uint64"), dtype=np.uint64) for x in table["keys"]])
    counts = np.concatenate([unpack(x.as_buffer(), "int64") for x in table["counts"]])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts, starts)
