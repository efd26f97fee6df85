"""Feature hashing with 32-bit MurmurHash3 (x86, seed 0).

A word's bucket is ``abs(murmur3_x86_32(utf8(word), seed=0)) mod D``, the rule
of the common hashing vectorizers without sign flipping. Spark's built-in
``hash`` uses another seed and a non-standard tail step, so the hash is
computed here with vectorized NumPy over Arrow buffers, inside Arrow UDFs:
each record batch's words are dictionary-encoded, every distinct word is
hashed once (block by block, all words of the batch at a time), and the
per-row bucket counts are built from flat arrays. No per-word Python loop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# MurmurHash3 x86_32 constants: block multipliers c1, c2, the per-block
# addend, and the two final-mix multipliers.
_C1 = np.uint32(0xCC9E2D51)
_C2 = np.uint32(0x1B873593)
_N = np.uint32(0xE6546B64)
_F1 = np.uint32(0x85EBCA6B)
_F2 = np.uint32(0xC2B2AE35)

_MAP_TYPE = pa.map_(pa.int32(), pa.float64())


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def _mix_k(k: np.ndarray) -> np.ndarray:
    k = k * _C1
    k = _rotl(k, 15)
    return k * _C2


def _string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets (length n + 1) and the UTF-8 byte buffer of a string array."""
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if strings.null_count:
        strings = pc.fill_null(strings, "")
    offset_type = np.int64 if pa.types.is_large_string(strings.type) else np.int32
    buffers = strings.buffers()
    offsets = np.frombuffer(buffers[1], dtype=offset_type)[strings.offset: strings.offset + len(strings) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    return offsets.astype(np.int64), data


def murmur3_32(strings: pa.Array) -> np.ndarray:
    """Signed 32-bit MurmurHash3 (x86, seed 0) of each string's UTF-8 bytes; nulls hash as ''."""
    offsets, data = _string_buffers(strings)
    n = len(offsets) - 1
    if n <= 0:
        return np.zeros(0, np.int32)
    starts = offsets[:-1]
    lengths = offsets[1:] - starts
    blocks = lengths // 4
    # Longest first, so the words still needing block b are a prefix of the order.
    order = np.argsort(-blocks, kind="stable")
    neg_sorted = -blocks[order]
    h = np.zeros(n, dtype=np.uint32)
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    with np.errstate(over="ignore"):
        for b in range(int(-neg_sorted[0])):
            idx = order[: int(np.searchsorted(neg_sorted, -b, side="left"))]
            pos = starts[idx] + 4 * b
            k = (padded[pos].astype(np.uint32) | (padded[pos + 1].astype(np.uint32) << np.uint32(8))
                 | (padded[pos + 2].astype(np.uint32) << np.uint32(16))
                 | (padded[pos + 3].astype(np.uint32) << np.uint32(24)))
            x = h[idx] ^ _mix_k(k)
            h[idx] = _rotl(x, 13) * np.uint32(5) + _N
        tail = lengths & 3
        tail_start = starts + 4 * blocks
        k = np.zeros(n, dtype=np.uint32)
        for t in (3, 2, 1):
            has = tail >= t
            k[has] |= padded[tail_start[has] + (t - 1)].astype(np.uint32) << np.uint32(8 * (t - 1))
        has_tail = tail > 0
        h[has_tail] ^= _mix_k(k[has_tail])
        h ^= lengths.astype(np.uint32)
        h ^= h >> np.uint32(16)
        h *= _F1
        h ^= h >> np.uint32(13)
        h *= _F2
        h ^= h >> np.uint32(16)
    return h.view(np.int32)


def buckets(hashes: np.ndarray, num_features: int) -> np.ndarray:
    """``abs(hash) mod num_features`` as int64 (abs taken in 64 bits)."""
    return np.abs(hashes.astype(np.int64)) % num_features


def _list_parts(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Per-element row index and the flat values of a list array; null lists are empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    if lists.null_count:
        lists = pc.fill_null(lists, pa.scalar([], type=lists.type))
    offsets = lists.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
    values = lists.values.slice(offsets[0], offsets[-1] - offsets[0])
    rows = np.repeat(np.arange(len(lists), dtype=np.int64), np.diff(offsets))
    return rows, values


def word_buckets_of(words: pa.Array, num_features: int) -> np.ndarray:
    """Bucket of every string, hashing each distinct string once."""
    if len(words) == 0:
        return np.zeros(0, np.int64)
    encoded = pc.dictionary_encode(words)
    distinct = buckets(murmur3_32(encoded.dictionary), num_features)
    return distinct[encoded.indices.to_numpy(zero_copy_only=False)]


def counts_to_map(rows: np.ndarray, keys: np.ndarray, n_rows: int, num_features: int,
                  normalize: bool) -> pa.Array:
    """MAP<INT, DOUBLE> per row from (row, key) occurrences: key -> occurrence count."""
    combined = rows * num_features + keys
    unique, counts = np.unique(combined, return_counts=True)
    out_rows = unique // num_features
    out_keys = (unique % num_features).astype(np.int32)
    values = counts.astype(np.float64)
    if normalize and len(values):
        norms = np.sqrt(np.bincount(out_rows, weights=values * values, minlength=n_rows))
        values = values / norms[out_rows]
    offsets = np.zeros(n_rows + 1, dtype=np.int32)
    np.cumsum(np.bincount(out_rows, minlength=n_rows), out=offsets[1:])
    return pa.MapArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(out_keys, pa.int32()),
                                   pa.array(values, pa.float64()), type=_MAP_TYPE)


def hashed_counts_arrow(words: pa.Array, num_features: int, normalize: bool = False) -> pa.Array:
    """For a list-of-strings array: per row, a map from bucket to word count (optionally L2-scaled)."""
    rows, values = _list_parts(words)
    keys = word_buckets_of(values, num_features)
    return counts_to_map(rows, keys, len(words), num_features, normalize)


def hashed_counts(words: Column, num_features: int, normalize: bool = False) -> Column:
    """Map from bucket to count for an array of words; an empty array gives an empty map.

    With ``normalize`` each row's values are scaled to unit Euclidean length.
    """
    @F.arrow_udf("map<int,double>")
    def hash_words(values: pa.Array) -> pa.Array:
        return hashed_counts_arrow(values, num_features, normalize)

    return hash_words(words)


def murmur3_column(words: Column) -> Column:
    """Signed 32-bit MurmurHash3 (x86, seed 0) of each string, as INT."""
    @F.arrow_udf("int")
    def murmur(values: pa.Array) -> pa.Array:
        return pa.array(murmur3_32(values), pa.int32())

    return murmur(words)
