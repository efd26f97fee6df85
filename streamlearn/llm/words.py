"""Words of many texts at once, as NumPy arrays over Arrow buffers.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Bytes of text that are turned into words at a time, and bytes hashed at a time.
CHUNK_BYTES, HASH_BYTES = 1 << 22, 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


class Words(NamedTuple):
    """All words end to end; ``starts`` has the place of each in ``data``, ``before`` the words ahead of each text."""

    data: np.ndarray
    starts: np.ndarray
    before: np.ndarray


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text (a longer text comes alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.binary_length(batch[column]).fill_null(0), dtype=np.int64)
        group = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Words of each text; a null text has none. ``lower`` turns A-Z into a-z."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return Words(np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64))
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = LOWER[data]
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    begins[firsts] = inside[firsts]
    return Words(data[inside], np.flatnonzero(begins[inside]), np.searchsorted(np.flatnonzero(begins), offsets))


def word_strings(words: Words) -> pa.Array:
    """The words as an Arrow string array."""
    offsets = np.append(words.starts, len(words.data)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(words.starts), pa.py_buffer(offsets), pa.py_buffer(words.data))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the MurmurHash3 finalizer)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache
def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word: its bytes as a polynomial, from differences of one running sum."""
    ends = np.append(words.starts[1:], len(words.data))
    hashes = np.empty(len(words.starts), np.uint64)
    done = 0
    while done < len(hashes):
        base = words.starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, base + HASH_BYTES, side="right")))
        size = int(ends[upto - 1] - base)
        length = max(size, HASH_BYTES)
        terms = (words.data[base:base + size].astype(np.uint64) + np.uint64(1)) * _powers(int(BASE), length)[:size]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
        first, last = words.starts[done:upto] - base, ends[done:upto] - base
        hashes[done:upto] = (sums[last] - sums[first]) * _powers(int(BASE_INVERSE), length)[first]
        done = upto
    return mix(hashes)
