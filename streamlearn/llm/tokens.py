"""Token ids of whole texts from a public tokenizer file, encoding each distinct word once per worker."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streamlearn.llm.words import split_words, text_chunks, word_hashes, word_strings
from streamlearn.session import ship_package

#: Distinct words that a worker remembers (about 30 bytes each).
REMEMBERED_WORDS = 2_000_000


class WordEncoder:
    """Token ids by word, in flat arrays sorted by the word's hash.

    Right for tokenizers that drop white space, so that no token spans two words.
    """

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.forget()

    def forget(self) -> None:
        self.hashes, self.starts, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        counts = np.array([len(x) for x in found], np.int32)
        starts = len(self.ids) + np.cumsum(counts, dtype=np.int64) - counts
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.starts = np.insert(self.hashes, at, hashes), np.insert(self.starts, at, starts)
        self.counts = np.insert(self.counts, at, counts)
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32, int(counts.sum()))])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each followed by ``end_id``, and the texts' lengths."""
        words = split_words(texts, lower=False)
        hashes, first, where = np.unique(word_hashes(words), return_index=True, return_inverse=True)
        if len(self.hashes) > REMEMBERED_WORDS:
            self.forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes, assume_unique=True))
        if len(new):
            self.learn(hashes[new], word_strings(words).take(pa.array(first[new])).to_pylist())
        at = np.searchsorted(self.hashes, hashes)[where]
        counts, starts = self.counts[at].astype(np.int64), self.starts[at]
        before = np.concatenate([[0], np.cumsum(counts)])
        lengths = np.diff(before[words.before]) + 1
        ids = np.full(lengths.sum(), end_id, np.uint32)
        inside = np.ones(len(ids), bool)
        inside[np.cumsum(lengths) - 1] = False
        ids[inside] = self.ids[np.repeat(starts - before[:-1], counts) + np.arange(before[-1])]
        return ids, lengths


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 1) -> DataFrame:
    """Each text's ids and ``end_id``, cut only where they exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the text before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A
    null or blank text is one piece that holds ``end_id`` alone. Other columns
    are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    tokenizer = spark.sparkContext.broadcast(Path(tokenizer_file).read_text())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer.value)
        for batch in text_chunks(batches):
            ids, lengths = encoder.encode(batch["text"], end_id)
            pieces = -(-lengths // capacity)
            text = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            size = np.minimum(capacity, lengths[text] - piece * capacity)
            offsets = np.concatenate([[0], np.cumsum(size)]) * 4
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(text)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity), pa.array(size),
                pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(text), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                .cast(pa.binary()),
            ], ["doc_id", "piece", "start", "length", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary")
