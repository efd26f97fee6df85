"""Language of each stretch of a text.

A word's script leaves only the languages that write in it, letter trigrams
score those, and a Viterbi pass with a penalty for each change of language
labels the words, so that mixed texts fall into few spans.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamlearn.llm.words import mix, text_chunks
from streamlearn.session import ship_package

#: Documents of each language that a model is fitted on at most, and buckets of letter trigrams.
FIT_DOCUMENTS, BUCKETS = 4_000, 1 << 16
#: Log-probability that a change of language costs, and that a word in a foreign script costs.
SWITCH, FOREIGN = 12.0, 50.0
#: Share of a language's letters above which a script counts as its own.
OWN_SCRIPT = 0.02
UNDETERMINED = "und"

#: First code points of Unicode's script blocks, as (start, end, script).
SCRIPTS = [
    (0x0041, 0x024F, 1), (0x1E00, 0x1EFF, 1),  # Latin
    (0x0370, 0x03FF, 2), (0x1F00, 0x1FFF, 2),  # Greek
    (0x0400, 0x052F, 3),  # Cyrillic
    (0x0530, 0x058F, 4),  # Armenian
    (0x0590, 0x05FF, 5),  # Hebrew
    (0x0600, 0x06FF, 6), (0x0750, 0x077F, 6), (0xFB50, 0xFDFF, 6), (0xFE70, 0xFEFF, 6),  # Arabic
    (0x0900, 0x097F, 7),  # Devanagari
    (0x0980, 0x09FF, 8),  # Bengali
    (0x0B80, 0x0BFF, 9),  # Tamil
    (0x0E00, 0x0E7F, 10),  # Thai
    (0x10A0, 0x10FF, 11),  # Georgian
    (0x1100, 0x11FF, 12), (0xAC00, 0xD7AF, 12),  # Hangul
    (0x3040, 0x30FF, 13),  # Kana
    (0x3400, 0x9FFF, 14), (0x20000, 0x3FFFF, 14),  # Han
]
SCRIPT_COUNT = 15


@lru_cache
def letter_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By code point: its lower-case form if it is a letter or mark, else 0; its script; and whether it is a letter."""
    letters = np.array([ord(low) if len(low := chr(i).lower()) == 1 else i
                        if unicodedata.category(chr(i))[0] in "LM" else 0 for i in range(0x110000)], np.uint32)
    marks = np.fromiter((unicodedata.category(chr(i))[0] in "LM" for i in range(0x110000)), bool, 0x110000)
    scripts = np.zeros(0x110000, np.uint8)
    for start, end, script in SCRIPTS:
        scripts[start:end + 1] = script
    own = np.fromiter((unicodedata.category(chr(i))[0] == "L" for i in range(0x110000)), bool, 0x110000)
    return np.where(marks, letters, 0).astype(np.uint32), scripts, own


class Letters(NamedTuple):
    """All letters of some texts: trigram bucket and script of each, places in the text; words and texts by their first."""

    buckets: np.ndarray
    scripts: np.ndarray
    places: np.ndarray
    words: np.ndarray
    text_of_word: np.ndarray


def read_letters(texts: list[str | None]) -> Letters:
    texts = [x or "" for x in texts]
    lower, scripts, own = letter_tables()
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.concatenate([np.zeros(1, np.uint32), lower[points], np.zeros(1, np.uint32)]).astype(np.uint64)
    at = np.flatnonzero(codes[1:-1])
    if len(at):
        # marks alone are no word: emoji and keycaps carry them too
        begins = np.flatnonzero(codes[at] == 0)
        at = at[np.repeat(np.logical_or.reduceat(own[points[at]], begins), np.diff(np.append(begins, len(at))))]
    grams = codes[at] | codes[at + 1] << np.uint64(21) | codes[at + 2] << np.uint64(42)
    starts = np.cumsum([0, *(len(x) + 1 for x in texts)])
    text = np.searchsorted(starts, at, side="right") - 1
    words = np.flatnonzero(codes[at] == 0)
    return Letters((mix(grams) >> np.uint64(48)).astype(np.int64), scripts[points[at]], at - starts[text], words, text[words])


class LanguageModel(NamedTuple):
    languages: list[str]
    trigrams: np.ndarray  # log-probability by bucket and language
    scripts: np.ndarray  # 0 or -FOREIGN by script and language


def fit(documents: DataFrame, max_documents: int = FIT_DOCUMENTS) -> LanguageModel:
    """Count letter trigrams in ``text`` by ``lang``, in up to about ``max_documents`` texts of each language.

    The texts are chosen by a hash of their ``doc_id``. Rows with a null
    ``lang`` are left out. The model's size is 256 kB for each language.
    """
    ship_package(documents.sparkSession)
    known = documents.select("doc_id", "lang", "text").filter("lang IS NOT NULL")
    counts = {row.lang: row.n for row in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros((SCRIPT_COUNT, 0)))
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, max_documents / n)))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30) < F.element_at(shares, F.col("lang")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in text_chunks(batches):
            for lang in batch["lang"].unique().to_pylist():
                mine = read_letters(batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist())
                found = np.concatenate([np.bincount(mine.buckets, minlength=BUCKETS), np.bincount(mine.scripts, minlength=SCRIPT_COUNT)])
                totals[lang] = totals.get(lang, 0) + found
        yield counts_batch(totals)

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_buffer(), np.int64) for x in table["counts"])
        return pa.Table.from_batches([counts_batch({table["lang"][0].as_py(): total})])

    rows = chosen.select("lang", "text").mapInArrow(count, "lang string, counts binary").groupBy("lang").applyInArrow(
        add, "lang string, counts binary").orderBy("lang").collect()
    table = np.array([np.frombuffer(row.counts, np.int64) for row in rows], float).reshape(len(rows), -1).T
    grams, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    own = scripts > OWN_SCRIPT * scripts.sum(axis=0)
    return LanguageModel([row.lang for row in rows], np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         np.where(own | ~own.any(axis=1, keepdims=True), 0, -FOREIGN).astype(np.float32))


def counts_batch(totals: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array([x.tobytes() for x in totals.values()], pa.binary())],
                                      ["lang", "counts"])


def viterbi(scores: np.ndarray, starts: np.ndarray, counts: np.ndarray, switch: float) -> np.ndarray:
    """Best label of each word; one step handles the same word number of all texts that have it."""
    order = np.argsort(-counts, kind="stable")
    starts, counts = starts[order], counts[order]
    labels = np.arange(scores.shape[1], dtype=np.int16)
    came = np.empty(scores.shape, np.int16)
    best = scores[starts].copy()
    active = np.searchsorted(-counts, -np.arange(counts[0] + 1))  # texts of more than t words
    for t in range(1, counts[0]):
        n = active[t]
        now = best[:n]
        top = now.argmax(axis=1)
        jump = now[np.arange(n), top][:, None] - switch
        stay = now >= jump
        came[starts[:n] + t] = np.where(stay, labels, top[:, None])
        best[:n] = np.where(stay, now, jump) + scores[starts[:n] + t]
    path = np.empty(len(scores), np.int16)
    label = best.argmax(axis=1)
    for t in range(counts[0] - 1, -1, -1):
        n = active[t]
        path[starts[:n] + t] = label[:n]
        if t:
            label[:n] = came[starts[:n] + t, label[:n]]
    return path


def label_languages(documents: DataFrame, model: LanguageModel, switch: float = SWITCH) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``spans`` to ``documents``, without ``text``.

    ``lang_pred`` is the language of most letters and ``score`` its share of
    them; ``und`` and 0 for a text that is null or has no letter, or if the
    model knows no language. ``spans`` has start, end (characters) and lang of
    each stretch. A word in a script that no language uses is open to all.
    Columns of these names in ``documents`` are replaced.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    kept = [c for c in documents.columns if c not in ("text", "lang_pred", "score", "spans")]
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.languages, UNDETERMINED], pa.string())
        limit = (1 << 24) // max(4, len(model.languages))
        for batch in text_chunks(batches, limit=limit):
            found, share, spans = label_texts(batch["text"].to_pylist(), model, switch)
            ends, starts, stops, langs = spans
            listed = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.StructArray.from_arrays(
                [pa.array(starts), pa.array(stops), names.take(pa.array(langs))], fields=list(span.value_type)))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), names.take(pa.array(found)), pa.array(share), listed],
                                             [*kept, "lang_pred", "score", "spans"])

    found = StructType.fromDDL("lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>")
    return documents.select(*kept, "text").mapInArrow(run, StructType([*(documents.schema[c] for c in kept), *found]))


def label_texts(texts: list[str | None], model: LanguageModel, switch: float):
    """Language number and share of each text; its spans as list offsets, starts, ends and language numbers."""
    size, none = len(texts), len(model.languages)
    letters = read_letters(texts)
    if not len(letters.words) or not none:
        nothing = np.zeros(0, np.int64)
        return np.full(size, none), np.zeros(size), (np.zeros(size + 1, np.int64), nothing, nothing, nothing)
    scores = np.add.reduceat(model.trigrams[letters.buckets], letters.words) + model.scripts[letters.scripts[letters.words]]
    owners, starts, counts = np.unique(letters.text_of_word, return_index=True, return_counts=True)
    path = viterbi(scores, starts, counts, switch).astype(np.int64)

    lengths = np.diff(np.append(letters.words, len(letters.buckets)))
    by_language = np.bincount(letters.text_of_word * none + path, lengths, size * none).reshape(size, none)
    total = by_language.sum(axis=1)
    found = np.where(total > 0, by_language.argmax(axis=1), none)
    share = by_language.max(axis=1) / np.maximum(total, 1)

    text = letters.text_of_word
    first = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (text[1:] != text[:-1])]))
    last = np.append(first[1:], len(path)) - 1
    final_letter = letters.words[last] + lengths[last] - 1
    ends = np.searchsorted(text[first], np.arange(size + 1))
    return found, share, (ends, letters.places[letters.words[first]], letters.places[final_letter] + 1, path[first])
