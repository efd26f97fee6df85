"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

The model is counted over all training documents and lies in a shared folder
as sorted arrays, cut into shards of bounded size that workers map into
memory. For each length up to the model's order:

* ``keys``: for single words, their 64-bit hashes; a word's place in that order
  is its id. A longer n-gram's key is the place of all but its last word in
  their own shard, then the last word's id. Only these ids are stored, with the
  place in ``starts`` from which each context's n-grams begin.
* ``counts``: how often an n-gram of full length occurs; for shorter ones, how
  many distinct words stand before it.
* ``contexts``, for all but the longest: the sum of the counts of the n-grams
  that continue this one, and how many of them have a count of 1, 2 and more.

The continuations of a shard's n-grams lie together, in as many shards as
their number of tokens asks for; they are cut by the last word, so a very
frequent context is spread as well. Tasks send sorted, summed arrays to the
shards instead of one row per n-gram.

Every text ends with an end token. As many end tokens as a context is long
stand before its first word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlearn.llm.array_files import counts_at, mapped_array, write_array, write_counts
from streamlearn.llm.key_counts import BLOBS, blob, blob_columns, blobs, by_shard, counted, hash_shard, merged
from streamlearn.llm.words import split_words, text_chunks, word_hashes
from streamlearn.session import ship_package, work_folder

END = np.uint64(0x456E64)
#: Text bytes for each shard of the model.
SHARD_BYTES = 16 << 20
HALF, LOW = np.uint64(32), np.uint64(0xFFFFFFFF)
#: Kinds of statistics: of a context's continuations, and of the words before an n-gram.
CONTEXT, SUFFIX = 0, 1


class Level(NamedTuple):
    """The n-grams of one length."""

    sizes: np.ndarray  # n-grams in each shard
    parts: np.ndarray  # for each shard the first one that holds its continuations, then the number of those
    discounts: np.ndarray  # for counts 0, 1, 2 and 3 or more


class Model(NamedTuple):
    """Where the model lies, and its totals."""

    folder: str
    order: int
    levels: tuple[Level, ...] = ()
    first_id: np.ndarray = np.zeros(1, np.int64)  # of each shard of words, then the number of words
    tokens: int = 0
    pairs: int = 1  # sum of the words' counts
    rest: float = 1.0  # probability that single words leave to any word alike

    @property
    def words(self) -> int:
        return int(self.first_id[-1])


class Grams(NamedTuple):
    """The distinct n-grams of one length in a chunk of texts."""

    shard: np.ndarray
    key: np.ndarray
    place: np.ndarray  # in the shard; -1 if training has not seen it
    context: np.ndarray  # the n-gram without its last word, among the chunk's shorter ones
    suffix: np.ndarray  # the same without its first word
    at: np.ndarray  # for each token, the n-gram that ends there


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text between two end tokens; the places of the first of these."""
    words = split_words(texts)
    text_of_word = np.repeat(np.arange(len(texts)), np.diff(words.before))
    tokens = np.full(len(words.starts) + 2 * len(texts), END)
    tokens[np.arange(len(words.starts)) + 2 * text_of_word + 1] = word_hashes(words)
    return tokens, words.before[:-1] + 2 * np.arange(len(texts))


def gather(model: Model, name: str, shards: np.ndarray, places: np.ndarray, width: int = 1) -> np.ndarray:
    """The ``width`` stored counts at each place of a shard; 0 where the place is -1."""
    counts = np.zeros((len(places), width), np.int64)
    known = np.flatnonzero(places >= 0)
    known = known[np.argsort(shards[known], kind="stable")]
    for shard, part in by_shard(shards[known]):
        wanted = places[known[part], None] * width + np.arange(width)
        counts[known[part]] = counts_at(model.folder, f"{name}-{shard}", wanted.ravel()).reshape(-1, width)
    return counts


def write_keys(model: Model, length: int, shard: int, keys: np.ndarray) -> None:
    """Store a shard's n-grams in the order of their keys."""
    if length == 1:
        write_array(model.folder, f"keys-1-{shard}", keys)
    else:
        contexts = model.levels[length - 2].sizes[context_shard(model, length, shard)]
        sizes = np.bincount((keys >> HALF).astype(np.int64), minlength=contexts)
        write_array(model.folder, f"starts-{length}-{shard}", np.concatenate([[0], np.cumsum(sizes)]).astype(np.uint32))
        write_array(model.folder, f"keys-{length}-{shard}", keys.astype(np.uint32))


def read_keys(model: Model, length: int, shard: int) -> np.ndarray:
    if length == 1:
        return mapped_array(model.folder, f"keys-1-{shard}", "uint64")
    sizes = np.diff(mapped_array(model.folder, f"starts-{length}-{shard}", "uint32"))
    return np.repeat(np.arange(len(sizes), dtype=np.uint64) << HALF, sizes) | mapped_array(model.folder, f"keys-{length}-{shard}", "uint32")


def search(stored: np.ndarray, start: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value in its own ascending range of ``stored``, or -1."""
    low, high = start.astype(np.int64), end.astype(np.int64)
    places = np.full(len(wanted), -1)
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) >> 1
        value, aim = stored[middle], wanted[left]
        places[left[value == aim]] = middle[value == aim]
        low[left] = np.where(value < aim, middle + 1, low[left])
        high[left] = np.where(value < aim, high[left], np.where(value == aim, low[left], middle))
        left = left[low[left] < high[left]]
    return places


def find(model: Model, length: int, shards: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key among the n-grams of its shard, or -1."""
    places = np.full(len(keys), -1)
    order = np.argsort(shards, kind="stable")
    for shard, part in by_shard(shards[order]):
        if shard < 0 or not model.levels[length - 1].sizes[shard]:
            continue
        stored = mapped_array(model.folder, f"keys-{length}-{shard}", "uint64" if length == 1 else "uint32")
        wanted = keys[order[part]]
        if length == 1:
            at = np.minimum(np.searchsorted(stored, wanted), len(stored) - 1)
            places[order[part]] = np.where(stored[at] == wanted, at, -1)
        else:
            starts, context = mapped_array(model.folder, f"starts-{length}-{shard}", "uint32"), (wanted >> HALF).astype(np.int64)
            places[order[part]] = search(stored, starts[context], starts[context + 1], wanted.astype(np.uint32))
    return places


def context_shard(model: Model, length: int, shard: int) -> int:
    """The shard that holds the contexts of a shard's n-grams."""
    return int(np.searchsorted(model.levels[length - 2].parts, shard, side="right")) - 1


def first_word(model: Model, part: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """The smallest id of a last word in one of the ``parts`` that hold a shard's continuations."""
    return -(-part * model.words // parts)


def continuation(model: Model, length: int, shard: np.ndarray, place: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shard and key of the n-gram of ``length`` that continues a shorter one by the word of an id."""
    first = model.levels[length - 2].parts
    parts = first[shard + 1] - first[shard]
    part = word * parts // model.words
    return first[shard] + part, place.astype(np.uint64) << HALF | (word - first_word(model, part, parts)).astype(np.uint64)


def look_up(model: Model, tokens: np.ndarray, starts: np.ndarray, length: int) -> list[Grams]:
    """The n-grams of texts, from single words up to ``length``; places are found where training has stored that length."""
    before = np.arange(-1, len(tokens) - 1)
    before[starts] = starts
    hashes, last = np.unique(tokens, return_inverse=True)
    shard = hash_shard(hashes, len(model.first_id) - 1)
    place = find(model, 1, shard, hashes)
    ids = np.where(place >= 0, model.first_id[shard] + place, -1)
    found = [Grams(shard, hashes, place, last, last, last)]
    while len(found) < length:
        shorter, n = found[-1], len(found) + 1
        pairs, at = np.unique(shorter.at[before] << 32 | last, return_inverse=True)
        context, word = pairs >> 32, ids[pairs & 0xFFFFFFFF]
        suffix = np.empty(len(pairs), np.int64)
        suffix[at] = shorter.at
        known = np.flatnonzero((shorter.place[context] >= 0) & (word >= 0))
        shard, key = np.full(len(pairs), -1), np.zeros(len(pairs), np.uint64)
        shard[known], key[known] = continuation(model, n, shorter.shard[context[known]], shorter.place[context[known]], word[known])
        place = find(model, n, shard, key) if n <= len(model.levels) else np.full(len(pairs), -1)
        found.append(Grams(shard, key, place, context, suffix, at))
    return found


def discounts(n: np.ndarray) -> np.ndarray:
    """Chen and Goodman's discounts for counts 0, 1, 2 and 3 or more, from how many n-grams have counts 1 to 4."""
    if not n.all():
        return np.array([0, 0.5, 0.75, 0.9])  # too little text to estimate them
    y = n[0] / (n[0] + 2 * n[1])
    found = [1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]]
    return np.array([0, *np.clip(found, 0.01, [0.99, 1.99, 2.99])])


def without_first_word(model: Model, length: int, shard: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shards and keys of a shard's n-grams without their first word; for a single word that is left, its place as key."""
    words = []
    for n in range(length, 1, -1):
        first = model.levels[n - 2].parts
        above = context_shard(model, n, shard)
        words.insert(0, (keys & LOW).astype(np.int64) + first_word(model, shard - first[above], first[above + 1] - first[above]))
        if n > 2:
            keys = read_keys(model, n - 1, above)[(keys >> HALF).astype(np.int64)]
        shard = above
    shards = np.searchsorted(model.first_id, words[0], side="right") - 1
    keys = places = words[0] - model.first_id[shards]
    for n, word in enumerate(words[1:], 2):
        shards, keys = continuation(model, n, shards, places, word)
        places = find(model, n, shards, keys) if n < length - 1 else places
    return shards, keys.astype(np.uint64)


def statistics(model: Model, length: int, shard: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """What a shard's n-grams tell about shorter ones, and a row of shard -1 with its size, its counts' counts and their sum."""
    sizes = np.bincount(np.minimum(counts, 5), minlength=6)
    rows = [(-1, 0, np.array([length, shard, len(keys), *sizes, counts.sum()], np.int64).tobytes(), b"")]
    if length > 1:
        above, context = context_shard(model, length, shard), keys >> HALF
        starts = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
        for place, counted_as in enumerate((counts, counts == 1, counts == 2, counts > 2)):
            seen = np.add.reduceat(counted_as, starts, dtype=np.int64)
            kept = seen > 0
            rows.append(blob(above, CONTEXT, context[starts[kept]] << np.uint64(2) | np.uint64(place), seen[kept]))
        rows += blobs(*without_first_word(model, length, shard, keys), np.ones(len(keys), np.int8), SUFFIX)
    return pa.table(blob_columns(rows), ["shard", "kind", "keys", "counts"])


def train(documents: DataFrame, folder: str | None = None, order: int = 2) -> Model:
    """Count a model of n-grams up to ``order`` words (2 at least) over the ``text`` of all ``documents`` (null: empty).

    It is stored in ``folder``, by default a new work folder.
    """
    if order < 2:
        raise ValueError("the order must be 2 or more")
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select("text")
    shards = 1 + int(documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES
    model = Model(folder or work_folder(spark, "ngrams"), order)

    def words_of(texts: pa.Array) -> tuple:
        keys, counts = np.unique(np.delete(*token_hashes(texts)), return_counts=True)
        return hash_shard(keys, shards), keys, counts

    sizes, tokens = _store_keys(counted(texts, words_of), model, 1, shards)
    if not tokens.sum():
        return model
    model = model._replace(first_id=np.concatenate([[0], np.cumsum(sizes)]), tokens=int(tokens.sum()))
    for length in range(2, order + 1):
        # as many shards as before, more where the tokens gather; ids of last words must fit in half a key
        parts = np.maximum(np.rint(tokens * shards / tokens.sum()), 1 + (model.words >> 32)).astype(np.int64)
        model = model._replace(levels=(*model.levels, Level(sizes, np.concatenate([[0], np.cumsum(parts)]), np.zeros(4))))
        found = counted(texts, _grams_of(model, length))
        if length < order:
            sizes, tokens = _store_keys(found, model, length, int(parts.sum()))
    return _smooth(found, model)


def _grams_of(model: Model, length: int) -> Callable:
    def grams_of(texts: pa.Array) -> tuple:
        tokens, starts = token_hashes(texts)
        grams = look_up(model, tokens, starts, length)[-1]
        # contexts of first words are stored, but no token of full length ends there
        counts = np.bincount(np.delete(grams.at, starts) if length == model.order else grams.at, minlength=len(grams.key))
        kept = counts > 0
        return grams.shard[kept], grams.key[kept], counts[kept]

    return grams_of


def _store_keys(found: DataFrame, model: Model, length: int, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Stores the n-grams of a length; returns how many n-grams and how many tokens each shard has."""
    def store(table: pa.Table) -> pa.Table:
        shard, (keys, counts) = table["shard"][0].as_py(), merged(table)
        write_keys(model, length, shard, keys)
        if length == 1:
            write_counts(model.folder, f"seen-{shard}", counts)
        return pa.table({"shard": pa.array([shard], pa.int32()), "size": [len(keys)], "tokens": [int(counts.sum())]})

    sizes = np.zeros((2, shards), np.int64)
    for row in found.groupBy("shard").applyInArrow(store, "shard int, size long, tokens long").collect():
        sizes[:, row.shard] = row.size, row.tokens
    return sizes[0], sizes[1]


def _smooth(found: DataFrame, model: Model) -> Model:
    """Stores the longest n-grams, then counts and contexts of each shorter length, and sums up the whole model."""
    def store_longest(table: pa.Table) -> pa.Table:
        shard, (keys, counts) = table["shard"][0].as_py(), merged(table)
        write_keys(model, model.order, shard, keys)
        write_counts(model.folder, f"counts-{model.order}-{shard}", counts)
        return statistics(model, model.order, shard, keys, counts)

    def store_shorter(length: int) -> Callable:
        def store(table: pa.Table) -> pa.Table:
            shard, kind = table["shard"][0].as_py(), table["kind"].to_numpy()
            if shard < 0:
                return table
            keys = read_keys(model, length, shard)
            suffixes, before = merged(table.filter(pa.array(kind == SUFFIX)))
            counts, contexts = np.zeros(len(keys), np.int64), np.zeros(4 * len(keys), np.int64)
            counts[suffixes.astype(np.int64) if length == 1 else np.searchsorted(keys, suffixes)] = before
            places, seen = merged(table.filter(pa.array(kind == CONTEXT)))
            contexts[places.astype(np.int64)] = seen
            write_counts(model.folder, f"counts-{length}-{shard}", counts)
            write_counts(model.folder, f"contexts-{length}-{shard}", contexts)
            return statistics(model, length, shard, keys, counts)

        return store

    stats = found.groupBy("shard").applyInArrow(store_longest, BLOBS)
    for length in range(model.order - 1, 0, -1):
        stats = stats.groupBy("shard").applyInArrow(store_shorter(length), BLOBS)
    rows = np.array([np.frombuffer(row.keys, np.int64) for row in stats.select("keys").collect()])
    levels = []
    for length in range(model.order, 0, -1):
        shard, size, *seen = rows[rows[:, 0] == length, 1:].T
        *seen, total = np.sum(seen, axis=1)
        if length == model.order:
            sizes = np.zeros(int(model.levels[-1].parts[-1]), np.int64)
            sizes[shard] = size
            level = Level(sizes, np.zeros(0, np.int64), discounts(np.array(seen[1:5])))
        else:
            level = model.levels[length - 1]._replace(discounts=discounts(np.array(seen[1:5])))
        levels.insert(0, level)
    rest = level.discounts @ [0, seen[1], seen[2], sum(seen[3:])] / total
    return model._replace(levels=tuple(levels), pairs=int(total), rest=float(rest))


def log_probabilities(model: Model, tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token but those at ``starts`` its log10 probability after the ones before it, and its training count."""
    if not model.tokens:
        return np.zeros(len(tokens) - len(starts)), np.zeros(len(tokens) - len(starts), np.int64)
    found = look_up(model, tokens, starts, model.order)
    for length, (grams, level) in enumerate(zip(found, model.levels), 1):
        counts = gather(model, f"counts-{length}", grams.shard, grams.place)[:, 0]
        kept = counts - level.discounts[np.minimum(counts, 3)]
        if length == 1:
            chance = kept / model.pairs + model.rest / (model.words + 1)
        else:
            contexts = gather(model, f"contexts-{length - 1}", shorter.shard, shorter.place, 4)
            total = np.maximum(contexts[:, 0], 1)
            left = np.where(contexts[:, 0] > 0, contexts[:, 1:] @ level.discounts[1:] / total, 1)
            chance = kept / total[grams.context] + left[grams.context] * chance[grams.suffix]
        shorter = grams
    seen = gather(model, "seen", found[0].shard, found[0].place)[:, 0]
    return np.delete(np.log10(chance)[grams.at], starts), np.delete(seen[found[0].at], starts)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Each text's log10 probability (``score``) under the model; other columns are kept but for ``text``.

    Adds ``n_tokens`` (its words and the end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by word
    counts alone, plus one) and ``perplexity``. A null text counts as empty.
    Columns of these names in ``documents`` are replaced.
    """
    ship_package(documents.sparkSession)
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"]
    kept = [c for c in documents.columns if c not in ("text", *added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            tokens, starts = token_hashes(batch["text"])
            logs, counts = log_probabilities(model, tokens, starts)
            starts = starts - np.arange(len(starts))
            base = np.log10((counts + 1) / (model.tokens + model.words + 1))
            lengths, total = np.diff(starts, append=len(logs)), np.add.reduceat(logs, starts)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(lengths), pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts)),
                 pa.array(np.full(len(starts), model.tokens)), pa.array(np.add.reduceat(base, starts)), pa.array(total),
                 pa.array(10 ** (-total / lengths))],
                [*kept, *added])

    types = [f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in kept]
    return documents.select(*kept, "text").mapInArrow(run, ", ".join(
        [*types, "n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"]))


def remainder(column: str, modulus: int) -> Column:
    """The crc32 of a column's text modulo ``modulus``; a null counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % modulus
