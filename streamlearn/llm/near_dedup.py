"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

1. Each document becomes its set of distinct word shingles and a MinHash
   signature. Documents with equal sets are one node from here on.
2. Every (coordinate, value) pair of a signature is a posting key. Two nodes
   are a candidate pair if at least ``needed`` coordinates agree. Keys that
   one node alone has are dropped, and a node with fewer shared keys has no
   partner. Two partners must meet in the rarest ``shared - needed + 1`` keys
   of each (the prefix), so frequent keys, which common passages make, are
   skipped.
3. Each node is first compared with one hub, the node that leads most of its
   posting lists. That joins most copies at little cost.
4. Posting lists with the same leader have much the same members and are
   merged into one circle. Circles whose members are not all joined yet are
   searched inside tasks, in blocks of bounded size: coordinate matches are
   counted, pairs below the threshold skipped, the others compared by their
   full shingle sets. A task returns the links that join groups, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlearn.llm.components import connected_components
from streamlearn.llm.storage import saved
from streamlearn.llm.words import mix, split_words, text_chunks, word_hashes
from streamlearn.session import ship_package

#: Signature coordinates.
COORDINATES = 32
#: Chance that two sets just alike enough agree in fewer coordinates than asked for, and so are missed.
MISS = 1e-9
#: Sets, and bytes of their shingle hashes, that a task compares with each other at a time on average.
BLOCK_SETS, BLOCK_BYTES = 1024, 32 << 20


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text; a text of fewer words is one shingle, without words none."""
    words = split_words(texts)
    hashes = word_hashes(words)
    rolled = np.zeros(max(0, len(hashes) - words_per_shingle + 1), np.uint64)
    for i in range(words_per_shingle):
        rolled = mix(rolled + hashes[i:i + len(rolled)] + np.uint64(i + 1))
    for start, end in zip(words.before[:-1], words.before[1:]):
        if end - start >= words_per_shingle:
            yield np.unique(rolled[start:end - words_per_shingle + 1])
        elif end > start:
            short = np.zeros(1, np.uint64)
            for i in range(start, end):
                short = mix(short + hashes[i:i + 1] + np.uint64(i - start + 1))
            yield mix(short + np.uint64(end - start))
        else:
            yield np.zeros(0, np.uint64)


def set_digest(shingles: np.ndarray) -> bytes:
    """128 bits that stand for the whole set."""
    return b"".join(int(mix(shingles + np.uint64(seed)).sum(dtype=np.uint64)).to_bytes(8, "big") for seed in (1, 2))


def signature_keys(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """For each non-empty set, its smallest hash under each coordinate's hash function, with the coordinate in the upper half."""
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    values = np.concatenate(sets)
    factors = mix(np.arange(1, 2 * coordinates + 1, dtype=np.uint64)) | np.uint64(1)
    keys = np.empty((len(sets), coordinates), np.int64)
    for k in range(coordinates):
        least = np.minimum.reduceat((values * factors[k] + factors[coordinates + k]) >> np.uint64(32), starts)
        keys[:, k] = least.astype(np.int64) + (k << 32)
    return keys


def sketch(documents: DataFrame, words_per_shingle: int, coordinates: int = COORDINATES) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``set_id`` and signature ``keys`` (both null without shingles)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            sets = list(shingle_sets(batch["text"], words_per_shingle))
            full = [i for i, s in enumerate(sets) if len(s)]
            keys: list = [None] * len(sets)
            if full:
                for i, row in zip(full, signature_keys([sets[i] for i in full], coordinates)):
                    keys[i] = row
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["text_key"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_digest(s) if len(s) else None for s in sets], pa.binary()),
                pa.array(keys, pa.list_(pa.int64())),
            ], ["doc_id", "text_key", "n_shingles", "set_id", "keys"])

    return documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, set_id binary, keys array<long>")


def full_sets(documents: DataFrame, nodes: DataFrame, words_per_shingle: int) -> DataFrame:
    """``set_id`` and all ``shingles`` of the nodes (``set_id``, ``doc_id`` of one document with that set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            sets = list(shingle_sets(batch["text"], words_per_shingle))
            mine = [i for i, (s, want) in enumerate(zip(sets, batch["set_id"].to_pylist())) if set_digest(s) == want]
            yield pa.RecordBatch.from_arrays([
                batch["set_id"].take(pa.array(mine, pa.int64())), pa.array([sets[i].tobytes() for i in mine], pa.binary()),
            ], ["set_id", "shingles"])

    texts = documents.select(F.col("doc_id").cast("long"), "text").join(nodes.select("doc_id", "set_id"), "doc_id")
    return texts.select("set_id", "text").mapInArrow(run, "set_id binary, shingles binary")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are at least ``percent`` per cent alike."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"]):
                left, right = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = np.sort(np.concatenate([left, right]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(run, "a binary, b binary")


def near_duplicates(documents: DataFrame, words_per_shingle: int = 5, percent: int = 80,
                    coordinates: int = COORDINATES) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` per cent between shingle sets.

    Returns for each row of ``documents`` (``doc_id``, ``text``): ``doc_id``,
    ``text_key`` (xxhash64 of the text), ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` reachable over links) and ``kept`` (it is that one).

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A null or blank text has no shingles and no links. A text of
    fewer words than a shingle is one shingle. A row without ``doc_id`` is not
    compared: it is kept, with a null component. Rows that repeat a ``doc_id``
    and its text share one result. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    needed = needed_matches(coordinates, percent / 100)
    sketches = saved(sketch(documents, words_per_shingle, coordinates), "sketches")
    sets = sketches.filter("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))

    posts = sets.select("set_id", F.explode("keys").alias("key"))
    shared = posts.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    nodes = saved(
        posts.join(shared, "key").groupBy("set_id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"), F.sum("n").alias("weight"))
        .filter(F.size("keys") >= needed), "nodes")
    lists = nodes.select("set_id", "weight", F.explode(F.slice("keys", F.lit(1), F.size("keys") - needed + 1)).alias("key"))
    lists = lists.select(F.col("key.key").alias("key"), "set_id", "weight")
    leaders = lists.groupBy("key").agg(F.max(F.struct("weight", "set_id")).alias("leader"))
    circles = saved(lists.join(leaders, "key").groupBy("leader", "set_id").agg(F.count("*").alias("n")), "circles")
    stored = nodes.select("set_id").join(sets.select("set_id", "doc_id", F.col("keys").alias("signature")), "set_id")
    shingles = saved(full_sets(documents, stored, words_per_shingle), "shingles")

    links = saved(confirmed(_hub_pairs(circles), shingles, percent), "links")
    members = saved(circles.select(F.col("leader.set_id").alias("circle"), "set_id").join(
        shingles.select("set_id", F.octet_length("shingles").alias("bytes")), "set_id"), "members")
    content = shingles.join(stored.select("set_id", "signature"), "set_id")
    links = links.union(saved(_block_links(_open_circles(members, links), content, needed, percent), "links"))
    links = links.union(saved(_cross_links(_open_circles(members, links), content, needed, percent), "links"))

    groups = connected_components(links).toDF("set_id", "group")
    members = groups.join(sets.select("set_id", "doc_id"), "set_id")
    smallest = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    ids = sets.select("set_id", F.col("doc_id").alias("own")).join(
        members.join(smallest, "group").select("set_id", "component_id"), "set_id", "left")
    ids = ids.select("set_id", F.coalesce("component_id", "own").alias("component_id"))
    found = sketches.join(ids, "set_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "text_key", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def needed_matches(coordinates: int, share: float) -> int:
    """The match threshold: fewer coordinates agree by a chance below ``MISS`` in sets that have ``share`` in common."""
    chance, least = 0.0, 0
    while chance < MISS:
        chance += comb(coordinates, least) * share ** least * (1 - share) ** (coordinates - least)
        least += 1
    return max(1, least - 1)


def _hub_pairs(circles: DataFrame) -> DataFrame:
    """Each node with the other node that leads most of its posting lists."""
    best = circles.filter("set_id <> leader.set_id").groupBy("set_id").agg(F.max(F.struct("n", "leader")).alias("best"))
    return best.select(F.col("set_id").alias("a"), F.col("best.leader.set_id").alias("b"))


def _open_circles(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of the circles whose nodes are not all in one ``group`` yet, each in one of the circle's ``blocks``."""
    groups = connected_components(links).toDF("set_id", "group")
    placed = members.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    sizes = placed.groupBy("circle").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("bytes") / BLOCK_BYTES)).alias("blocks"),
        F.min("group").alias("low"), F.max("group").alias("high")).filter("low <> high")
    found = placed.join(sizes.select("circle", "blocks"), "circle")
    return saved(found.select("circle", "set_id", "group", "blocks", F.pmod(F.xxhash64("set_id"), "blocks").alias("block")), "open")


class Block:
    """Sets that are compared with others by their signatures first, then in full through an index of their shingles."""

    def __init__(self, table: pa.Table, needed: int, percent: int):
        self.ids = table["set_id"].to_pylist()
        self.signatures = np.array(table["signature"].to_pylist(), np.int64).reshape(len(table), -1)
        self.sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        self.sizes = np.array([len(x) for x in self.sets])
        flat = np.concatenate(self.sets)
        order = np.argsort(flat, kind="stable")
        self.owners, self.keys = np.repeat(np.arange(len(self.sets)), self.sizes)[order], flat[order]
        self.needed, self.percent = needed, percent

    def alike(self, signature: np.ndarray, shingles: np.ndarray, among: np.ndarray) -> np.ndarray:
        """Those ``among`` the block's sets that are similar to the given one."""
        near = among[(self.signatures[among] == signature).sum(axis=1) >= self.needed]
        if not len(near):
            return near
        start, end = np.searchsorted(self.keys, shingles, "left"), np.searchsorted(self.keys, shingles, "right")
        count = end - start
        hits = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        common = np.bincount(self.owners[hits], minlength=len(self.ids))[near]
        return near[100 * common >= self.percent * (len(shingles) + self.sizes[near] - common)]


def _block_links(members: DataFrame, content: DataFrame, needed: int, percent: int) -> DataFrame:
    """Links that join all similar sets within each block."""

    def run(table: pa.Table) -> pa.Table:
        block, links = Block(table, needed, percent), []
        left = np.ones(len(table), bool)
        for start in range(len(table)):
            reached = [start] if left[start] else []
            left[start] = False
            while reached:
                # each set is reached once, and then only compared with those not reached yet
                i = reached.pop()
                found = block.alike(block.signatures[i], block.sets[i], np.flatnonzero(left))
                left[found] = False
                reached += found.tolist()
                links += [(block.ids[i], block.ids[j]) for j in found]
        return _pairs(links)

    return members.join(content, "set_id").groupBy("circle", "block").applyInArrow(run, "a binary, b binary")


def _cross_links(members: DataFrame, content: DataFrame, needed: int, percent: int) -> DataFrame:
    """Links between the blocks of a circle: what is outside its largest group is compared with all of it."""
    spread = members.filter("blocks > 1")
    largest = spread.groupBy("circle", "group").agg(F.count("*").alias("n")).groupBy("circle").agg(F.max(F.struct("n", "group")).alias("largest"))
    rest = saved(spread.join(largest, "circle").filter("group <> largest.group").drop("largest"), "rest")
    chunks = rest.groupBy("circle").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("chunks"))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    left = rest.join(chunks, "circle").select("circle", F.pmod(F.xxhash64("set_id"), "chunks").alias("chunk"), every("blocks").alias("block"), "set_id", "group")
    right = spread.join(chunks, "circle").select("circle", every("chunks").alias("chunk"), "block", "set_id", "group")

    def run(asked: pa.Table, stored: pa.Table) -> pa.Table:
        links = []
        if len(asked) and len(stored):
            block, asked = Block(stored, needed, percent), asked.to_pylist()
            groups = np.array(stored["group"].to_pylist(), object)
            for row in asked:
                found = block.alike(np.array(row["signature"]), np.frombuffer(row["shingles"], np.uint64), np.flatnonzero(groups != row["group"]))
                links += {groups[i]: (row["set_id"], block.ids[i]) for i in found}.values()
        return _pairs(links)

    keys = ["circle", "chunk", "block"]
    asked = left.join(content.toDF("set_id", "shingles", "signature"), "set_id")
    return asked.groupBy(keys).cogroup(right.join(content, "set_id").groupBy(keys)).applyInArrow(run, "a binary, b binary")


def _pairs(links: list[tuple[bytes, bytes]]) -> pa.Table:
    return pa.table({name: pa.array([link[i] for link in links], pa.binary()) for i, name in enumerate("ab")})
