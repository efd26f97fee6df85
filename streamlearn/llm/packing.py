"""Packing pieces of text into sequences of a fixed token capacity by a grouping genetic algorithm.

The pieces are dealt at random into blocks, each a bin-packing problem of its
own. Islands evolve solutions of a block apart from each other: a child takes
the best-filled sequences of one parent whole, drops the other parent's
sequences that hold any of the same pieces, and puts the pieces displaced by
that where they fit best. After each round every island sends its elite to
the next one. A block whose solution needs no more sequences than its tokens
do at least is done; the others go on for all rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlearn.llm.storage import saved
from streamlearn.session import ship_package

#: Pieces in a block on average. One sequence per block may be left part-filled.
BLOCK_PIECES = 8192
ISLANDS, ROUNDS, GENERATIONS, POPULATION = 4, 3, 8, 4


def best_fit(lengths: np.ndarray, order: np.ndarray, bins: np.ndarray, free: list[int], capacity: int) -> None:
    """Put the pieces in ``order`` into the fullest sequence that has room, or a new one; updates ``bins`` and ``free``."""
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if a sequence has room for exactly r
    for number, room in enumerate(free):
        by_room.setdefault(room, []).append(number)
        rooms |= 1 << room
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, len(free)
            free.append(capacity)
        bins[piece] = number
        free[number] = room = room - length
        by_room.setdefault(room, []).append(number)
        rooms |= 1 << room


def cross(lengths: np.ndarray, ours: np.ndarray, theirs: np.ndarray, capacity: int, random: np.random.Generator) -> np.ndarray:
    """``ours`` with about half of the best-filled sequences of ``theirs`` put in whole."""
    fill = np.bincount(theirs, lengths)
    chosen = (fill >= np.median(fill)) & (random.random(len(fill)) < 0.5)
    taken = chosen[theirs]
    broken = np.zeros(ours.max() + 1, bool)
    broken[ours[taken]] = True
    kept = ~taken & ~broken[ours]
    child = np.full(len(lengths), -1)
    child[taken] = np.unique(theirs[taken], return_inverse=True)[1]
    child[kept] = np.unique(ours[kept], return_inverse=True)[1] + int(chosen.sum())
    placed = child >= 0
    free = (capacity - np.bincount(child[placed], lengths[placed]).astype(np.int64)).tolist() if placed.any() else []
    displaced = np.flatnonzero(~placed)
    best_fit(lengths, displaced[np.argsort(-lengths[displaced], kind="stable")], child, free, capacity)
    return child


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer sequences are better, then more unequal fill, which leaves larger gaps for what is displaced."""
    fill = np.bincount(bins, lengths) / capacity
    return -len(fill), float((fill**2).sum())


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """No packing needs fewer: all tokens take so much room, and pieces over half the capacity can't share."""
    return max(-(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum()))


def evolve(lengths: np.ndarray, elites: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best solution after some generations that start from ``elites`` and best-fit packings in varied order."""
    random, least = np.random.default_rng(seed), least_sequences(lengths, capacity)
    population = list(elites)
    while len(population) < POPULATION:
        noise = 1 + 0.3 * len(population) * random.random(len(lengths)) if population or seed % ISLANDS else 1
        bins = np.empty(len(lengths), np.int64)
        best_fit(lengths, np.argsort(-lengths * noise, kind="stable"), bins, [], capacity)
        population.append(bins)
        if bins.max() < least:
            return bins
    for _ in range(GENERATIONS):
        population.sort(key=lambda x: fitness(lengths, x, capacity), reverse=True)
        if population[0].max() < least:
            break
        mother, father = random.choice(POPULATION, 2, replace=False)
        population[-1] = cross(lengths, population[min(mother, father)], population[max(mother, father)], capacity, random)
    return max(population, key=lambda x: fitness(lengths, x, capacity))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: as few sequences of at most ``capacity`` tokens as it can.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; all its other
    columns but those two are kept, and repeated rows are packed as they come.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = saved(pieces.select(F.struct(*columns).alias("piece"), F.monotonically_increasing_id().alias("row")), "pieces")
    full = F.col("piece.length") == capacity
    blocks = 1 + rows.filter(~full).count() // BLOCK_PIECES
    dealt = rows.filter(~full).withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    dealt = saved(dealt.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("piece.length")).alias("size"), "row", "piece"))).alias("pieces")), "blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, island, sizes, elites in zip(*(batch[c].to_pylist() for c in ("block", "island", "sizes", "elites"))):
                lengths = -np.array(sizes, np.int64)
                bins = evolve(lengths, [np.array(x) for x in elites], capacity, block * ISLANDS + island)
                count = int(bins.max()) + 1
                yield pa.RecordBatch.from_pylist([{
                    "block": block, "island": island, "count": count, "done": count <= least_sequences(lengths, capacity),
                    "bins": bins.tolist()}], schema=solution)

    solution = pa.schema([("block", pa.int64()), ("island", pa.int32()), ("count", pa.int64()), ("done", pa.bool_()),
                          ("bins", pa.list_(pa.int64()))])
    sizes = dealt.select("block", F.col("pieces.size").alias("sizes"))
    kind = "block long, island int, count long, done boolean, bins array<long>"
    first = sizes.select("block", F.lit(0).alias("island"), "sizes", F.expr("CAST(array() AS array<array<long>>)").alias("elites"))
    solutions = saved(first.mapInArrow(run, kind), "packings")
    solved = solutions.filter("done")
    for _ in range(ROUNDS):
        open_blocks = solutions.join(solved.select("block"), "block", "left_anti")
        if open_blocks.isEmpty():
            break
        islands = sizes.join(open_blocks.select("block").distinct(), "block").withColumn(
            "island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
        sent = open_blocks.select("block", F.explode(F.array("island", (F.col("island") + 1) % ISLANDS)).alias("island"), "bins")
        elites = sent.groupBy("block", "island").agg(F.collect_list("bins").alias("elites"))
        islands = islands.join(elites, ["block", "island"], "left").select(
            "block", "island", "sizes", F.coalesce("elites", F.expr("CAST(array() AS array<array<long>>)")).alias("elites"))
        solutions = saved(islands.mapInArrow(run, kind), "packings")
        solved = solved.union(solutions.filter("done"))
    best = solved.union(solutions.join(solved.select("block"), "block", "left_anti")).groupBy("block").agg(
        F.min_by("bins", F.struct("count", "island")).alias("bins"))

    placed = dealt.join(best, "block").select("block", F.inline(F.arrays_zip("pieces", "bins"))).select(
        F.col("pieces.piece").alias("piece"), F.col("pieces.row").alias("row"),
        (F.shiftleft(F.col("block"), 32) + F.col("bins")).alias("sequence_id"))
    upto = Window.partitionBy("sequence_id").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    before = F.sum("piece.length").over(upto)
    placed = placed.select("piece.*", "sequence_id", (before - F.col("piece.length")).alias("offset"))
    alone = rows.filter(full).select("piece.*", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.union(alone)

