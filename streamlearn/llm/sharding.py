"""Placing documents in shards by a hierarchical weighted hash tree.

A document descends region, rack and shard. At each level every child draws a
number from a hash of the document's id and the child's name, scaled by the
child's weight, and the best draw wins. If a weight changes, documents move
only between that child and its siblings, in proportion to the change, and
below the siblings nothing moves among their own children.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlearn.llm.storage import saved

#: Weight of each shard by region and rack.
Tree = dict[str, dict[str, dict[int, float]]]
#: Rows that are numbered together within a shard, on average.
BLOCK_ROWS = 50_000


def even_tree(shards: int, racks: int = 3, rack_shards: int = 4) -> Tree:
    """Shards 0 to ``shards - 1`` of weight 1, in regions of ``racks`` full racks.

    Shards beyond the last full region are regions of their own. So one more
    shard changes no weight inside the other regions, and documents move only
    into it, unless it completes a region.
    """
    size = racks * rack_shards
    full = shards // size * size
    tree: Tree = {}
    for shard in range(full):
        tree.setdefault(f"region{shard // size}", {}).setdefault(f"rack{shard // rack_shards}", {})[shard] = 1.0
    return tree | {f"shard{shard}": {f"shard{shard}": {shard: 1.0}} for shard in range(full, shards)}


def grown(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, in a region of its own: documents move only into it."""
    return tree | {f"shard{shard}": {f"shard{shard}": {shard: weight}}}


def place(key: Column, tree: Tree) -> Column:
    """The shard of each key. The numbers of shards in ``tree`` are unique."""
    racks = {region: _draw(key, {name: sum(shards.values()) for name, shards in racks.items()},
                           {name: _draw(key, shards, {s: F.lit(s) for s in shards}) for name, shards in racks.items()})
             for region, racks in tree.items()}
    return _draw(key, {region: sum(sum(s.values()) for s in racks.values()) for region, racks in tree.items()}, racks)


def _draw(key: Column, weights: dict, below: dict) -> Column:
    """What ``below`` has for the child of the best draw: -log(uniform) / weight is smallest with probability by weight."""
    if len(weights) == 1:
        return next(iter(below.values()))
    uniform = lambda name: (F.shiftrightunsigned(F.xxhash64(key, F.lit(str(name))), 11) + 0.5) / float(1 << 53)
    draws = {name: -F.log(uniform(name)) / float(weight) for name, weight in weights.items() if weight > 0}
    best = F.array_min(F.array(*(F.struct(draw.alias("draw"), F.lit(i).alias("child")) for i, draw in enumerate(draws.values()))))["child"]
    return F.element_at(F.array(*(below[name] for name in draws)), best + 1)


def shard_documents(documents: DataFrame, tree: Tree, larger: Tree | None = None) -> DataFrame:
    """Where each row of ``documents`` (``doc_id``, ``text``) goes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, null as none, and 8),
    ``text_crc32``, ``shard``, ``slot`` (a number without gaps from 0 within
    the shard) and ``grown_shard`` (under the tree ``larger``, else null). A
    null ``doc_id`` is a key like any other; rows that repeat an id share its
    shard and have slots of their own. Other columns are ignored.
    """
    key, text = F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))
    placed = saved(documents.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        place(key, tree).alias("shard"), (place(key, larger) if larger else F.lit(None).cast("int")).alias("grown_shard"),
        F.monotonically_increasing_id().alias("row")), "placed")
    # blocks of bounded size are numbered apart; a block starts where the ones before it end
    blocks = 1 + placed.count() // BLOCK_ROWS
    placed = placed.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    sizes = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    first = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy("row"))
    slots = placed.withColumn("number", number).join(sizes.select("shard", "block", first.alias("first")), ["shard", "block"])
    return slots.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("number") - 1).alias("slot"), "grown_shard")
