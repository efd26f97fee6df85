"""A trie of conversation prefixes: which openings are shared, by how many conversations, and what sharing saves.

It is built as a burst trie. Distinct conversations, as strings of turn ids,
lie in containers, each under the trie node (head) whose prefix they share. A
container of too many conversations bursts: its common turns become nodes,
and the rest moves to one container per next turn. The remaining containers
are dealt over the cluster, sorted and swept into nodes. What lies above
their heads is small and is summed up from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlearn.llm.storage import saved

#: Distinct conversations in a container from which on it bursts.
CONTAINER = 4096

NODE = "depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends binary"
SWEPT = f"{NODE}, path array<binary>, sizes array<int>, inner boolean"
ARROW = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(),
         "array<binary>": pa.list_(pa.binary()), "array<int>": pa.list_(pa.int32())}
SWEPT_ARROW = pa.schema([(name, ARROW[kind]) for name, kind in (field.split(" ") for field in SWEPT.split(", "))])


def gather_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` (role, text) from a table with a row for each turn.

    Turns are ordered by ``turn``, null first, then by role and text. Null
    roles and texts are empty. A conversation has to fit into one row.
    """
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    ordered = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), *filled)))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("turns"))


def fingerprints(conversations: DataFrame) -> DataFrame:
    """``conv_id``, the ``ids`` (128 bits) and ``sizes`` (code points) of its turns, and ``sequence``, 128 bits for them all."""
    turn_id = lambda t: F.unhex(F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"])))
    rows = conversations.select(F.col("conv_id").cast("long"), F.transform("turns", turn_id).alias("ids"),
                                F.transform("turns", lambda t: F.length(t["text"])).alias("sizes"))
    return rows.withColumn("sequence", F.unhex(F.md5(F.array_join(F.transform("ids", F.hex), ""))))


def sweep(rows: list[dict]) -> list[dict]:
    """All nodes of one container from its head down; ``rows`` are its distinct conversations, sorted by turn ids."""
    top, found, stack = rows[0]["head"], [], []

    def close() -> None:
        node = stack.pop()
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node.pop("size")
        found.append(node)
        if stack:
            above = node["above"] = stack[-1]
            above["n_children"] += 1
            above["conv_id"] = min(above["conv_id"], node["conv_id"])
            for count in ("n_convs", "n_leaves", "saved_tokens"):
                above[count] += node[count]

    before = rows[0]["ids"][:top]
    for row in rows:
        ids, same = row["ids"], 0
        while same < min(len(ids), len(before)) and ids[same] == before[same]:
            same += 1
        while len(stack) > same - top + 1:
            close()
        for depth in range(top + len(stack), len(ids) + 1):
            stack.append({"depth": depth, "conv_id": row["conv_id"], "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0,
                          "size": row["sizes"][depth - 1] if depth else 0})
        stack[-1] |= {"ends": row["sequence"], "n_convs": row["n"]}
        before = ids
    while stack:
        close()
    for node in found:
        node["parent_conv_id"] = node["above"]["conv_id"] if "above" in node else None
    found[-1] |= {"path": rows[0]["ids"][:top], "sizes": rows[0]["sizes"][:top], "inner": False}
    return found


def _sweep_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all containers of a task, whose rows come container by container."""
    group: list[dict] = []
    out: list[dict] = []
    for row in (row for batch in batches for row in batch.to_pylist()):
        if group and (row["head"], row["ids"][:row["head"]]) != (group[0]["head"], group[0]["ids"][:group[0]["head"]]):
            out += sweep(group)
            group = []
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_pylist(out, SWEPT_ARROW)
                out = []
        group.append(row)
    yield pa.RecordBatch.from_pylist(out + (sweep(group) if group else []), SWEPT_ARROW)


def _prefix(length: Column | str) -> Column:
    return F.slice("ids", F.lit(1), F.col(length) if isinstance(length, str) else length)


def _burst(sequences: DataFrame, limit: int) -> tuple[DataFrame, DataFrame | None]:
    """``sequences`` with ``head``, the depth of their container's head; and those that end at a node that burst."""
    waiting, settled, ended = sequences.withColumn("head", F.lit(0)), [], []
    while True:
        # turns that all of a container share are those that its first and last conversation share
        sizes = waiting.groupBy("head", _prefix("head").alias("prefix")).agg(F.count("*").alias("n"), F.min("ids").alias("low"), F.max("ids").alias("high"))
        common = F.array_position(F.zip_with("low", "high", lambda a, b: a.eqNullSafe(b)), False) - 1
        large = saved(sizes.filter(F.col("n") > limit).select("head", "prefix", common.cast("int").alias("common")), "bursting")
        if large.isEmpty():
            settled.append(waiting)
            break
        met = saved(waiting.withColumn("prefix", _prefix("head")).join(large, ["head", "prefix"], "left").drop("prefix"), "burst")
        settled.append(met.filter("common IS NULL").drop("common"))
        burst = met.filter("common IS NOT NULL")
        ended.append(burst.filter("size(ids) = common").drop("head", "common"))
        waiting = burst.filter("size(ids) > common").withColumn("head", F.col("common") + 1).drop("common")
    union = lambda parts: None if not parts else parts[0] if len(parts) == 1 else parts[0].union(union(parts[1:]))
    return union(settled), union(ended)


def build_trie(marked: DataFrame, container: int = CONTAINER) -> DataFrame:
    """One row per distinct prefix of the conversations in ``marked``, as ``fingerprints`` returns them.

    ``conv_id`` is the smallest member and names the node together with
    ``depth``. ``n_convs`` counts members, ``n_leaves`` the childless nodes of
    the subtree. ``saved_tokens`` sums, over the subtree, the code points of
    each node's last text that its other members need not store again.
    ``ends`` is the ``sequence`` of the conversations that end at the node,
    null if none does. Rows that repeat a ``conv_id`` count as conversations
    of their own. Without conversations there is no node.
    """
    sequences = saved(marked.groupBy("ids", "sizes", "sequence").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id")), "sequences")
    rows, ended = _burst(sequences, container)
    dealt = rows.withColumn("prefix", _prefix("head")).repartition("head", "prefix").sortWithinPartitions("head", "prefix", "ids").drop("prefix")
    swept = saved(dealt.mapInArrow(_sweep_all, SWEPT), "swept")
    names = [field.split(" ")[0] for field in NODE.split(", ")]
    if ended is None:
        return swept.select(names)

    # The heads, and conversations that end above them, give the sums of all nodes above.
    tops = swept.filter("path IS NOT NULL").select("path", "sizes", "conv_id", "n_convs", "n_leaves", "saved_tokens", F.lit(None).cast("binary").alias("ends"))
    stops = ended.select(F.col("ids").alias("path"), "sizes", "conv_id", F.col("n").alias("n_convs"), F.lit(0).alias("n_leaves"),
                         F.lit(0).alias("saved_tokens"), F.col("sequence").alias("ends"))
    upto = F.when(F.col("ends").isNull(), F.size("path") - 1).otherwise(F.size("path"))
    above = tops.union(stops).withColumn("depth", F.explode(F.sequence(F.lit(0), upto)))
    at = lambda name, length: F.slice(name, F.lit(1), length)
    here = F.size("path") == F.col("depth")
    inner = saved(above.groupBy(at("path", F.col("depth")).alias("node"), at("sizes", F.col("depth")).alias("sizes")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("below"), F.max(F.when(here, F.col("ends"))).alias("ends")), "inner-nodes")
    size = F.when(F.size("node") > 0, F.element_at("sizes", -1)).otherwise(0)
    own = inner.select("node", ((F.col("n_convs") - 1) * size).alias("own"), F.explode(F.sequence(F.lit(0), F.size("node"))).alias("depth"))
    own = own.groupBy(at("node", F.col("depth")).alias("node")).agg(F.sum("own").alias("own"))
    parent = lambda path: at(path, F.size(path) - 1)
    children = tops.select(parent("path").alias("node")).union(inner.filter("size(node) > 0").select(parent("node")))
    children = children.groupBy("node").agg(F.count("*").alias("n_children"))
    parents = inner.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = inner.join(own, "node").join(children, "node").withColumns({
        "depth": F.size("node"), "saved_tokens": F.col("below") + F.col("own"), "parent": F.when(F.size("node") > 0, parent("node"))})
    heads = swept.filter("path IS NOT NULL").drop("parent_conv_id").withColumn("parent", parent("path"))
    return swept.filter("path IS NULL").select(names).union(heads.join(parents, "parent").select(names)).union(
        nodes.join(parents, "parent", "left").select(names))
