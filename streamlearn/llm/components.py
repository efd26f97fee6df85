"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlearn.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for each node of ``edges`` (``a``, ``b``).

    Alternating large-star and small-star steps (Kiveris et al., 2014): every
    node's neighbours are tied to the smallest of them, until each component
    is one star. Each step is an aggregation and a join on the node, so a
    node with very many edges is combined before the shuffle. Nodes may be of
    any ordered type. Null nodes and loops are ignored.
    """
    edges = _tidy(edges)
    before = None
    while True:
        edges = saved(_small_star(_large_star(edges)), "stars")
        state = tuple(edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _tidy(edges: DataFrame) -> DataFrame:
    """Distinct edges, each from its larger to its smaller node."""
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _tidy(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    ties = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _tidy(ties.union(least))
