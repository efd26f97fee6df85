"""Exact top-k search over integer vectors by MaxScore.

A component is a term, and a vector is a posting in every term. For a query
each term has an upper bound of what it can add to a score. The terms with
small bounds are non-essential: together they cannot lift a vector into the
top k. The essential terms are added up for all vectors of a shard, the others
only for those that can still compete. Each shard's best are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlearn.llm.storage import saved
from streamlearn.llm.vector_index import best
from streamlearn.llm.vectors import nearest, to_matrix

#: Vectors in a shard and queries in a block, on average.
SHARD_VECTORS, BLOCK_QUERIES = 4096, 512
#: Terms that are added at a time to the vectors still in the race.
PROBED_TERMS = 8


def max_score(query: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Places of all vectors that may be among the ``k`` of highest inner product; ``own`` marks those to leave out.

    ``low`` and ``high`` are each component's extremes. A term's part of a
    score counts from its smallest value, so that no part is negative.
    """
    ends = np.stack([query * low, query * high])
    base, bounds = ends.min(axis=0), np.ptp(ends, axis=0)
    terms = np.argsort(-bounds, kind="stable")
    rest = bounds[terms][::-1].cumsum()[::-1]  # what this term and those after it can add
    lead = terms[:PROBED_TERMS]
    partial = np.where(own, -np.inf, vectors[:, lead] @ query[lead] - base[lead].sum())
    first = np.argpartition(-partial, min(len(partial) - 1, 2 * k))[:2 * k + 1]
    full = np.where(own[first], -np.inf, vectors[first] @ query - base.sum())
    beat = np.sort(full)[-k] if len(full) >= k else -np.inf

    essential = max(PROBED_TERMS, int((rest >= beat).sum()))
    more = terms[PROBED_TERMS:essential]
    partial += vectors[:, more] @ query[more] - base[more].sum()
    racing = np.flatnonzero(~own)
    for done in range(essential, len(terms) + PROBED_TERMS, PROBED_TERMS):
        left = rest[done] if done < len(terms) else 0
        racing = racing[partial[racing] + left >= beat]
        probed = terms[done:done + PROBED_TERMS]
        partial[racing] += vectors[np.ix_(racing, probed)] @ query[probed] - base[probed].sum()
    return racing


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` highest inner products.

    Both tables have ``vec_id`` and ``vector`` (bytes of doubles that hold
    whole numbers; sums below 2**53 are exact). A vector with the query's own
    id is no candidate, and ties go to the smaller ``vec_id``. A query without
    candidates has no rows.
    """
    vectors, queries = saved(vectors, "vectors"), saved(queries, "queries")
    shards, blocks = 1 + vectors.count() // SHARD_VECTORS, 1 + queries.count() // BLOCK_QUERIES
    gathered = lambda table, groups, group: table.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias(group)).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias(f"{group}_rows"))
    asked = gathered(queries, blocks, "block")
    stored = gathered(vectors, shards, "shard").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    pairs = stored.join(asked, "block").select("shard_rows", "block_rows").repartition(shards * blocks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, block in zip(batch["shard_rows"], batch["block_rows"]):
                ids, values = np.asarray(shard.values.field("vec_id")), to_matrix(shard.values.field("vector"))
                low, high, found = values.min(axis=0), values.max(axis=0), []
                query_ids, asked = np.asarray(block.values.field("vec_id")), to_matrix(block.values.field("vector"))
                for query_id, query in zip(query_ids, asked):
                    near = max_score(query, values, low, high, ids == query_id, k)
                    scores = values[near] @ query
                    near_best = nearest(np.zeros(len(near), np.int64), ids[near], scores, k)
                    found.append((np.full(len(near_best), query_id), ids[near[near_best]], scores[near_best].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])

    return best(pairs.mapInArrow(run, "query_id long, vec_id long, score long"), k)
