"""Vector searches against brute force."""

import numpy as np
import pytest

from streamlearn.llm import top_k, vector_index
from streamlearn.llm.vectors import read_vectors


@pytest.fixture(scope="module")
def vectors():
    """Made-up clusters with one vector that a third of all rows share."""
    random = np.random.default_rng(1)
    found = random.normal(size=(12, 8))[random.integers(0, 12, 1500)] + 0.4 * random.normal(size=(1500, 8))
    found[::3] = found[0]
    return found


def table(spark, vectors):
    nan, rows = float("nan"), [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, []), (9003, [nan] * 8), (9004, [None] * 8), (9005, [1.0]), (9006, [0.0] * 8), (None, [1.0] * 8), *rows[1:2]]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def brute_force(vectors, query, k):
    scores = vectors @ vectors[query]
    ids = np.array([i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != query])[:k]
    return ids, scores[ids]


def test_approximate_search_finds_most(spark, vectors):
    index, listed = vector_index.build(read_vectors(table(spark, vectors), "vec_id", "embedding", allow_zero=False), 10)
    found = vector_index.search(listed.filter("vec_id % 20 = 0"), index, listed, 10).toPandas()
    groups = dict(list(found.groupby("query_id")))
    recall = []
    for query in range(0, len(vectors), 20):
        ids, scores = brute_force(vectors, query, 10)
        mine = groups[query].sort_values("rank")
        assert list(mine["rank"]) == list(range(1, 11)) and query not in set(mine.vec_id)
        recall.append((mine.score.to_numpy() >= scores[-1] - 1e-9).mean())
    assert len(groups) == 75 and np.mean(recall) >= 0.9


def test_approximate_search_finds_most_of_very_different_lengths(spark):
    # Made-up clusters whose vectors' lengths are spread log-normally.
    random = np.random.default_rng(2)
    vectors = random.normal(size=(30, 32))[random.integers(0, 30, 4000)] + 0.5 * random.normal(size=(4000, 32))
    vectors *= np.exp(0.6 * random.normal(size=(4000, 1)))
    index, listed = vector_index.build(read_vectors(table(spark, vectors).filter("vec_id < 9000"), "vec_id", "embedding", allow_zero=False), 10)
    found = vector_index.search(listed.filter("vec_id % 20 = 0"), index, listed, 10).toPandas().groupby("query_id").vec_id.agg(set)
    recall = [len(found[query] & set(brute_force(vectors, query, 10)[0])) / 10 for query in range(0, 4000, 20)]
    assert np.mean(recall) >= 0.9


def test_few_vectors_are_all_found(spark, vectors):
    index, listed = vector_index.build(read_vectors(table(spark, vectors[:5]), "vec_id", "embedding", allow_zero=False), 20)
    assert vector_index.search(listed, index, listed, 20).groupBy("query_id").count().toPandas()["count"].tolist() == [4] * 5
    none = read_vectors(table(spark, vectors).limit(0), "vec_id", "embedding", allow_zero=False)
    index, listed = vector_index.build(none, 20)
    assert vector_index.search(listed, index, listed, 20).count() == 0


def test_top_k_is_exact(spark, vectors):
    steps = np.floor(vectors * 4)
    rows = read_vectors(table(spark, steps), "vec_id", "embedding", allow_zero=True).filter("vec_id < 9000")
    found = top_k.top_k(rows.filter("vec_id % 50 = 0"), rows, 5).toPandas().sort_values(["query_id", "rank"])
    for query, mine in found.groupby("query_id"):
        ids, scores = brute_force(steps, query, 5)
        assert list(mine.vec_id) == list(ids) and list(mine.score) == list(scores)
    assert found.query_id.nunique() == 30
    assert top_k.top_k(rows.limit(0), rows.limit(0), 5).count() == 0
