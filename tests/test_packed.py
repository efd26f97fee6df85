"""Batches packed by all tasks before one task learns them in order."""

import pickle

import numpy as np
import pytest

from streamlearn.operators import kmeans as K
from streamlearn.operators.bayes import BayesSteps, NaiveBayes
from streamlearn.operators.linear import LinearModel, LinearSteps
from streamlearn.operators.packed import joined, pack_batches, unpack_batches
from streamlearn.plans.corpus import Corpus
from streamlearn.plans.training import FeatureBlocks

WIDTH = 1 << 12


def _batches(rows):
    packed = rows.toArrow().sort_by("batch_no")
    return packed, [batch for _, batch in unpack_batches(packed.to_batches())]


def _rows(spark):
    """Made-up rows of three batches; some have no features."""
    rng = np.random.default_rng(4)
    rows = [(i % 3, i, int(rng.integers(2)) * 4, {int(j): float(rng.integers(1, 5)) for j in rng.integers(0, WIDTH, i % 6)}) for i in range(300)]
    return spark.createDataFrame(rows, "batch_no long, row_key long, label int, features map<int,double>")


def test_batches_are_the_same_however_their_rows_lie(spark):
    whole, expected = _batches(pack_batches(_rows(spark).coalesce(1)))
    parts, found = _batches(pack_batches(_rows(spark).repartition(4)))
    assert whole.num_rows == len(expected) == len(found) == 3 < parts.num_rows
    for a, b in zip(found, expected):
        assert all(np.array_equal(getattr(a, name), getattr(b, name)) for name in vars(a))
    assert joined([expected[0]]) is expected[0]


def test_clusters_move_as_by_single_updates(spark):
    rows = _rows(spark)
    start = [np.random.default_rng(k).random(WIDTH) / 50 for k in (0, 1)]
    single, steps = K.KMeansModel(WIDTH, centres=[c.copy() for c in start]), K.KMeansSteps(K.KMeansModel(WIDTH, centres=start), measures=True)
    for batch_no, batch in enumerate(_batches(pack_batches(rows.coalesce(1)))[1]):
        own = rows.where(f"batch_no = {batch_no}")
        moved, (note, _) = K.update(single, own), steps.step(batch)
        assert moved["m"] == note["m"] and moved["n"] == note["n"] and np.allclose(moved["shift"], note["shift"])
        assert np.allclose(single.centres, steps.model.centres)
        distances = [r.dist2 for r in K.assign(single, own, ["row_key"]).collect()]
        assert np.isclose(sum(distances), note["sse"])


@pytest.mark.parametrize("size", [50, 100])
def test_the_learning_task_reads_whole_batches(spark, small, size):
    blocks = FeatureBlocks(Corpus(spark, small), "train", 50, WIDTH)
    course = blocks.course(LinearSteps(LinearModel("pa", "pa", WIDTH)), size)
    packed = course.spans.read(0)
    assert packed.select("batch_no").distinct().count() == -(-blocks.total_rows // size)
    assert packed.count() < blocks.total_rows / 5


def test_naive_bayes_steps_know_how_many_buckets_have_which_count(spark):
    steps = BayesSteps(NaiveBayes(WIDTH))
    for batch in _batches(pack_batches(_rows(spark).coalesce(1)))[1]:
        steps.step(batch)
        for c, counts in steps.model.counts.items():
            assert steps.tally[c] == dict(zip(*(x.tolist() for x in np.unique(counts, return_counts=True))))
        assert steps.judgement(batch) == BayesSteps(steps.model).judgement(batch)
    assert pickle.loads(pickle.dumps(steps)).tally == steps.tally
