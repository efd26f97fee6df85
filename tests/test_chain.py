import uuid

import numpy as np
import pytest

from streamlearn.operators import chain
from streamlearn.operators.linear import LinearSteps
from streamlearn.operators.trainer import Trainer, metric_rows, standard_linear, sweep_linear
from streamlearn.plans import  training
from streamlearn.plans.corpus import Corpus

WIDTH = 1 << 12


def test_a_chain_learns_like_one_batch_after_the_other(spark, small, monkeypatch):
    monkeypatch.setattr(chain, "SPAN_ROWS", 300)
    blocks = training.FeatureBlocks(Corpus(spark, small), "train", 200, WIDTH)
    (learned,) = training.learn_linear(blocks, [(200, sweep_linear(WIDTH))])
    single = Trainer(WIDTH, sweep_linear(WIDTH), nb_ids={})
    training.train_over(blocks, single, 200)
    for one, other in zip(learned, single.linear, strict=True):
        assert (one.model_id, one.steps, one.rows_seen) == (other.model_id, other.steps, other.rows_seen)
        assert np.allclose(one.weights, other.weights) and np.isclose(one.intercept, other.intercept)


def test_batches_are_judged_by_what_was_learned_before(spark, small):
    found = training.prequential_evaluation(spark, small, 400, WIDTH).collect()
    blocks = training.FeatureBlocks(Corpus(spark, small), "train", 400, WIDTH)
    trainer, expected = Trainer(WIDTH, standard_linear(WIDTH)), {}
    for batch_no, first, last in blocks.batches(400):
        batch = blocks.read(first, last)
        if batch_no:
            expected |= {(batch_no, r["metric"], r["model_id"]): r["value"] for r in metric_rows(trainer.confusion_by(batch, []).toPandas(), batch_no)}
        trainer.learn(batch, blocks.rows_in(first, last))
    assert {(r.batch_no, r.metric, m): r[m] for r in found for m in ("nb", "sgd", "pa")} == expected and expected


def test_learners_work_side_by_side(spark, small):
    blocks = training.FeatureBlocks(Corpus(spark, small), "train", 10_000, WIDTH)
    courses = [blocks.course(LinearSteps(model), 10_000) for model in standard_linear(WIDTH)]
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "learners")
    try:
        chain.learn_in_order(courses)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs == len(courses)
