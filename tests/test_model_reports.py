"""Explaining, choosing and following models: laws on the small tables, and formulas computed plainly."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamlearn.operators import kmeans
from streamlearn.operators.evaluate import scores_by
from streamlearn.operators.trainer import METRICS
from streamlearn.plans import classify, training
from streamlearn.plans.corpus import Corpus
from streamlearn.sources.model_store import ModelStore

D = 1 << 12


@pytest.fixture(scope="module")
def train_rows(spark, small):
    c = Corpus(spark, small)
    return [(r.label, set(r.features)) for r in c.featurized(c.labelled("train"), num_features=D, normalize=False).select(
        F.col("label").cast("int").alias("label"), "features").collect()]


def test_counts_of_naive_bayes_equal_a_plain_count(spark, small, train_rows):
    plain = Counter((label, bucket) for label, buckets in train_rows for bucket in [None, *buckets])
    assert {(r.label, r.feature): r.n for r in classify.nb_update(spark, small, D).collect()} == plain


def test_adding_a_word_shifts_the_scores_by_its_weight(spark, small, train_rows):
    rows = classify.nb_word_weights(spark, small, D).collect()
    assert len({r.term for r in rows}) == len(rows) > 100
    totals = Counter(label for label, _ in train_rows)

    def score(label, present):
        found = 0.0
        for bucket in {r.feature for r in rows}:
            p = (sum(bucket in b for x, b in train_rows if x == label) + 1) / (totals[label] + 2)
            found += math.log(p if bucket in present else 1 - p)
        return found

    for row in rows[:3]:
        other = next(r.feature for r in rows if r.feature != row.feature)
        difference = lambda present: score(4, present) - score(0, present)
        assert difference({other, row.feature}) - difference({other}) == pytest.approx(row.weight)


def test_scores_before_learning_ignore_the_batch_labels(spark, small, tmp_path):
    before = {tuple(r[:2]): r for r in training.prequential_evaluation(spark, small, 400, D).collect()}
    blocks = training.FeatureBlocks(Corpus(spark, small), "train", 400, D)
    assert {b for b, _ in before} == set(range(1, blocks.n_blocks))
    # batch 1 judged by a model that knows batch 0 only
    trainer = training.Trainer(D, training.standard_linear(D))
    trainer.learn(blocks.read(0, 0), 400)
    expected = {(r["model_id"], r["metric"]): r["value"] for r in training.metric_rows(trainer.confusion_by(blocks.read(1, 1), []).toPandas(), 1)}
    assert {(m, k): before[1, k][m] for m in ("nb", "sgd", "pa") for k in METRICS} == expected


def test_published_model_scores_as_chosen(spark, small, tmp_path):
    path = (tmp_path / "models").as_uri()
    rows = training.choose_model(spark, small, 500, D, path).collect()
    chosen = [r for r in rows if r.chosen]
    assert len(rows) == 7 and [r.setting for r in chosen] == [min(rows, key=lambda r: (-r.accuracy, r.setting)).setting]
    store, c = ModelStore(spark, path, training.CHOICE, D), Corpus(spark, small)
    test = c.featurized(c.labelled("test"), num_features=D)
    found = training.metric_rows(training.published_model(store).confusion_by(test, []).toPandas(), 0)
    assert found[0]["value"] == chosen[0].accuracy
    store.publish("pa_c_1", 0)
    assert store.published() == ("pa_c_1", 0)


def test_precision_recall_and_f1(spark):
    rows = [(0, 4, 4)] * 3 + [(0, 0, 4)] * 1 + [(0, 4, 0)] * 2 + [(0, 0, 0)] * 4 + [(1, 0, 0)]
    found = {r.b: r for r in scores_by(spark.createDataFrame(rows, "b int, label int, prediction int"), ["b"]).collect()}
    assert (found[0].precision, found[0].recall, found[0].f1, found[0].accuracy) == pytest.approx((3 / 4, 3 / 5, 2 / 3, 7 / 10))
    assert (found[1].precision, found[1].recall, found[1].f1, found[1].accuracy) == (0, 0, 0, 1)


def test_linear_scores_equal_the_class_rates(spark, small):
    c = Corpus(spark, small)
    features = lambda split: c.featurized(c.labelled(split), num_features=D).select("tweet_id", F.col("label").cast("int").alias("label"), "features").collect()
    train, weights = features("train"), np.zeros(D)
    for r in train:
        weights[list(r.features)] += 1 if r.label == 4 else -1
    sign = sum(1 if r.label == 4 else -1 for r in train)
    plain = sorted((r.tweet_id, r.label, (sum(weights[k] * v for k, v in r.features.items()) + sign) / len(train)) for r in features("test"))
    found = sorted((r.tweet_id, r.label, r.score, r.prediction) for r in classify.linear_predict(spark, small, D).collect())
    assert [x[:2] for x in found] == [x[:2] for x in plain]
    assert np.allclose([x[2] for x in found], [x[2] for x in plain])
    assert all(p == (4 if round(s, 9) > 0 else 0) for _, _, s, p in found)


def test_starting_centres_are_two_different_rows(spark):
    rows = spark.createDataFrame([(i, {i % 4: 1.0}) for i in range(40)], "row_key int, features map<int,double>")
    model = kmeans.seed_plus_plus(rows, "row_key", 8)
    assert sorted(c.sum() for c in model.centres) == [1, 1] and not np.array_equal(*model.centres)
