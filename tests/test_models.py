import math

import numpy as np
import pandas as pd

from streamlearn.operators.bayes import NaiveBayes
from streamlearn.operators.linear import _pa_pass, _sgd_pass
from streamlearn.operators.trainer import scores_from_row


def _nb(rows):
    model = NaiveBayes(4)
    records = []
    for label, present in rows:
        records.append({"label": label, "feature": np.nan, "n": 1})
        records += [{"label": label, "feature": float(j), "n": 1} for j in present]
    return model.add_counts(pd.DataFrame(records))


def test_naive_bayes_worked_example():
    model = _nb([(0, {0}), (4, {1}), (4, {1, 2})])
    const, odds = model.log_tables(1.0)
    joint0 = math.exp(const[0] + odds[0].lookup(np.array([0]))[0])
    joint4 = math.exp(const[4] + odds[4].lookup(np.array([0]))[0])
    assert math.isclose(joint0, 16 / 243) and math.isclose(joint4, 1 / 64)
    assert math.isclose(math.exp(const[0]), 8 / 243) and math.isclose(math.exp(const[4]), 3 / 64)


def test_naive_bayes_ignores_batching():
    whole = _nb([(0, {0}), (4, {1}), (4, {1, 2})])
    split = _nb([(0, {0})])
    split.add_counts(pd.DataFrame([{"label": 4, "feature": np.nan, "n": 2}, {"label": 4, "feature": 1.0, "n": 2},
                                   {"label": 4, "feature": 2.0, "n": 1}]))
    for c in (0, 4):
        assert whole.totals[c] == split.totals[c]
        assert (whole.counts[c] == split.counts[c]).all()


def _rows():
    idx = [np.array([0]), np.array([0, 1])]
    val = [np.array([1.0]), np.array([0.6, 0.8])]
    return idx, val, np.array([1.0, -1.0])


def test_sgd_l2_worked_example():
    idx, val, y = _rows()
    spec = {"alpha": 1e-4, "penalty": "l2"}
    scale, w, _, b, steps, _ = _sgd_pass(np.zeros(2), np.zeros(2), 0.0, 0, 0.0, spec, idx, val, y)
    w = scale * w
    assert np.allclose(w, [3.996004, -7.992008], atol=1e-6) and round(b, 6) == 0.0001
    assert steps == 2


def test_sgd_l1_worked_example():
    idx, val, y = _rows()
    spec = {"alpha": 1e-4, "penalty": "l1"}
    scale, w, q, b, _, u = _sgd_pass(np.zeros(2), np.zeros(2), 0.0, 0, 0.0, spec, idx, val, y)
    assert np.allclose(scale * w, [4.003995, -7.990009], atol=1e-6) and round(b, 6) == 0.0001


def test_passive_aggressive_worked_examples():
    idx, val, y = _rows()
    w, b = _pa_pass(np.zeros(2), 0.0, {"c": 1.0}, idx, val, y)
    assert np.allclose(w, [0.4, -0.8]) and math.isclose(b, 0.0, abs_tol=1e-12)
    w, b = _pa_pass(np.zeros(2), 0.0, {"c": 5.0}, idx, val, y)
    assert np.allclose(w, [0.034, -1.288]) and math.isclose(b, -0.0061, abs_tol=1e-12)


def test_scores_from_counts():
    s = scores_from_row(378, 121, 118, 383)
    assert math.isclose(s["accuracy"], 0.761)
    assert round(s["f1"], 6) == 0.759799 and round(s["precision"], 6) == 0.757515
    assert round(s["recall"], 6) == 0.762097
    assert scores_from_row(0, 0, 0, 5)["f1"] == 0.0
