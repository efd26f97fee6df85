"""Classification and clustering scores per batch, in one aggregation pass.

``POSITIVE`` is the label treated as the positive class (4 means positive).
Scores whose denominator is zero are 0, as is customary for batch logs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITIVE = 4
NEGATIVE = 0
CLASSES = (NEGATIVE, POSITIVE)


def confusion(label: Column, prediction: Column, positive: int = POSITIVE) -> list[Column]:
    """tp, fp, fn, tn counters as aggregate expressions."""
    is_pos = label == positive
    said_pos = prediction == positive
    return [
        F.count_if(is_pos & said_pos).alias("tp"),
        F.count_if(~is_pos & said_pos).alias("fp"),
        F.count_if(is_pos & ~said_pos).alias("fn"),
        F.count_if(~is_pos & ~said_pos).alias("tn"),
    ]


def judged(model_id: str, truth: np.ndarray, said: np.ndarray) -> dict:
    """The same counters for the rows of a task, whose positive ones are flagged."""
    tp, said_pos, is_pos, n = (*(int(np.count_nonzero(x)) for x in (truth & said, said, truth)), len(truth))
    return {"model_id": model_id, "n": n, "tp": tp, "fp": said_pos - tp, "fn": is_pos - tp, "tn": n - said_pos - is_pos + tp}


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def scores_from_counts(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    """accuracy, precision, recall and F1 from confusion counts (0 when undefined)."""
    return {
        "accuracy": _ratio(tp + tn, tp + fp + fn + tn),
        "precision": _ratio(tp, tp + fp),
        "recall": _ratio(tp, tp + fn),
        "f1": _ratio(2 * tp, 2 * tp + fp + fn),
    }


def confusion_by(predictions: DataFrame, keys: list[str], label_col: str = "label",
                 prediction_col: str = "prediction") -> DataFrame:
    """One row per key with n, tp, fp, fn, tn."""
    return predictions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), *confusion(F.col(label_col), F.col(prediction_col)))


def scores_by(predictions: DataFrame, keys: list[str], label_col: str = "label",
              prediction_col: str = "prediction") -> DataFrame:
    """One row per key with n, the confusion counts and the four scores."""
    counts = confusion_by(predictions, keys, label_col, prediction_col)
    scores = scores_from_counts(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return counts.select("*", *[c.alias(name) for name, c in scores.items()])