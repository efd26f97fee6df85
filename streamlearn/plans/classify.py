"""Naive Bayes and linear scoring over the stored corpus, with per-batch scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.operators.bayes import NaiveBayes, nb_counts, nb_predict as score_nb, nb_scores, pick_class
from streamlearn.operators.dense import with_dots
from streamlearn.operators.evaluate import confusion_by, scores_by
from streamlearn.operators.features import DEFAULT_NUM_FEATURES, word_hashes
from streamlearn.plans.corpus import Corpus
from streamlearn.session import work_folder

TEST_BATCH_SIZE = 1000


def train_counts(c: Corpus, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Naive Bayes counts of all labelled training rows (batching never changes them)."""
    rows = c.featurized(c.labelled("train"), num_features=num_features, normalize=False)
    return nb_counts(rows)


def train_model(c: Corpus, num_features: int = DEFAULT_NUM_FEATURES) -> NaiveBayes:
    return NaiveBayes(num_features).add_counts(train_counts(c, num_features))


def nb_update(spark: SparkSession, folder: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """(label, feature, n) counts over every training row, plus per-label totals (feature null)."""
    return train_counts(Corpus(spark, folder), num_features)


def nb_word_weights(spark: SparkSession, folder: str, num_features: int = DEFAULT_NUM_FEATURES, alpha: float = 1.0) -> DataFrame:
    """How far each word of the training rows pushes a message towards positive (over 0) or negative.

    The way back from buckets to words is a join on the words' own buckets.
    Words that share a bucket share its counts and weight, as in the model.
    """
    c = Corpus(spark, folder)
    path = work_folder(spark, "word-counts")
    train_counts(c, num_features).write.parquet(path)
    n = lambda label: F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0))
    counts = spark.read.parquet(path).groupBy("feature").agg(n(4).alias("n_positive"), n(0).alias("n_negative"))
    total = counts.where("feature IS NULL").first() or {"n_positive": 0, "n_negative": 0}
    words = word_hashes(c.processed(c.labelled("train")), "text")
    found = words.select(F.col("word").alias("term"), F.pmod(F.abs(F.col("h").cast("bigint")), F.lit(num_features)).cast("int").alias("feature")).join(counts, "feature")
    # ln(p / (1 - p)) with p = (n + alpha) / (total + 2 alpha)
    odds = lambda name: F.log((F.col(name) + alpha) / (total[name] + alpha - F.col(name)))
    return found.select("term", "feature", "n_positive", "n_negative", (odds("n_positive") - odds("n_negative")).alias("weight"))


def test_predictions(c: Corpus, model: NaiveBayes, batch_size: int = TEST_BATCH_SIZE,
                     num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """NB predictions for labelled test rows cut into batches of ``batch_size``."""
    test = c.featurized(c.batched("test", batch_size), num_features=num_features, normalize=True)
    return score_nb(model, test, ["tweet_id", "label", "batch_no"])


def nb_predict(spark: SparkSession, folder: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Class and score of every labelled test row under NB trained on all training rows."""
    c = Corpus(spark, folder)
    model = train_model(c, num_features)
    test = c.featurized(c.labelled("test"), num_features=num_features, normalize=True)
    return score_nb(model, test, ["tweet_id", "label"]).select(
        "tweet_id", F.col("label").cast("int"), F.col("prediction").cast("int"), "score")


def _batch_scores(spark: SparkSession, folder: str) -> DataFrame:
    c = Corpus(spark, folder)
    return scores_by(test_predictions(c, train_model(c)), ["batch_no"])


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """NB accuracy per test batch of 1,000 rows."""
    return _batch_scores(spark, folder).select("batch_no", "accuracy", F.col("n").cast("bigint"))


def precision_recall_f1(spark: SparkSession, folder: str) -> DataFrame:
    """NB precision, recall and F1 for the positive label per test batch."""
    return _batch_scores(spark, folder).select("batch_no", "precision", "recall", "f1", F.col("n").cast("bigint"))


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NB true/false positives/negatives per test batch."""
    c = Corpus(spark, folder)
    counts = confusion_by(test_predictions(c, train_model(c)), ["batch_no"])
    return counts.select("batch_no", *[F.col(k).cast("bigint") for k in ("tp", "fp", "fn", "tn")])


NB_ALPHAS = (1.0, 2.0, 4.0)


def nb_alpha_holdout(spark: SparkSession, folder: str, alphas: tuple[float, ...] = NB_ALPHAS,
                     num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Held-out accuracy and F1 of NB at several smoothings, all from one set of counts."""
    c = Corpus(spark, folder)
    model = train_model(c, num_features)
    test = c.featurized(c.labelled("test"), num_features=num_features, normalize=True)
    scored = nb_scores(model, test, ["label"], alphas=alphas)
    per_alpha = []
    for alpha in alphas:
        prediction, _ = pick_class(f"score_0_a{alpha:g}", f"score_4_a{alpha:g}")
        per_alpha.append(F.struct(F.lit(int(alpha)).alias("alpha"), prediction.alias("prediction")))
    long = scored.select("label", F.explode(F.array(*per_alpha)).alias("p")).select("label", "p.alpha", "p.prediction")
    out = scores_by(long, ["alpha"])
    return out.select(F.col("alpha").cast("int"), "accuracy", "f1", F.col("n").cast("bigint"))


def linear_predict(spark: SparkSession, folder: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Held-out scores of a fixed linear model built from class-conditional bucket rates.

    ``w_j = (P_j - Q_j) / N`` and ``b = (N4 - N0) / N``, where ``P_j`` and
    ``Q_j`` count positive and negative training rows with bucket ``j``.
    """
    c = Corpus(spark, folder)
    counts = train_model(c, num_features)
    n = float(counts.rows_seen) or 1.0
    weights = (counts.counts[4] - counts.counts[0]) / n
    intercept = (counts.totals[4] - counts.totals[0]) / n
    test = c.featurized(c.labelled("test"), num_features=num_features, normalize=True)
    dots = with_dots(test, "features", {"dot": weights}, ["tweet_id", "label"])
    score = F.col("dot") + F.lit(intercept)
    return dots.select("tweet_id", F.col("label").cast("int"),
                       F.when(F.round(score, 9) > 0, F.lit(4)).otherwise(F.lit(0)).alias("prediction"),
                       score.alias("score"))

