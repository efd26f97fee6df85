import math
import re
import tempfile
from collections import Counter

import numpy as np

from streamlearn.operators.trainer import Trainer, standard_linear
from streamlearn.plans import classify, corpus, training
from streamlearn.sources.model_store import ModelStore


def test_replay_resumes_without_repeating(spark, small):
    store = tempfile.mkdtemp()
    first = training.replay_train_table(spark, small, size=50, num_features=1 << 12, store_path=store).toPandas()
    again = training.replay_train_table(spark, small, size=50, num_features=1 << 12, store_path=store).toPandas()
    key = ["batch_no", "model_id", "metric"]
    a = first.sort_values(key).reset_index(drop=True)
    b = again.sort_values(key).reset_index(drop=True)
    assert len(a) == a[key].drop_duplicates().shape[0] and len(a) % 12 == 0 and len(a) >= 24
    assert a[key].equals(b[key]) and (a.value - b.value).abs().max() == 0


def test_holdout_nb_equals_pooled_nb_predict(spark, small):
    metrics = training.holdout_evaluation(spark, small).toPandas()
    nb = metrics[(metrics.model_id == "nb") & (metrics.metric == "accuracy")]
    pooled = classify.nb_predict(spark, small).toPandas()
    weighted = (nb.value * nb.n).sum() / nb.n.sum()
    assert abs(weighted - (pooled.label == pooled.prediction).mean()) < 1e-12
    assert set(metrics.model_id) == {"nb", "sgd", "pa"}


def _trained(spark, small, num_features=1 << 12, **options):
    blocks = training.FeatureBlocks(training.Corpus(spark, small), "train", 50, num_features)
    trainer = Trainer(num_features, standard_linear(num_features), **options)
    trainer.learn(blocks.read_all(), blocks.total_rows)
    return trainer, blocks.read_all()


def test_confusion_counts_the_predictions(spark, small):
    trainer, rows = _trained(spark, small)
    counted = trainer.confusion_by(rows, []).toPandas().set_index("model_id")
    said = trainer.predictions(rows, ["label"]).toPandas()
    for model in trainer.model_ids:
        hits = said[f"pred_{model}"] == 4
        truth = said.label == 4
        assert counted.loc[model, ["n", "tp", "fp", "fn", "tn"]].tolist() == [
            len(said), (hits & truth).sum(), (hits & ~truth).sum(), (~hits & truth).sum(), (~hits & ~truth).sum()]


def test_a_loaded_model_predicts_as_the_saved_one(spark, small, tmp_path):
    trainer, rows = _trained(spark, small)
    ModelStore(spark, tmp_path.as_uri(), "run", 1 << 12).save(trainer, 0)
    loaded = Trainer(1 << 12, standard_linear(1 << 12))
    ModelStore(spark, tmp_path.as_uri(), "run", 1 << 12).load_into(loaded, 0)
    values = lambda t: sorted(t.predictions(rows, ["row_key"]).collect())
    assert values(loaded) == values(trainer)


def test_shards_are_averaged_by_their_rows(spark, small):
    one, _ = _trained(spark, small)
    three, _ = _trained(spark, small, shards=3)
    assert one.bayes.totals == three.bayes.totals
    for a, b in zip(one.linear, three.linear):
        assert a.rows_seen == b.rows_seen > 0 and np.count_nonzero(b.weights) and not np.allclose(a.weights, b.weights)


def test_batch_size_study_naive_bayes_is_the_same_for_every_size(spark, small):
    study = training.batch_size_study(spark, small, sizes=(50, 100)).toPandas()
    nb = study[study.model_id == "nb"]
    assert len(nb) == 2 and nb.mean_f1_pct.nunique() == 1 and nb.mean_accuracy_pct.nunique() == 1
    assert set(study.model_id) == {"nb", "sgd", "pa"} and set(study.batch_size) == {50, 100}


def _words(spark, small):
    """(tweet_id, split, sentiment, words) of every message, counted outside Spark."""
    rows = corpus.Corpus(spark, small).processed().select("tweet_id", "split", "sentiment", "text").collect()
    return [(r.tweet_id, r.split, r.sentiment, Counter(re.findall(r"\w{2,}", r.text or ""))) for r in rows]


def test_count_vectorize_counts_words_of_the_training_vocabulary(spark, small):
    rows = _words(spark, small)
    known = {w for _, split, label, words in rows if split == "train" and label in (0, 4) for w in words}
    expected = Counter((i, split, w, n) for i, split, _, words in rows for w, n in words.items() if w in known)
    assert Counter(tuple(r) for r in corpus.count_vectorize(spark, small).collect()) == expected


def test_tfidf_weights_counts_by_rarity(spark, small):
    train = corpus.Corpus(spark, small)
    counts = train.featurized(train.labelled("train"), num_features=1 << 12, normalize=False).select("tweet_id", "features").collect()
    seen = Counter(j for r in counts for j in r.features)
    expected = Counter()
    for r in counts:
        weighted = {j: n * (math.log((1 + len(counts)) / (1 + seen[j])) + 1) for j, n in r.features.items()}
        norm = math.sqrt(sum(w * w for w in weighted.values()))
        expected[r.tweet_id, tuple(sorted((j, round(w / norm, 9)) for j, w in weighted.items()))] += 1
    found = corpus.tfidf_query(spark, small, num_features=1 << 12).collect()
    assert Counter((r.tweet_id, tuple(sorted((j, round(w, 9)) for j, w in r.features.items()))) for r in found) == expected
