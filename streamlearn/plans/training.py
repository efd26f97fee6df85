"""Classifiers trained batch by batch from the stored corpus, then scored.

Training rows are featurized once and written to a work folder under the
session's checkpoint folder, then packed into batches, of which a span is
learned in one job. Writing the features also cuts the lineage, so a
lost executor costs a partition, never a rerun from the corpus.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlearn.operators.bayes import BayesSteps, NaiveBayes, nb_counts
from streamlearn.operators.chain import STATE, Course, Spans, learn_in_order
from streamlearn.operators.packed import Batch
from streamlearn.operators.features import DEFAULT_NUM_FEATURES
from streamlearn.operators.linear import LinearModel, LinearSteps
from streamlearn.operators.trainer import SWEEP_ALPHAS, Trainer, metric_rows, standard_linear, sweep_linear
from streamlearn.plans.corpus import Corpus
from streamlearn.session import work_folder
from streamlearn.sources.model_store import METRIC_SCHEMA, ModelStore

TRAIN_BATCH_SIZE = 5000
TEST_BATCH_SIZE = 1000
#: Run id of the settings that were compared for publishing.
CHOICE = "choice"
STUDY_BATCH_SIZES = (2500, 5000, 10000, 20000)

# Parquet row-group size of written features.
ROW_GROUP_BYTES = 4 * 1024 * 1024


class FeatureBlocks:
    """Featurized labelled rows of one split, or given ones, written once, readable batch by batch.

    ``block`` is ``(row_no - 1) div block_size``; a batch of any size that is
    a multiple of ``block_size`` is a contiguous block range. Rows lie in
    order in small row groups, so a batch read prunes to those whose
    ``block`` range overlaps it.
    """

    def __init__(self, corpus: Corpus, split: str | DataFrame, block_size: int,
                 num_features: int = DEFAULT_NUM_FEATURES):
        spark = corpus.spark
        self.spark = spark
        self.block_size = block_size
        self.path = work_folder(spark, f"features-{split if isinstance(split, str) else 'rows'}")
        rows, offsets = corpus.batched_by_partition(split, block_size)
        total = offsets[-1] if offsets else 0
        featurized = corpus.featurized(rows, num_features=num_features, normalize=True)
        (featurized.select(F.col("batch_no").alias("block"), F.col("row_no").alias("row_key"), "tweet_id",
                           F.col("label").cast("int").alias("label"), "features")
         .write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES).parquet(self.path))
        self.total = total
        self.n_blocks = -(-total // block_size)
        self._packed: dict[int, Spans] = {}
        self._table = spark.read.parquet(self.path) if total else spark.createDataFrame(
            [], "block long, row_key long, tweet_id long, label int, features map<int,double>")

    @property
    def total_rows(self) -> int:
        return self.total

    def batches(self, size: int):
        """(batch_no, first block, last block) for batches of ``size`` rows, in order."""
        if size % self.block_size:
            raise ValueError("batch size must be a multiple of the block size")
        per = size // self.block_size
        for b in range(-(-self.n_blocks // per)):
            yield b, b * per, min(self.n_blocks, (b + 1) * per) - 1

    def rows_in(self, first: int, last: int) -> int:
        """Rows in blocks ``first`` to ``last``: every block is full but the last one."""
        return max(0, min(self.total, (last + 1) * self.block_size) - first * self.block_size)

    def read(self, first: int, last: int) -> DataFrame:
        return self._table.where(F.col("block").between(first, last))

    def course(self, learner, size: int) -> Course:
        """All batches of ``size`` rows, for ``learner`` to take in order. They are packed once per size."""
        if size not in self._packed:
            batch_no = F.floor((F.col("row_key") - 1) / F.lit(size)).cast("long").alias("batch_no")
            rows = self.read_all().select(batch_no, "row_key", "label", "features")
            self._packed[size] = Spans.write(rows, work_folder(self.spark, f"batches-{size}"), -(-self.total // size), size)
        return Course(learner, self._packed[size])

    def read_all(self) -> DataFrame:
        return self._table


def train_over(blocks: FeatureBlocks, trainer: Trainer, size: int, score_each: bool = False,
               store: ModelStore | None = None, resume: bool = False) -> list[dict]:
    """Learn every batch in order; optionally score each batch after learning it and save a version.

    With ``resume`` and a store, batches that already have a complete version
    are skipped and the models continue from the newest one.
    """
    rows: list[dict] = []
    start = 0
    if store is not None and resume:
        latest = store.latest_common_version(trainer)
        if latest is not None:
            store.load_into(trainer, latest)
            start = latest + 1
            rows.extend(store.read_metrics(before=start))
    for batch_no, first, last in blocks.batches(size):
        if batch_no < start:
            continue
        n = blocks.rows_in(first, last)
        batch = blocks.read(first, last)
        trainer.learn(batch, n, key_col="row_key")
        batch_rows = []
        if score_each:
            batch_rows = metric_rows(trainer.confusion_by(batch, []).toPandas(), batch_no)
            rows.extend(batch_rows)
        if store is not None:
            store.save(trainer, batch_no, metrics=batch_rows)
    return rows


def _metrics_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    pdf = pd.DataFrame(rows, columns=METRIC_SCHEMA.names)
    return spark.createDataFrame(pdf, METRIC_SCHEMA) if len(pdf) else spark.createDataFrame([], METRIC_SCHEMA)


class VersionSteps:
    """Learns each batch, judges it by what was learned, and returns the model's state after it, to be saved."""

    def __init__(self, steps: BayesSteps | LinearSteps):
        self.steps = steps

    def step(self, batch: Batch) -> tuple[dict, pa.Table]:
        self.steps.learn(batch)
        model = self.steps.model
        alone = Trainer(model.num_features, [], bayes=model) if isinstance(model, NaiveBayes) else Trainer(model.num_features, [model], nb_ids={})
        (model_id, kind, state, scalars, rows_seen), = ModelStore.trainer_models(alone)
        types = pa.schema([("slot", pa.int32()), ("feature", pa.int32()), ("value", pa.float64()), ("aux", pa.float64())])
        rows = pa.Table.from_pandas(state.astype({"feature": "Int64"}), schema=types, preserve_index=False)
        return self.steps.judgement(batch) | {"saved": (model_id, kind, None, scalars, rows_seen)}, rows


def save_each_batch(blocks: FeatureBlocks, trainer: Trainer, size: int, store: ModelStore) -> None:
    """Learn every batch that has no complete version yet, score it by what was learned, and save a version after it.

    The versions of a span of batches are written together, their manifests last.
    """
    latest = store.latest_common_version(trainer)
    if latest is not None:
        store.load_into(trainer, latest)
    first = 0 if latest is None else latest + 1
    courses = [blocks.course(VersionSteps(steps), size) for steps in (BayesSteps(trainer.bayes), *map(LinearSteps, trainer.linear))]
    for course in courses:
        course.row, course.first = STATE, first
    spans = courses[0].spans
    for span in range(first // spans.per_span, spans.count):
        path = work_folder(blocks.spark, "versions")
        notes = [note for steps in learn_in_order(courses, path, range(span, span + 1)) for note in steps]
        versions = {}
        for note in notes:
            models, metrics = versions.setdefault(note["batch_no"], ([], []))
            models.append(note["saved"])
            metrics += metric_rows(pd.DataFrame([{name: value for name, value in note.items() if name != "saved"}]))
        if versions:
            ids = F.array(*[F.lit(name) for name in trainer.model_ids])
            states = blocks.spark.read.parquet(path).where("rows IS NOT NULL").select(
                F.col("batch_no").alias("version"), F.get(ids, F.col("course")).alias("model_id"), "rows")
            store.save_versions(states.repartition("version").select("version", "model_id", F.inline("rows")), versions)


def replay_train_table(spark: SparkSession, folder: str, size: int = TRAIN_BATCH_SIZE,
                       num_features: int = DEFAULT_NUM_FEATURES, store_path: str | None = None) -> DataFrame:
    """Train NB, L2 SGD and PA on the stored training split in batches, scoring each batch after
    learning it; saves a model version per batch and resumes from the last complete one."""
    corpus = Corpus(spark, folder)
    blocks = FeatureBlocks(corpus, "train", size, num_features)
    trainer = Trainer(num_features, standard_linear(num_features))
    store = ModelStore(spark, store_path or work_folder(spark, "models"), run_id="replay", num_features=num_features)
    save_each_batch(blocks, trainer, size, store)
    return store.metrics()


def learn_linear(blocks: FeatureBlocks, runs: list[tuple[int, list[LinearModel]]]) -> list[list[LinearModel]]:
    """The models of each (batch size, models), learned batch by batch, all side by side."""
    courses = [[blocks.course(LinearSteps(model), size) for model in models] for size, models in runs]
    learn_in_order([course for run in courses for course in run])
    return [[course.learner.model for course in run] for run in courses]


def trained_classifiers(blocks: FeatureBlocks, sizes: list[int], bayes: NaiveBayes) -> list[Trainer]:
    """Per batch size: the linear classifiers learned batch by batch, beside naive Bayes counts, which batches do not change."""
    learned = learn_linear(blocks, [(size, standard_linear(bayes.num_features)) for size in sizes])
    return [Trainer(bayes.num_features, models, bayes=bayes) for models in learned]


def held_out_features(corpus: Corpus, num_features: int, batch_size: int = TEST_BATCH_SIZE) -> DataFrame:
    """``batch_no``, ``label`` and ``features`` of the test split."""
    test = corpus.featurized(corpus.batched("test", batch_size), num_features=num_features, normalize=True)
    return test.select("batch_no", F.col("label").cast("int").alias("label"), "features")


def test_metrics(test: DataFrame, trainer: Trainer) -> DataFrame:
    """Per test batch and model: the four scores, from one scoring pass over :func:`held_out_features`."""
    return _metrics_frame(test.sparkSession, metric_rows(trainer.confusion_by(test, ["batch_no"]).toPandas()))


def holdout_evaluation(spark: SparkSession, folder: str, size: int = TRAIN_BATCH_SIZE,
                       num_features: int = DEFAULT_NUM_FEATURES, metrics_path: str | None = None) -> DataFrame:
    """Train the three classifiers on the training split batch by batch, then score the
    held-out split in batches of 1,000 with the final models (which scoring never changes).
    The test metrics are written to ``metrics_path`` and read back."""
    corpus = Corpus(spark, folder)
    blocks = FeatureBlocks(corpus, "train", size, num_features)
    bayes = NaiveBayes(num_features).add_counts(nb_counts(blocks.read_all()))
    trainer, = trained_classifiers(blocks, [size], bayes)
    target = metrics_path or work_folder(spark, "test-metrics")
    test_metrics(held_out_features(corpus, num_features), trainer).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def batch_size_study(spark: SparkSession, folder: str, sizes: tuple[int, ...] = STUDY_BATCH_SIZES,
                     num_features: int = DEFAULT_NUM_FEATURES, metrics_path: str | None = None) -> DataFrame:
    """Held-out mean F1 and accuracy of the three classifiers trained at several batch sizes.

    The features are written once in blocks of the smallest size. Naive Bayes
    does not depend on batching, so its counts are learned once and shared by
    every run; each run's test metrics are kept apart by run id.
    """
    corpus = Corpus(spark, folder)
    block = min(sizes)
    blocks = FeatureBlocks(corpus, "train", block, num_features)
    bayes = NaiveBayes(num_features).add_counts(nb_counts(blocks.read_all()))
    features = work_folder(spark, "features-test")
    held_out_features(corpus, num_features).write.parquet(features)
    test = spark.read.parquet(features)
    frames = []
    for size, trainer in zip(sizes, trained_classifiers(blocks, list(sizes), bayes)):
        run = test_metrics(test, trainer)
        frames.append(run.withColumn("run_id", F.lit(f"size-{size}")).withColumn("batch_size", F.lit(size)))
    metrics = frames[0]
    for f in frames[1:]:
        metrics = metrics.unionByName(f)
    target = metrics_path or work_folder(spark, "study-metrics")
    metrics.write.mode("overwrite").partitionBy("run_id").parquet(target)
    metrics = spark.read.parquet(target)
    return (metrics.where(F.col("metric").isin("f1", "accuracy"))
            .groupBy("model_id", "batch_size")
            .agg((F.avg(F.when(F.col("metric") == "f1", F.col("value"))) * 100.0).alias("mean_f1_pct"),
                 (F.avg(F.when(F.col("metric") == "accuracy", F.col("value"))) * 100.0).alias("mean_accuracy_pct"))
            .select("model_id", F.col("batch_size").cast("int"), "mean_f1_pct", "mean_accuracy_pct"))


def side_by_side(metrics: DataFrame) -> DataFrame:
    """Long metrics as one row per batch and metric, with a column for each classifier."""
    models = [F.max(F.when(F.col("model_id") == m, F.col("value"))).alias(m) for m in ("nb", "sgd", "pa")]
    return metrics.groupBy("batch_no", "metric").agg(*models, F.max("n").alias("n"))


def prequential_evaluation(spark: SparkSession, folder: str, size: int = TEST_BATCH_SIZE,
                           num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Scores of the three classifiers on each training batch before they learn it, from the second batch on.

    Every message is new to the models that judge it, so the curve needs no
    held-out split. A batch's labels have no influence on its predictions.
    """
    blocks = FeatureBlocks(Corpus(spark, folder), "train", size, num_features)
    learners = [BayesSteps(NaiveBayes(num_features)), *(LinearSteps(model, judge=True) for model in standard_linear(num_features))]
    notes = learn_in_order([blocks.course(learner, size) for learner in learners])
    counts = pd.DataFrame([note for steps in notes for note in steps if note["batch_no"] > 0])
    return side_by_side(_metrics_frame(spark, metric_rows(counts)))


def choose_model(spark: SparkSession, folder: str, size: int = TRAIN_BATCH_SIZE, num_features: int = DEFAULT_NUM_FEATURES,
                 store_path: str | None = None) -> DataFrame:
    """Accuracy and F1 of seven parameter settings on the held-out messages; the most accurate one is published.

    All settings are saved as one version under ``store_path``, and then the
    published one is named, in one step; :func:`published_model` loads it. Of
    equally accurate settings the first by name is chosen.
    """
    corpus = Corpus(spark, folder)
    blocks = FeatureBlocks(corpus, "train", size, num_features)
    bayes = NaiveBayes(num_features).add_counts(nb_counts(blocks.read_all()))
    linear, = learn_linear(blocks, [(size, sweep_linear(num_features))])
    trainer = Trainer(num_features, linear, nb_ids=SWEEP_ALPHAS, bayes=bayes)
    test = corpus.featurized(corpus.labelled("test"), num_features=num_features, normalize=True)
    rows = metric_rows(trainer.confusion_by(test, []).toPandas(), 0)
    accuracy = {row["model_id"]: row["value"] for row in rows if row["metric"] == "accuracy"}
    chosen = min(accuracy, key=lambda name: (-accuracy[name], name))
    store = ModelStore(spark, store_path or work_folder(spark, "choice"), CHOICE, num_features)
    version = max(store.complete_versions(), default=-1) + 1
    store.save(trainer, version, metrics=rows)
    store.publish(chosen, version)
    value = lambda metric: F.max(F.when(F.col("metric") == metric, F.col("value"))).alias(metric)
    return _metrics_frame(spark, rows).groupBy(F.col("model_id").alias("setting")).agg(
        value("accuracy"), value("f1"), F.max("n").alias("n")).withColumn("chosen", F.col("setting") == chosen)


def published_model(store: ModelStore) -> Trainer:
    """The published setting alone, ready to predict."""
    chosen, version = store.published()
    trainer = Trainer(store.num_features, sweep_linear(store.num_features), nb_ids=SWEEP_ALPHAS)
    store.load_into(trainer, version)
    trainer.nb_ids = {name: alpha for name, alpha in SWEEP_ALPHAS.items() if name == chosen}
    trainer.linear = [m for m in trainer.linear if m.model_id == chosen]
    return trainer


def _weights_summary(spark: SparkSession, history: list[dict]) -> DataFrame:
    schema = T.StructType([T.StructField("batch_no", T.LongType()), T.StructField("model_id", T.StringType()),
                           T.StructField("rows_seen", T.LongType()), T.StructField("steps", T.LongType()),
                           T.StructField("intercept", T.DoubleType()), T.StructField("weight_norm", T.DoubleType()),
                           T.StructField("nonzero_weights", T.LongType())])
    return spark.createDataFrame(pd.DataFrame(history, columns=schema.names), schema)


def _linear_history(spark: SparkSession, folder: str, models: list[LinearModel], size: int,
                    num_features: int) -> DataFrame:
    corpus = Corpus(spark, folder)
    blocks = FeatureBlocks(corpus, "train", size, num_features)
    history = learn_in_order([blocks.course(LinearSteps(model, history=True), size) for model in models])
    return _weights_summary(spark, [step for steps in history for step in steps])


def sgd_l2_update(spark: SparkSession, folder: str, size: int = TRAIN_BATCH_SIZE,
                  num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """State of an L2 hinge-loss SGD classifier after each training batch."""
    return _linear_history(spark, folder, [LinearModel("sgd_l2", "sgd", num_features, penalty="l2")],
                           size, num_features)


def sgd_l1_update(spark: SparkSession, folder: str, size: int = TRAIN_BATCH_SIZE,
                  num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """State of an L1 (cumulative penalty) SGD classifier after each batch; its weights stay sparse."""
    return _linear_history(spark, folder, [LinearModel("sgd_l1", "sgd", num_features, penalty="l1")],
                           size, num_features)


def pa_update(spark: SparkSession, folder: str, size: int = TRAIN_BATCH_SIZE,
              num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """State of passive-aggressive classifiers with C = 1 and C = 5 after each batch."""
    return _linear_history(spark, folder, [LinearModel("pa_c_1", "pa", num_features, c=1.0),
                                           LinearModel("pa_c_5", "pa", num_features, c=5.0)], size, num_features)
