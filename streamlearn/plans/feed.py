"""Streaming jobs over the stored feed (``wire_lines``), replayed in order of arrival.

The feed is written once as a line log under the session's checkpoint folder,
and so are all outputs, checkpoints and models. A training run is shared by
the queries that need its models.
"""

from __future__ import annotations

import os
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.operators.features import DEFAULT_NUM_FEATURES
from streamlearn.operators.preprocess import Preprocessor
from streamlearn.plans.reports import run_summary
from streamlearn.plans.training import side_by_side
from streamlearn.session import work_folder
from streamlearn.sources.metric_logs import read_log_files, write_wide_logs
from streamlearn.sources.model_store import ModelStore
from streamlearn.sources.tables import read_table
from streamlearn.streaming import jobs
from streamlearn.streaming.line_log import LineLog

#: Lines in a trigger where its size does not matter: enough for all cores, so that starting a trigger costs little beside its work.
BULK_LINES = 5000


def preprocessor(spark: SparkSession, folder: str) -> Preprocessor:
    return Preprocessor.from_tables(read_table(spark, folder, "stopwords"), read_table(spark, folder, "lemmas"))


@lru_cache(maxsize=8)
def _written(spark: SparkSession, folder: str, stream: str | None) -> str:
    lines = read_table(spark, folder, "wire_lines")
    path = work_folder(spark, "feed")
    LineLog.write(lines.where(F.col("stream") == stream) if stream else lines, path, [F.col("received_at"), F.col("line_id")])
    return path


def feed(spark: SparkSession, folder: str, stream: str | None = None, lines_per_trigger: int = 1) -> LineLog:
    """The stored lines, of one stream or all, in order of arrival."""
    return LineLog(spark, _written(spark, folder, stream), lines_per_trigger)


def ingest_wire_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the whole feed, decoded as a stream."""
    return jobs.ingest_wire_lines(spark, feed(spark, folder, lines_per_trigger=BULK_LINES), work_folder(spark, "ingest"))


def run_micro_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The triggers of the training feed, with their labelled records and batch numbers."""
    return jobs.run_micro_batches(spark, feed(spark, folder, "train"), work_folder(spark, "micro-batches"), preprocessor(spark, folder))


@lru_cache(maxsize=8)
def training_run(spark: SparkSession, folder: str) -> str:
    """The folder of a finished training run over the training feed."""
    out = work_folder(spark, "train")
    jobs.train_stream(spark, feed(spark, folder, "train"), out, preprocessor(spark, folder))
    return out


def _trained(spark: SparkSession, folder: str) -> str:
    return os.path.join(training_run(spark, folder), "models")


def trained_models(spark: SparkSession, folder: str) -> ModelStore:
    """The models of a finished training run over the training feed."""
    return ModelStore(spark, _trained(spark, folder), "train", DEFAULT_NUM_FEATURES)


def train_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the three classifiers on each batch of the training feed, right after learning it."""
    return trained_models(spark, folder).metrics()


def training_service(spark: SparkSession, folder: str, first_triggers: int = 3) -> DataFrame:
    """Classifiers and clustering trained together on the training feed by a service that is stopped and started again.

    The stop is asked for during trigger ``first_triggers``. ``start_no`` tells
    which start learned a batch; no other column depends on the stop.
    """
    out = work_folder(spark, "service")
    start = lambda stop_after=None: jobs.training_service(
        spark, feed(spark, folder, "train"), out, preprocessor(spark, folder), stop_after=stop_after)
    last = start(first_triggers).agg(F.max("batch_no")).first()[0]
    start_no = F.when(F.col("batch_no") <= F.lit(last), 1).otherwise(2).alias("start_no")
    return start().select("batch_no", start_no, "n", "nb_accuracy", "sgd_accuracy", "pa_accuracy", "sse", "silhouette", "agreement")


def stream_restart_equivalence(spark: SparkSession, folder: str, first_triggers: int = 3) -> DataFrame:
    """Scores of an uninterrupted training run beside those of one that was stopped and started again."""
    out = work_folder(spark, "restarted")
    start = lambda stop_after=None: jobs.train_stream(
        spark, feed(spark, folder, "train"), out, preprocessor(spark, folder), stop_after=stop_after)
    start(first_triggers)
    columns = ("nb", "sgd", "pa", "n")
    restarted = side_by_side(start()).withColumnsRenamed({name: f"{name}_restarted" for name in columns})
    both = side_by_side(train_stream(spark, folder)).join(restarted, ["batch_no", "metric"], "full")
    return both.select("batch_no", "metric", *[c for name in columns[:3] for c in (name, f"{name}_restarted")], "n", "n_restarted")


def sweep_member_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the three classifiers trained alone beside the same settings trained within the sweep."""
    swept = sweep_stream(spark, folder).groupBy("batch_no").agg(F.max("n").alias("n_swept"), *[
        F.max(F.when(F.col("setting") == name, F.col("accuracy"))).alias(name) for name in ("nb_alpha_1", "sgd_l2", "pa_c_1")])
    alone = side_by_side(train_stream(spark, folder)).where("metric = 'accuracy'")
    return alone.join(swept, "batch_no", "full").select(
        "batch_no", F.coalesce("n", "n_swept").alias("n"), "nb", "nb_alpha_1", "sgd", "sgd_l2", "pa", "pa_c_1")


def train_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """The training feed learned as a backlog in batches of 1,000 records, with the classifiers side by side."""
    log = feed(spark, folder, "train", BULK_LINES)
    return side_by_side(jobs.train_backlog(spark, log, work_folder(spark, "backlog"), preprocessor(spark, folder)))


def cluster_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of the clustering of each batch of the training feed."""
    return jobs.cluster_stream(spark, feed(spark, folder, "train"), work_folder(spark, "cluster"), preprocessor(spark, folder))


def score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the trained models on each batch of the test feed."""
    return jobs.score_stream(spark, feed(spark, folder, "test"), work_folder(spark, "score"), preprocessor(spark, folder), _trained(spark, folder))


def sweep_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of seven parameter settings on each batch of the training feed."""
    return jobs.sweep_stream(spark, feed(spark, folder, "train"), work_folder(spark, "sweep"), preprocessor(spark, folder))


def hourly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Share of messages judged positive for each hour of the test feed."""
    return jobs.hourly_sentiment(spark, feed(spark, folder, "test", BULK_LINES), work_folder(spark, "hourly"), preprocessor(spark, folder),
                                 _trained(spark, folder))


def live_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mean scores of a new training run beside those of all past runs, read from the logs that each wrote."""
    phase = lambda metrics, name: metrics.select(
        F.lit("live").alias("run_id"), F.lit(name).alias("phase"), F.lit(None).cast("int").alias("batch_size"), "batch_no", "model_id", "metric", "value")
    logs = work_folder(spark, "live-logs")
    write_wide_logs(phase(train_stream(spark, folder), "train").union(phase(score_stream(spark, folder), "test")), logs)
    return run_summary(read_table(spark, folder, "metric_logs").select("file_name", "line_no", "line").union(read_log_files(spark, logs)))


def save_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every model version that a training run saved."""
    return trained_models(spark, folder).manifest().select(F.col("version").cast("long"), "model_id", "kind", "rows_seen", "d")


def load_model(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version of every model of a training run."""
    return trained_models(spark, folder).latest_versions().select("model_id", F.col("version").cast("long"), "rows_seen")
