"""Structured Streaming jobs over the message feed.

The feed is a stream of payload lines (``line_id, stream, received_at,
value``) with a declared schema, from any file-based or message-bus source,
or a log of such lines (``LineLog``).
Every job uses ``foreachBatch``: a trigger's lines are decoded, the
labelled records (sentiment 0 or 4, every repeat counted) form the batch,
and the per-batch step runs on them.

Exactly-once comes from three pieces:

* the streaming checkpoint commits source offsets per trigger, so a restart
  neither skips nor repeats a committed trigger;
* every output of a trigger is written under its epoch id, replacing what a
  failed attempt may have left, so a replayed trigger overwrites, never adds;
* a trigger's model version is complete only once its manifest is written;
  a replayed trigger whose version is complete is skipped, otherwise the
  models restart from the newest complete version.

Triggers without labelled records get no batch number; batch numbers run
from 0 over the others, also across restarts (they are read back from the
epoch log, not kept in memory).
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlearn.operators import kmeans as K
from streamlearn.operators.batching import number_rows_counted
from streamlearn.operators.features import DEFAULT_NUM_FEATURES, hash_features
from streamlearn.operators.preprocess import Preprocessor
from streamlearn.operators.silhouette import SINGLE_TASK_ROWS, batch_silhouette, single_batch_silhouette
from streamlearn.operators.trainer import SWEEP_ALPHAS, Trainer, metric_rows, standard_linear, sweep_linear
from streamlearn.session import from_pandas, path_exists
from streamlearn.sources.envelope import parse_lines, payload_lines, records_of, rejects_of
from streamlearn.sources.model_store import METRIC_SCHEMA, ModelStore
from streamlearn.sources.wire import WIRE_SCHEMA
from streamlearn.streaming.line_log import EndOfLog, LineLog

EPOCH_SCHEMA = T.StructType([
    T.StructField("epoch_id", T.LongType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("batch_no", T.LongType()),
])

RECORD_KEYS = ["line_id", "stream", "received_at"]
LABELLED = "sentiment IN (0, 4)"

#: Triggers of a line log whose lines are decoded together.
SPAN_TRIGGERS = 1000

#: How Spark writes checkpoint files. Its default starts a process for each file on a local disk, to set permissions.
FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
LOCAL_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"

#: What a job reads: a stream of payload lines, or a log of them.
Feed = DataFrame | LineLog


def wire_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Payload lines arriving as Parquet files in ``landing``, with the declared schema.

    Files are taken oldest first; ``files_per_trigger`` bounds each trigger.
    """
    return (spark.readStream.schema(WIRE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def text_line_stream(spark: SparkSession, folder: str | None = None, stream_name: str = "train",
                     host: str | None = None, port: int | None = None, files_per_trigger: int = 1) -> DataFrame:
    """Plain text lines (a folder of text files, or a socket) as payload lines with the declared schema.

    Each line becomes one payload. For files, ``line_id`` is a hash of the
    file's path and the line's number in it, so equal lines stay apart and a
    repeated trigger gives the same ids; ``received_at`` is the file's
    modification time. Each file has to fit in memory. Files are taken oldest
    first, ``files_per_trigger`` at a time. A socket source cannot replay, so
    its lines are keyed by text and arrival time and get no exactly-once
    guarantee.
    """
    if folder is None:
        raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
        return raw.select(F.xxhash64(F.col("value"), F.current_timestamp()).alias("line_id"), F.lit(stream_name).alias("stream"),
                          F.current_timestamp().alias("received_at"), F.col("value"))
    files = spark.readStream.option("maxFilesPerTrigger", files_per_trigger).text(folder, wholetext=True)
    lines = files.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("received_at"),
                         F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n")).alias("line_no", "value"))
    return lines.select(F.xxhash64("path", "line_no").alias("line_id"), F.lit(stream_name).alias("stream"), "received_at", "value")


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


class EpochLog:
    """Per trigger: its lines, labelled record count and batch number, one folder per epoch.

    The log is read once when the job starts, so a restart continues the
    numbering. From then on only the newest trigger and the next batch number
    are kept in memory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        found = self.table().agg(F.max(F.struct("epoch_id", "batch_no")).alias("newest"), F.max("batch_no").alias("top")).first()
        self._newest = tuple(found.newest) if found.newest else (None, None)
        self._next = 0 if found.top is None else found.top + 1

    def table(self) -> DataFrame:
        return _read_or_empty(self.spark, self.path, EPOCH_SCHEMA).select(*EPOCH_SCHEMA.names)

    def batch_no(self, epoch_id: int, n: int) -> int | None:
        """Batch number of a trigger with ``n`` labelled records, None without any; a repeated trigger keeps its own."""
        if epoch_id == self._newest[0]:
            return self._newest[1]
        return self._next if n else None

    def record(self, epoch_id: int, lines: DataFrame, n: int, batch_no: int | None) -> None:
        values = {"epoch_id": epoch_id, "n": n, "batch_no": batch_no}
        lines.select(*(F.col(c) if c == "line_id" else F.lit(values[c]).cast("long").alias(c) for c in EPOCH_SCHEMA.names)) \
            .write.mode("overwrite").parquet(os.path.join(self.path, f"epoch={epoch_id}"))
        self._newest = (epoch_id, batch_no)
        if batch_no is not None:
            self._next = batch_no + 1

    @property
    def next_epoch(self) -> int:
        """The first trigger that is not in the log."""
        return 0 if self._newest[0] is None else self._newest[0] + 1

    def record_span(self, lines: DataFrame, last: int, counts: dict[int, int]) -> None:
        """Record the triggers from :attr:`next_epoch` to ``last`` in one folder; ``counts`` has the labelled records of those with any."""
        first, following, rows = self.next_epoch, self._next, []
        for epoch_id in range(first, last + 1):
            n = counts.get(epoch_id, 0)
            rows.append((epoch_id, n, following if n else None))
            following += n > 0
        numbered = from_pandas(self.spark, pd.DataFrame(rows, columns=["epoch_id", "n", "batch_no"]).astype("Int64"),
                               T.StructType([EPOCH_SCHEMA[c] for c in ("epoch_id", "n", "batch_no")]))
        lines.select("epoch_id", "line_id").join(F.broadcast(numbered), "epoch_id").select(*EPOCH_SCHEMA.names).coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(self.path, f"epoch={first}"))
        self._newest, self._next = (last, rows[-1][2]), following


def write_decoded(lines: DataFrame, records_path: str, rejects_path: str, keys: list[str] = RECORD_KEYS) -> None:
    """Decode a trigger's lines once and write its records and rejects, each folder replaced whole.

    The parsed lines are kept for the two writes; if an executor is lost they
    are recomputed from the trigger's input, which the source can replay.
    """
    parsed = parse_lines(payload_lines(lines, keys)).persist()
    try:
        records_of(parsed, keys).write.mode("overwrite").parquet(records_path)
        rejects_of(parsed, keys).write.mode("overwrite").parquet(rejects_path)
    finally:
        parsed.unpersist()


class FeedStep:
    """Decoding and featurizing one trigger's lines; writes records and rejects under the epoch."""

    def __init__(self, spark: SparkSession, out: str, preprocessor: Preprocessor,
                 num_features: int = DEFAULT_NUM_FEATURES):
        self.spark = spark
        self.out = out
        self.pre = preprocessor
        self.num_features = num_features
        self.epochs = EpochLog(spark, os.path.join(out, "epochs"))

    def decode(self, lines: DataFrame, epoch_id: int) -> DataFrame:
        """Records of the trigger (as written), after writing them and the rejects under the epoch."""
        path = os.path.join(self.out, "records", f"epoch={epoch_id}")
        write_decoded(lines, path, os.path.join(self.out, "rejects", f"epoch={epoch_id}"))
        return self.spark.read.parquet(path)

    def count_span(self, log: LineLog, last: int) -> None:
        """Decode the lines of all triggers up to ``last`` that are not in the epoch log yet, and record them there.

        The span is written under its first trigger. After a failure the next
        span begins with the same one, and so replaces what was left.
        """
        first = self.epochs.next_epoch
        lines = log.of_triggers(first, last)
        path = os.path.join(self.out, "records", f"epoch={first}")
        # a span's lines lie in few row groups; decoding them is work for all cores
        spread = lines.repartition(self.spark.sparkContext.defaultParallelism)
        write_decoded(spread, path, os.path.join(self.out, "rejects", f"epoch={first}"), ["epoch_id", *RECORD_KEYS])
        counts = self.spark.read.parquet(path).where(LABELLED).groupBy("epoch_id").count().collect()
        self.epochs.record_span(lines, last, {row["epoch_id"]: row["count"] for row in counts})

    def labelled_features(self, records: DataFrame, key: Column | None = None) -> DataFrame:
        rows = records.where(LABELLED).select(
            (F.concat_ws(":", "line_id", "line_index", "position") if key is None else key).alias("row_key"),
            F.col("sentiment").cast("int").alias("label"), "tweet")
        done = self.pre.transform(rows, text_col="tweet")
        return done.select("row_key", "label", hash_features(F.col("text"), self.num_features, True)
                           .alias("features"))


class StopRequested(Exception):
    """Ends a query at the start of a trigger that then stays unhandled."""


def _run(feed: Feed, handler, checkpoint: str, stop_marker: str | None = None,
         processing_time: str | None = None, stop_after: int | None = None) -> None:
    """Run ``handler`` per trigger until the input is drained (or, with ``processing_time``, forever).

    Once the path ``stop_marker`` exists, or ``stop_after`` triggers have
    begun, the trigger in progress is finished and committed. The next one
    ends the query before it does anything, so the next start begins with it.
    A line log is read up to its last line, as fast as it is handled.
    """
    spark, held, begun = feed.sparkSession, [], []
    stop_asked = lambda: (stop_after is not None and len(begun) >= stop_after) or (
        stop_marker is not None and path_exists(spark, stop_marker))
    log = feed if isinstance(feed, LineLog) else None
    if log:
        feed, handler, processing_time = log.numbers(), log.reading(handler), None

    def unless_stopped(lines: DataFrame, epoch_id: int) -> None:
        try:
            if stop_asked():
                raise StopRequested(f"stopped before trigger {epoch_id}")
            begun.append(epoch_id)
            handler(lines, epoch_id)
        except (StopRequested, EndOfLog):
            held.append(epoch_id)
            raise

    writer = feed.writeStream.foreachBatch(unless_stopped).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    try:
        while True:
            query = writer.start()
            while not query.awaitTermination(1):
                if stop_asked() and not query.status["isTriggerActive"]:
                    query.stop()
                    return
            # the source of line numbers ends after each trigger
            if log is None or log.reached >= log.size or stop_asked():
                return
    except StreamingQueryException:
        if not held:
            raise


def _run_spans(log: LineLog, step: FeedStep, checkpoint: str, stop_marker: str | None = None, stop_after: int | None = None) -> None:
    """Run the triggers of a line log up to its end or a stop, as :func:`_run` does, but do their work many at a time.

    A trigger by itself only commits which lines it has. Every
    ``SPAN_TRIGGERS`` triggers, and before the job ends, those that are not
    in the epoch log yet are handled together, also those that an earlier
    start has committed and not handled.
    """
    spark, held, begun = log.sparkSession, [], []
    count = lambda last: step.count_span(log, last) if last >= step.epochs.next_epoch else None

    def on_trigger(numbers: DataFrame, epoch_id: int) -> None:
        stop = (stop_after is not None and len(begun) >= stop_after) or (stop_marker is not None and path_exists(spark, stop_marker))
        full = epoch_id + 1 - step.epochs.next_epoch >= SPAN_TRIGGERS
        ended = epoch_id * log.lines_per_trigger >= log.size
        if (stop or full or ended) and numbers.agg(F.min("value")).first()[0] != epoch_id * log.lines_per_trigger:
            raise ValueError("the job was begun with another number of lines per trigger")
        if stop or ended:
            count(epoch_id - 1)
            held.append(epoch_id)
            raise StopRequested(f"stopped before trigger {epoch_id}") if stop else EndOfLog(f"the log ends before trigger {epoch_id}")
        begun.append(epoch_id)
        if full:
            count(epoch_id)

    writer = log.numbers().writeStream.foreachBatch(on_trigger).option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds")
    where = spark._jvm.org.apache.hadoop.fs.Path(checkpoint)
    local = where.getFileSystem(spark._jsc.hadoopConfiguration()).getUri().getScheme() == "file" and spark.conf.get(FILE_MANAGER, None) is None
    if local:
        spark.conf.set(FILE_MANAGER, LOCAL_FILE_MANAGER)
    try:
        query = writer.start()
    finally:
        if local:
            spark.conf.unset(FILE_MANAGER)
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not held:
            raise


def run_micro_batches(spark: SparkSession, feed: Feed, out: str, preprocessor: Preprocessor,
                      handler=None, stop_marker: str | None = None, processing_time: str | None = None,
                      num_features: int = DEFAULT_NUM_FEATURES, stop_after: int | None = None) -> DataFrame:
    """Fire ``handler(batch_no, features, n, epoch_id)`` for every trigger with labelled records.

    Returns the epoch log: one row per (trigger, line) with the labelled
    record count and the batch number (null for empty triggers). The job
    stops when the input is drained, or after the current trigger once
    ``stop_marker`` exists or ``stop_after`` triggers have begun;
    ``processing_time`` (such as '3 seconds') runs it as a continuing service
    instead. Without a handler, the triggers of a line log are decoded and
    counted many at a time.
    """
    step = FeedStep(spark, out, preprocessor, num_features)
    if handler is None and isinstance(feed, LineLog):
        _run_spans(feed, step, os.path.join(out, "checkpoint"), stop_marker, stop_after)
        return step.epochs.table()

    def on_trigger(lines: DataFrame, epoch_id: int) -> None:
        records = step.decode(lines, epoch_id)
        # The batch's features feed several jobs (learn, score, save); they are
        # kept for the trigger and recomputed from its replayable input if lost.
        features = (step.labelled_features(records) if handler else records.where(LABELLED)).persist()
        try:
            n = features.count()
            batch_no = step.epochs.batch_no(epoch_id, n)
            if batch_no is not None and handler is not None:
                handler(batch_no, features, n, epoch_id)
            step.epochs.record(epoch_id, lines, n, batch_no)
        finally:
            features.unpersist()

    _run(feed, on_trigger, os.path.join(out, "checkpoint"), stop_marker, processing_time, stop_after)
    return step.epochs.table()


def _metrics_table(spark: SparkSession, path: str) -> DataFrame:
    return _read_or_empty(spark, path, METRIC_SCHEMA)


def train_stream(spark: SparkSession, feed: Feed, out: str, preprocessor: Preprocessor,
                 num_features: int = DEFAULT_NUM_FEATURES, run_id: str = "train", cluster: bool = True,
                 stop_marker: str | None = None, processing_time: str | None = None,
                 measure_clusters: bool = False, stop_after: int | None = None) -> DataFrame:
    """Per batch: NB, L2 SGD and PA learn the batch then are scored on it; every version is saved
    (with the k-means centres when ``cluster``). Returns the train metrics, with those of the
    clustering when ``measure_clusters``."""
    store = ModelStore(spark, os.path.join(out, "models"), run_id, num_features)
    trainer = Trainer(num_features, standard_linear(num_features))
    km = K.KMeansModel(num_features) if cluster else None
    loaded = {"v": -1}

    def handler(batch_no: int, features: DataFrame, n: int, epoch_id: int) -> None:
        if _version_complete(store, batch_no):
            return
        if loaded["v"] != batch_no - 1 and batch_no > 0:
            store.load_into(trainer, batch_no - 1)
            if km is not None:
                store.load_kmeans(km, batch_no - 1)
        trainer.learn(features, n, key_col="row_key")
        rows = metric_rows(trainer.confusion_by(features, []).toPandas(), batch_no)
        extra = []
        if km is not None:
            if batch_no == 0:
                km.centres = K.seed_plus_plus(features, "row_key", num_features, k=km.k).centres
            K.update(km, features)
            extra.append(ModelStore.kmeans_model(km))
            if measure_clusters:
                rows += cluster_metrics(km, features, batch_no, n)
        store.save(trainer, batch_no, metrics=rows, extra=extra)
        loaded["v"] = batch_no

    run_micro_batches(spark, feed, out, preprocessor, handler, stop_marker, processing_time, num_features, stop_after)
    return store.metrics()


def training_service(spark: SparkSession, feed: Feed, out: str, preprocessor: Preprocessor,
                     num_features: int = DEFAULT_NUM_FEATURES, stop_marker: str | None = None,
                     processing_time: str | None = "3 seconds", stop_after: int | None = None) -> DataFrame:
    """Classifiers and clustering trained together on a live feed until a stop is asked for.

    Each batch is learned by all four models, which are saved as one version.
    The next start with the same ``out`` goes on with the next trigger, the
    saved models and the numbering. Returns one row per batch learned so far:
    the classifiers' accuracy beside the measures of the clustering.
    """
    metrics = train_stream(spark, feed, out, preprocessor, num_features, "service", True, stop_marker, processing_time, True, stop_after)
    value = lambda model, metric, name: F.max(F.when((F.col("model_id") == model) & (F.col("metric") == metric), F.col("value"))).alias(name)
    clusters = K.KMeansModel(num_features).model_id
    return metrics.groupBy("batch_no").agg(
        F.max("n").alias("n"), *[value(model, "accuracy", f"{model}_accuracy") for model in ("nb", "sgd", "pa")],
        *[value(clusters, measure, measure) for measure in ("sse", "silhouette", "agreement")])


def checked_classifiers(spark: SparkSession, out: str, preprocessor: Preprocessor, run_id: str = "train",
                        num_features: int = DEFAULT_NUM_FEATURES) -> Trainer:
    """The newest saved classifiers of a finished :func:`train_stream` run, once they have shown that they predict as when saved.

    They are scored again on the last batch they learned. An error is raised
    if any score differs from the one saved with them, as it would with lost
    model files or other cleaning dictionaries.
    """
    store = ModelStore(spark, os.path.join(out, "models"), run_id, num_features)
    trainer = Trainer(num_features, standard_linear(num_features))
    latest = store.latest_common_version(trainer)
    step = FeedStep(spark, out, preprocessor, num_features)
    epoch = None if latest is None else step.epochs.table().where(F.col("batch_no") == latest).agg(F.max("epoch_id")).first()[0]
    if epoch is None:
        raise ValueError(f"run {run_id!r} under {out} has not finished a batch")
    store.load_into(trainer, latest)
    batch = step.labelled_features(spark.read.parquet(os.path.join(out, "records", f"epoch={epoch}")))
    again = {(row["model_id"], row["metric"]): row["value"] for row in metric_rows(trainer.confusion_by(batch, []).toPandas(), latest)}
    saved = store.metrics().where((F.col("batch_no") == latest) & F.col("model_id").isin(trainer.model_ids)).collect()
    if again != {(row["model_id"], row["metric"]): row["value"] for row in saved}:
        raise ValueError(f"the models of version {latest} do not predict as they did when saved")
    return trainer


class NumberedFeatures:
    """Labelled records as features, numbered from 0 over all triggers; each trigger's are replaced whole."""

    SCHEMA = "row_key long, label int, features map<int,double>, epoch long"

    def __init__(self, step: FeedStep):
        self.step = step
        self.path = os.path.join(step.out, "features")
        stored = self.table().groupBy("epoch").agg(F.max("row_key").alias("last")).collect()
        self.ends = {row["epoch"]: row["last"] + 1 for row in stored}

    def table(self) -> DataFrame:
        return _read_or_empty(self.step.spark, self.path, T.StructType.fromDDL(self.SCHEMA))

    @property
    def total(self) -> int:
        return max(self.ends.values(), default=0)

    def add(self, records: DataFrame, epoch_id: int) -> None:
        before = max((end for epoch, end in self.ends.items() if epoch < epoch_id), default=0)
        order = [F.col(c) for c in ("received_at", "line_id", "line_index", "position")]
        numbered, count = number_rows_counted(records.where(LABELLED), order)
        self.step.labelled_features(numbered, F.col("row_no") - 1 + before).write.mode("overwrite").option(
            "parquet.block.size", 1 << 22).parquet(os.path.join(self.path, f"epoch={epoch_id}"))
        self.ends[epoch_id] = before + count

    def between(self, first: int, last: int) -> DataFrame:
        """Records ``first`` to ``last``, read from the folders of the triggers that brought them."""
        begun, epochs = 0, []
        for epoch, end in sorted(self.ends.items()):
            if begun <= last and end > first:
                epochs.append(epoch)
            begun = end
        return self.table().where(F.col("epoch").isin(epochs) & F.col("row_key").between(first, last)).drop("epoch")


def train_backlog(spark: SparkSession, feed: Feed, out: str, preprocessor: Preprocessor, size: int = 1000,
                  num_features: int = DEFAULT_NUM_FEATURES, run_id: str = "backlog",
                  stop_marker: str | None = None, processing_time: str | None = None) -> DataFrame:
    """Learn a feed of which any amount is waiting, in batches of exactly ``size`` labelled records.

    Triggers may hold any number of lines. Their records are numbered on and
    stored as features; each full batch is read from there, learned, scored
    and saved as a version, so no task gets more than a batch. What is left
    over waits for the next trigger. Once the feed is drained, the rest is
    learned as a last, shorter batch; if the feed grows later, that batch is
    learned again in full. A restart goes on with the first batch that has no
    full version. Returns the train metrics.
    """
    step = FeedStep(spark, out, preprocessor, num_features)
    rows = NumberedFeatures(step)
    store = ModelStore(spark, os.path.join(out, "models"), run_id, num_features)
    trainer = Trainer(num_features, standard_linear(num_features))
    full = (F.col("model_id") == "nb") & (F.col("rows_seen") == (F.col("version") + 1) * size)
    newest = store.manifest().where((F.col("run_id") == run_id) & full).agg(F.max("version")).first()[0]
    ready = -1 if newest is None else newest
    if ready >= 0:
        store.load_into(trainer, ready)

    def learn(upto: int) -> None:
        """Learn all batches that end at or before record ``upto``."""
        nonlocal ready
        while (first := (ready + 1) * size) < upto and (last := min(first + size, rows.total)) <= upto:
            batch = rows.between(first, last - 1)
            trainer.learn(batch, last - first)
            store.save(trainer, ready + 1, metrics=metric_rows(trainer.confusion_by(batch, []).toPandas(), ready + 1))
            ready += 1

    def on_trigger(lines: DataFrame, epoch_id: int) -> None:
        rows.add(step.decode(lines, epoch_id), epoch_id)
        learn(rows.total // size * size)

    _run(feed, on_trigger, os.path.join(out, "checkpoint"), stop_marker, processing_time)
    if stop_marker is None or not path_exists(spark, stop_marker):
        learn(rows.total)
    return store.metrics()


def hourly_sentiment(spark: SparkSession, feed: Feed, out: str, preprocessor: Preprocessor, models_path: str, run_id: str = "train",
                     num_features: int = DEFAULT_NUM_FEATURES, stop_marker: str | None = None, processing_time: str | None = None) -> DataFrame:
    """Per hour of arrival (UTC): messages, those judged positive by the newest naive Bayes model of a run, and their share.

    Each trigger's counts are kept under its epoch and replaced if it is
    repeated, so no message counts twice; :func:`hourly_table` sums them up at
    any time while the job runs. Every record is judged, labelled or not.
    """
    store = ModelStore(spark, models_path, run_id, num_features)
    trainer = Trainer(num_features)
    latest = store.latest_common_version(trainer)
    if latest is None:
        raise ValueError(f"no complete naive Bayes version for run {run_id!r} under {models_path}")
    store.load_into(trainer, latest)
    step = FeedStep(spark, out, preprocessor, num_features)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)

    def on_trigger(lines: DataFrame, epoch_id: int) -> None:
        texts = preprocessor.transform(step.decode(lines, epoch_id).select(hour.alias("hour"), "tweet"), text_col="tweet")
        judged = trainer.predictions(texts.select("hour", hash_features(F.col("text"), num_features, True).alias("features")), ["hour"])
        judged.groupBy("hour").agg(F.count("*").alias("messages"), F.count_if(F.col("pred_nb") == 4).alias("positive")).write.mode(
            "overwrite").parquet(os.path.join(out, "hours", f"epoch={epoch_id}"))

    _run(feed, on_trigger, os.path.join(out, "checkpoint"), stop_marker, processing_time)
    return hourly_table(spark, out)


def hourly_table(spark: SparkSession, out: str) -> DataFrame:
    """The hours that :func:`hourly_sentiment` has counted so far."""
    counts = _read_or_empty(spark, os.path.join(out, "hours"), T.StructType.fromDDL("hour timestamp, messages long, positive long"))
    hours = counts.groupBy("hour").agg(F.sum("messages").alias("messages"), F.sum("positive").alias("positive"))
    return hours.withColumn("share", F.col("positive") / F.col("messages"))


def _version_complete(store: ModelStore, version: int) -> bool:
    return version in store.complete_versions()


CLUSTER_METRIC_SCHEMA = T.StructType([
    T.StructField("batch_no", T.LongType()), T.StructField("n", T.LongType()),
    T.StructField("sse", T.DoubleType()), T.StructField("silhouette", T.DoubleType()),
    T.StructField("agreement", T.DoubleType()),
])


def cluster_metrics(km: K.KMeansModel, features: DataFrame, batch_no: int, n: int) -> list[dict]:
    """SSE, silhouette and label agreement of a batch of ``n`` rows under the current centres."""
    assigned = K.assign(km, features, ["row_key", "label", "features"])
    agg = assigned.agg(F.sum("dist2").alias("sse"), F.count(F.lit(1)).alias("n"),
                       F.avg(F.when(((F.col("cluster") == 1) & (F.col("label") == 4))
                                    | ((F.col("cluster") == 0) & (F.col("label") == 0)), 1.0)
                             .otherwise(0.0)).alias("agreement")).collect()[0]
    if n <= SINGLE_TASK_ROWS:
        sil = single_batch_silhouette(assigned, batch_no, km.k).collect()
    else:
        keyed = assigned.select(F.lit(batch_no).cast("long").alias("batch_no"),
                                F.xxhash64("row_key").alias("row_key"), "cluster", "features")
        sil = batch_silhouette(keyed).collect()
    measures = {"sse": float(agg["sse"] or 0.0), "silhouette": sil[0]["silhouette"] if sil else None,
                "agreement": float(agg["agreement"])}
    return [{"batch_no": batch_no, "model_id": km.model_id, "metric": k, "value": v, "n": int(agg["n"])}
            for k, v in measures.items()]


def cluster_stream(spark: SparkSession, feed: Feed, out: str, preprocessor: Preprocessor,
                   num_features: int = DEFAULT_NUM_FEATURES, seed: int = 0,
                   stop_marker: str | None = None, processing_time: str | None = None) -> DataFrame:
    """Per batch: k-means (seeded by k-means++ on the first batch) learns the batch; SSE, silhouette
    and label agreement are logged and the centres saved per version."""
    store = ModelStore(spark, os.path.join(out, "models"), "cluster", num_features)
    km = K.KMeansModel(num_features)
    loaded = {"v": -1}

    def handler(batch_no: int, features: DataFrame, n: int, epoch_id: int) -> None:
        if _version_complete(store, batch_no):
            return
        if loaded["v"] != batch_no - 1 and batch_no > 0:
            store.load_kmeans(km, batch_no - 1)
        if batch_no == 0:
            km.centres = K.seed_plus_plus(features, "row_key", num_features, k=km.k, seed=seed).centres
            km.counts = np.zeros(km.k, dtype=np.int64)
        K.update(km, features)
        store.save_models([ModelStore.kmeans_model(km)], batch_no, metrics=cluster_metrics(km, features, batch_no, n))
        loaded["v"] = batch_no

    run_micro_batches(spark, feed, out, preprocessor, handler, stop_marker, processing_time, num_features)
    m = store.metrics()
    return m.groupBy("batch_no").agg(
        F.max("n").alias("n"), *[F.max(F.when(F.col("metric") == k, F.col("value"))).alias(k)
                                 for k in ("sse", "silhouette", "agreement")]
    ).select(*CLUSTER_METRIC_SCHEMA.names)


def score_stream(spark: SparkSession, feed: Feed, out: str, preprocessor: Preprocessor, models_path: str,
                 run_id: str = "train", num_features: int = DEFAULT_NUM_FEATURES,
                 stop_marker: str | None = None, processing_time: str | None = None) -> DataFrame:
    """Score every batch of a held-out feed with the newest complete models of a run; never learns."""
    store = ModelStore(spark, models_path, run_id, num_features)
    trainer = Trainer(num_features, standard_linear(num_features))
    latest = store.latest_common_version(trainer)
    if latest is None:
        raise ValueError(f"no complete model version for run {run_id!r} under {models_path}")
    store.load_into(trainer, latest)
    metrics_path = os.path.join(out, "test_metrics")

    def handler(batch_no: int, features: DataFrame, n: int, epoch_id: int) -> None:
        pdf = pd.DataFrame(metric_rows(trainer.confusion_by(features, []).toPandas(), batch_no))
        from_pandas(spark, pdf, METRIC_SCHEMA).coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(metrics_path, f"version={batch_no}"))

    run_micro_batches(spark, feed, out, preprocessor, handler, stop_marker, processing_time, num_features)
    return _metrics_table(spark, metrics_path).select("batch_no", "model_id", "metric", "value", "n")


def sweep_stream(spark: SparkSession, feed: Feed, out: str, preprocessor: Preprocessor,
                 num_features: int = DEFAULT_NUM_FEATURES,
                 stop_marker: str | None = None, processing_time: str | None = None) -> DataFrame:
    """Seven settings learn each batch side by side and are scored on it (accuracy per setting)."""
    store = ModelStore(spark, os.path.join(out, "models"), "sweep", num_features)
    trainer = Trainer(num_features, sweep_linear(num_features), nb_ids=SWEEP_ALPHAS)
    loaded = {"v": -1}

    def handler(batch_no: int, features: DataFrame, n: int, epoch_id: int) -> None:
        if _version_complete(store, batch_no):
            return
        if loaded["v"] != batch_no - 1 and batch_no > 0:
            store.load_into(trainer, batch_no - 1)
        trainer.learn(features, n, key_col="row_key")
        rows = [r for r in metric_rows(trainer.confusion_by(features, []).toPandas(), batch_no) if r["metric"] == "accuracy"]
        store.save(trainer, batch_no, metrics=rows)
        loaded["v"] = batch_no

    run_micro_batches(spark, feed, out, preprocessor, handler, stop_marker, processing_time, num_features)
    m = store.metrics()
    return m.select("batch_no", F.col("model_id").alias("setting"), F.col("value").alias("accuracy"), "n")


def ingest_wire_lines(spark: SparkSession, feed: Feed, out: str, stop_marker: str | None = None,
                      processing_time: str | None = None) -> DataFrame:
    """Decode the feed into a records table and a rejects table, one folder per trigger.

    Each trigger's folders are replaced whole, so a replayed trigger leaves
    exactly one copy; the checkpoint makes a restart continue after the last
    committed trigger.
    """
    def on_trigger(lines: DataFrame, epoch_id: int) -> None:
        write_decoded(lines, os.path.join(out, "records", f"epoch={epoch_id}"),
                      os.path.join(out, "rejects", f"epoch={epoch_id}"))

    _run(feed, on_trigger, os.path.join(out, "checkpoint"), stop_marker, processing_time)
    return spark.read.parquet(os.path.join(out, "records")).select(
        "line_id", "stream", "received_at", "line_index", "position", "record_key", "sentiment", "tweet")
