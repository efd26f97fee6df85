import json
import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamlearn.operators.preprocess import Preprocessor
from streamlearn.sources.envelope import decode_envelopes
from streamlearn.streaming import jobs

# Made-up feed for the test: short labelled messages in JSON envelopes, one of
# them a line with no labelled records and one with a broken envelope.
WORDS = ["good", "great", "happy", "bad", "sad", "awful", "movie", "day", "food", "rain"]


def _payload(i: int) -> str:
    if i == 2:
        return '{"0": {"sentiment": 2, "tweet": "neutral only"}}\n{bad'
    records = {}
    for j in range(12):
        positive = (i + j) % 2 == 0
        words = [WORDS[(i * 7 + j * 3 + k) % 10] for k in range(4)]
        words.append("good" if positive else "bad")
        records[str(j)] = {"sentiment": 4 if positive else 0, "tweet": " ".join(words)}
    return json.dumps(records)


def _write_lines(folder: str, ids: list[int]) -> None:
    base = 1_700_000_000
    for i in ids:
        table = pa.table({"line_id": pa.array([i], pa.int64()), "stream": ["train"],
                          "received_at": pa.array([pd.Timestamp("2026-06-01") + pd.Timedelta(minutes=i)],
                                                  pa.timestamp("us", tz="UTC")),
                          "value": [_payload(i)]})
        path = os.path.join(folder, f"{i:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (base + i, base + i))


@pytest.fixture(autouse=True, params=["true", "false"])
def arrow_conversion(spark, request):
    """Every job runs with Arrow conversion on and off."""
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", request.param)
    yield
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")


def _pre():
    return Preprocessor(["the", "a"], {"happi": "happy"})


def test_micro_batches_number_across_restart(spark):
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_lines(landing, [0, 1, 2])
    jobs.run_micro_batches(spark, jobs.wire_stream(spark, landing), out, _pre())
    _write_lines(landing, [3, 4])
    log = jobs.run_micro_batches(spark, jobs.wire_stream(spark, landing), out, _pre()).toPandas()
    log = log.sort_values("epoch_id")
    assert list(log.epoch_id) == [0, 1, 2, 3, 4]
    assert list(log.line_id) == [0, 1, 2, 3, 4]
    assert [None if pd.isna(b) else int(b) for b in log.batch_no] == [0, 1, None, 2, 3]
    assert list(log.n) == [12, 12, 0, 12, 12]


def test_train_stream_restart_equals_one_run(spark):
    whole_landing, whole_out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_lines(whole_landing, [0, 1, 2, 3, 4])
    whole = jobs.train_stream(spark, jobs.wire_stream(spark, whole_landing), whole_out, _pre(),
                              num_features=1 << 10, cluster=False).toPandas()
    parts_landing, parts_out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_lines(parts_landing, [0, 1])
    jobs.train_stream(spark, jobs.wire_stream(spark, parts_landing), parts_out, _pre(), num_features=1 << 10,
                      cluster=False)
    _write_lines(parts_landing, [2, 3, 4])
    parts = jobs.train_stream(spark, jobs.wire_stream(spark, parts_landing), parts_out, _pre(),
                              num_features=1 << 10, cluster=False).toPandas()
    key = ["batch_no", "model_id", "metric"]
    a = whole.sort_values(key).reset_index(drop=True)
    b = parts.sort_values(key).reset_index(drop=True)
    assert len(a) == 4 * 3 * 4
    assert a[key].equals(b[key])
    assert (a.value - b.value).abs().max() < 1e-12


def test_ingest_equals_table_decoding(spark):
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_lines(landing, [0, 1, 2, 3])
    streamed = jobs.ingest_wire_lines(spark, jobs.wire_stream(spark, landing), out)
    table = spark.read.parquet(landing)
    records, rejects = decode_envelopes(table, ["line_id", "stream", "received_at"])
    cols = ["line_id", "line_index", "position", "record_key", "sentiment", "tweet"]
    assert sorted(map(tuple, streamed.select(cols).collect())) == sorted(map(tuple, records.select(cols).collect()))
    stored_rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert stored_rejects.select(F.count(F.lit(1))).first()[0] == rejects.count() == 1


def test_sweep_stream_logs_every_setting(spark):
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_lines(landing, [0, 1, 2, 3])
    sweep = jobs.sweep_stream(spark, jobs.wire_stream(spark, landing), out, _pre(), num_features=1 << 10).toPandas()
    assert len(sweep) == 3 * 7
    assert sorted(set(sweep.setting)) == sorted(["nb_alpha_1", "nb_alpha_2", "nb_alpha_4", "sgd_l1", "sgd_l2",
                                                 "pa_c_1", "pa_c_5"])
    train = jobs.train_stream(spark, jobs.wire_stream(spark, landing), tempfile.mkdtemp(), _pre(),
                              num_features=1 << 10, cluster=False).toPandas()
    nb = train[(train.model_id == "nb") & (train.metric == "accuracy")].set_index("batch_no").value
    alpha1 = sweep[sweep.setting == "nb_alpha_1"].set_index("batch_no").accuracy
    assert (nb.sort_index() - alpha1.sort_index()).abs().max() < 1e-12


def test_text_line_stream_feeds_ingest(spark):
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    for i in (0, 1):
        with open(os.path.join(landing, f"part-{i}.txt"), "w", encoding="utf-8") as f:
            f.write(_payload(i) + "\n")
    records = jobs.ingest_wire_lines(spark, jobs.text_line_stream(spark, landing), out)
    assert records.count() == 24
    assert records.select("line_id").distinct().count() == 2


def test_stop_finishes_the_trigger_in_progress_and_the_next_start_goes_on(spark, tmp_path):
    landing, out, marker = tempfile.mkdtemp(), (tmp_path / "out").as_uri(), tmp_path / "stop"
    _write_lines(landing, [0, 1, 3, 4])
    handled = []

    def handler(batch_no, features, n, epoch_id):
        handled.append(batch_no)
        if batch_no == 1:
            marker.write_text("")

    log = jobs.run_micro_batches(spark, jobs.wire_stream(spark, landing), out, _pre(), handler, stop_marker=marker.as_uri())
    assert handled == [0, 1] and log.count() == 2
    marker.unlink()
    log = jobs.run_micro_batches(spark, jobs.wire_stream(spark, landing), out, _pre(), handler, stop_marker=marker.as_uri())
    assert handled == [0, 1, 2, 3] and log.count() == 4


def test_loaded_models_score_as_the_saved_ones(spark, tmp_path):
    landing, out = tempfile.mkdtemp(), (tmp_path / "train").as_uri()
    _write_lines(landing, [0, 1, 3])
    stream = lambda: jobs.wire_stream(spark, landing)
    train = jobs.train_stream(spark, stream(), out, _pre(), num_features=1 << 10, cluster=False).toPandas()
    test = jobs.score_stream(spark, stream(), (tmp_path / "test").as_uri(), _pre(), out + "/models", num_features=1 << 10).toPandas()
    last = lambda t: t[(t.batch_no == 2)].set_index(["model_id", "metric"]).value.sort_index()
    assert len(test) == len(train) and last(test).equals(last(train))


def test_loaded_classifiers_must_predict_as_when_saved(spark, tmp_path):
    landing, out = tempfile.mkdtemp(), (tmp_path / "train").as_uri()
    _write_lines(landing, [0, 1])
    jobs.train_stream(spark, jobs.wire_stream(spark, landing), out, _pre(), num_features=1 << 10)
    assert jobs.checked_classifiers(spark, out, _pre(), num_features=1 << 10).bayes.rows_seen == 24
    with pytest.raises(ValueError, match="do not predict"):
        jobs.checked_classifiers(spark, out, Preprocessor(WORDS, {}), num_features=1 << 10)
    with pytest.raises(ValueError, match="not finished"):
        jobs.checked_classifiers(spark, (tmp_path / "none").as_uri(), _pre())
