"""Feeds kept as numbered lines: order, restarts, and backlogs learned in batches of fixed size."""

import json
import os
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from streamlearn.operators.preprocess import Preprocessor
from streamlearn.session import work_folder
from streamlearn.sources.envelope import decode_envelopes
from streamlearn.streaming import jobs
from streamlearn.streaming.line_log import LineLog

D = 1 << 10
WORDS = ["good", "great", "happy", "bad", "sad", "awful", "movie", "day", "food", "rain"]


def payload(i):
    """Made-up messages of one line: 0 to 13 labelled ones, and a neutral one."""
    records = [{"sentiment": 4 * ((i + j) % 2), "tweet": " ".join(WORDS[(i * 7 + j * 3 + k) % 10] for k in range(4))} for j in range(i * 5 % 14)]
    return json.dumps({str(j): r for j, r in enumerate([*records, {"sentiment": 2, "tweet": None}])})


@pytest.fixture(scope="module")
def lines(spark):
    """Nine lines stored out of order; lines 3 and 4 have equal text, and line 5 cannot be read."""
    rows = [(i, "train", datetime(2026, 6, 1, 10, 30, tzinfo=UTC) + timedelta(minutes=20 * i), "{bad" if i == 5 else payload(3 if i == 4 else i)) for i in range(9)]
    return spark.createDataFrame(rows[::-1], "line_id long, stream string, received_at timestamp, value string")


def log(lines, per_trigger):
    return LineLog.write(lines, work_folder(lines.sparkSession, "log-test"), [F.col("received_at"), F.col("line_id")], per_trigger)


def pre():
    return Preprocessor(["the", "a"], {"happi": "happy"})


def test_lines_come_in_order_once_also_after_a_stop(spark, lines, tmp_path):
    out, marker, seen = str(tmp_path / "out"), tmp_path / "stop", []

    def handler(batch_no, features, n, epoch_id):
        seen.append(batch_no)
        if batch_no == 2:
            marker.write_text("")

    for _ in range(2):
        found = jobs.run_micro_batches(spark, log(lines, 2), out, pre(), handler, str(marker), num_features=D)
        marker.unlink(missing_ok=True)
    assert seen == [0, 1, 2, 3, 4]
    assert [r.line_id for r in found.orderBy("epoch_id", "line_id").collect()] == list(range(9))
    again = jobs.run_micro_batches(spark, log(lines, 2), out, pre(), handler, num_features=D)
    assert seen == [0, 1, 2, 3, 4] and again.count() == 9


def test_backlog_does_not_depend_on_triggers_or_stops(spark, lines, tmp_path):
    decoded = decode_envelopes(lines, ["line_id"])[0].where("sentiment IN (0, 4)").count()
    runs = []
    for per_trigger, parts in ((9, 1), (2, 1), (3, 2)):
        out = str(tmp_path / f"run-{per_trigger}")
        for part in range(parts):
            # the first part ends with a shorter batch, which is learned again once more lines have come
            metrics = jobs.train_backlog(spark, log(lines.where("line_id < 5") if part < parts - 1 else lines, per_trigger), out, pre(), size=8, num_features=D)
        runs.append(sorted(map(tuple, metrics.collect())))
    assert runs[0] == runs[1]
    assert {row[0]: row[4] for row in runs[0]} == {b: min(8, decoded - 8 * b) for b in range(-(-decoded // 8))}
    assert {row[0] for row in runs[2]} >= {0, 1} and [r for r in runs[2] if r[0] < 1] == [r for r in runs[0] if r[0] < 1]


def test_hours_count_every_record_once(spark, lines, tmp_path):
    models = str(tmp_path / "train")
    jobs.train_stream(spark, log(lines, 3), models, pre(), num_features=D, cluster=False)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hours = [jobs.hourly_sentiment(spark, log(lines, n), str(tmp_path / f"hours-{n}"), pre(), f"{models}/models", num_features=D)
                 .select(F.unix_seconds("hour").alias("hour"), "messages", "positive", "share").orderBy("hour").collect() for n in (1, 4)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert hours[0] == hours[1]
    records = decode_envelopes(lines, ["line_id", "received_at"])[0]
    assert sum(r.messages for r in hours[0]) == records.count()
    assert all(r.hour % 3600 == 0 and r.share == r.positive / r.messages for r in hours[0]) and len(hours[0]) == 4


def test_equal_lines_of_a_text_file_have_ids_of_their_own(spark, tmp_path):
    os.makedirs(tmp_path / "in")
    (tmp_path / "in" / "a.txt").write_text("\n".join([payload(1), payload(1), payload(2)]) + "\n")
    run = lambda: jobs.ingest_wire_lines(spark, jobs.text_line_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"))
    assert run().select("line_id").distinct().count() == 3
    (tmp_path / "in" / "b.txt").write_text(payload(1))
    assert run().select("line_id").distinct().count() == 4
    assert run().count() == 6 + 6 + 11 + 6


def test_triggers_are_counted_together_and_each_once(spark, lines, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "SPAN_TRIGGERS", 4)
    counted = []
    count_span = jobs.FeedStep.count_span

    def failing_once(step, feed, last):
        counted.append((step.epochs.next_epoch, last))
        if len(counted) == 3:
            raise RuntimeError("made up for the test: lost while its triggers are committed")
        count_span(step, feed, last)

    monkeypatch.setattr(jobs.FeedStep, "count_span", failing_once)
    run = lambda **options: jobs.run_micro_batches(spark, log(lines, 1), str(tmp_path / "out"), pre(), num_features=D, **options)
    assert run(stop_after=2).count() == 2
    with pytest.raises(StreamingQueryException):
        run()
    found = run().orderBy("epoch_id").collect()
    assert counted == [(0, 1), (2, 5), (6, 8), (6, 8)]
    labelled = [3 if i == 4 else i for i in range(9)]
    sizes = [0 if i == 5 else labelled[i] * 5 % 14 for i in range(9)]
    assert [(r.epoch_id, r.line_id, r.n) for r in found] == [(i, i, n) for i, n in enumerate(sizes)]
    assert [r.batch_no for r in found] == [None if n == 0 else sum(m > 0 for m in sizes[:i]) for i, n in enumerate(sizes)]
    assert spark.read.parquet(str(tmp_path / "out" / "records")).count() == decode_envelopes(lines, ["line_id"])[0].count()
    assert run().count() == 9
