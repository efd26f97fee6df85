from pathlib import Path

from pyspark.sql import functions as F

from streamlearn.plans import feed


def test_a_waiting_feed_is_ingested_in_few_triggers(spark, tmp_path, monkeypatch):
    lines = spark.range(300).select(F.col("id").alias("line_id"), F.lit("train").alias("stream"),
                                    F.timestamp_seconds("id").alias("received_at"), F.lit("not an envelope").alias("value"))
    lines.write.parquet(f"{tmp_path}/wire_lines.parquet")
    monkeypatch.setattr(feed, "work_folder", lambda _, name: f"{tmp_path}/{name}")
    assert feed.ingest_wire_lines(spark, str(tmp_path)).count() == 0
    assert len(list(Path(tmp_path, "ingest", "rejects").glob("epoch=*"))) == 1
    assert spark.read.parquet(f"{tmp_path}/ingest/rejects").count() == 300
