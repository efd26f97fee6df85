"""The message feed stored as a table of raw payload lines (``wire_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from streamlearn.sources.envelope import decode_envelopes
from streamlearn.session import work_folder
from streamlearn.sources.tables import read_table, spread

# Declared schema of a payload line, for streams and tables alike.
WIRE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("stream", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def decode_envelope(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Every record of every stored payload line, in envelope order; lines that are not one JSON
    object are kept aside (line_id, line_index, text) in ``rejects_path``."""
    lines = spread(read_table(spark, folder, "wire_lines"))
    records, rejects = decode_envelopes(lines, ["line_id", "stream"])
    rejects.write.mode("overwrite").parquet(rejects_path or work_folder(spark, "envelope-rejects"))
    return records


def envelope_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Stored payload lines that are not one JSON object, with their text."""
    lines = spread(read_table(spark, folder, "wire_lines"))
    _, rejects = decode_envelopes(lines, ["line_id", "stream"])
    return rejects
