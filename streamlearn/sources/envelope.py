"""Decode message payloads: lines of JSON envelopes holding labelled records.

A payload is split at line feeds. Every non-blank line must be one JSON
object (an envelope); each member whose value is an object is one record, in
document order. Lines that do not parse as an object are set aside as
rejects, with their position and text, instead of failing the batch.

Parsing uses built-in expressions only: ``from_json`` into a map of VARIANT
keeps the envelope's member order and the JSON type of every value. An
envelope that repeats a field name within a record is a reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlearn.functions.text import WHITESPACE

RECORD_COLUMNS = ["line_index", "position", "record_key", "sentiment", "tweet"]

_EDGE = "^[" + WHITESPACE + "]+|[" + WHITESPACE + "]+$"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE, "")


def payload_lines(df: DataFrame, keys: list[str], value_col: str = "value") -> DataFrame:
    """One row per non-blank line of each payload: keys, ``line_index`` (from 0) and ``line``."""
    exploded = df.select(*keys, F.posexplode(F.split(F.col(value_col), "\n", -1)).alias("line_index", "line"))
    return exploded.where(_trim(F.col("line")) != "").withColumn("line_index", F.col("line_index").cast("int"))


#: Single quotes and NaN are not JSON.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def _typed_field(record: Column, name: str) -> tuple[Column, Column]:
    value = F.variant_get(record, f"$.{name}", "variant")
    return value, F.schema_of_variant(value)


def _sentiment(record: Column) -> Column:
    value, kind = _typed_field(record, "sentiment")
    as_text = F.try_variant_get(value, "$", "string")
    integral = kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    return (F.when(integral, F.try_variant_get(value, "$", "int"))
            .when(kind == "STRING", _trim(as_text).try_cast("int")))


def _tweet(record: Column) -> Column:
    value, kind = _typed_field(record, "tweet")
    return F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``members``: the envelope as an ordered map of member name to value.

    ``members`` is null unless the whole line is one JSON object. The JSON
    reader stops after the first value, so the line is also read inside
    brackets and inside an object: what follows the value, such as another
    bracket or brace, then breaks one of the two.
    """
    line = F.col("line")
    listed = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<variant>", STRICT)
    inside = F.from_json(F.concat(F.lit('{"v":'), line, F.lit("}")), "map<string,variant>", STRICT)
    whole = F.coalesce((F.size(listed) == 1) & (F.size(inside) == 1), F.lit(False))
    return lines.withColumn("members", F.when(whole, F.from_json(line, "map<string,variant>", STRICT)))


def records_of(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Records of parsed envelope lines: keys plus line_index, position, record_key, sentiment, tweet."""
    objects = F.map_filter(F.col("members"), lambda k, v: _is_object(v))
    exploded = parsed.where(F.col("members").isNotNull()).select(
        *keys, "line_index", F.posexplode(objects).alias("position", "record_key", "record"))
    record = F.col("record")
    return exploded.select(*keys, "line_index", F.col("position").cast("int"), "record_key",
                           _sentiment(record).alias("sentiment"), _tweet(record).alias("tweet"))


def rejects_of(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Lines that are not one JSON object, with their position and text."""
    return parsed.where(F.col("members").isNull()).select(*keys, "line_index", F.col("line").alias("text"))


def decode_envelopes(df: DataFrame, keys: list[str], value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """(records, rejects) of a table of payloads, each carrying ``keys``."""
    parsed = parse_lines(payload_lines(df, keys, value_col))
    return records_of(parsed, keys), rejects_of(parsed, keys)


def labelled(records: DataFrame) -> DataFrame:
    """Records whose sentiment is a class label (0 or 4), with ``label`` and ``text``."""
    return (records.where(F.col("sentiment").isin(0, 4))
            .withColumn("label", F.col("sentiment")).withColumn("text", F.col("tweet")))
