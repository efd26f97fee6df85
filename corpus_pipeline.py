"""From raw documents to packed training sequences.

Each stage is a function of the session, the documents so far and the folder
of tables; its result is stored and is the next stage's input. All stages but
the last return the columns of ``documents``. They carry those in one struct,
``row``, so that any names may occur among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.llm import language, mixing, near_dedup, packing, quality, tokens
from streamlearn.llm.queries import CAPACITY, GOOD, LANGUAGE_TARGETS, fit_quality, held_out, table, tokenizer_file
from streamlearn.llm.storage import saved

#: Least share of a text's letters that its main language should have.
MAIN_LANGUAGE = 0.5


def carried(docs: DataFrame) -> DataFrame:
    """Each document as ``row``, with the columns that the operators read."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_key"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text reads like junk."""
    model = fit_quality(docs, table(spark, sf_dir, "labels"))
    return quality.with_statistics(carried(docs).select("row", "text")).filter(model.score() >= GOOD).select("row.*")


def keep_one_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters or without a main language."""
    model = language.fit(docs.filter(~held_out()))
    labelled = language.label_languages(carried(docs).select("row", "text"), model)
    return labelled.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= MAIN_LANGUAGE)).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document of smallest id of each group of near duplicates, and one of rows that repeat an id and text."""
    copies = near_dedup.near_duplicates(docs).filter("NOT kept").select("doc_id", "text_key").distinct()
    return carried(docs).join(copies, ["doc_id", "text_key"], "left_anti").dropDuplicates(["doc_id", "text_key"]).select("row.*")


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of scarce languages until each has its share of all tokens; every document stays."""
    keyed = carried(docs)
    labelled = docs.select("text", F.col("lang").alias("domain"))
    rates = mixing.mix(keyed.select("doc_id", "text_key", "text"), labelled, LANGUAGE_TARGETS, least_rate=1.0)
    rates = rates.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(F.max("copies").alias("copies"))
    found = keyed.select("row", "doc_id", "text_key").join(rates, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, each piece with its sequence of fixed length and its offset there."""
    pieces = tokens.token_pieces(docs, tokenizer_file(), CAPACITY).withColumn("piece_key", F.monotonically_increasing_id())
    pieces = saved(pieces, "token-pieces")
    # only lengths go through the packing; the ids join their places afterwards
    return packing.pack(pieces.drop("ids"), CAPACITY).join(pieces.select("piece_key", "ids"), "piece_key").drop("piece_key")


STAGES = [
    ("quality", keep_good),
    ("language", keep_one_language),
    ("near duplicates", keep_one_of_each_group),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
