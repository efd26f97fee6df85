"""Each operator over a folder of tables: ``documents``, ``labels`` and ``embeddings`` as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.llm import language, licenses, mixing, near_dedup, ngram_lm, packing, quality, sharding, tokens, top_k, vector_index, web_archive
from streamlearn.llm.ngram_lm import remainder
from streamlearn.llm.storage import saved
from streamlearn.llm.vectors import read_vectors
from streamlearn.session import work_folder

#: Score from which a text counts as good.
GOOD = 0.3
#: Share of all tokens that each language should have after mixing.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
CAPACITY = 4096


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out() -> Column:
    """A fifth of the documents, chosen by their id, that no model learns from."""
    return remainder("doc_id", 5) == 0


def fit_quality(documents: DataFrame, labels: DataFrame) -> quality.RuleEnsemble:
    return quality.fit(documents, labels.filter(~held_out()).select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of those not held out."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(documents, table(spark, folder, "labels"))
    scored = quality.with_statistics(documents).select("doc_id", held_out().alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language and language spans of every document, learned from those not held out."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit(documents.filter(~held_out()))
    return language.label_languages(documents.select("doc_id", held_out().alias("held_out"), "text"), model)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should occur for the languages to reach their target shares; none is dropped."""
    documents = table(spark, folder, "documents")
    return mixing.mix(documents, documents.select("text", F.col("lang").alias("domain")), LANGUAGE_TARGETS, least_rate=1.0)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a trigram model of six sevenths of them."""
    documents = table(spark, folder, "documents").select("doc_id", (remainder("doc_id", 7) == 2).alias("held_out"), "text")
    return ngram_lm.score(documents, ngram_lm.train(documents.filter("NOT held_out"), order=3))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards, and its shard if there were one more."""
    placed = sharding.shard_documents(table(spark, folder, "documents"), sharding.even_tree(24), sharding.even_tree(25))
    return placed.withColumn("law", F.lit("key"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their three-word shingles."""
    found = near_dedup.near_duplicates(table(spark, folder, "documents"), words_per_shingle=3, percent=85)
    return found.drop("text_key")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, as tokens, in as few sequences of 4,096 as possible."""
    pieces = tokens.token_pieces(table(spark, folder, "documents"), tokenizer_file(), CAPACITY)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CAPACITY)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest found to every twentieth vector, by inner product."""
    vectors = read_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding", allow_zero=False)
    index, listed = vector_index.build(vectors, 20)
    return vector_index.search(listed.filter("vec_id % 20 = 0"), index, listed, 20)


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest integer inner products of every fiftieth vector, with components in steps of 1/256."""
    stored = table(spark, folder, "embeddings").withColumn(
        "steps", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")))
    finite = F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_vectors(stored.filter(finite), "vec_id", "steps", allow_zero=True)
    return top_k.top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is, if any, and the licence notices in it."""
    return licenses.scan_licenses(table(spark, folder, "documents"), licenses.known_licenses(spark))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page, written into web archives and read back: its payload's size and digest, and the page it repeats."""
    pages = table(spark, folder, "pages").select(F.col("page_id").alias("capture_id"), "url", F.col("html").cast("binary").alias("payload"))
    archives = work_folder(spark, "archives")
    web_archive.write_archives(web_archive.with_originals(pages), archives)
    captures = web_archive.captures(saved(web_archive.read_records(spark, archives, payloads=False), "records"))
    found = saved(captures.withColumn("page_id", F.col("metadata")["capture-id"].cast("long")).select(
        "record_id", "page_id", "payload_bytes", "payload_digest", "record_type", F.col("refers_to").alias("original")), "captures")
    originals = found.filter("record_type = 'response'").groupBy(F.col("record_id").alias("original")).agg(F.min("page_id").alias("refers_to"))
    return found.drop("record_id").join(originals, "original", "left").drop("original")
