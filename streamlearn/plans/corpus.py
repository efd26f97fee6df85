"""Jobs over the labelled message corpus: records, cleaning stages and features.

Each public function takes a session and the folder holding the tables
(``tweets``, ``stopwords``, ``lemmas``) and returns a DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlearn.functions import text as T
from streamlearn.functions.columns import let
from streamlearn.operators.batching import assign_batches_counted, corpus_order, number_rows_by_partition
from streamlearn.operators.evaluate import CLASSES
from streamlearn.operators.features import DEFAULT_NUM_FEATURES, hash_features, tfidf, word_hashes
from streamlearn.operators.preprocess import Preprocessor, dropped_words, lemma_changes, lemmatize_tokens, replace_tokens, stem_tokens
from streamlearn.session import work_folder
from streamlearn.sources.dictionaries import lemma_dict, read_lemmas, stopword_list
from streamlearn.sources.tables import read_table, spread


class Corpus:
    """The corpus tables of one folder, with the cleaning dictionaries loaded once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def stored(self) -> DataFrame:
        """The messages as they are scanned, for steps that deal them out themselves."""
        return read_table(self.spark, self.folder, "tweets")

    @cached_property
    def tweets(self) -> DataFrame:
        return spread(self.stored)

    @cached_property
    def preprocessor(self) -> Preprocessor:
        return Preprocessor.from_tables(*(read_table(self.spark, self.folder, name) for name in ("stopwords", "lemmas")))

    def labelled(self, split: str | None = None, messages: DataFrame | None = None) -> DataFrame:
        """Rows whose sentiment is a class label, with ``label``; optionally one split."""
        rows = (self.tweets if messages is None else messages).where(F.col("sentiment").isin(*CLASSES))
        if split is not None:
            rows = rows.where(F.col("split") == split)
        return rows.withColumn("label", F.col("sentiment"))

    def processed(self, df: DataFrame | None = None) -> DataFrame:
        """Rows with final ``tokens`` and ``text``."""
        return self.preprocessor.transform(self.tweets if df is None else df, text_col="tweet")

    def featurized(self, df: DataFrame | None = None, num_features: int = DEFAULT_NUM_FEATURES,
                   normalize: bool = True) -> DataFrame:
        """Rows with ``features``: hashed counts of the final text, L2-normalised by default.

        Rows that have their final ``text`` already are not cleaned again.
        """
        rows = df if df is not None and "text" in df.columns else self.processed(df)
        return rows.withColumn("features", hash_features(F.col("text"), num_features, normalize))

    def batched(self, split: str = "train", size: int = 5000) -> DataFrame:
        """Labelled rows of one split (id, label, text) with ``row_no`` and ``batch_no`` in corpus order."""
        return self.batched_counted(split, size)[0]

    def batched_by_partition(self, split: str | DataFrame = "train", size: int = 5000) -> tuple[DataFrame, list[int]]:
        """:meth:`batched` with a ``part`` column and the row offset at which each part starts.

        Instead of a split's name, ``split`` may be the labelled rows themselves.
        """
        rows = self.labelled(split, self.stored).select("tweet_id", "sentiment", "tweet", "label") if isinstance(split, str) else split
        numbered, offsets = number_rows_by_partition(rows, corpus_order())
        return numbered.withColumn("batch_no", F.floor((F.col("row_no") - 1) / F.lit(size)).cast("bigint")), offsets

    def batched_counted(self, split: str = "train", size: int = 5000) -> tuple[DataFrame, int]:
        """:meth:`batched` and the number of rows.

        Only the columns the learners need are kept: numbering checkpoints
        the rows, and column pruning cannot reach past a checkpoint.
        """
        rows = self.labelled(split, self.stored).select("tweet_id", "sentiment", "tweet", "label")
        return assign_batches_counted(rows, corpus_order(), size)


def labelled_records(spark: SparkSession, folder: str) -> DataFrame:
    """Label and text of every message labelled 0 or 4; repeats and null texts kept."""
    c = Corpus(spark, folder)
    return c.labelled().select("tweet_id", "split", F.col("label").cast("int"), F.col("tweet").alias("text"))


def assign_batches(spark: SparkSession, folder: str, split: str = "train", size: int = 5000) -> DataFrame:
    """Labelled rows of a split numbered in corpus order and cut into batches of ``size``."""
    c = Corpus(spark, folder)
    return c.batched(split, size).select("tweet_id", "sentiment", "row_no", "batch_no")


def strip_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each message with its links deleted."""
    tweets = Corpus(spark, folder).tweets
    return tweets.select("tweet_id", T.strip_urls(F.col("tweet")).alias("text"))


def strip_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Each message with its @mentions deleted."""
    tweets = Corpus(spark, folder).tweets
    return tweets.select("tweet_id", T.strip_mentions(F.col("tweet")).alias("text"))


def strip_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Each message with '#', then 'RT', then ':' deleted."""
    tweets = Corpus(spark, folder).tweets
    return tweets.select("tweet_id", T.strip_markers(F.col("tweet")).alias("text"))


def shrink_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Each message with whitespace runs collapsed to one space and ends trimmed."""
    tweets = Corpus(spark, folder).tweets
    return tweets.select("tweet_id", T.shrink_whitespace(F.col("tweet")).alias("text"))


def _tokenized(c: Corpus) -> DataFrame:
    return c.tweets.select("tweet_id", "sentiment", T.tokenize(T.clean_text(F.col("tweet"))).alias("tokens"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Word and punctuation tokens of each cleaned message."""
    return _tokenized(Corpus(spark, folder)).select("tweet_id", "tokens")


def _normalized(c: Corpus) -> DataFrame:
    return _tokenized(c).withColumn("tokens", T.normalize_tokens(F.col("tokens")))


def normalize_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens stripped of non-word characters and lower-cased; emptied tokens dropped."""
    return _normalized(Corpus(spark, folder)).select("tweet_id", "tokens")


def _without_stopwords(c: Corpus) -> DataFrame:
    stopwords = read_table(c.spark, c.folder, "stopwords")
    words = stopword_list(stopwords)
    if words is None:
        return replace_tokens(_normalized(c), "tokens", dropped_words(stopwords))
    return _normalized(c).withColumn("tokens", T.remove_stopwords(F.col("tokens"), words))


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized tokens without stop words."""
    return _without_stopwords(Corpus(spark, folder)).select("tweet_id", "tokens")


def _stemmed(c: Corpus) -> DataFrame:
    return _without_stopwords(c).withColumn("tokens", stem_tokens(F.col("tokens")))


def stem_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Remaining tokens reduced to their Porter stems."""
    return _stemmed(Corpus(spark, folder)).select("tweet_id", "tokens")


def _lemmatized(c: Corpus) -> DataFrame:
    lemmas = read_lemma_table(c.spark, c.folder)
    forms = lemma_dict(lemmas)
    if forms is None:
        return replace_tokens(_stemmed(c), "tokens", lemma_changes(lemmas))
    return _stemmed(c).withColumn("tokens", lemmatize_tokens(F.col("tokens"), forms))


def lemmatize_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Stems found in the lemma dictionary replaced by their lemma."""
    return _lemmatized(Corpus(spark, folder)).select("tweet_id", "tokens")


def finish_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Final tokens of the stage-by-stage chain and their space-joined text."""
    rows = _lemmatized(Corpus(spark, folder))
    return rows.select("tweet_id", "sentiment", "tokens", T.join_tokens(F.col("tokens")).alias("text"))


def preprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Final tokens and text of every message through the fused cleaning step."""
    rows = Corpus(spark, folder).processed()
    return rows.select("tweet_id", "sentiment", "tokens", "text")


def read_lemma_table(spark: SparkSession, folder: str) -> DataFrame:
    """The lemma dictionary as one (form, lemma) row per distinct form."""
    return read_lemmas(read_table(spark, folder, "lemmas"))


def hash_features_query(spark: SparkSession, folder: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Hashed word counts of every message's final text."""
    rows = Corpus(spark, folder).featurized(num_features=num_features, normalize=False)
    return rows.select("tweet_id", "sentiment", "features")


def l2_normalize_query(spark: SparkSession, folder: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Hashed word counts of every message scaled to unit length."""
    rows = Corpus(spark, folder).featurized(num_features=num_features, normalize=True)
    return rows.select("tweet_id", "sentiment", "features")


def tfidf_query(spark: SparkSession, folder: str, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Training rows' hashed counts weighted by smoothed IDF over those rows, unit length."""
    c = Corpus(spark, folder)
    rows = c.featurized(c.labelled("train"), num_features=num_features, normalize=False)
    path = work_folder(spark, "term-counts")
    rows.select("tweet_id", "sentiment", "features").write.parquet(path)
    return tfidf(spark.read.parquet(path), ["tweet_id", "sentiment"], num_features=num_features)


def term_counts(words):
    """MAP<STRING, BIGINT> from each distinct word to its number of occurrences."""
    def count_sorted(ordered):
        first = F.transform(ordered, lambda word, i: F.when((i == 0) | (F.get(ordered, i - 1) != word), i))

        def with_starts(starts):
            ends = lambda i: F.coalesce(F.get(starts, i + 1), F.size(ordered))
            return F.map_from_arrays(F.transform(starts, lambda start: F.get(ordered, start)),
                                     F.transform(starts, lambda start, i: ends(i) - start))

        return let(F.filter(first, lambda i: i.isNotNull()), with_starts)

    return let(F.array_sort(words), count_sorted)


def count_vectorize(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each vocabulary term per message; vocabulary = words of the training rows.

    Terms are counted within each row without regrouping rows; the vocabulary
    filter is a semi join on the term, which adaptive execution broadcasts
    when the vocabulary is small and splits when a term is hot.
    """
    c = Corpus(spark, folder)
    rows = c.processed().select("tweet_id", "split", "sentiment", T.vectorizer_words(F.col("text")).alias("words"))
    vocabulary = (rows.where((F.col("split") == "train") & F.col("sentiment").isin(*CLASSES))
                  .select(F.explode("words").alias("term")).distinct())
    counted = rows.select("tweet_id", "split", F.explode(term_counts(F.col("words"))).alias("term", "n"))
    return counted.join(vocabulary, "term", "left_semi").select("tweet_id", "split", "term", F.col("n").cast("bigint"))


BUCKET_COUNTS_STUDIED = (1 << 12, 1 << 14, 1 << 16, 1 << 18, 1 << 20)


def bucket_collisions(spark: SparkSession, folder: str, sizes: tuple[int, ...] = BUCKET_COUNTS_STUDIED) -> DataFrame:
    """Per bucket count D: buckets used, distinct words, and words sharing a bucket with another."""
    c = Corpus(spark, folder)
    hashed = word_hashes(c.processed(), "text")
    per_size = hashed.select("word", F.explode(F.array(*[F.lit(d) for d in sizes])).alias("d"), "h") \
        .select("d", "word", F.pmod(F.abs(F.col("h").cast("bigint")), F.col("d")).alias("bucket"))
    per_bucket = per_size.groupBy("d", "bucket").agg(F.count(F.lit(1)).alias("k"))
    summary = per_bucket.groupBy("d").agg(
        F.count(F.lit(1)).alias("buckets_used"),
        F.sum("k").alias("words"),
        F.sum(F.when(F.col("k") >= 2, F.col("k")).otherwise(0)).alias("colliding_words"))
    all_sizes = spark.createDataFrame([(d,) for d in sizes], "d int")
    return (all_sizes.join(summary, "d", "left")
            .select(F.col("d").cast("int"),
                    F.coalesce("buckets_used", F.lit(0)).cast("bigint").alias("buckets_used"),
                    F.coalesce("words", F.lit(0)).cast("bigint").alias("words"),
                    F.coalesce("colliding_words", F.lit(0)).cast("bigint").alias("colliding_words"),
                    F.coalesce(F.try_divide(F.col("colliding_words").cast("double"), F.col("words").cast("double")),
                               F.lit(0.0)).alias("collision_share")))


def vocabulary_size_estimate(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct words per (split, author) and per split, with exact row counts.

    Each row's distinct words are exploded (rows without words keep one null
    entry so they still count) into one HyperLogLog sketch per (split,
    author); the per-split sketches are unions of those, so the corpus is
    read once. The sketches stay small for authors with few words, and
    ``lg_config_k = 14`` gives a relative standard error below 1 %.
    """
    c = Corpus(spark, folder)
    rows = c.processed().select("split", "handle", F.array_distinct(T.vectorizer_words(F.col("text"))).alias("w"))
    exploded = rows.select("split", "handle", F.posexplode_outer("w").alias("pos", "word"))
    per_author = exploded.groupBy("split", "handle").agg(
        F.hll_sketch_agg("word", lg_config_k).alias("sketch"),
        F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).alias("rows"))
    per_split = per_author.groupBy("split").agg(F.hll_union_agg("sketch").alias("sketch"), F.sum("rows").alias("rows"))
    authors = per_author.select("split", "handle", F.hll_sketch_estimate("sketch").alias("distinct_words"), "rows")
    splits = per_split.select("split", F.lit(None).cast("string").alias("handle"),
                              F.hll_sketch_estimate("sketch").alias("distinct_words"), "rows")
    return authors.unionByName(splits).select("split", "handle", F.col("distinct_words").cast("bigint"),
                                              F.col("rows").cast("bigint"))
