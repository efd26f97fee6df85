"""Message text to final tokens, the same step for tables and streams.

The chain is: delete links, delete mentions, delete markers, shrink
whitespace, tokenize, normalize, drop stop words, Porter-stem, then replace
stems found in the lemma dictionary. Everything up to the stop words is
built-in string expressions on one space-separated string; only the stemmer
and the lemma lookup run in Python, as one Arrow UDF that handles each
distinct token of a record batch once (and caches stems per worker).

Dictionaries too large to send to every task are joined with the distinct
words of the texts instead; the tokens are the same.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlearn.functions import text as T
from streamlearn.functions.porter import stem
from streamlearn.sources.dictionaries import lemma_dict, read_lemmas, stopword_list, stopword_table


#: Stems that a worker remembers between record batches. Frequent words stay among them; more would only take memory.
KNOWN_STEMS = 1 << 16


@lru_cache(maxsize=KNOWN_STEMS)
def _stem_cached(word: str) -> str:
    return stem(word)


def map_token_strings(values: pa.Array, do_stem: bool, lemmas: dict[str, str] | None) -> pa.Array:
    """Stem and/or look up every token of space-separated token strings; nulls stay null.

    The batch's tokens are dictionary-encoded, so each distinct token is
    stemmed and looked up once; the results are gathered back by index and
    re-joined per row with Arrow compute functions.
    """
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    lists = pc.split_pattern(values, " ")
    flat = lists.flatten()
    if len(flat) == 0:
        return values
    encoded = pc.dictionary_encode(flat)
    distinct = encoded.dictionary.to_pylist()
    mapped = [_stem_cached(t) if do_stem else t for t in distinct]
    if lemmas:
        mapped = [lemmas.get(t, t) for t in mapped]
    tokens = pa.array(mapped, pa.string()).take(encoded.indices)
    offsets = lists.offsets.to_numpy(zero_copy_only=False)
    offsets = pa.array(offsets - offsets[0], pa.int32())
    rebuilt = pa.ListArray.from_arrays(offsets, tokens, mask=lists.is_null())
    return pc.binary_join(rebuilt, " ")


def token_mapper(do_stem: bool = True, lemmas: dict[str, str] | None = None):
    """An Arrow UDF over space-separated token strings: stem and/or lemma lookup per token."""
    lookup = dict(lemmas) if lemmas else None

    @F.arrow_udf("string")
    def map_tokens(values: pa.Array) -> pa.Array:
        return map_token_strings(values, do_stem, lookup)

    return map_tokens


def stem_tokens(tokens: Column) -> Column:
    """Porter stem of every token; order, length and repeats kept."""
    return T.split_tokens(token_mapper(True, None)(T.join_tokens(tokens)))


def lemmatize_tokens(tokens: Column, lemmas: dict[str, str]) -> Column:
    """Replace tokens equal to a dictionary form by its lemma (one lookup, exact match)."""
    return T.split_tokens(token_mapper(False, lemmas)(T.join_tokens(tokens)))


def replace_tokens(rows: DataFrame, column: str, changes: DataFrame) -> DataFrame:
    """Replace the tokens of an array column that occur in ``changes``, a table of any size.

    ``changes`` has one row per ``token`` with what it ``becomes``; null drops
    the token. Other tokens stay, as do order and repeats. Equal arrays are
    worked out once, so no row numbers are needed.
    """
    before = rows.select(F.col(column).alias("_before")).where(F.size("_before") > 0).distinct()
    words = before.select("_before", F.posexplode("_before").alias("place", "token"))
    found = words.join(changes.select("token", "becomes", F.lit(True).alias("listed")), "token", "left")
    token = F.when(F.col("listed"), F.col("becomes")).otherwise(F.col("token"))
    kept = F.collect_list(F.when(token.isNotNull(), F.struct("place", token.alias("token"))))
    after = found.groupBy("_before").agg(F.array_sort(kept)["token"].alias("_after"))
    replaced = rows.join(after, F.col(column) == F.col("_before"), "left")
    return replaced.withColumn(column, F.coalesce("_after", column)).drop("_before", "_after")


def dropped_words(stopwords: DataFrame) -> DataFrame:
    """Stop words as changes for :func:`replace_tokens`."""
    return stopword_table(stopwords).select(F.col("word").alias("token"), F.lit(None).cast("string").alias("becomes"))


def lemma_changes(lemmas: DataFrame) -> DataFrame:
    """Parsed lemmas as changes for :func:`replace_tokens`."""
    return lemmas.select(F.col("form").alias("token"), F.col("lemma").alias("becomes"))


#: Steps on words that can be left out.
WORD_STEPS = ("remove_stopwords", "stem_corpus", "lemmatize_corpus")


class Preprocessor:
    """Reusable cleaning step. Dictionaries are read once, when it is built.

    ``transform(df)`` adds ``tokens`` (ARRAY<STRING>) and ``text`` (the tokens
    joined by single spaces) computed from ``text_col``. A null, blank or
    mention-only message keeps its row with an empty array and ''.
    """

    removals = T.REMOVALS

    def __init__(self, stopwords: list[str], lemmas: dict[str, str], stem_words: bool = True):
        self.stopwords = list(stopwords)
        self.lemmas = dict(lemmas)
        self.stem_words = stem_words
        self._mapper = token_mapper(stem_words, self.lemmas)

    @classmethod
    def from_tables(cls, stopwords: DataFrame, lemma_lines: DataFrame, stem_words: bool = True) -> "Preprocessor":
        """The step for these dictionaries, whatever their size."""
        lemmas = read_lemmas(lemma_lines)
        words, forms = stopword_list(stopwords), lemma_dict(lemmas)
        if words is None or forms is None:
            return JoiningPreprocessor(stopwords, lemmas, stem_words)
        return cls(words, forms, stem_words)

    @classmethod
    def without(cls, step: str, stopwords: DataFrame, lemma_lines: DataFrame) -> "Preprocessor":
        """:meth:`from_tables` with one step left out, named like its function: a removal of
        :data:`~streamlearn.functions.text.REMOVALS`, or one of :data:`WORD_STEPS`."""
        removals = tuple(remove for remove in T.REMOVALS if remove.__name__ != step)
        if removals == T.REMOVALS and step not in WORD_STEPS:
            raise ValueError(f"no cleaning step {step!r}")
        made = cls.from_tables(stopwords.limit(0) if step == "remove_stopwords" else stopwords,
                               lemma_lines.limit(0) if step == "lemmatize_corpus" else lemma_lines, step != "stem_corpus")
        made.removals = removals
        return made

    def finished_text(self, raw: Column) -> Column:
        """Final tokens as one space-separated string ('' when there are none)."""
        clean = T.clean_text(F.coalesce(raw, F.lit("")), self.removals)
        kept = T.remove_stopwords_string(T.normalized_string(clean), self.stopwords)
        return F.coalesce(self._mapper(kept), F.lit(""))

    def transform(self, df: DataFrame, text_col: str = "tweet", tokens_col: str = "tokens",
                  out_text_col: str = "text") -> DataFrame:
        finished = df.withColumn(out_text_col, self.finished_text(F.col(text_col)))
        return finished.withColumn(tokens_col, T.split_tokens(F.col(out_text_col)))

    def __call__(self, df: DataFrame, **kwargs) -> DataFrame:
        return self.transform(df, **kwargs)


class JoiningPreprocessor(Preprocessor):
    """The same step for dictionaries of any size, which stay tables: stop words and parsed lemmas."""

    def __init__(self, stopwords: DataFrame, lemmas: DataFrame, stem_words: bool = True):
        self.dropped = dropped_words(stopwords)
        self.lemmas = lemma_changes(lemmas)
        self.stem_words = stem_words

    def transform(self, df: DataFrame, text_col: str = "tweet", tokens_col: str = "tokens",
                  out_text_col: str = "text") -> DataFrame:
        clean = T.clean_text(F.coalesce(F.col(text_col), F.lit("")), self.removals)
        rows = df.withColumn(tokens_col, T.split_tokens(T.normalized_string(clean)))
        words = rows.select(F.explode(tokens_col).alias("token")).distinct().join(self.dropped, "token", "left_anti")
        stems = words.select(F.col("token").alias("word"), (token_mapper()("token") if self.stem_words else F.col("token")).alias("token"))
        finished = stems.join(self.lemmas, "token", "left").select(
            F.col("word").alias("token"), F.coalesce("becomes", "token").alias("becomes"))
        rows = replace_tokens(rows, tokens_col, finished.unionByName(self.dropped))
        return rows.withColumn(out_text_col, T.join_tokens(F.col(tokens_col)))


class PreprocessTransformer(Transformer, HasInputCol, HasOutputCol):
    """The cleaning step as a ``pyspark.ml`` Transformer, for use inside ML pipelines.

    Adds ``outputCol`` (the final tokens) computed from ``inputCol``.
    """

    def __init__(self, preprocessor: Preprocessor, inputCol: str = "tweet", outputCol: str = "tokens"):
        super().__init__()
        self.preprocessor = preprocessor
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.preprocessor.transform(dataset, self.getInputCol(), self.getOutputCol(), "_finished").drop("_finished")
