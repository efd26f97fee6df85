"""Spelling variants: words one edit apart, each with the more frequent word that it is likely a form of.

Near words are found with asymmetric chunks. The shorter word of a pair is
cut at a gap of two code points into two disjoint chunks, what stands before
and what stands after it. One edit falls into some gap and leaves both chunks
of that cut intact, so the other word has them as grams at a position shifted
by one at most. The shorter word thus posts the chunks of each gap, the other
one all its grams of those places, and both meet in an equality join. With
short gaps few words share their chunks, however large the vocabulary is: a
group holds at most the fillings of one gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlearn.llm.storage import saved

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Runs of Latin letters.
RUNS = "[A-Za-zÀ-ÿ]+"
#: Code points left out between the two chunks.
GAP = 2


def letter_runs(text: Column) -> Column:
    """All maximal runs of Latin letters of a text, A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, UPPER.lower()), F.lit(RUNS), F.lit(0))


def count_words(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n`` for the words (a row for each occurrence) that are long and frequent enough."""
    counts = words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= least_count)


def near_words(counts: DataFrame) -> DataFrame:
    """Pairs (``a``, ``a_n``, ``b``, ``b_n``) of words that one inserted, deleted or replaced code point turns into each other.

    Each pair comes once, the shorter word first, of equally long ones the
    smaller. ``counts`` has each ``word`` once.
    """
    length = F.length("word")
    gaps = lambda size: F.explode(F.sequence(F.lit(0), size - 1, F.lit(GAP)))

    def posted(rows: DataFrame, longer: int) -> DataFrame:
        """Chunks around each gap of a word that is ``longer`` code points shorter than the given one."""
        rows = rows.filter(length > longer).select("word", "n", gaps(length - longer).alias("gap"))
        before, after = F.substring("word", F.lit(1), F.col("gap")), F.expr(f"substring(word, gap + {GAP + longer + 1})")
        return rows.select(F.xxhash64(length - longer, "gap", before, F.lit(" "), after).alias("key"), "word", "n", "gap", F.lit(longer).alias("longer"))

    own = posted(counts, 0)
    side = lambda rows, name: rows.select("key", F.col("word").alias(name), F.col("n").alias(f"{name}_n"), *(["gap", "longer"] if name == "b" else []))
    met = side(own, "a").join(side(own.union(posted(counts, 1)), "b"), "key")
    # an insertion next to an equal letter fits several gaps: the first one counts
    first = (F.col("gap") == 0) | F.expr("substring(a, gap + 1) <> substring(b, gap + 2)")
    near = F.when(F.col("longer") == 0, F.col("a") < F.col("b")).otherwise(first) & (F.levenshtein("a", "b", 1) == 1)
    return met.filter(near).select("a", "a_n", "b", "b_n")


def spelling_variants(counts: DataFrame, times: int = 2) -> DataFrame:
    """For each ``word`` of ``counts`` (``word``, ``n``) its ``form``, ``root``, ``n_near`` and ``form_n``.

    The form is the most frequent near word (of equally frequent ones the
    smallest), if it occurs at least ``times`` times as often, else null.
    Following forms leads to the root, which is the word itself without a
    form. ``times`` has to be over 1, so that forms never run in a circle.
    Null words are left out; an empty table gives an empty result.
    """
    if times <= 1:
        raise ValueError("times has to be over 1")
    counts = saved(counts.filter("word IS NOT NULL").select("word", F.col("n").cast("long").alias("n")), "word-counts")
    pairs = near_words(counts)
    both = pairs.union(pairs.select("b", "b_n", "a", "a_n")).toDF("word", "own", "near", "n")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("rank"), "near")).alias("best"))
    found = counts.join(best, "word", "left")
    enough = -F.col("best.rank") >= times * F.col("n")
    found = saved(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.near")).alias("form"),
                               F.when(enough, -F.col("best.rank")).alias("form_n")), "forms")
    roots = _roots(found.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` that its chain of forms ends in; each step doubles the length of chain covered."""
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = saved(forms.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        forms = step.drop("moved")
        if step.filter("moved").isEmpty():
            return forms
