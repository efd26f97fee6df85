"""The text dictionaries the cleaning step reads: stop words and lemmas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlearn.functions.text import WHITESPACE
from streamlearn.sources.tables import collect_small

# Up to these sizes a dictionary is sent to every task; a larger one stays a
# table and is joined with the corpus's words.
MAX_STOPWORDS = 100_000
MAX_LEMMA_FORMS = 2_000_000

_EDGE_SPACE = "^[" + WHITESPACE + "]+|[" + WHITESPACE + "]+$"


def _trim_space(c):
    return F.regexp_replace(c, _EDGE_SPACE, "")


def stopword_table(stopwords: DataFrame, column: str = "word") -> DataFrame:
    """Distinct stop words: trimmed, lower-cased, empty entries dropped."""
    word = F.lower(_trim_space(F.col(column)))
    return stopwords.select(word.alias("word")).where(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def stopword_list(stopwords: DataFrame, column: str = "word") -> list[str] | None:
    """The stop words in order, or None if there are too many to send to every task."""
    rows = collect_small(stopword_table(stopwords, column), MAX_STOPWORDS)
    return None if rows is None else sorted(r.word for r in rows)


def read_lemmas(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse ``lemma -> form<TAB>form...`` lines into one (form, lemma) row per distinct form.

    Lines without ``->`` and lines with an empty lemma are ignored. A form
    listed under several lemmas takes the smallest lemma in code-point order.
    Case is kept as written.
    """
    line = F.col(column)
    arrow = F.instr(line, "->")
    lemma = _trim_space(F.substring_index(line, "->", 1))
    forms_text = F.expr(f"substr(`{column}`, instr(`{column}`, '->') + 2)")
    parsed = (
        lines.where(line.isNotNull() & (arrow > 0))
        .select(lemma.alias("lemma"), F.explode(F.split(forms_text, "\t")).alias("form"))
        .select(F.col("lemma"), _trim_space(F.col("form")).alias("form"))
        .where((F.col("lemma") != "") & (F.col("form") != ""))
    )
    return parsed.groupBy("form").agg(F.min("lemma").alias("lemma"))


def lemma_dict(lemmas: DataFrame) -> dict[str, str] | None:
    """The parsed dictionary as a Python dict for lookups inside tasks, or None if it is too large for that."""
    rows = collect_small(lemmas.select("form", "lemma"), MAX_LEMMA_FORMS)
    return None if rows is None else {r.form: r.lemma for r in rows}
