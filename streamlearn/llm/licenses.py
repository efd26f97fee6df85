"""Licence texts and notices, found by a join on digests of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, spelling and
the copyright line. The canonical form drops those differences, so equal
digests mean the same licence. Whole texts are looked up, and so is each line
that speaks of a licence. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KNOWN = Path(__file__).parent / "known_licenses"
#: Many copies of a licence end here and leave out the advice on how to apply it.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

#: Spellings that mean the same in a licence, in lower case.
EQUIVALENT = [
    ("licence", "license"), ("sub-license", "sublicense"), ("sub license", "sublicense"), ("non-infringement", "noninfringement"),
    ("acknowledgement", "acknowledgment"), ("organisation", "organization"), ("merchantibility", "merchantability"),
    ("analogue", "analog"), ("favour", "favor"), ("fulfil ", "fulfill "), ("initialise", "initialize"), ("judgement", "judgment"),
    ("per cent", "percent"), ("owner", "holder"), ("https:", "http:"), ("&", " and "), ("(c)", "©"),
]

#: Lines, in lower case, that state whose copyright it is. A sentence that was wrapped before "copyright notice" or "(c) You must" is none:
#: a sign, year or placeholder has to follow, or else a name in a line that starts a paragraph.
STATEMENT = (
    r"(?m)^(?:[^\p{L}\n©]*(?:copyright[ \t:,]*(?:©|\(c\)|[<\[{]|\d{4})|©|\(c\)[ \t]*(?:copyright\b|[<\[{]|\d{4})|all rights reserved[^\p{L}\p{N}\n]*$)"
    r"|(?<![^\r\n]\r?\n)[^\p{L}\n]*copyright[ \t]+(?!and|notice|holder|owner|licen[cs]e|law)\p{L})[^\n]*$"
)


def canonical(text: Column) -> Column:
    """Lower-case words and numbers of a text, one space apart, without copyright statements and spelling variants."""
    text = F.regexp_replace(F.lower(text), STATEMENT, " ")
    for variant, usual in EQUIVALENT:
        text = F.replace(text, F.lit(variant), F.lit(usual))
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``digest`` and ``license`` (SPDX identifier) of the texts and notices that come with the library."""
    rows = [(path.stem, path.read_text()) for path in sorted(KNOWN.glob("*.txt"))]
    rows += [(license, text[:text.index(END_OF_TERMS) + len(END_OF_TERMS)]) for license, text in rows if END_OF_TERMS in text]
    rows += [tuple(line.split("\t")) for line in (KNOWN / "notices.tsv").read_text().splitlines()]
    texts = spark.createDataFrame(rows, "license string, text string")
    return texts.groupBy(digest(F.col("text")).alias("digest")).agg(F.min("license").alias("license"))


def scan_licenses(documents: DataFrame, known: DataFrame) -> DataFrame:
    """The licences in ``documents`` (``doc_id``, ``text``).

    Returns for each row its ``doc_id``, ``unit`` "text", the ``digest`` of the
    whole text and the ``license`` that it is, else null; and one more row with
    ``unit`` "line" for each line that is a known notice. A null text has a
    null digest. Repeated rows are each looked up, and other columns ignored.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: F.lower(line).rlike("licen[cs]e"))
    whole = F.array(F.struct(F.lit("text").alias("unit"), F.col("text").alias("part")))
    parts = F.concat(whole, F.coalesce(F.transform(lines, lambda line: F.struct(F.lit("line").alias("unit"), line.alias("part"))),
                                       F.array().cast("array<struct<unit:string,part:string>>")))
    units = documents.select("doc_id", F.inline(parts)).select("doc_id", "unit", digest(F.col("part")).alias("digest"))
    return units.join(known, "digest", "left").filter("unit = 'text' OR license IS NOT NULL").select("doc_id", "unit", "digest", "license")
