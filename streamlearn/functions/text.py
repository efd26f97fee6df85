"""Column expressions for cleaning message text.

Every function takes and returns a :class:`pyspark.sql.Column`, so the
cleaning steps compose inside one projection and stay in Spark's generated
code. The patterns are parameters with the defaults the cleaning step uses.

Whitespace is spelled out as space, tab, line feed, carriage return, form
feed and vertical tab: Java's ``\\s`` happens to match exactly these, but
other engines differ on the vertical tab, so the class is written out.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters that separate words.
WHITESPACE = " \\t\\n\\r\\f\\x0B"

# Links: 'http' and everything up to the next whitespace character.
URL_PATTERN = "http[^" + WHITESPACE + "]*"
# ASCII letters, digits and underscore; everything else is punctuation for the
# tokenizer. Spelled out as ranges, the class takes Spark about ten times as long.
WORD_CHARS = "\\w"
# Mentions: '@' and a run of ASCII word characters (also inside e-mail-like strings).
MENTION_PATTERN = "@" + WORD_CHARS + "+"
# Literal markers deleted in this order: hash sign, retweet marker, colon.
MARKERS = ("#", "RT", ":")
# A token: a word span that starts and ends with a word character, or one
# punctuation character on its own.
TOKEN_PATTERN = "[" + WORD_CHARS + "](?:[^ ]*[" + WORD_CHARS + "])?|[^ " + WORD_CHARS + "]"
# Words counted by the hashing and counting vectorizers: runs of two or more
# Unicode letters, digits or underscores.
VECTORIZER_WORD_PATTERN = "[\\p{L}\\p{N}_]{2,}"


def strip_urls(text: Column, pattern: str = URL_PATTERN) -> Column:
    """Delete every link (``http`` up to the next whitespace)."""
    return F.regexp_replace(text, pattern, "")


def strip_mentions(text: Column, pattern: str = MENTION_PATTERN) -> Column:
    """Delete every ``@name``; a lone ``@`` stays."""
    return F.regexp_replace(text, pattern, "")


def strip_markers(text: Column, markers: Iterable[str] = MARKERS) -> Column:
    """Delete each literal marker in turn; later markers see earlier deletions."""
    for marker in markers:
        text = F.replace(text, F.lit(marker), F.lit(""))
    return text


def hashtags(text: Column) -> Column:
    """Distinct hashtags of a message outside its links, in lower case and without ``#``."""
    return F.array_distinct(F.transform(F.regexp_extract_all(strip_urls(text), F.lit("#(" + WORD_CHARS + "+)"), F.lit(1)), F.lower))


def shrink_whitespace(text: Column) -> Column:
    """Collapse whitespace runs to one space and trim both ends."""
    return F.trim(F.regexp_replace(text, "[" + WHITESPACE + "]+", " "))


#: What is removed from raw text, in this order.
REMOVALS = (strip_urls, strip_mentions, strip_markers)


def clean_text(text: Column, removals: Iterable[Callable[[Column], Column]] = REMOVALS) -> Column:
    """Links, mentions and markers removed, whitespace shrunk, in that order."""
    for remove in removals:
        text = remove(text)
    return shrink_whitespace(text)


def tokenize(text: Column) -> Column:
    """Split space-separated pieces into a word span and single punctuation tokens.

    Leading and trailing punctuation of a piece become tokens of one
    character each; the span from the first to the last word character stays
    whole (``well-known``). Null or blank text gives an empty array.
    """
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def normalize_tokens(tokens: Column) -> Column:
    """Delete non-word characters from each token, lower-case, drop empty tokens."""
    stripped = F.transform(tokens, lambda t: F.lower(F.regexp_replace(t, "[^" + WORD_CHARS + "]", "")))
    return F.filter(stripped, lambda t: t != "")


def normalized_string(clean: Column) -> Column:
    """Normalized tokens of already cleaned text, as one space-separated string.

    A space-separated piece yields at most one normalized token: its
    punctuation tokens are emptied and dropped, and its word span loses its
    punctuation. So deleting every character that is neither a word
    character nor a space, then lower-casing, gives the same tokens as
    :func:`tokenize` followed by :func:`normalize_tokens`, without arrays.
    """
    kept = F.regexp_replace(clean, "[^" + WORD_CHARS + " ]", "")
    return F.lower(F.trim(F.regexp_replace(kept, " +", " ")))


def _alternation(words: list[str]) -> str:
    """A regex matching exactly one of ``words``, grouped by first character.

    Grouping lets the regex engine skip every word whose first character
    differs, instead of trying each alternative in turn.
    """
    groups: dict[str, list[str]] = {}
    for w in words:
        groups.setdefault(w[0], []).append(w[1:])
    parts = []
    for first in sorted(groups):
        rests = sorted(groups[first], key=lambda r: (-len(r), r))
        if rests == [""]:
            parts.append(re.escape(first))
        else:
            inner = "|".join(re.escape(r) for r in rests if r)
            optional = "?" if "" in rests else ""
            parts.append(re.escape(first) + "(?:" + inner + ")" + optional)
    return "(?:" + "|".join(parts) + ")"


def stopword_pattern(words: Iterable[str]) -> str | None:
    """A regular expression matching one space-led stop word in a token string."""
    cleaned = sorted({w.strip().lower() for w in words if w is not None and w.strip()})
    if not cleaned:
        return None
    return " " + _alternation(cleaned) + "(?= )"


def remove_stopwords_string(tokens_string: Column, words: Iterable[str]) -> Column:
    """Drop stop words from a space-separated token string, keeping order and repeats."""
    pattern = stopword_pattern(words)
    if pattern is None:
        return tokens_string
    padded = F.concat(F.lit(" "), tokens_string, F.lit(" "))
    return F.trim(F.regexp_replace(padded, pattern, ""))


def remove_stopwords(tokens: Column, words: Iterable[str]) -> Column:
    """Drop array elements equal to a stop word (stop words trimmed and lower-cased)."""
    stop = sorted({w.strip().lower() for w in words if w is not None and w.strip()})
    if not stop:
        return tokens
    stop_array = F.array(*[F.lit(w) for w in stop])
    return F.filter(tokens, lambda t: ~F.array_contains(stop_array, t))


def split_tokens(tokens_string: Column) -> Column:
    """Space-separated tokens to an array; the empty string gives an empty array."""
    return F.when(F.coalesce(tokens_string, F.lit("")) == "", F.array().cast("array<string>")) \
        .otherwise(F.split(tokens_string, " "))


def join_tokens(tokens: Column) -> Column:
    """Tokens joined by single spaces; an empty array gives ''."""
    return F.array_join(F.coalesce(tokens, F.array().cast("array<string>")), " ")


def vectorizer_words(text: Column) -> Column:
    """Words counted by the vectorizers: Unicode word runs of two or more characters."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(VECTORIZER_WORD_PATTERN), 0),
                      F.array().cast("array<string>"))
