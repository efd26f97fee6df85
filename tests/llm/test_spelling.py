"""Spelling variants against a comparison of all pairs of words."""

from collections import Counter

import numpy as np
import pytest

from streamlearn.llm.spelling import count_words, letter_runs, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[start + (len(a) == len(b)):] == b[start + 1:]


def plain(counts, times):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(found, key=lambda x: (-counts[x], x), default=None) for w, found in near.items()}
    form = {w: x if x is not None and counts[x] >= times * counts[w] else None for w, x in best.items()}

    def root(word):
        while form[word] is not None:
            word = form[word]
        return word
    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_variants_equal_all_pairs(spark):
    # Made-up words of two letters, so that many are one edit apart and repeated letters allow several readings of an edit.
    random = np.random.default_rng(5)
    words = {"".join(random.choice(["a", "b"], random.integers(1, 9))) for _ in range(250)} | {"é" * 6, "é" * 5, "e" + "é" * 5, "x" * 3000, "x" * 2999}
    counts = {w: int(2 ** random.integers(0, 8)) for w in words}
    rows = spark.createDataFrame([(w, n, "extra") for w, n in counts.items()] + [(None, 3, "extra")], "word string, n long, root string")
    found = spelling_variants(rows).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == plain(counts, 2)
    assert len(found) == len(counts)


def test_words_of_texts(spark):
    texts = spark.createDataFrame([("ÄRGER ärger Ärger, HOUSES-houses houses'",), (None,), ("",), ("1 2 İstanbul",)], "text string")
    words = texts.select(letter_runs(texts.text).alias("runs")).selectExpr("explode(runs) AS word")
    assert Counter(r.word for r in words.collect()) == Counter(["Ärger", "ärger", "Ärger", "houses", "houses", "houses", "stanbul"])
    assert [(r.word, r.n) for r in count_words(words).collect()] == [("houses", 3)]


def test_empty_table_and_circles(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling_variants(empty).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(empty, times=1)
