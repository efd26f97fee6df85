"""Cross-validation and the comparison of cleaning steps, against models counted plainly."""

import pytest

from streamlearn.operators.bayes import  nb_predict
from streamlearn.operators.preprocess import Preprocessor
from streamlearn.plans.corpus import Corpus

D = 1 << 12


def test_left_out_steps_leave_their_mark(spark, small):
    # A made-up message for the test.
    stopwords = spark.createDataFrame([("the",)], "word string")
    lemmas = spark.createDataFrame([(1, "good -> better")], "line_no long, line string")
    message = spark.createDataFrame([("@Bob #Rain the better talks http://x.y",)], "tweet string")
    clean = lambda pre: pre.transform(message).first().text
    assert clean(Preprocessor.from_tables(stopwords, lemmas)) == "rain good talk"
    expected = {"strip_urls": "rain good talk httpxy", "strip_mentions": "bob rain good talk", "strip_markers": "rain good talk",
                "remove_stopwords": "rain the good talk", "stem_corpus": "rain good talks", "lemmatize_corpus": "rain better talk"}
    assert {step: clean(Preprocessor.without(step, stopwords, lemmas)) for step in expected} == expected
    with pytest.raises(ValueError, match="no cleaning step"):
        Preprocessor.without("tokenize", stopwords, lemmas)
