import time

from pyspark.sql import functions as F

from streamlearn.functions import text as T

# Made-up messages for the test, with the markers the cleaning step handles.
EXAMPLES = [
    ("RT @bob: loving #Spark http://t.co/x1", ["loving", "spark"]),
    ("PARTY at 10:30", ["pay", "at", "1030"]),
    ("R#T ok", ["ok"]),
    ("@http://x.y z", ["z"]),
    ("mail me@example.com", ["mail", "mecom"]),
    ("I don't like it", ["i", "dont", "like", "it"]),
    ("café déjà", ["caf", "dj"]),
    ("well-known a_b 42 x", ["wellknown", "a_b", "42", "x"]),
    ("@only http://a.b", []),
    ("  tabs\tand\x0bvertical\ntabs  ", ["tabs", "and", "vertical", "tabs"]),
    ("(yes) ... !!", ["yes"]),
    (None, []),
]


def test_clean_and_normalize(spark):
    df = spark.createDataFrame([(t,) for t, _ in EXAMPLES], "tweet string")
    clean = T.clean_text(F.coalesce(F.col("tweet"), F.lit("")))
    fused = T.split_tokens(T.normalized_string(clean))
    staged = T.normalize_tokens(T.tokenize(clean))
    rows = df.select(fused.alias("fused"), staged.alias("staged")).collect()
    for (text, expected), row in zip(EXAMPLES, rows):
        assert row.fused == expected, text
        assert row.staged == expected, text


def test_tokenize_pieces(spark):
    df = spark.createDataFrame([("(yes) café ... well-known",)], "t string")
    assert df.select(T.tokenize(F.col("t"))).first()[0] == ["(", "yes", ")", "caf", "é", ".", ".", ".", "well-known"]


def test_stopwords_keep_order_and_repeats(spark):
    df = spark.createDataFrame([("the cat and the dont not cat",)], "t string")
    words = ["The", " and", "not", "don't", "", "the"]
    out = df.select(T.remove_stopwords_string(F.col("t"), words).alias("s"),
                    T.remove_stopwords(F.split("t", " "), words).alias("a")).first()
    assert out.s == "cat dont cat"
    assert out.a == ["cat", "dont", "cat"]


def test_strip_markers_order(spark):
    df = spark.createDataFrame([("R#T ok: PARTY rt Rt",)], "t string")
    assert df.select(T.strip_markers(F.col("t"))).first()[0] == " ok PAY rt Rt"


def test_preprocess_transformer(spark):
    from streamlearn.operators.preprocess import Preprocessor, PreprocessTransformer
    # Made-up messages for the test.
    df = spark.createDataFrame([("RT @bob: loving the #Spark movies",), (None,)], "tweet string")
    step = PreprocessTransformer(Preprocessor(["the"], {"movi": "film"}))
    out = [r.tokens for r in step.transform(df).collect()]
    assert out == [["love", "spark", "film"], []]


def test_large_dictionaries_give_the_same_tokens(spark, small, monkeypatch):
    from streamlearn.plans import corpus
    from streamlearn.sources import dictionaries

    jobs = (corpus.preprocess, corpus.remove_stopwords, corpus.lemmatize_corpus)
    tokens = lambda job: sorted((r.tweet_id, r.tokens) for r in job(spark, small).select("tweet_id", "tokens").collect())
    sent = [tokens(job) for job in jobs]
    monkeypatch.setattr(dictionaries, "MAX_STOPWORDS", 1)
    monkeypatch.setattr(dictionaries, "MAX_LEMMA_FORMS", 1)
    assert [tokens(job) for job in jobs] == sent


def test_term_counts(spark):
    from streamlearn.plans.corpus import term_counts

    rows = spark.createDataFrame([(["b", "a", "b", "c", "b"],), ([],), (["x"],)], "words array<string>")
    assert [r[0] for r in rows.select(term_counts(F.col("words"))).collect()] == [{"a": 1, "b": 3, "c": 1}, {}, {"x": 1}]


def test_deleting_punctuation_takes_no_longer_than_other_patterns(spark):
    # Made-up messages for the test.
    words = F.concat_ws(" ", *[F.hex(F.xxhash64("id", F.lit(i))) for i in range(8)])
    rows = spark.range(100_000).select(F.concat(words, F.lit(" - end!")).alias("text")).cache()
    rows.count()

    def seconds(column):
        taken = []
        for _ in range(3):
            start = time.perf_counter()
            rows.select(column).write.format("noop").mode("overwrite").save()
            taken.append(time.perf_counter() - start)
        return min(taken)

    spelled_out = F.regexp_replace("text", "[^A-Za-z0-9_ ]", "")
    assert seconds(F.regexp_replace("text", "[^" + T.WORD_CHARS + " ]", "")) < 0.6 * seconds(spelled_out)
    rows.unpersist()
