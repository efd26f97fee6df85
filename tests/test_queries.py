import os

import duckdb
import pytest
from pyspark.sql import functions as F
from streamlearn.plans import classify, corpus, oracle
from streamlearn.sources.tables import table_path

QUERIES = {
    "labelled_records": corpus.labelled_records,
    "assign_batches": corpus.assign_batches,
    "strip_urls": corpus.strip_urls,
    "strip_mentions": corpus.strip_mentions,
    "strip_markers": corpus.strip_markers,
    "shrink_whitespace": corpus.shrink_whitespace,
    "read_lemmas": corpus.read_lemma_table,
    "tokenize": corpus.tokenize,
    "normalize_tokens": corpus.normalize_tokens,
    "remove_stopwords": corpus.remove_stopwords,
}


def _is_list_column(series):
    values = series.dropna()
    return series.dtype == object and len(values) > 0 and not isinstance(values.iloc[0], str)


def _canonical(df, cols):
    out = df[cols].copy()
    for c in cols:
        if _is_list_column(out[c]):
            out[c] = out[c].map(lambda v: None if v is None else tuple(v))
        elif out[c].dtype.kind in "iu" or str(out[c].dtype) in ("Int64", "Int32"):
            out[c] = out[c].astype("Int64")
        elif out[c].dtype.kind == "f":
            values = out[c].dropna()
            if len(values) and (values == values.round()).all() and c in ("batch_size", "batch_no", "rank"):
                out[c] = out[c].astype("Int64")
            else:
                out[c] = out[c].round(9)
    out = out.astype(str).replace({"<NA>": "None", "nan": "None", "NaT": "None"})
    return out.sort_values(cols).reset_index(drop=True)


def _duck(folder, sql):
    con = duckdb.connect()
    for name in ("tweets", "lemmas", "stopwords", "metric_logs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con.execute(sql).fetch_df()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_dir, name):
    for sf in ("sf0.001", "sf0.01", "odd"):
        folder = os.path.join(data_dir, sf)
        ours = QUERIES[name](spark, folder).toPandas()
        ref = _duck(folder, oracle.sql_for(name))
        cols = list(ours.columns)
        assert cols == list(ref.columns)
        a = _canonical(ours, cols)
        b = _canonical(ref, cols)
        assert a.equals(b), name


def test_batches_are_full_and_gapless(spark, data_dir):
    df = corpus.assign_batches(spark, os.path.join(data_dir, "odd"), size=7)
    sizes = {r.batch_no: r["count"] for r in df.groupBy("batch_no").count().collect()}
    last = max(sizes)
    assert sorted(sizes) == list(range(last + 1))
    assert all(n == 7 for b, n in sizes.items() if b != last)
    assert df.select(F.countDistinct("row_no")).first()[0] == df.count()


def test_nb_accuracy_batches_pool_to_overall(spark, small):
    per_batch = classify.accuracy(spark, small).toPandas()
    pooled = classify.nb_predict(spark, small).toPandas()
    weighted = (per_batch.accuracy * per_batch.n).sum() / per_batch.n.sum()
    assert abs(weighted - (pooled.label == pooled.prediction).mean()) < 1e-12
    alpha = classify.nb_alpha_holdout(spark, small).toPandas().set_index("alpha")
    assert abs(alpha.loc[1, "accuracy"] - (pooled.label == pooled.prediction).mean()) < 1e-12


def test_preprocess_equals_stage_by_stage(spark, small):
    fused = corpus.preprocess(spark, small).select("tweet_id", "tokens").toPandas()
    staged = corpus.finish_tokens(spark, small).select("tweet_id", "tokens").toPandas()

    def key(df):
        return sorted((r.tweet_id, tuple(r.tokens)) for r in df.itertuples())

    assert key(fused) == key(staged)


def test_numbering_splits_a_heavily_repeated_key(spark):
    from streamlearn.operators.batching import number_rows_counted
    # Made-up rows for the test: one message repeated 3,000 times among 500 others.
    rows = [(7, 4, "same text")] * 3000 + [(i, 0, f"t{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "tweet_id long, sentiment int, tweet string").repartition(5)
    numbered, total = number_rows_counted(df, [F.col("tweet_id"), F.col("sentiment"), F.col("tweet")], 8)
    got = numbered.toPandas().sort_values("row_no")
    assert total == 3500 and list(got.row_no) == list(range(1, 3501))
    assert list(got.tweet_id[:7]) == list(range(7))
    assert (got.tweet_id.iloc[7:3007] == 7).all()


def _values(rows):
    return sorted((r.run_id, r.phase, r.batch_size, r.batch_no, r.model_id, r.metric, r.value)
                  for r in rows.where("value IS NOT NULL AND batch_no IS NOT NULL")
                  .withColumn("batch_size", F.coalesce("batch_size", F.lit(-1))).collect())
