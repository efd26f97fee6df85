from streamlearn.sources.envelope import decode_envelopes


def test_decode_envelopes(spark):
    # Made-up payloads for the test: shuffled keys, typed and mistyped fields, junk lines.
    value = ('{"10": {"sentiment": 4, "tweet": "caf\\u00e9 x"}, "2": {"sentiment": " 0 ", "tweet": 5}, "k": 7}\n\n'
             '{bad\n{}\n{"a": {"sentiment": 4.0, "tweet": "ok", "lang": "en"}}\n{"z": {"sentiment": "4"}} tail')
    df = spark.createDataFrame([(1, "train", value), (2, "train", None)], "line_id long, stream string, value string")
    records, rejects = decode_envelopes(df, ["line_id", "stream"])
    got = sorted((r.line_index, r.position, r.record_key, r.sentiment, r.tweet) for r in records.collect())
    assert got == [(0, 0, "10", 4, "café x"), (0, 1, "2", 0, None), (4, 0, "a", None, "ok")]
    bad = sorted((r.line_index, r.text) for r in rejects.collect())
    assert [b[0] for b in bad] == [2, 5]


def test_only_a_whole_json_object_is_an_envelope(spark):
    # Made-up broken lines for the test, each but the last two a reject.
    record = '{"0": {"sentiment": 4, "tweet": "x"}}'
    lines = [record + "]", record + "}", record + "] junk", record + record, "{'0': {'sentiment': 4}}", '{"0": {"sentiment": NaN}}',
             '{"0": {"sentiment": 4, "sentiment": 0}}', "[1]", '{"0": "{}", "1": {"sentiment": 0}}', record]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    records, rejects = decode_envelopes(df, ["line_id"])
    assert sorted(r.line_id for r in rejects.collect()) == list(range(8))
    assert sorted((r.line_id, r.record_key, r.sentiment) for r in records.collect()) == [(8, "1", 0), (9, "0", 4)]
