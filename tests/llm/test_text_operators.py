"""Operators on texts, against plain Python versions on small tables with odd rows."""

import math
import os
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamlearn.llm import language, licenses, mixing, near_dedup, ngram_lm, packing, quality, sharding, tokens

#: Made-up texts: null, empty, blank, no letters, very long, repeated, nearly repeated, mixed case, a repeated id.
LONG = " ".join(f"word{i % 900} and{i % 7}" for i in range(12_000))
BASE = " ".join(f"w{i}" for i in range(60))
ROWS = [
    (1, None, "en"), (2, "", "en"), (3, " \t\n", None), (4, "12 34 !!", "en"), (5, LONG, "en"), (6, LONG + " end", "de"),
    (7, BASE, "en"), (8, BASE.upper(), "en"), (9, BASE + " more", None), (10, "one two", "en"), (11, "One  two", "de"),
    (12, "the cat sat on the mat", "en"), (12, "the cat sat on the mat", "en"), (None, BASE, "en"), (13, "für das Haus über dem Fluß", "de"),
]
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def documents(spark):
    """With extra columns whose names the operators also use."""
    return spark.createDataFrame(ROWS, SCHEMA).withColumns({"score": F.lit("x"), "set_id": F.lit(1), "length": F.lit(0)})


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def shingles(text, n):
    found = words(text)
    return {tuple(found[i:i + n]) for i in range(len(found) - n + 1)} or ({tuple(found)} if found else set())


def test_match_threshold_hardly_misses():
    for share in (0.8, 0.85):
        needed = near_dedup.needed_matches(32, share)
        below = lambda n: sum(math.comb(32, k) * share ** k * (1 - share) ** (32 - k) for k in range(n))
        assert below(needed) < near_dedup.MISS <= below(needed + 1)


@pytest.mark.parametrize("block_sets", [1024, 20])
def test_near_duplicates_equal_all_pairs(spark, documents, empty, monkeypatch, block_sets):
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", block_sets)
    # Made-up copies: a large group around one text, each with some words changed, so that many are just over or under the threshold.
    random = np.random.default_rng(3)
    base = [f"b{i}" for i in range(150)]
    copies = []
    for i in range(120):
        text = list(base)
        for at in random.choice(150, random.integers(0, 9), replace=False):
            text[at] = f"x{i}-{at}"
        copies.append((1000 + i, " ".join(text), "en"))
    # Sets of 40 and 34 shingles: exactly 85 per cent alike, and one shingle less.
    edge = [f"e{i}" for i in range(42)]
    copies += [(2000, " ".join(edge), "en"), (2001, " ".join(edge[:36]), "en"), (2002, " ".join(f"f{i}" for i in range(42)), "en"),
               (2003, " ".join(f"f{i}" for i in range(35)), "en")]
    rows = [r for r in ROWS if r[0] is not None] + copies
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 85).collect()
    sets = {i: shingles(text, 3) for i, text, _ in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * common >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    unknown = [r for r in near_dedup.near_duplicates(documents).collect() if r.doc_id is None]
    assert [(r.component_id, r.kept) for r in unknown] == [(None, True)]
    assert near_dedup.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("order, shard_bytes", [(2, 1 << 20), (3, 200), (4, 1000)])
def test_language_model_equals_formula(spark, documents, empty, monkeypatch, order, shard_bytes):
    monkeypatch.setattr(ngram_lm, "SHARD_BYTES", shard_bytes)
    texts = [" ".join(f"v{(i * i + j * j * j) % 17}" for j in range(i % 9 + 3)) for i in range(80)] + [r[1] for r in ROWS[:4]]
    model = ngram_lm.train(spark.createDataFrame([(t,) for t in texts], "text string"), order=order)
    padded = lambda text: [None] * (order - 1) + [*words(text), None]
    known = Counter(w for text in texts for w in padded(text)[order - 1:])
    # for each length, what an n-gram counts: occurrences of the longest, distinct words before a shorter one
    counts = {order: Counter(tuple(line[i:i + order]) for line in map(padded, texts) for i in range(len(line) - order + 1))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
        if n > 1:  # the context of first words, also where no text is empty
            counts[n].setdefault((None,) * n, 0)
    steps = {n: ngram_lm.discounts(np.array([sum(c == k for c in counts[n].values()) for k in range(1, 5)])) for n in counts}
    totals, left = Counter(), Counter()
    for n in counts:
        for gram, c in counts[n].items():
            totals[gram[:-1]] += c
            left[gram[:-1]] += steps[n][min(c, 3)]

    def chance(gram):
        if not gram:
            return 1 / (len(known) + 1)
        c, total = counts[len(gram)][gram], totals[gram[:-1]]
        if not total:
            return chance(gram[1:])
        return (c - steps[len(gram)][min(c, 3)] + left[gram[:-1]] * chance(gram[1:])) / total

    assert sum(chance((None, "v1", "v2")[-order + 1:] + (w,)) for w in [*known, "unseen"]) == pytest.approx(1)
    total = sum(known.values())
    for row in ngram_lm.score(documents.select("doc_id", "text"), model).withColumnRenamed("score", "log_probability").join(documents.distinct(), "doc_id").collect():
        line = padded(row.text)
        ends = range(order, len(line) + 1)
        assert (row.n_tokens, row.train_tokens, row.n_known) == (len(ends), total, sum(known[line[i - 1]] > 0 for i in ends))
        assert row["base_score"] == pytest.approx(sum(math.log10((known[line[i - 1]] + 1) / (total + len(known) + 1)) for i in ends))
        assert row.log_probability == pytest.approx(sum(math.log10(chance(tuple(line[i - order:i]))) for i in ends), rel=1e-5)
    assert ngram_lm.score(empty, ngram_lm.train(empty, order=order)).count() == 0


def test_packing_is_gapless_and_keeps_every_token(spark, documents, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, capacity = Tokenizer.from_file(path), 512
    pieces = tokens.token_pieces(documents, path, capacity)
    packed = packing.pack(pieces, capacity).collect()
    wanted = Counter()
    for doc_id, text, _ in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        wanted.update((doc_id, at // capacity, at, zlib.crc32(np.array(ids[at:at + capacity], "<u4").tobytes())) for at in range(0, len(ids), capacity))
    assert Counter((r.doc_id, r.piece, r.start, zlib.crc32(r.ids)) for r in packed) == wanted
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= capacity
    assert len(sequences) <= 1 + sum(r.length for r in packed) / capacity
    assert packing.pack(tokens.token_pieces(empty, path, capacity), capacity).count() == 0


def test_pipeline_returns_the_packed_ids(spark, documents):
    packed = corpus_pipeline.pack_sequences(spark, documents, "").collect()
    pieces = tokens.token_pieces(documents, corpus_pipeline.tokenizer_file(), corpus_pipeline.CAPACITY).collect()
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in packed) == Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in pieces)
    assert all(len(r.ids) == 4 * r.length and r.offset + r.length <= corpus_pipeline.CAPACITY for r in packed)


def test_crossover_keeps_every_piece_within_capacity():
    random = np.random.default_rng(5)
    lengths = random.integers(1, 70, 300)
    parents = []
    for _ in range(2):
        bins = np.empty(300, np.int64)
        packing.best_fit(lengths, random.permutation(300), bins, [], 100)
        parents.append(bins)
    child = packing.cross(lengths, *parents, 100, random)
    assert child.min() == 0 and np.bincount(child, lengths).max() <= 100 and (np.bincount(child) > 0).all()


def test_quality_learns_and_scores_every_row(spark, documents, empty):
    # Made-up junk: shouted words between symbols.
    texts = [(i, " ".join(f"plain{(i * j) % 50} text" for j in range(20)) if i % 2 else "BUY!! NOW!! " * (5 + i % 7), i % 2) for i in range(200)]
    table = spark.createDataFrame(texts, "doc_id long, text string, label int")
    model = quality.fit(table.drop("label"), table.filter("doc_id % 5 > 0").select("doc_id", "label"))
    held = quality.with_statistics(table).filter("doc_id % 5 = 0").select("label", model.score().alias("found")).collect()
    assert all((r.found >= 0.5) == (r.label == 1) for r in held)
    odd = quality.with_statistics(documents).select("doc_id", model.score().alias("found")).collect()
    assert len(odd) == len(ROWS) and all(0 <= r.found <= 1 for r in odd)
    none = quality.fit(documents, spark.createDataFrame([], "doc_id long, label int"))
    assert quality.with_statistics(documents).select(none.score()).first()[0] == 0.5
    assert quality.with_statistics(empty).count() == 0


def test_languages_of_mixed_texts(spark, documents, empty):
    # Made-up words of two languages and one in another script.
    english, german, greek = "the house and the river with this", "das haus und der fluss mit dieser", "το σπίτι και το ποτάμι"
    train = spark.createDataFrame([(i, [english, german, greek][i % 3], ["en", "de", "el"][i % 3]) for i in range(60)], SCHEMA)
    model = language.fit(train)
    mixed = f"{english} {english}. {greek}, {german}"
    rows = spark.createDataFrame([(1, mixed, ""), (2, german.upper(), ""), (3, "ποτάμι", "")], SCHEMA)
    found = {r.doc_id: r for r in language.label_languages(rows, model).collect()}
    assert [s.lang for s in found[1].spans] == ["en", "el", "de"] and mixed[found[1].spans[1].start:found[1].spans[1].end] == greek
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["en", "de", "el"]
    odd = language.label_languages(documents, model).collect()
    assert len(odd) == len(ROWS) and {r.doc_id for r in odd if r.lang_pred == "und"} == {1, 2, 3, 4}
    nothing = language.fit(empty)
    assert {r.lang_pred for r in language.label_languages(documents, nothing).collect()} == {"und"}


def test_texts_without_letters_have_no_language():
    # Made-up texts: a heart and a keycap, each with an invisible variation selector, lone marks, and marks that belong to letters.
    model = language.LanguageModel(["xx"], np.zeros((language.BUCKETS, 1), np.float32), np.zeros((language.SCRIPT_COUNT, 1), np.float32))
    found, share, spans = language.label_texts(["\u2764\ufe0f", "1\ufe0f\u20e3", "\u0301 \u0301", None, "", "e\u0301 \u2764\ufe0f"], model, 1.0)
    assert found.tolist() == [1, 1, 1, 1, 1, 0]
    assert share.tolist() == [0, 0, 0, 0, 0, 1]
    assert [x.tolist() for x in spans] == [[0, 0, 0, 0, 0, 0, 1], [0], [2], [0]]


def test_pipeline_keeps_columns_of_any_name(spark, tmp_path):
    # Made-up documents in two languages, junk, copies, and extra columns named like those that the stages add.
    prose = {"en": "the house and the garden of my friend are near the river with some old trees", "de": "das haus und der garten liegen nahe am fluss mit alten bäumen hinter dem wald"}
    rows = [(i, " ".join(f"{w}{'aeiou'[(i * k) % 5] if k % 4 == i % 4 else ''}" for k, w in enumerate(prose[lang].split() * 4)), lang)
            for i in range(60) for lang in [("en", "de")[i % 2]]]
    rows += [(100, rows[3][1], "de"), (101, rows[3][1] + " ende", "de"), (102, None, "en"), (103, "", None)] + [(200 + i, "$$ 9 9 9 ## 1" * 5, "en") for i in range(20)]
    extra = {c: F.lit("mine") for c in ("statistics", "score", "body", "copies", "text_key", "row", "kept", "offset", "set_id", "key")}
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(extra)
    spark.createDataFrame([(i, int(i < 200)) for i, _, _ in rows if i not in (102, 103)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path)).collect()
        assert all(row[c] == "mine" for row in after for c in extra) and after[0].__fields__ == docs.columns
        docs = spark.createDataFrame(after, docs.schema)
        kept[name] = {row.doc_id for row in after}
    assert not kept["quality"] & set(range(200, 220)) and set(range(60)) <= kept["quality"]
    assert set(range(60)) <= kept["language"] and not kept["language"] & {102, 103}
    assert {3} <= kept["near duplicates"] and not kept["near duplicates"] & {100, 101}
    assert kept["mixing"] == kept["near duplicates"]


def test_mixing_reaches_targets(spark, documents, empty):
    # Made-up texts of two topics, nine to one.
    rows = [(i, "ball goal team match " * 5 if i % 10 else "vote law party court " * 5, "sport" if i % 10 else "politics") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    found = mixing.mix(table, table, {"sport": 0.5, "politics": 0.5}).toPandas()
    share = found.rate[found.domain == "politics"].sum() / found.rate.sum()
    assert abs(share - 0.5) < 0.02 and abs(found.copies[found.domain == "politics"].sum() / found.copies.sum() - 0.5) < 0.05
    odd = mixing.mix(documents, table, {"sport": 0.5, "politics": 0.5}, least_rate=1.0).collect()
    assert len(odd) == len(ROWS) and all(r.copies >= 1 for r in odd)
    assert mixing.mix(empty, empty.withColumn("domain", F.col("lang")), {"en": 1.0}).count() == 0


def test_domains_of_few_texts_are_learned(spark):
    # Made-up texts: three domains repeat one text each.
    hot = {"b": "vote law party", "c": "rain wind cloud", "d": "bread milk salt"}
    rows = [(f"ball goal{i} team match", "a") for i in range(300)] + [(text, domain) for domain, text in hot.items() for _ in range(300)]
    domains, model = mixing.fit_domains(spark.createDataFrame([*rows, (None, "e")], "text string, domain string"), 20)
    asked = spark.createDataFrame(list(hot.items()), "domain string, text string").withColumn("words", mixing.words_of(F.col("text")))
    found = model.transform(asked).collect()
    assert domains == ["a", "b", "c", "d", "e"] and all(len(r.probability) == 5 and domains[int(r.prediction)] == r.domain for r in found)


def test_sharding_moves_rows_only_into_the_new_shard(spark, documents, empty):
    table = spark.range(4000).selectExpr("id AS doc_id", "repeat('x', cast(id % 7 AS int)) AS text")
    found = sharding.shard_documents(table, sharding.even_tree(24), sharding.even_tree(25)).toPandas()
    assert set(found.grown_shard[found["shard"] != found.grown_shard]) == {24}
    assert found.groupby("shard").size().between(100, 240).all() and found["shard"].nunique() == 24
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in found.groupby("shard"))
    assert sharding.shard_documents(documents, sharding.even_tree(3)).count() == len(ROWS)
    assert sharding.shard_documents(empty, sharding.even_tree(3)).count() == 0


def test_heavier_shard_draws_only_from_others(spark):
    light = {"a": {"r": {0: 1.0, 1: 1.0}, "s": {2: 2.0}}, "b": {"t": {3: 1.0, 4: 1.0}}}
    heavy = {"a": light["a"], "b": {"t": {3: 1.0, 4: 3.0}}}
    rows = spark.range(3000).select(sharding.place(F.col("id"), light).alias("old"), sharding.place(F.col("id"), heavy).alias("new"))
    moved = {(r.old, r.new) for r in rows.filter("old <> new").collect()}
    assert moved and all(new in (3, 4) for _, new in moved) and not any(old == 4 for old, _ in moved)


def test_licenses_match_whatever_their_layout(spark, documents, empty):
    text = (licenses.KNOWN / "MIT.txt").read_text()
    changed = text.upper().replace("\n\n", "\n").replace("<YEAR> <COPYRIGHT HOLDERS>", "2020 Someone").replace("LICENSE", "LICENCE").replace('"', "'")
    rows = [(1, changed, ""), (2, text.replace("free of charge", "for money"), ""), (3, "Prose.\nreleased under the MIT licence", "")]
    known = licenses.known_licenses(spark)
    found = licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA), known).filter("license IS NOT NULL").collect()
    assert sorted((r.doc_id, r.unit, r.license) for r in found) == [(1, "text", "MIT"), (3, "line", "MIT")]
    assert licenses.scan_licenses(documents, known).filter("unit = 'text'").count() == len(ROWS)
    assert licenses.scan_licenses(empty, known).count() == 0


def test_whole_licenses_match_at_any_width(spark):
    def wrapped(text, width):
        """Paragraphs without a copyright statement, wrapped anew."""
        stated = re.compile(r"copyright (\(c\)|\[|<)", re.I)
        return "\n\n".join(p if stated.search(p) else textwrap.fill(" ".join(p.split()), width, break_long_words=False, break_on_hyphens=False)
                           for p in re.split(r"\n\s*\n", text))

    texts = {path.stem: path.read_text() for path in licenses.KNOWN.glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= set(texts)
    rows = [(width, wrapped(text, width), name) for name, text in texts.items() for width in (*range(50, 81, 3), 100, 10**6)]
    # The usual line breaks of the ISC text, and statements without a year.
    isc = texts["ISC"].replace("that the above copyright", "that the above\ncopyright")
    rows += [(1, isc, "ISC"), (2, texts["MIT"].replace("(c) <year> <copyright holders>", "Someone, Inc. and other contributors"), "MIT"),
             (3, texts["Apache-2.0"].split("   APPENDIX")[0], "Apache-2.0")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA).withColumn("doc_id", F.struct("doc_id", "lang")), licenses.known_licenses(spark))
    wrong = [(r.doc_id.lang, r.doc_id.doc_id, r.license) for r in found.filter("unit = 'text'").collect() if r.license != r.doc_id.lang]
    assert not wrong
