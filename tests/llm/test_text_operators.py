"""Text operators against brute force, library encoders and exact round trips, on small made-up texts."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import (byte_bpe, fingerprints, lattice_lm, mixing, repetition, similarity_join, token_counts, toxicity,
                         url_filter, warc)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
PIECES, RANKS = os.path.join(TOKENIZERS, "piece_bpe_32k.model"), os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, source string, size string, row string"
# Made-up texts with odd white space, no words, no spaces, accents and repeats.
ODD = [None, "", "   ", "a", "a  b\n c", "x\n \nfoo", "tab\t b  ", "it's  we'll 42 ", "é  b 　 c", "a" * 3000, " lead", "\x1c a \x85 b",
       "one two three four five six", "ONE two three four five six", "one two three four five six"]


@pytest.fixture(scope="module")
def odd(spark):
    """The odd texts with columns whose names clash with those that operators use, and a repeated row."""
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 3}", "x", "y") for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().split()


def test_token_counts_equal_the_library(spark, odd, none):
    import sentencepiece

    encoder = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = odd.select("text", token_counts.token_count(F.col("text"), PIECES, 50, 7).alias("n")).collect()
    assert [r.n for r in got] == [len(encoder.encode(r.text or "")) for r in got]
    assert token_counts.document_token_counts(none, PIECES).count() == 0


def test_bpe_encodes_and_decodes_like_the_library(odd, none):
    with open(RANKS, "rb") as file:
        encoding = byte_bpe._encoding(file.read())
    rows = byte_bpe.encode_documents(odd, RANKS).withColumn("bytes", byte_bpe.decode(F.col("ids"), RANKS)).collect()
    assert len(rows) == len(ODD) + 1
    for r in rows:
        assert list(r.ids) == encoding.encode_ordinary(ODD[r.doc_id] or "")
        assert bytes(r["bytes"]) == (ODD[r.doc_id] or "").encode()
    assert byte_bpe.encode_documents(none, RANKS).count() == 0


def test_repeats_equal_brute_force(odd, none):
    import numpy as np

    draw = random.Random(1)
    for _ in range(100):
        texts = [[draw.randint(0, 2) for _ in range(draw.randint(1, 12))] for _ in range(3)]
        want = []
        for t in texts:
            same = lambda i, j: next((k for k in range(len(t)) if max(i, j) + k >= len(t) or t[i + k] != t[j + k]), len(t))
            want += [max([same(i, j) for j in range(len(t)) if j != i], default=0) for i in range(len(t))]
        owner = np.repeat(np.arange(3), [len(t) for t in texts])
        assert repetition.repeat_lengths(owner, np.array(sum(texts, []))).tolist() == want
    rows = {r.doc_id: r for r in repetition.judge_documents(odd).collect()}
    assert all(rows[i].n_words == len(words(t)) and rows[i].base_failed and not rows[i].kept for i, t in enumerate(ODD))
    assert repetition.judge_documents(none).count() == 0


def test_repetitive_texts_go_and_plain_ones_stay(spark):
    plain = " ".join(f"w{i}" for i in range(200))
    texts = [plain, plain + "\n" + plain, plain + " " + " ".join(f"w{i}" for i in range(12))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in repetition.keep_unrepetitive(docs).collect()] == [0, 2]


def test_similar_documents_equal_brute_force(spark, odd, none):
    draw = random.Random(2)
    passage = [f"p{i}" for i in range(60)]
    base = [[f"w{draw.randint(0, 10 ** 6)}" for _ in range(80)] + draw.choice([[], passage]) for _ in range(12)]
    texts = list(ODD)
    for _ in range(150):
        text = list(draw.choice(base))
        for _ in range(draw.randint(0, 3)):
            text[draw.randrange(len(text))] = f"e{draw.randint(0, 99)}"
        texts.append(" ".join(text))
    sets = []
    for text in texts:
        w = (text or "").translate(str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})).encode().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_documents(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert {r.doc_id for r in similarity_join.one_of_each_group(docs).collect()} == set(group)
    assert similarity_join.similar_documents(none).count() == 0


def test_documents_with_several_texts(spark):
    """A doc_id that repeats links through each of its texts, and one row of it stays."""
    a, b = " ".join(f"a{i}" for i in range(40)), " ".join(f"b{i}" for i in range(40))
    rows = [(5, a), (5, b), (3, a), (9, b + " c"), (7, "x y"), (7, "x y"), (None, a), (12, None), (12, None), (14, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit(1))
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in similarity_join.similar_documents(docs).collect())
    assert got == [(0, 36, 0), (3, 36, 3), (5, 36, 3), (5, 36, 3), (7, 1, 7), (7, 1, 7), (9, 37, 3), (12, 0, 12), (12, 0, 12), (14, 1, 14)]
    kept = similarity_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 7, 12, 14]


def test_mix_meets_targets_and_repeats(spark, odd, none):
    rows = [(i, " ".join(["w"] * (1 + i % 40)), "abcd"[i % 4] if i % 9 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_documents(docs)
    sources = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                          F.first("source_size").alias("size")).collect()
    assert math.isclose(sum(r.target for r in sources), sum(r["size"] for r in sources))
    assert all(abs(r.taken - r.target) <= 40 and r.target <= 3 * r["size"] for r in sources)
    assert mixed.exceptAll(mixing.mix_documents(docs.repartition(5))).count() == 0
    assert mixing.mixed_documents(docs).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mixing.mixed_documents(odd).columns == odd.columns
    assert mixing.mix_documents(odd).count() == len(ODD) + 1 and mixing.mix_documents(none).count() == 0


def test_documents_are_sampled_as_often_as_their_odds_say(spark):
    """Many sources with the same sizes stand for many draws; every second source also takes one whole copy of all."""
    sizes, draws = [10, 20, 30, 40, 50, 60, 70, 80] * 6 + [200, 0], 200
    rows = [(draw * 100 + i, f"s{draw:03}", size) for draw in range(draws) for i, size in enumerate(sizes)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(4)
    taken = mixing.copies_taken(table, mixing.sampling_plan(table, weights=(1, 2))).collect()
    for certain in (0, 1):
        own = [r for r in taken if int(r.source[1:]) % 2 == certain]
        left, uncertain = own[0].target - certain * sum(sizes), sorted(sizes)
        while uncertain[-1] * (left - sum(sizes) + sum(uncertain)) > sum(s * s for s in uncertain):
            uncertain.pop()
        full_size = sum(s * s for s in uncertain) / (left - sum(sizes) + sum(uncertain))
        for size in set(sizes):
            copies = [r.copies - certain for r in own if r["size"] == size]
            assert abs(sum(copies) / len(copies) - min(1.0, size / full_size)) < 0.06, (certain, size)


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 100)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 780.0, "b": 30.0, "c": 300.0}
    equal = spark.createDataFrame([(name, 100) for name in "abcd"], "source string, size long")
    assert {r.target for r in mixing.source_targets(equal, weights=(1,)).collect()} == {100.0}


def test_fingerprints_of_edited_texts(odd, none):
    rows = sorted(fingerprints.fingerprint_documents(odd.dropDuplicates()).collect(), key=lambda r: r.doc_id)
    texts = [t or "" for t in ODD]
    for r, text, following in zip(rows, texts, texts[1:] + texts[:1]):
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[12].fingerprint == rows[14].fingerprint
    assert fingerprints.fingerprint_documents(none).count() == 0


def test_sketch_estimates(spark):
    texts = [" ".join(f"w{i}" for i in range(a, b)) for a, b in ((0, 2000), (1000, 3000))]
    row = spark.createDataFrame([texts], "a string, b string").select(
        fingerprints.bottom_k(F.col("a"), 256).alias("a"), fingerprints.bottom_k(F.col("b"), 256).alias("b"))
    a, b = F.col("a"), F.col("b")
    like, part, n = row.select(fingerprints.resemblance(a, b, 256), fingerprints.containment(a, b, 256),
                               fingerprints.distinct_shingles(fingerprints.merge(a, b, 256), 256)).first()
    assert abs(like - 1 / 3) < 0.12 and abs(part - 0.5) < 0.15 and abs(n / 2992 - 1) < 0.25


def test_default_sketches_are_as_accurate_as_their_size_allows(spark):
    size, n = fingerprints.SKETCH_SIZE, 200
    # Pairs of made-up texts that share 600 of 1000 shingles.
    texts = [tuple(" ".join(f"w{k}x{i}" for i in range(a, a + 804)) for a in (0, 200)) for k in range(n)]
    rows = spark.createDataFrame(texts, "a string, b string").select(
        fingerprints.resemblance(fingerprints.bottom_k(F.col("a")), fingerprints.bottom_k(F.col("b"))).alias("like")).collect()
    errors = [r.like - 0.6 for r in rows]
    expected = math.sqrt(0.6 * 0.4 / size)
    assert abs(sum(errors) / n) < 4 * expected / math.sqrt(n)
    assert math.sqrt(sum(e * e for e in errors) / n) < 1.25 * expected


def test_base_likelihood_and_lattice_sum(odd, none):
    docs = odd.withColumn("training", F.col("doc_id") != 5)
    rows = lattice_lm.score_documents(docs, PIECES).collect()
    tokens = lambda text: [w.lower() for w in words(text)] + [None]
    texts = [*enumerate(ODD), (len(ODD) - 1, ODD[-1])]
    seen = Counter(t for i, text in texts if i != 5 for t in tokens(text))
    unit = math.log10(sum(seen.values()) + len(seen) + 1)
    for r in rows:
        own = tokens(ODD[r.doc_id])
        assert math.isclose(r.base_score, sum(math.log10(seen[t] + 1) - unit for t in own), abs_tol=1e-9)
        assert r.n_known == sum(seen[t] > 0 for t in own) and r.score < 0
    assert lattice_lm.score_documents(none.withColumn("training", F.lit(True)), PIECES).count() == 0

    import numpy as np

    lattice = lattice_lm.Lattice({"a": 0, "b": 1, "ab": 2, "ba": 3}, {}, np.log([0.4, 0.3, 0.2, 0.1]))
    assert math.isclose(math.exp(lattice.log_probability("aba")), 0.4 * 0.3 * 0.4 + 0.2 * 0.4 + 0.4 * 0.1)


def test_toxic_words_with_gaps_and_insertions(spark):
    # Made-up insults and plain words.
    draw = random.Random(3)
    plain = ["river", "window", "garden", "letter", "market", "summer", "bridge", "candle"]
    rows = [(i, " ".join(draw.choices(plain, k=12) + ["blorfnak", "zwibbert"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    tests = ["river window blorfnak zwibbert", "river blorf.nak zwibb-ert garden", "river window garden letter", "", None]
    scores = [r.s for r in spark.createDataFrame([(t,) for t in tests], "text string").select(model.score(F.col("text")).alias("s")).collect()]
    assert scores[0] > 0.7 > 0.3 > max(scores[2:]) and scores[1] > 2 * max(scores[2:])
    near, values = toxicity.Landmarks(["blorfnak"]).similar(pa.array(["blorf.nak", "blorfnaking", "river"]))
    assert near.tolist() == [0, 1] and (values > 0).all()
    empty = toxicity.train_toxicity(docs.limit(0), docs.limit(0))
    assert docs.limit(3).select(empty.score(F.col("text")).alias("s")).filter("s < 0.5").count() == 3


def test_short_toxic_words_with_one_more_character(spark):
    # Made-up insults and plain words; "zworb" is a plain word, though it has all characters of "zorb".
    draw = random.Random(5)
    plain = ["river", "window", "garden", "letter", "market", "summer", "bridge", "zworb"]
    rows = [(i, " ".join(draw.choices(plain, k=12) + ["zorb", "kifut"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    toxic = ["river zo.rb kif.ut", "z-orb, (ki*fut) garden", "zoxrb kifuut letter", "river zor.b! k.ifut."]
    tests = spark.createDataFrame([(t,) for t in [*toxic, "river zworb zworb garden"]], "text string")
    scores = [r.s for r in tests.select(model.score(F.col("text")).alias("s")).collect()]
    assert min(scores[:4]) >= 0.7 and scores[4] < 0.3


def test_toxic_words_that_are_spaced_out(spark):
    # Made-up insults and plain words.
    draw = random.Random(6)
    plain = ["river", "window", "garden", "letter", "a", "to", "it", "of"]
    rows = [(i, " ".join(draw.choices(plain, k=12) + ["zorb", "kifut"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    toxic = ["river z o r b k i f u t", "it zo rb, a ki fut of", "a z . o . r . b kifu t to"]
    tests = spark.createDataFrame([(t,) for t in [*toxic, "a river to it of a garden", "z", "k i"]], "text string")
    scores = [r.s for r in tests.select(model.score(F.col("text")).alias("s")).collect()]
    assert min(scores[:3]) >= 0.7 and max(scores[3:]) < 0.3


def test_url_rules_and_classifier(spark):
    urls = {"http://Shop.COM/x?y": ("shop.com", "/x", "com/", "allow"), "https://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
            "https://www.example.com/en/1#t": ("www.example.com", "/en/1", "www.example.com/en/", "allow"), "http://x.net/es/": ("x.net", "/es/", "net/es/", "block"),
            "http://free-casino.org/en/7": ("free-casino.org", "/en/7", None, "block"), "http://library.org/en/7": ("library.org", "/en/7", None, "allow"),
            "no address": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    got = url_filter.judge_urls(pages, url_filter.train_url_classifier(url_filter.labelled_urls(spark))).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == list(urls.values())


def test_url_classifier_on_held_out_words(spark):
    labelled = url_filter.labelled_urls(spark).cache()
    model = url_filter.train_url_classifier(labelled.where("NOT held_out"))
    held_out = labelled.where("held_out").withColumn("page_id", F.col("label")).unionByName(labelled.limit(1).select(
        F.lit(None).cast("string").alias("url"), F.lit(0).alias("label"), F.lit(True).alias("held_out"), F.lit(0).alias("page_id")))
    right = {r.page_id: r.share for r in url_filter.judge_urls(held_out, model, {}).groupBy("page_id").agg(
        F.avg((F.col("verdict") == F.when(F.col("page_id") == 1, "block").otherwise("allow")).cast("int")).alias("share")).collect()}
    # Words that share few letter runs with the known ones are missed, so more than half is what can be asked for.
    assert right[0] > 0.85 and right[1] > 0.5
    # Repeated rows are judged alike, and an empty table has no verdicts.
    assert url_filter.judge_urls(held_out.unionByName(held_out), model).count() == 2 * held_out.count()
    assert url_filter.judge_urls(held_out.limit(0), model).count() == 0


def test_archives_round_trip(spark):
    draw = random.Random(4)
    for k in range(6):
        runs = [sorted((str(draw.randint(0, 5)), "t", draw.randint(0, 9)) for _ in range(draw.randint(0, 6))) for _ in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(sum(runs, []))
    bodies = [None, "", "a\r\n\r\nWARC/1.1\r\n", "é", "a\r\n\r\nWARC/1.1\r\n", "long " * 5000]
    pages = [(i, f"http://h{i % 2}.test/{i}\n" if i else None, body) for i, body in enumerate(bodies)]
    path = warc.work_path(spark, "test_archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = warc.capture_histories(warc.read_runs(spark, path)).orderBy("page_id").collect()
    digest = lambda body: base64.b32encode(hashlib.sha1((body or "").encode()).digest()).decode()
    assert [(r.payload_bytes, r.payload_digest) for r in rows] == [(len((b or "").encode()), digest(b)) for b in bodies]
    assert [r.refers_to for r in rows] == [1, None, 4, None, None, None]
    ordered = sorted(rows, key=lambda r: (r["range"], r.place))
    assert ordered == sorted(rows, key=lambda r: (r.url_key, r.captured_at, r.page_id))
    empty = warc.work_path(spark, "test_archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert warc.capture_histories(warc.read_runs(spark, empty)).count() == 0
