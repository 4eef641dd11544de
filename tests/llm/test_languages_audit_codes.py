"""Language identification, filter audits and vector codes against brute force, on small made-up rows."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import filter_audit, language_id, term_matrix, vector_codes


# ----------------------------------------------------------------- languages

def test_phrases_equal_a_search_for_the_longest_match():
    draw = random.Random(1)
    text = " " + " ".join("".join(draw.choices("abcé", k=draw.randint(1, 6))) for _ in range(30)) + " "
    keys, targets = language_id.suffix_automaton(text)
    words = ["".join(draw.choices("abcéx", k=draw.randint(0, 9))) for _ in range(300)] + ["ab" * 100]
    wanted = []
    for word in words:
        phrases, spaced = 0, f" {word} "
        for start in range(0, len(spaced), language_id.PART_CHARS):
            part = spaced[start:start + language_id.PART_CHARS]
            while part:
                match = max((n for n in range(len(part) + 1) if part[:n] in text), default=0)
                part, phrases = part[max(match, 1):], phrases + 1
        wanted.append(phrases)
    assert language_id.count_phrases(pa.array(words), keys, targets).tolist() == wanted


@pytest.fixture(scope="module")
def labelled(spark):
    """Two made-up languages by syllables, with null and letterless rows and a repeated one."""
    draw = random.Random(2)
    word = lambda syllables: "".join(draw.choices(syllables, k=draw.randint(2, 4)))
    kinds = {"xa": ["ka", "lo", "mi", "tur"], "xb": ["sch", "en", "ög", "lich"]}
    rows = [(" ".join(word(s) for _ in range(12)), lang) for lang, s in kinds.items() for _ in range(60)]
    return spark.createDataFrame([*rows, rows[0], (None, "xa"), ("12 34", "xc"), ("Ka lo", None)], "text string, lang string").withColumn("score", F.lit("x"))


def test_held_out_languages(spark, labelled):
    model = language_id.train_languages(labelled)
    texts = {"KALO mitur, lokami!": "xa", "schenlich ögen": "xb", None: "und", "": "und", " 42 - ": "und", "lo " * 20000: "xa", "katur" * 5000: "xa"}
    rows = (spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").orderBy("doc_id")
            .select(model.predict(F.col("text")).alias("p")).select("p.*").collect())
    assert [r.lang_pred for r in rows] == list(texts.values())
    assert all(0.5 < r.score <= 1 if r.lang_pred != "und" else r.score == 0 for r in rows)


def test_no_language_to_learn(spark, labelled):
    model = language_id.train_languages(labelled.limit(0))
    assert {tuple(r.p) for r in labelled.select(model.predict(F.col("text")).alias("p")).collect()} == {("und", 0.0)}
    assert labelled.limit(0).select(model.predict(F.col("text"))).count() == 0


# ----------------------------------------------------------------- filter audit

def _audit(texts, labels):
    """Rows of the audit by going through all orders document by document."""
    first = {}
    fails = []
    for doc_id, text, lang in texts:
        text = text or ""
        words = text.encode().split()
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(set(text) & set("#$%&*|")), "E": text in first}
        first.setdefault(text, doc_id)
        fails.append((lang or "", {f for f, failed_it in failed.items() if failed_it}, labels.get(doc_id, (0, 0))))
    counts = Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        for part, failed, (good, toxic) in fails:
            gone = False
            for step, f in enumerate(order, 1):
                counts[part, order, step, "rows"] += 1
                removed = f in failed and not gone
                gone = gone or removed
                for name, value in {"kept": not gone, "removed": removed, "redundant": f in failed and not removed, "unique_fails": failed == {f},
                                    "good_lost": removed and good == 1, "toxic_lost": removed and toxic == 1}.items():
                    counts[part, order, step, name] += value
                counts[part, f, "shapley"] += removed
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    return {(p, o, s, *(counts[p, o, s, n] for n in names), counts[p, o[s - 1], "shapley"])
            for p, o, s in {key[:3] for key in list(counts) if len(key) == 4}}


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(3)
    texts = [None, "", "a b", "ABC d", "x # y", "x # y", " ".join(f"w{i}" for i in range(300)), "same " * 250, "é\x85b " * 210]
    texts += [" ".join(draw.choices(["A", "b", "cc", "#", *map(str, range(150))], k=draw.randint(150, 260))) for _ in range(25)]
    texts += draw.choices(texts, k=20)
    return [(i, text, draw.choice(["en", "de", None])) for i, text in enumerate(texts)]


def test_audit_equals_brute_force(spark, corpus):
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, len(corpus), 2)}
    docs = spark.createDataFrame(corpus, "doc_id long, text string, lang string").withColumn("failed", F.lit("x")).repartition(3)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(0, None, None)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_orders(filter_audit.failed_filters(docs, marks)).collect()
    assert len(got) == 3 * 120 * 5
    assert {tuple(r) for r in got} == _audit(corpus, labels)


def test_audit_of_repeated_rows_and_empty_tables(spark, corpus):
    docs = spark.createDataFrame([(1, "a # b", "en"), (1, "a # b", "en"), (None, "c", "en")], "doc_id long, text string, lang string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = filter_audit.failed_filters(docs, none).where("documents > 0").collect()
    # Symbols and too few words for both; the repeated row is a copy as well.
    assert sorted((r.failed, r.documents) for r in rows) == [(1, 1), (9, 1), (25, 1)]
    assert filter_audit.audit_orders(filter_audit.failed_filters(docs.limit(0), none)).count() == 0


def test_matrix_has_every_count_under_one_code_per_word(spark, corpus, monkeypatch):
    monkeypatch.setattr(term_matrix, "SHARD_BYTES", 1000)
    docs = spark.createDataFrame(corpus, "doc_id long, text string, lang string").select(F.coalesce("text", F.lit("")).alias("text"), F.struct("doc_id").alias("row"))
    matrix = term_matrix.TermMatrix(docs)
    names = {r.code: r for r in matrix.dictionary().collect()}
    counts = {}
    for shard in matrix.shards().collect():
        for i, row in enumerate(shard.rows):
            cells = slice(shard.starts[i], shard.starts[i + 1])
            counts[row.doc_id] = {names[c].word: n for c, n in zip(shard["columns"][cells], shard.counts[cells])}
    wanted = {i: dict(Counter(w.decode() for w in (text or "").encode().split())) for i, text, _ in corpus}
    assert counts == wanted
    assert {r.word: r.n_documents for r in names.values()} == Counter(w for c in wanted.values() for w in c)


# ----------------------------------------------------------------- vector codes

def _codes(rows):
    """Codes, errors and codebooks by comparing every part with every entry in every round."""
    x = np.array([np.floor(np.array(v, float) * 1024) for _, v in rows]).astype(np.int64).reshape(len(rows), 4, -1)
    books = x[:256].swapaxes(0, 1).copy()
    nearest = lambda p: ((x[:, p, None] - books[p]) ** 2).sum(axis=2)
    for _ in range(4):
        for p in range(4):
            codes = nearest(p).argmin(axis=1)
            for entry in set(codes.tolist()):
                books[p, entry] = x[codes == entry, p].sum(axis=0) // (codes == entry).sum()
    return [nearest(p).argmin(axis=1).tolist() for p in range(4)], sum(nearest(p).min(axis=1) for p in range(4)).tolist(), books


@pytest.mark.parametrize("n, scale", [(3, 1.0), (1500, 0.1), (700, 0.002), (600, 3000.0)])
def test_vector_codes_equal_brute_force(spark, n, scale):
    """Few vectors, usual ones, ones with many ties, and ones beyond what doubles hold exactly."""
    draw = np.random.default_rng(n)
    centres = draw.normal(size=(20, 8))
    vectors = (centres[draw.integers(0, 20, n)] + draw.normal(size=(n, 8)) / 4) * scale
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    bad = [(-1, None), (-2, [0.1] * 7 + [None]), (-3, [float("nan")] * 8), (-4, [float("-inf")] * 8)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").withColumn("label", F.lit(None).cast("int")).withColumn("error", F.lit("x"))
    coded, books = vector_codes.encode_vectors(table.repartition(3))
    codes, errors, wanted_books = _codes(rows)
    got = coded.orderBy("vec_id").collect()
    assert [r.vec_id for r in got] == list(range(n))
    assert np.array_equal(books, wanted_books)
    assert [list(c) for c in zip(*(r.codes for r in got))] == codes and [r.error for r in got] == errors


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    coded, books = vector_codes.encode_vectors(spark.createDataFrame([], schema))
    assert coded.count() == 0 and books.size == 0
    # A repeated row, a null vec_id, and vectors of unequal length, which are filled up with zeros.
    rows = [(5, [1.0, 2.0, 3.0], 1), (5, [1.0, 2.0, 3.0], 1), (None, [1.0], None), (2, [], None)]
    coded, books = vector_codes.encode_vectors(spark.createDataFrame(rows, schema))
    assert [(r.vec_id, r.error) for r in coded.orderBy(F.asc_nulls_last("vec_id")).collect()] == [(2, 0), (5, 0), (5, 0), (None, 0)]
    assert books.shape == (4, 4, 1)
    assert [r.code for r in coded.limit(1).select(vector_codes.hex_code(F.array(F.lit(10), F.lit(255))).alias("code")).collect()] == ["0aff"]
