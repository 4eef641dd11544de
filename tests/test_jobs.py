"""Jobs checked by brute force, exact round trips and their stated laws."""

from __future__ import annotations

import datetime
import math
import time
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.models import knn
from tessera.models.split import assign_split, stratified_split
from tessera.sources.tables import read_table
from tests.conftest import data_dir


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def test_knn_matches_brute_force(spark):
    rnd = random.Random(7)
    feats = ["a", "b", "c"]
    train = []
    for i in range(300):
        # A third of the rows share one vector, so distance ties and a hot vector both occur.
        v = (1.0, 1.0, 1.0) if i % 3 == 0 else (rnd.randint(0, 20) * 1.0, rnd.random() * 50, rnd.randint(0, 3) * 1.0)
        train.append((i, *v, rnd.randint(0, 1)))
    test = [(1000 + j, rnd.randint(-5, 25) * 1.0, rnd.random() * 60, rnd.randint(0, 3) * 1.0) for j in range(40)]
    test.append((2000, 1.0, 1.0, 1.0))
    tdf = spark.createDataFrame(train, "key long, a double, b double, c double, label int")
    qdf = spark.createDataFrame(test, "qid long, a double, b double, c double")
    k = 7
    got = knn.nearest_neighbours(tdf, qdf, feats, k, "key", "qid", "label").collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r.qid, []).append((r["rank"], r.distance, r.neighbour_label))
    for q in test:
        ranked = sorted(train, key=lambda t: (sum((q[i + 1] - t[i + 1]) ** 2 for i in range(3)), t[0]))[:k]
        want = [(i + 1, math.sqrt(sum((q[j + 1] - t[j + 1]) ** 2 for j in range(3))), t[4]) for i, t in enumerate(ranked)]
        have = sorted(by_q[q[0]])
        assert [h[0] for h in have] == [w[0] for w in want]
        assert [h[2] for h in have] == [w[2] for w in want]
        assert [h[1] for h in have] == pytest.approx([w[1] for w in want])


def test_knn_skips_rows_with_missing_features(spark):
    train = [(1, 0.0, 0.0, 1), (2, None, 0.0, 0), (3, 5.0, 5.0, 0), (4, 1.0, 1.0, 1)]
    test = [(10, 0.0, 0.0), (11, None, 1.0)]
    tdf = spark.createDataFrame(train, "key long, a double, b double, label int")
    qdf = spark.createDataFrame(test, "qid long, a double, b double")
    got = knn.nearest_neighbours(tdf, qdf, ["a", "b"], 3, "key", "qid", "label").orderBy("qid", "rank").collect()
    assert [(r.qid, r["rank"], r.neighbour_label) for r in got] == [(10, 1, 1), (10, 2, 1), (10, 3, 0)]
    assert got[2].distance == pytest.approx(math.sqrt(50.0))


def test_bike_models_score_only_complete_rows(spark):
    from tessera.plans import bikes

    hours = read_table(spark, data_dir("odd"), "bike_hours")
    split = bikes.shared_split(hours)
    assert split.where(" or ".join(f"{c} is null" for c in bikes.DAY_FEATURES)).count() == 0
    row = bikes.day_forest(hours).first()
    assert row.test_rows == split.where("split = 'test'").count()
    assert all(0.0 <= row[m] <= 1.0 for m in bikes.METRICS)


def test_knn_is_exact_where_rows_crowd_one_cell(spark, monkeypatch):
    monkeypatch.setattr(knn, "BOUNDING_ROWS", 1)
    rnd = random.Random(11)
    # Nine of ten rows share the two widest features and differ in the narrow one only.
    point = lambda i: (0.0, 0.0, rnd.random() * 9) if i % 10 else (rnd.random() * 900, rnd.random() * 900, rnd.random() * 9)
    train, test = [(i, *point(i), i % 2) for i in range(600)], [(i, *point(i)) for i in range(40)]
    got = knn.nearest_neighbours(spark.createDataFrame(train, "key long, a double, b double, c double, label int"),
                                 spark.createDataFrame(test, "qid long, a double, b double, c double"), ["a", "b", "c"], 5, "key", "qid", "label")
    found = {(r.qid, r["rank"]): (round(r.distance, 6), r.neighbour_label) for r in got.collect()}
    for q in test:
        nearest = sorted((math.dist(q[1:], t[1:4]), t[0], t[4]) for t in train)[:5]
        assert [found[q[0], i + 1] for i in range(5)] == [(round(d, 6), label) for d, _, label in nearest]


def test_knn_visits_few_blocks_and_misses_none():
    draw = np.random.default_rng(5)
    # Two wide features hold the same few values everywhere; only the narrower ones tell the points apart.
    points = np.column_stack([draw.integers(0, 3, (8000, 2)) * 500.0, draw.random((8000, 2)) * 100])
    feature, value = knn.plan_cuts(points, 7)
    block = knn.block_of(points, feature, value)
    size, low, high = np.bincount(block, minlength=256), np.full((256, 4), np.inf), np.full((256, 4), -np.inf)
    np.minimum.at(low, block, points)
    np.maximum.at(high, block, points)
    for i in range(127, 0, -1):
        size[i], low[i], high[i] = size[2 * i] + size[2 * i + 1], np.minimum(low[2 * i], low[2 * i + 1]), np.maximum(high[2 * i], high[2 * i + 1])
    squares = ((points[:200, None] - points) ** 2).sum(axis=2)
    bound = np.sort(squares, axis=1)[:, 4]
    at, visited = knn.blocks_within(points[:200], bound.copy(), low, high, size, 5)
    needed = {(q, block[t]) for q, t in zip(*np.nonzero(squares <= bound[:, None]))}
    assert needed <= set(zip(at, visited)) and len(at) < 200 * 5


def test_knn_votes_break_ties_to_zero(spark):
    rows = [(1, 1, 1, 0.0, 1), (1, 2, 2, 0.0, 0), (1, 3, 3, 0.0, 1)]
    df = spark.createDataFrame(rows, "qid long, rank int, t long, distance double, neighbour_label int")
    v = {r.k: r.prediction for r in knn.votes(df.drop("t"), "qid", [1, 2, 3]).collect()}
    assert v == {1: 1, 2: 0, 3: 1}


def test_split_is_reproducible_and_near_fraction(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    s1 = assign_split(df, ["k"], 0.2, seed=3)
    s2 = assign_split(df.repartition(7), ["k"], 0.2, seed=3)
    assert s1.exceptAll(s2).count() == 0
    share = s1.where(F.col("split") == "test").count() / 20000
    assert abs(share - 0.2) < 3 * math.sqrt(0.2 * 0.8 / 20000) + 1 / 20000
    strat = stratified_split(df.withColumn("y", (F.col("k") % 10 == 0).cast("int")), ["k"], "y", 0.3, seed=1)
    for y in (0, 1):
        part = strat.where(F.col("y") == y)
        n = part.count()
        assert abs(part.where(F.col("split") == "test").count() - 0.3 * n) <= 1
