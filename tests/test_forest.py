"""Forests whose trees are finished in branches."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tessera.models import forest, learners

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: the label depends on a and b, not on c; a is distinct for every row."""
    draw = lambda seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1000)) / 1000.0
    made = spark.range(6000).select("id", (F.col("id") / 6000.0).alias("a"), F.floor(draw(2) * 4).alias("b"), draw(3).alias("c"))
    return made.withColumn("label", F.floor(F.col("a") * 20) + 3.0 * F.col("b")).cache()


@pytest.fixture
def short_branches(monkeypatch):
    monkeypatch.setattr(forest, "BRANCH_ROWS", 800)


def test_trees_kept_on_the_driver_do_not_grow_with_the_rows(rows, short_branches):
    noisy = rows.withColumn("label", F.col("label") + F.col("c"))
    model = learners.fit(noisy, FEATURES, learners.forest_regressor(trees=4)).stages[-1]
    nodes = sum(tree.numNodes for tree in model.trees)
    assert len(model.trees) == 4 and 4 < nodes <= 4 * 2 ** (model.trunk_depth + 1)
    assert sum(len(r.nodes) for r in model.branches.collect()) / forest.NODE.itemsize > 6000
    assert max(r.n for r in model.branches.groupBy("tree").agg(F.count(F.lit(1)).alias("n")).collect()) > 4


def test_fully_grown_forest_fits_its_rows_and_ranks_its_features(spark, rows, short_branches):
    model = learners.fit(rows, FEATURES, learners.forest_regressor(trees=10))
    found = learners.predictions(model, rows, keep=("id", "label"))
    error, n = found.agg(F.avg(F.abs(F.col("prediction") - F.col("label"))), F.count(F.lit(1))).first()
    assert n == 6000 and error < 0.1
    ranked = {r.feature: r.importance for r in learners.importances(spark, model, FEATURES).collect()}
    # The variances of the label's two parts, 33.25 and 11.25.
    assert ranked["a"] == pytest.approx(0.747, abs=0.03) and ranked["b"] == pytest.approx(0.253, abs=0.03) and ranked["c"] < 0.01


def test_saved_forest_of_classes_predicts_as_before(rows, short_branches):
    classes = rows.withColumn("label", (F.col("label") > 14).cast("double"))
    model = learners.fit(classes, FEATURES, learners.forest_classifier(trees=5))
    path = tempfile.mkdtemp(prefix="run-forest-", dir="/tmp") + "/model"
    model.write().overwrite().save(path)
    before, after = (learners.predictions(m, classes, keep=("id", "label")) for m in (model, PipelineModel.load(path)))
    assert before.exceptAll(after).count() == 0 and after.count() == 6000
    assert after.where("prediction = label").count() > 5900


def test_smaller_forests_are_parts_of_the_largest(rows):
    some = learners.assembler(FEATURES).transform(rows.where("id % 10 = 0"))
    grower = learners.forest_regressor(trees=6)
    grid = [{grower.numTrees: 3, grower.maxDepth: 4}, {grower.numTrees: 6, grower.maxDepth: 30}]
    for i, model in grower.fitMultiple(some, grid):
        alone = grower.fit(some, grid[i])
        together, apart = ({r.id: r.prediction for r in m.transform(some).collect()} for m in (model, alone))
        assert len(model.trees) == grid[i][grower.numTrees] and together == pytest.approx(apart)


def test_tuning_answers_for_all_sizes_in_one_pass(rows, short_branches, monkeypatch):
    some = learners.assembler(FEATURES).transform(rows)
    passes, predict = [], forest.ForestModel.predict
    monkeypatch.setattr(forest.ForestModel, "predict", lambda self, *args: passes.append(1) or predict(self, *args))
    sizes = [(2, 2), (2, 30), (4, 2), (4, 30)]
    model = forest.tune(learners.forest_regressor(), some, sizes, folds=2, seed=1)
    assert len(passes) == 2
    # The label has far more steps than two levels can tell apart.
    assert model.getOrDefault(model.maxDepth) == 30
    found = model.predict(some, [(2, 30), (4, 30)], "found").select("id", "found").collect()
    for i, trees in enumerate((2, 4)):
        alone = {r.id: r.prediction for r in model.copy({model.numTrees: trees}).transform(some).collect()}
        assert {r.id: r.found[i] for r in found} == pytest.approx(alone)
