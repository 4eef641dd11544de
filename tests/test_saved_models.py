"""Saved models: their quality, what they predict after loading, and what moves their predictions."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tessera.models import learners
from tessera.plans import bikes, delivery
from tessera.sources.csv import write_csv
from tests.conftest import data_dir


def folder(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{name}-", dir="/tmp") + "/model"


# ----------------------------------------------------------------- policies


# ----------------------------------------------------------------- bikes and survey

def test_loaded_day_model_predicts_as_before(spark):
    hours = bikes.hours(spark, data_dir("odd")).cache()
    model, path = bikes.fit_day_model(hours), folder("day")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    titled = hours.select(*[F.col(name).alias(title) for name, title in bikes.FILE_TITLES.items()])
    write_csv(titled, path + "-new", encoding="latin1")
    new = bikes.read_new_hours(spark, path + "-new")
    before, after = (bikes.score_hours(m, h) for m, h in ((model, hours), (loaded, new)))
    assert before.exceptAll(after).count() == 0 and after.count() == hours.count()
    # The forest places complete hours as the report's forest does.
    split = bikes.shared_split(hours)
    report = bikes.forest_predictions(split).groupBy("prediction").count().collect()
    own = bikes.score_hours(loaded, split.where("split = 'test'")).groupBy("predicted_functioning_day").count().collect()
    assert sorted(r["count"] for r in report) == sorted(r["count"] for r in own)
    # A season that was not in the training, a missing one and a missing measurement have no prediction.
    odd = hours.where("seasons IS NOT NULL").dropna(subset=bikes.DAY_FEATURES[:-1]).limit(1)
    cases = odd.withColumn("seasons", F.lit("Monsoon")).unionByName(odd.withColumn("seasons", F.lit(None).cast("string"))).unionByName(
        odd.withColumn("humidity_pct", F.lit(None).cast("long"))).unionByName(odd)
    assert sorted(str(r.predicted_functioning_day) for r in bikes.score_hours(loaded, cases).collect())[:3] == ["None"] * 3


def test_loaded_survey_tree_scores_every_respondent(spark):
    answers = delivery.survey(spark, data_dir("odd")).cache()
    path = folder("tree")
    write_csv(answers.drop("output"), path + "-new")
    scored = {r.response_id: r.predicted_output for r in delivery.score_new_respondents(spark, answers, path + "-new", path).collect()}
    before = {r.response_id: r.predicted_output for r in delivery.score_respondents(delivery.fit_tree(answers), answers).collect()}
    assert scored == before and set(scored.values()) == {"Yes", "No"}
    known = {r.response_id: r.output for r in answers.select("response_id", "output").collect()}
    assert sum(scored[i] == known[i] for i in known) > 0.6 * len(known)
    draw = random.Random(1)
    rows = [(i, draw.choice(["More than 60 minutes", "60 minutes", "about 60"]), "3", None, "12.5") for i in range(5)]
    new = spark.createDataFrame(rows, "response_id long, maximum_wait_time string, family_size string, longitude string, latitude string")
    assert len({r.predicted_output for r in delivery.score_respondents(delivery.fit_tree(answers), new).collect()}) == 1


def test_fitted_classifier_leaves_its_training_summary_behind(spark):
    rows = spark.range(40).select((F.col("id") % 7).alias("a"), (F.col("id") % 2).cast("double").alias("label"))
    model = learners.fit(rows, ["a"], learners.forest_classifier(trees=2))
    assert not model.stages[-1].hasSummary
    assert learners.predictions(model, rows).count() == 40
