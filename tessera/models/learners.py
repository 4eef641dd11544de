"""Tree learners with settings close to common single-machine defaults.

Spark's defaults (20 trees, depth 5, 32 bins) are far shallower than the usual
100 fully grown trees; these helpers set trees, depth, bins and feature subsets
explicitly.  "Unlimited" depth maps to Spark's maximum of 30.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.models.forest import MAX_BINS, Forest

UNLIMITED_DEPTH = 30


def assembler(features: Sequence[str], output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error")


def forest_regressor(trees: int = 100, depth: int = UNLIMITED_DEPTH, seed: int = 42, label: str = "label") -> Forest:
    """Regression forest using every feature at each split (bootstrap per tree)."""
    return Forest(numTrees=trees, maxDepth=depth, featureSubsetStrategy="all", seed=seed, labelCol=label, featuresCol="features")


def forest_classifier(trees: int = 100, depth: int = UNLIMITED_DEPTH, seed: int = 42, label: str = "label") -> Forest:
    """Forest for the classes 0 and 1, trying sqrt(p) features at each split."""
    return Forest(numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt", seed=seed, labelCol=label, featuresCol="features", classify=True)


def tree_classifier(depth: int = UNLIMITED_DEPTH, seed: int = 42, label: str = "label") -> DecisionTreeClassifier:
    """One unpruned Gini tree."""
    return DecisionTreeClassifier(maxDepth=depth, maxBins=MAX_BINS, impurity="gini", seed=seed,
                                  labelCol=label, featuresCol="features")


# Two presets of gradient-boosted trees: (iterations, step size, depth).
BOOSTING_PRESETS = {"standard": (100, 0.3, 6), "light": (10, 0.1, 6)}


def boosted_classifier(preset: str = "standard", seed: int = 42, label: str = "label") -> GBTClassifier:
    iters, step, depth = BOOSTING_PRESETS[preset]
    return GBTClassifier(maxIter=iters, stepSize=step, maxDepth=depth, maxBins=MAX_BINS, seed=seed,
                         labelCol=label, featuresCol="features")


def fit(df: DataFrame, features: Sequence[str], estimator, extra_stages: Sequence = ()) -> PipelineModel:
    """Fit ``[extra stages..., VectorAssembler, estimator]`` as one pipeline."""
    return without_summary(Pipeline(stages=[*extra_stages, assembler(features), estimator]).fit(df))


def without_summary(model):
    """The fitted model, or pipeline of models, without the summaries of its training.

    A summary holds the query over the training rows.  Spark sends a classifier to its tasks together with its summary,
    which is of no use there and fails if a part of that query can't be serialised.
    """
    for stage in getattr(model, "stages", [model]):
        if getattr(stage, "hasSummary", False):
            stage._java_obj.setSummary(SparkSession.active().sparkContext._jvm.scala.Option.empty())
    return model


def importances(spark: SparkSession, model: PipelineModel, features: Sequence[str]) -> DataFrame:
    """Feature importances (impurity decrease, summing to 1) with names and rank 1.. descending.

    The fitted model is a small driver-side object; its importance vector has one
    entry per feature.
    """
    vec = model.stages[-1].featureImportances.toArray().tolist()
    total = sum(vec)
    rows = [(f, float(v / total) if total > 0 else 0.0) for f, v in zip(features, vec)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    from pyspark.sql import Window

    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature").asc())).cast("int")
    return df.withColumn("rank_no", rank)


def predictions(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("label",)) -> DataFrame:
    return model.transform(df).select(*keep, F.col("prediction").cast("double").alias("prediction"))
