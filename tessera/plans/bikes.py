"""Bike stations: daily rentals and classifiers of whether a station is functioning.

The target is ``functioning_day`` ('Yes' = 1).  Models share one stratified 70/30
split drawn from a hash of (station_id, date, hour), so every model sees the same
held-out hours.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import parse_day_month_year
from tessera.models import knn, learners
from tessera.models.metrics import binary_metrics
from tessera.models.split import stratified_split
from tessera.operators.encoding import label_encode
from tessera.session import cut_lineage
from tessera.sources.csv_scan import read_text_csv
from tessera.sources.tables import read_table

# The seven features kept for the day classifiers.
DAY_FEATURES = ["rented_bike_count", "humidity_pct", "visibility_10m", "temperature_c", "wind_speed_ms",
                "dew_point_temperature_c", "seasons_enc"]
# The eleven candidate features ranked by importance.
RANKED_FEATURES = ["rented_bike_count", "temperature_c", "humidity_pct", "wind_speed_ms", "visibility_10m",
                   "dew_point_temperature_c", "solar_radiation_mj_m2", "rainfall_mm", "snowfall_cm", "seasons_enc",
                   "holiday_enc"]
METRICS = ["accuracy", "precision", "recall", "specificity", "f1"]
# Titles of the columns in the stations' own files, which are ISO-8859-1.
FILE_TITLES = {
    "station_id": "Station", "date": "Date", "hour": "Hour", "rented_bike_count": "Rented Bike Count", "temperature_c": "Temperature(°C)",
    "humidity_pct": "Humidity(%)", "wind_speed_ms": "Wind speed (m/s)", "visibility_10m": "Visibility (10m)",
    "dew_point_temperature_c": "Dew point temperature(°C)", "solar_radiation_mj_m2": "Solar Radiation (MJ/m2)", "rainfall_mm": "Rainfall(mm)",
    "snowfall_cm": "Snowfall (cm)", "seasons": "Seasons", "holiday": "Holiday",
}


def hours(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bike_hours")


def daily_rentals(df: DataFrame) -> DataFrame:
    """Per station and day: rentals, hours, functioning hours and the peak hour (earliest on ties)."""
    d = df.withColumn("rental_date", parse_day_month_year("date", sep="/"))
    return d.groupBy("station_id", "rental_date").agg(
        F.sum("rented_bike_count").cast("bigint").alias("rentals"),
        F.count(F.lit(1)).cast("bigint").alias("hours"),
        F.count_if(F.col("functioning_day") == "Yes").cast("bigint").alias("functioning_hours"),
        F.max_by("hour", F.struct(F.col("rented_bike_count"), -F.col("hour"))).cast("bigint").alias("peak_hour"),
    )


def model_frame(df: DataFrame) -> DataFrame:
    """Coded texts, numeric label and a sortable row key (station, parsed date, hour)."""
    coded = label_encode(df, ["seasons", "holiday"], suffix="_enc")
    label = F.coalesce(F.col("functioning_day") == "Yes", F.lit(False)).cast("int")
    return coded.withColumn("label", label).withColumn(
        "row_key", F.struct("station_id", parse_day_month_year("date", sep="/").alias("day"), "hour"))


def shared_split(df: DataFrame, seed: int = 42, features: list[str] = DAY_FEATURES) -> DataFrame:
    """The 70/30 split of the hours whose model features are all present.

    A learner cannot place a row with a missing feature, and a missing distance would
    rank first among k-NN neighbours, so such rows are neither trained on nor scored.
    Each row's side depends only on its own identity, so the rule moves no other row.
    """
    complete = model_frame(df).where(reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in features]))
    # Both sides of the split are used, some of them many times, so it is worked out once.
    return cut_lineage(stratified_split(complete, ["station_id", "date", "hour"], "label", 0.3, seed))


def _fit_predict(split: DataFrame, estimator, features) -> DataFrame:
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = learners.fit(train.withColumn("label", F.col("label").cast("double")), features, estimator)
    return learners.predictions(model, test, keep=("label",))


def forest_predictions(split: DataFrame, seed: int = 42) -> DataFrame:
    return _fit_predict(split, learners.forest_classifier(seed=seed), DAY_FEATURES)


def boosting_predictions(split: DataFrame, seed: int = 42) -> DataFrame:
    return _fit_predict(split, learners.boosted_classifier("standard", seed=seed), DAY_FEATURES)


def fit_day_model(df: DataFrame, seed: int = 42) -> PipelineModel:
    """The forest of ``day_forest`` with its season codes as the first stage, so that new hours are coded as in training."""
    seasons = StringIndexer(inputCol="seasons", outputCol="seasons_enc", stringOrderType="alphabetAsc", handleInvalid="keep").fit(df)
    train = shared_split(df, seed).where(F.col("split") == "train").withColumn("label", F.col("label").cast("double"))
    forest = learners.fit(train, DAY_FEATURES, learners.forest_classifier(seed=seed))
    return PipelineModel([seasons, *forest.stages])


def read_new_hours(spark: SparkSession, path: str) -> DataFrame:
    """New station hours from headed files with the stations' titles; a measurement that is no number is null."""
    texts = read_text_csv(spark, path, "ISO-8859-1")
    kinds = {"station_id": "bigint", "hour": "bigint", "date": "string", "seasons": "string", "holiday": "string"}
    return texts.select(*[F.col(f"`{title}`").try_cast(kinds.get(name, "double")).alias(name) for name, title in FILE_TITLES.items()])


def score_hours(model: PipelineModel, hours: DataFrame) -> DataFrame:
    """'Yes' or 'No' per hour; null if a feature is missing or the season was not seen in training."""
    measured = [f for f in DAY_FEATURES if f != "seasons_enc"]
    complete = reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in measured])
    filled = hours.select("station_id", "date", "hour", "seasons", complete.alias("complete"), *[F.coalesce(f, F.lit(0)).alias(f) for f in measured])
    known = F.col("complete") & (F.col("seasons_enc") < len(model.stages[0].labels))
    return model.transform(filled).select("station_id", "date", "hour", F.when(known, F.when(F.col("prediction") == 1, "Yes").otherwise("No"))
                                          .alias("predicted_functioning_day"))


def score_new_hours(spark: SparkSession, df: DataFrame, new_hours: str, model_path: str) -> DataFrame:
    """Fit the day model, save it, and score a folder of new hours with the saved one."""
    fit_day_model(df).write().overwrite().save(model_path)
    return score_hours(PipelineModel.load(model_path), read_new_hours(spark, new_hours))


def knn_neighbours(split: DataFrame, k: int) -> DataFrame:
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    return knn.nearest_neighbours(train, test, DAY_FEATURES, k, "row_key", "row_key", "label")


def knn_predictions(split: DataFrame, k: int = 5) -> DataFrame:
    v = knn.votes(knn_neighbours(split, k), "row_key", [k])
    test = split.where(F.col("split") == "test").select("row_key", "label")
    return test.join(v, "row_key").select("label", F.col("prediction").cast("double"))


def _model_row(name: str, preds: DataFrame) -> DataFrame:
    m = binary_metrics(preds)
    return m.select(F.lit(name).alias("model"), "test_rows", *METRICS)


def day_forest(df: DataFrame) -> DataFrame:
    return _model_row("forest", forest_predictions(shared_split(df)))


def day_boosting(df: DataFrame) -> DataFrame:
    return _model_row("boosting", boosting_predictions(shared_split(df)))


def day_knn(df: DataFrame, k: int = 5) -> DataFrame:
    m = _model_row("knn", knn_predictions(shared_split(df), k))
    return m.select("model", F.lit(k).cast("int").alias("k"), "test_rows", *METRICS)


def knn_error_sweep(df: DataFrame, k_max: int = 39) -> DataFrame:
    """Held-out error for k = 1..k_max from one top-k_max neighbour search."""
    split = shared_split(df)
    v = knn.votes(knn_neighbours(split, k_max), "row_key", list(range(1, k_max + 1)))
    test = split.where(F.col("split") == "test").select("row_key", "label")
    errs = test.join(v, "row_key").groupBy("k").agg(
        F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("error_rate"))
    from pyspark.sql import Window

    best = F.row_number().over(Window.orderBy("error_rate", "k")) == 1
    return errs.select(F.col("k").cast("int"), "error_rate", best.alias("best"))


def feature_ranking(spark: SparkSession, df: DataFrame, seed: int = 42) -> DataFrame:
    split = shared_split(df, seed, RANKED_FEATURES)
    train = split.where(F.col("split") == "train").withColumn("label", F.col("label").cast("double"))
    model = learners.fit(train, RANKED_FEATURES, learners.forest_classifier(seed=seed))
    return learners.importances(spark, model, RANKED_FEATURES)


def model_comparison(df: DataFrame) -> DataFrame:
    """Forest, k-NN (k = 5) and boosting on one shared split, ranked by F1, then accuracy, then name."""
    split = shared_split(df)
    rows = _model_row("forest", forest_predictions(split)).unionByName(
        _model_row("knn", knn_predictions(split, 5))).unionByName(_model_row("boosting", boosting_predictions(split)))
    from pyspark.sql import Window

    rank = F.row_number().over(Window.orderBy(F.col("f1").desc(), F.col("accuracy").desc(), F.col("model").asc()))
    return rows.select("model", *METRICS, rank.cast("int").alias("rank_no"))


def run_bike_daily_rentals(spark: SparkSession, root: str) -> DataFrame:
    return daily_rentals(hours(spark, root))


def run_bike_feature_ranking(spark: SparkSession, root: str) -> DataFrame:
    return feature_ranking(spark, hours(spark, root))


def run_bike_day_forest(spark: SparkSession, root: str) -> DataFrame:
    return day_forest(hours(spark, root))


def run_bike_day_boosting(spark: SparkSession, root: str) -> DataFrame:
    return day_boosting(hours(spark, root))


def run_bike_day_knn(spark: SparkSession, root: str) -> DataFrame:
    return day_knn(hours(spark, root))


def run_bike_knn_error_sweep(spark: SparkSession, root: str) -> DataFrame:
    return knn_error_sweep(hours(spark, root))


def run_bike_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    return model_comparison(hours(spark, root))


# ----------------------------------------------------------------- reference SQL (DuckDB, over views named by table)

BIKE_DAILY_RENTALS_SQL = """
SELECT station_id, CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN
         try_cast(concat_ws('-', split_part(date, '/', 3), lpad(split_part(date, '/', 2), 2, '0'), lpad(split_part(date, '/', 1), 2, '0')) AS DATE)
       END AS rental_date,
       CAST(SUM(rented_bike_count) AS BIGINT) AS rentals, CAST(COUNT(*) AS BIGINT) AS hours,
       CAST(COUNT(*) FILTER (WHERE functioning_day = 'Yes') AS BIGINT) AS functioning_hours,
       CAST(arg_max(hour, rented_bike_count * 100 - hour) AS BIGINT) AS peak_hour
FROM bike_hours GROUP BY 1, 2"""
