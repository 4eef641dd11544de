"""Online food delivery survey: answer profiles, numeric preparation and reorder-intent models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import first_digits, to_decimal_or_zero
from tessera.models import learners
from tessera.models.metrics import binary_metrics, confusion_matrix, macro_metrics
from tessera.models.split import assign_split
from tessera.operators.aggregates import answer_shares, describe_numeric, modes_with_ties
from tessera.operators.columns import normalize_name
from tessera.operators.encoding import label_encode
from tessera.sources.csv import csv_header
from tessera.sources.csv_scan import read_text_csv
from tessera.sources.tables import read_table

# The five-level agreement questions, then the importance questions, in table order.
AGREEMENT_FIRST, AGREEMENT_LAST = "ease_and_convenient", "order_placed_by_mistake"
IMPORTANCE_FIRST, IMPORTANCE_LAST = "residence_in_busy_location", "good_quantity"
MIXED_COUNTS = ["low_quantity_low_time", "less_delivery_time", "number_of_calls"]
NUMERIC = ["age", "family_size", "pin_code", "latitude", "longitude"]
MODEL_FEATURES = ["wait_minutes", "family_size", "longitude", "latitude"]
KEY = "response_id"


def survey(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "delivery_survey")


def _span(columns: list[str], first: str, last: str) -> list[str]:
    return columns[columns.index(first): columns.index(last) + 1]


def answer_columns(df: DataFrame) -> list[str]:
    """The thirty-one five-level answers: the agreement block and the importance block."""
    agree = _span(df.columns, AGREEMENT_FIRST, AGREEMENT_LAST)
    importance = [c for c in _span(df.columns, IMPORTANCE_FIRST, IMPORTANCE_LAST) if c not in MIXED_COUNTS]
    return agree + importance


def answer_distribution(df: DataFrame) -> DataFrame:
    return answer_shares(df, answer_columns(df))


def describe(df: DataFrame) -> DataFrame:
    return describe_numeric(df, NUMERIC)


def modes(df: DataFrame) -> DataFrame:
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name != "reviews"]
    return modes_with_ties(df, text)


def prepare(df: DataFrame) -> DataFrame:
    """Wait minutes from text, mixed counts as numbers (else 0), review gaps as 'NIL', 0/1 label."""
    return df.select(
        KEY, first_digits("maximum_wait_time").alias("wait_minutes"),
        *[to_decimal_or_zero(c).alias(c) for c in MIXED_COUNTS],
        F.coalesce("reviews", F.lit("NIL")).alias("reviews"),
        (F.col("output") == "Yes").cast("int").alias("output_label"),
    )


def model_features(df: DataFrame) -> DataFrame:
    """The four final features, nulls as 0; numbers may come as text."""
    number = {c: F.col(c).try_cast("double") for c in MODEL_FEATURES[1:]} | {"wait_minutes": first_digits("maximum_wait_time")}
    return df.select(KEY, *[F.coalesce(number[c], F.lit(0.0)).alias(c) for c in MODEL_FEATURES], *[c for c in ("output",) if c in df.columns])


def model_frame(df: DataFrame) -> DataFrame:
    """The four final features and the label."""
    return model_features(df).select(KEY, *MODEL_FEATURES, (F.col("output") == "Yes").cast("double").alias("label"))


def _split(frame: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    s = assign_split(frame, [KEY], 0.3, seed)
    return s.where(F.col("split") == "train"), s.where(F.col("split") == "test")


def fit_tree(df: DataFrame, seed: int = 42) -> PipelineModel:
    return learners.fit(_split(model_frame(df), seed)[0], MODEL_FEATURES, learners.tree_classifier(seed=seed))


def tree_predictions(df: DataFrame, seed: int = 42) -> DataFrame:
    return learners.predictions(fit_tree(df, seed), _split(model_frame(df), seed)[1])


def score_respondents(model: PipelineModel, df: DataFrame) -> DataFrame:
    """'Yes' or 'No' per respondent: whether they are expected to order again."""
    scored = model.transform(model_features(df))
    return scored.select(F.col(KEY).cast("bigint").alias(KEY), F.when(F.col("prediction") == 1, "Yes").otherwise("No").alias("predicted_output"))


def score_new_respondents(spark: SparkSession, df: DataFrame, new_answers: str, model_path: str) -> DataFrame:
    """Fit the reorder tree, save it, and score a headed CSV folder of new respondents with the saved one."""
    fit_tree(df).write().overwrite().save(model_path)
    return score_respondents(PipelineModel.load(model_path), read_text_csv(spark, new_answers))


def survey_tree(df: DataFrame) -> DataFrame:
    m = macro_metrics(tree_predictions(df))
    return m.select(F.lit("tree").alias("model"), "test_rows", "accuracy", "precision", "recall", "f1")


def survey_boosting(df: DataFrame, seed: int = 42) -> DataFrame:
    train, test = _split(model_frame(df), seed)
    model = learners.fit(train, MODEL_FEATURES, learners.boosted_classifier("light", seed=seed))
    m = binary_metrics(learners.predictions(model, test))
    return m.select(F.lit("boosting").alias("model"), "test_rows", "accuracy", "precision", "recall", "f1")


def survey_confusion(df: DataFrame) -> DataFrame:
    return confusion_matrix(tree_predictions(df))


def feature_ranking(spark: SparkSession, df: DataFrame, seed: int = 42) -> DataFrame:
    """Tree importances over every coded answer (numbers as they are, texts coded with null as 'nan')."""
    skip = {KEY, "output", "reviews"}
    numbers = [f.name for f in df.schema.fields if f.name not in skip and f.dataType.simpleString() != "string"]
    texts = [f.name for f in df.schema.fields if f.name not in skip and f.dataType.simpleString() == "string"]
    special = ["maximum_wait_time", *MIXED_COUNTS]
    coded_texts = [c for c in texts if c not in special]
    derived = df.select(
        KEY, *numbers, *coded_texts,
        first_digits("maximum_wait_time").alias("maximum_wait_time"),
        *[to_decimal_or_zero(c).alias(c) for c in MIXED_COUNTS],
        (F.col("output") == "Yes").cast("double").alias("label"),
    )
    coded = label_encode(derived, coded_texts, null_text="nan")
    features = [c for c in df.columns if c not in skip]
    frame = coded.select(KEY, "label", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features])
    train, _ = _split(frame, seed)
    model = learners.fit(train, features, learners.tree_classifier(seed=seed))
    return learners.importances(spark, model, features)


def header_normalization(spark: SparkSession, path: str) -> DataFrame:
    """Raw header texts of a survey CSV export and their lower snake case names."""
    raw = csv_header(spark, path)
    rows = [(i + 1, r, normalize_name(r)) for i, r in enumerate(raw)]
    return spark.createDataFrame(rows, "position int, raw_name string, normalized_name string")


def run_delivery_survey_prepare(spark: SparkSession, root: str) -> DataFrame:
    return prepare(survey(spark, root))


def run_delivery_survey_tree(spark: SparkSession, root: str) -> DataFrame:
    return survey_tree(survey(spark, root))


def run_delivery_survey_boosting(spark: SparkSession, root: str) -> DataFrame:
    return survey_boosting(survey(spark, root))


def run_delivery_feature_ranking(spark: SparkSession, root: str) -> DataFrame:
    return feature_ranking(spark, survey(spark, root))


def run_delivery_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return survey_confusion(survey(spark, root))


def run_delivery_survey_describe(spark: SparkSession, root: str) -> DataFrame:
    return describe(survey(spark, root))


def run_delivery_survey_modes(spark: SparkSession, root: str) -> DataFrame:
    return modes(survey(spark, root))


def run_delivery_answer_distribution(spark: SparkSession, root: str) -> DataFrame:
    return answer_distribution(survey(spark, root))


# ----------------------------------------------------------------- reference SQL (DuckDB, over views named by table)

DELIVERY_SURVEY_PREPARE_SQL = """
SELECT response_id,
       CAST(NULLIF(regexp_extract(maximum_wait_time, '([0-9]+)', 1), '') AS DOUBLE) AS wait_minutes,
       CASE WHEN regexp_full_match(trim(low_quantity_low_time), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(trim(low_quantity_low_time) AS DOUBLE) ELSE 0.0 END AS low_quantity_low_time,
       CASE WHEN regexp_full_match(trim(less_delivery_time), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(trim(less_delivery_time) AS DOUBLE) ELSE 0.0 END AS less_delivery_time,
       CASE WHEN regexp_full_match(trim(number_of_calls), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(trim(number_of_calls) AS DOUBLE) ELSE 0.0 END AS number_of_calls,
       COALESCE(reviews, 'NIL') AS reviews, CAST(CASE WHEN output = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS output_label
FROM delivery_survey"""
# The thirty-one five-level answer columns of the survey table, in table order.
ANSWER_QUESTIONS = [
    "ease_and_convenient", "time_saving", "more_restaurant_choices", "easy_payment_option",
    "more_offers_and_discount", "good_food_quality", "good_tracking_system", "self_cooking", "health_concern",
    "late_delivery", "poor_hygiene", "bad_past_experience", "unavailability", "unaffordable", "long_delivery_time",
    "delay_of_delivery_person_getting_assigned", "delay_of_delivery_person_picking_up_food", "wrong_order_delivered",
    "missing_item", "order_placed_by_mistake", "residence_in_busy_location", "google_maps_accuracy",
    "good_road_condition", "delivery_person_ability", "influence_of_rating", "high_quality_of_package", "politeness",
    "freshness", "temperature", "good_taste", "good_quantity",
]
DELIVERY_ANSWER_DISTRIBUTION_SQL = "WITH answers AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS question, {c} AS answer FROM delivery_survey WHERE {c} IS NOT NULL" for c in ANSWER_QUESTIONS
) + """)
SELECT question, answer, CAST(COUNT(*) AS BIGINT) AS respondents,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY question) AS share_pct
FROM answers GROUP BY question, answer"""
# Text columns of the survey table other than the free-text reviews, in table order.
SURVEY_TEXT_COLUMNS = [
    "gender", "marital_status", "occupation", "monthly_income", "educational_qualifications", "medium_p1",
    "medium_p2", "meal_p1", "meal_p2", "perference_p1", "perference_p2", "ease_and_convenient", "time_saving",
    "more_restaurant_choices", "easy_payment_option", "more_offers_and_discount", "good_food_quality",
    "good_tracking_system", "self_cooking", "health_concern", "late_delivery", "poor_hygiene", "bad_past_experience",
    "unavailability", "unaffordable", "long_delivery_time", "delay_of_delivery_person_getting_assigned",
    "delay_of_delivery_person_picking_up_food", "wrong_order_delivered", "missing_item", "order_placed_by_mistake",
    "influence_of_time", "order_time", "maximum_wait_time", "residence_in_busy_location", "google_maps_accuracy",
    "good_road_condition", "low_quantity_low_time", "delivery_person_ability", "influence_of_rating",
    "less_delivery_time", "high_quality_of_package", "number_of_calls", "politeness", "freshness", "temperature",
    "good_taste", "good_quantity", "output",
]
DELIVERY_SURVEY_MODES_SQL = "WITH counted AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS mode_value, CAST(COUNT(*) AS BIGINT) AS occurrences "
    f"FROM delivery_survey WHERE {c} IS NOT NULL GROUP BY {c}" for c in SURVEY_TEXT_COLUMNS
) + """)
SELECT column_name, mode_value, occurrences FROM counted
QUALIFY occurrences = MAX(occurrences) OVER (PARTITION BY column_name)"""
DELIVERY_SURVEY_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, CAST(COUNT({c}) AS BIGINT) AS count, AVG({c}) AS mean,
        CASE WHEN COUNT({c}) >= 2 THEN STDDEV_SAMP({c}) END AS std, CAST(MIN({c}) AS DOUBLE) AS min,
        quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75,
        CAST(MAX({c}) AS DOUBLE) AS max FROM delivery_survey""" for c in NUMERIC)
