"""Student exam scores: null profile, factor effects and a score regression model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.models import learners
from tessera.models.metrics import binary_metrics, regression_metrics
from tessera.models.split import assign_split
from tessera.operators import cleaning
from tessera.operators.aggregates import group_mean_stderr, table_profile
from tessera.operators.columns import columns_of_type
from tessera.operators.encoding import label_encode
from tessera.session import cut_lineage
from tessera.sources.tables import read_table
from tessera.operators.quantiles import exact_quantiles

FACTORS = ["attendance", "hours_studied", "previous_scores"]
TARGET = "exam_score"
KEY = "student_id"


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "student_records")


def null_profile(df: DataFrame) -> DataFrame:
    return table_profile(df)


def factor_effects(df: DataFrame) -> DataFrame:
    return group_mean_stderr(df, FACTORS, TARGET)


def score_model(df: DataFrame, seed: int = 42) -> DataFrame:
    """Impute, code and scale the eighteen features; forest on 70%; error and median-split metrics.

    Imputation and codes are fitted on all rows; scaling on the training rows only.
    The class threshold m is the median score of all rows.
    """
    numeric = [c for c in columns_of_type(df, "numeric") if c not in (KEY, TARGET)]
    text = columns_of_type(df, "text")
    filled = cleaning.fill_values(df, {**cleaning.fit_means(df, numeric), **cleaning.fit_modes(df, text)},
                                  as_double=numeric)
    coded = label_encode(filled, text)
    features = [c for c in df.columns if c not in (KEY, TARGET)]
    # The moments, the forest and its predictions all start from these rows, so they are filled and coded once.
    split = cut_lineage(assign_split(coded.select(KEY, TARGET, *[F.col(c).cast("double").alias(c) for c in features]), [KEY], 0.3, seed))
    train = split.where(F.col("split") == "train")
    moments = cleaning.fit_moments(train, features)
    scaled = cleaning.standard_scale(split, features, moments).withColumn("label", F.col(TARGET).cast("double"))
    model = learners.fit(scaled.where(F.col("split") == "train"), features, learners.forest_regressor(seed=seed))
    pred = learners.predictions(model, scaled.where(F.col("split") == "test"))
    median = F.lit(exact_quantiles(df, [TARGET], [0.5])[TARGET][0])
    classes = pred.select((F.col("label") >= median).cast("int").alias("label"),
                          (F.col("prediction") >= median).cast("int").alias("prediction"))
    reg = regression_metrics(pred).select("test_rows", "mae", "mse", "r2").first()
    cls = binary_metrics(classes).select(F.col("recall").alias("sensitivity"), "specificity", "f1")
    # Both metric sets are single rows; the regression figures join as literals.
    return cls.select(F.lit(reg["test_rows"]).cast("bigint").alias("test_rows"),
                      *[F.lit(reg[c]).cast("double").alias(c) for c in ("mae", "mse", "r2")],
                      "sensitivity", "specificity", "f1")


def run_student_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(records(spark, root))


def run_student_factor_effects(spark: SparkSession, root: str) -> DataFrame:
    return factor_effects(records(spark, root))


def run_student_score_model(spark: SparkSession, root: str) -> DataFrame:
    return score_model(records(spark, root))


# ----------------------------------------------------------------- reference SQL (DuckDB, over views named by table)

STUDENT_FACTOR_EFFECTS_SQL = """
WITH s AS (SELECT 'attendance' AS factor, attendance AS level, exam_score FROM student_records
           UNION ALL SELECT 'hours_studied', hours_studied, exam_score FROM student_records
           UNION ALL SELECT 'previous_scores', previous_scores, exam_score FROM student_records)
SELECT factor, CAST(level AS BIGINT) AS level, CAST(COUNT(*) AS BIGINT) AS students, AVG(exam_score) AS mean_score,
       CASE WHEN COUNT(*) > 1 THEN STDDEV_SAMP(exam_score) / SQRT(COUNT(*)) END AS std_error
FROM s WHERE level IS NOT NULL AND exam_score IS NOT NULL GROUP BY 1, 2"""


# Columns of the student table, in table order.
STUDENT_COLUMNS = [
    "student_id", "hours_studied", "attendance", "parental_involvement", "access_to_resources",
    "extracurricular_activities", "sleep_hours", "previous_scores", "motivation_level", "internet_access",
    "tutoring_sessions", "family_income", "teacher_quality", "school_type", "peer_influence", "physical_activity",
    "learning_disabilities", "parental_education_level", "distance_from_home", "gender", "exam_score",
]
STUDENT_NULL_PROFILE_SQL = "WITH counts AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT({c}) AS BIGINT) AS non_null, CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS nulls, "
    f"CAST(COUNT(*) AS BIGINT) AS total_rows FROM student_records" for c in STUDENT_COLUMNS
) + """),
declared AS (
  SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'DOUBLE' THEN 'double' ELSE lower(data_type) END AS spark_type
  FROM information_schema.columns WHERE table_name = 'student_records')
SELECT column_name, position, spark_type, non_null, nulls, total_rows FROM counts JOIN declared USING (column_name)"""
