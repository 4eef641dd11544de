"""Electronics orders: cleaning for modelling, customer spend and frequency, revenue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import parse_day_month_year
from tessera.operators import cleaning
from tessera.operators.binning import histogram
from tessera.sources.tables import read_table

CAPPED_COLUMNS = ["age", "rating", "total_price", "unit_price", "quantity", "addon_total"]
CLEAN_COLUMNS = ["age", "gender", "loyalty_member", "product_type", "order_status", "payment_method", "shipping_type",
                 "rating", "total_price", "unit_price", "quantity", "purchase_date", "addons_purchased", "addon_total"]


def purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "device_purchases")


def clean(df: DataFrame) -> DataFrame:
    """Parse dates, fill add-ons, keep positive prices, drop identifiers, then cap and scale six columns.

    Capping uses each column's own IQR fences over the kept rows; scaling uses the
    mean and population sd of the capped values.  Two small aggregates, two projections.
    """
    prepared = (
        df.withColumn("purchase_date", parse_day_month_year("purchase_date"))
        .withColumn("addons_purchased", F.coalesce("addons_purchased", F.lit("None")))
        .withColumn("addon_total", F.coalesce("addon_total", F.lit(0.0)))
        .where((F.col("total_price") > 0) & (F.col("unit_price") > 0))
        .drop("customer_id", "sku")
    )
    capped = cleaning.iqr_cap(prepared, CAPPED_COLUMNS)
    scaled = cleaning.standard_scale(capped, CAPPED_COLUMNS)
    return scaled.select(*CLEAN_COLUMNS)


def customer_spend(df: DataFrame) -> DataFrame:
    g = df.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("total_spend"),
        F.count(F.lit(1)).cast("bigint").alias("purchase_frequency"))
    return g.orderBy(F.col("total_spend").desc(), F.col("customer_id").asc())


def frequency_histogram(df: DataFrame, bins: int = 10) -> DataFrame:
    f = df.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("f"))
    return histogram(f, "f", bins, "customers")


def revenue_by_product_type(df: DataFrame) -> DataFrame:
    return df.where(F.col("product_type").isNotNull()).groupBy("product_type").agg(
        F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("orders"))


def monthly_revenue(df: DataFrame) -> DataFrame:
    kept = df.where((F.col("order_status") == "Completed") & (F.col("total_price") > 0)).withColumn(
        "__d", parse_day_month_year("purchase_date")).where(F.col("__d").isNotNull())
    return kept.groupBy(F.trunc("__d", "month").alias("month")).agg(
        F.sum("total_price").alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"))


def run_electronics_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean(purchases(spark, root))


def run_customer_spend_table(spark: SparkSession, root: str) -> DataFrame:
    return customer_spend(purchases(spark, root))


def run_customer_frequency_histogram(spark: SparkSession, root: str) -> DataFrame:
    return frequency_histogram(purchases(spark, root))


def run_revenue_by_product_type(spark: SparkSession, root: str) -> DataFrame:
    return revenue_by_product_type(purchases(spark, root))


def run_electronics_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue(purchases(spark, root))


# ----------------------------------------------------------------- reference SQL (DuckDB, over views named by table)

_PARSED_DATE = ("CASE WHEN regexp_full_match(purchase_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN "
                "try_cast(concat_ws('-', split_part(purchase_date, '-', 3), lpad(split_part(purchase_date, '-', 2), 2, '0'), "
                "lpad(split_part(purchase_date, '-', 1), 2, '0')) AS DATE) END")
CUSTOMER_SPEND_TABLE_SQL = """
SELECT customer_id, COALESCE(SUM(total_price), 0.0) AS total_spend, CAST(COUNT(*) AS BIGINT) AS purchase_frequency
FROM device_purchases WHERE customer_id IS NOT NULL GROUP BY 1"""
REVENUE_BY_PRODUCT_TYPE_SQL = """
SELECT product_type, COALESCE(SUM(total_price), 0.0) AS revenue, CAST(COUNT(*) AS BIGINT) AS orders
FROM device_purchases WHERE product_type IS NOT NULL GROUP BY 1"""
ELECTRONICS_MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', d) AS DATE) AS month, SUM(total_price) AS revenue, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM (SELECT *, {_PARSED_DATE} AS d FROM device_purchases WHERE order_status = 'Completed' AND total_price > 0) t
WHERE d IS NOT NULL GROUP BY 1"""
CUSTOMER_FREQUENCY_HISTOGRAM_SQL = """
WITH f AS (SELECT customer_id, COUNT(*) AS f FROM device_purchases WHERE customer_id IS NOT NULL GROUP BY 1),
fr AS (SELECT CASE WHEN MIN(f) = MAX(f) THEN MIN(f) - 0.5 ELSE MIN(f) END AS lo,
              CASE WHEN MIN(f) = MAX(f) THEN MIN(f) + 0.5 ELSE MAX(f) END AS hi FROM f HAVING COUNT(*) > 0),
bins AS (SELECT i AS bin_index, lo + i * ((hi - lo) / 10) AS bin_lo,
                CASE WHEN i + 1 >= 10 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 10) END AS bin_hi FROM fr, range(10) r(i))
SELECT CAST(bin_index AS INTEGER) AS bin_index, bin_lo, bin_hi,
       CAST((SELECT COUNT(*) FROM f WHERE f >= bin_lo AND (f < bin_hi OR (bin_index = 9 AND f <= bin_hi))) AS BIGINT) AS customers
FROM bins"""


def _capped_sql(c: str) -> str:
    fence = f"(q3_{c} - q1_{c}) * 1.5"
    return f"CASE WHEN {c} IS NULL THEN NULL ELSE LEAST(GREATEST({c}, q1_{c} - {fence}), q3_{c} + {fence}) END AS {c}"


def _scaled_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN NULL WHEN sd_{c} = 0 THEN 0.0 ELSE ({c} - mean_{c}) / sd_{c} END AS {c}"


ELECTRONICS_CLEAN_SQL = f"""
WITH kept AS (
  SELECT CAST(age AS DOUBLE) AS age, gender, loyalty_member, product_type, order_status, payment_method,
         shipping_type, CAST(rating AS DOUBLE) AS rating, total_price, unit_price, CAST(quantity AS DOUBLE) AS quantity,
         CASE WHEN regexp_full_match(purchase_date, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
              THEN CAST(try_strptime(purchase_date, '%d-%m-%Y') AS DATE) END AS purchase_date,
         COALESCE(addons_purchased, 'None') AS addons_purchased, COALESCE(addon_total, 0.0) AS addon_total
  FROM device_purchases WHERE total_price > 0 AND unit_price > 0),
fences AS (SELECT {", ".join(f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.75) AS q3_{c}" for c in CAPPED_COLUMNS)}
           FROM kept),
capped AS (SELECT * REPLACE ({", ".join(_capped_sql(c) for c in CAPPED_COLUMNS)}) FROM kept, fences),
moments AS (SELECT {", ".join(f"AVG({c}) AS mean_{c}, stddev_pop({c}) AS sd_{c}" for c in CAPPED_COLUMNS)} FROM capped)
SELECT {", ".join(CLEAN_COLUMNS)} FROM (
  SELECT * REPLACE ({", ".join(_scaled_sql(c) for c in CAPPED_COLUMNS)}) FROM capped, moments)"""
