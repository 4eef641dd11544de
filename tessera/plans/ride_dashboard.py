"""The ride dashboard from a small summary table, so that a selection never rereads the bookings.

The summary has one row per day, vehicle type, status and payment method, with sums and counts that add up over any
selection of them.  Every report here gives what the report of the same name gives from the bookings themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import session
from tessera.functions import utc_date
from tessera.operators import aggregates as agg
from tessera.plans.rides import DASHBOARD_STATUSES, bookings, select_rides, status_column

KEYS = ["booking_date", "vehicle_type", "booking_status", "payment_method"]
MEASURES = ["booking_value", "ride_distance", "customer_rating", "v_tat", "c_tat"]


def summarise(df: DataFrame) -> DataFrame:
    """Rides per key with the sum and count of each measure's values; a null key is a value of its own."""
    totals = [column for m in MEASURES for column in
              (F.coalesce(F.sum(m), F.lit(0.0)).alias(f"{m}_sum"), F.count(m).cast("bigint").alias(f"{m}_count"))]
    return df.withColumn("booking_date", utc_date("booking_ts")).groupBy(*KEYS).agg(F.count(F.lit(1)).cast("bigint").alias("rides"), *totals)


def publish_summary(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    summarise(df).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _success() -> Column:
    return F.col("booking_status") == "Success"


def _mean(measure: str, where: Column | None = None) -> Column:
    total, count = F.col(f"{measure}_sum"), F.col(f"{measure}_count")
    if where is not None:
        total, count = F.when(where, total), F.when(where, count)
    return F.try_divide(F.sum(total), F.sum(count))


def _sum(column: str, where: Column) -> Column:
    return F.coalesce(F.sum(F.when(where, F.col(column))), F.lit(0.0))


def ride_kpis(summary: DataFrame, vehicles: Sequence[str] = (), statuses: Sequence[str] = ()) -> DataFrame:
    rides = F.coalesce(F.sum("rides"), F.lit(0))
    return select_rides(summary, vehicles, statuses).agg(
        rides.cast("bigint").alias("total_bookings"), F.try_divide(F.sum(F.when(_success(), F.col("rides")).otherwise(0)) * 100.0, rides).alias("success_pct"),
        _mean("booking_value", _success()).alias("avg_revenue"), _mean("customer_rating").alias("avg_customer_rating"),
        _sum("booking_value_sum", _success()).alias("total_revenue"))


def ride_turnaround(summary: DataFrame, vehicles: Sequence[str] = (), statuses: Sequence[str] = ()) -> DataFrame:
    means = select_rides(summary, vehicles, statuses).agg(_mean("v_tat").alias("v_tat"), _mean("c_tat").alias("c_tat"))
    return means.unpivot([], ["v_tat", "c_tat"], "metric", "value")


def ride_fulfillment_by_vehicle(summary: DataFrame, vehicles: Sequence[str] = (), statuses: Sequence[str] = ()) -> DataFrame:
    kept = select_rides(summary, vehicles, statuses).where(F.col("vehicle_type").isNotNull())
    shares = kept.groupBy("vehicle_type").agg((F.sum(F.when(_success(), F.col("rides")).otherwise(0)) * 100.0 / F.sum("rides")).alias("success_pct"))
    return agg.ranked(shares, [F.col("success_pct").desc(), F.col("vehicle_type").asc()]).select("rank", "vehicle_type", "success_pct")


def ride_success_distance(summary: DataFrame, vehicles: Sequence[str] = (), statuses: Sequence[str] = ()) -> DataFrame:
    kept = select_rides(summary, vehicles, statuses).where(_success() & F.col("vehicle_type").isNotNull())
    means = kept.groupBy("vehicle_type").agg(_mean("ride_distance").alias("avg_distance"))
    return agg.ranked(means, [F.col("avg_distance").desc_nulls_last(), F.col("vehicle_type").asc()]).select("rank", "vehicle_type", "avg_distance")


def ride_payment_by_status(summary: DataFrame, vehicles: Sequence[str] = (), statuses: Sequence[str] = ()) -> DataFrame:
    kept = select_rides(summary, vehicles, statuses).where(F.col("payment_method").isNotNull() & F.col("booking_status").isNotNull())
    return kept.groupBy("payment_method").agg(*[
        _sum("booking_value_sum", F.col("booking_status") == s).alias(status_column(s)) for s in sorted(DASHBOARD_STATUSES)])


def _days(summary: DataFrame, month: int, year: int | None) -> DataFrame:
    date = F.col("booking_date")
    wanted = (F.month(date) == month) if year is None else (F.month(date) == month) & (F.year(date) == year)
    return summary.where(wanted).withColumn("day", F.dayofmonth(date).cast("int"))


def ride_daily_bookings(summary: DataFrame, month: int = 7, year: int | None = None, vehicles: Sequence[str] = (), statuses: Sequence[str] = ()) -> DataFrame:
    return _days(select_rides(summary, vehicles, statuses), month, year).groupBy("day").agg(F.sum("rides").cast("bigint").alias("bookings"))


def ride_daily_revenue(summary: DataFrame, month: int = 7, year: int | None = None, vehicles: Sequence[str] = (), statuses: Sequence[str] = ()) -> DataFrame:
    kept = _days(select_rides(summary, vehicles, statuses).where(_success()), month, year)
    return kept.groupBy("day").agg(F.sum("booking_value_sum").alias("revenue"))


def run_ride_dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    return publish_summary(spark, bookings(spark, root), session.work_path(spark, "ride_dashboard"))


# ----------------------------------------------------------------- reference SQL (DuckDB, over views named by table)

RIDE_DASHBOARD_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', booking_ts) AS DATE) AS booking_date, vehicle_type, booking_status, payment_method, COUNT(*) AS rides,
       COALESCE(SUM(booking_value), 0.0) AS booking_value_sum, COUNT(booking_value) AS booking_value_count,
       COALESCE(SUM(ride_distance), 0.0) AS ride_distance_sum, COUNT(ride_distance) AS ride_distance_count,
       COALESCE(SUM(customer_rating), 0.0) AS customer_rating_sum, COUNT(customer_rating) AS customer_rating_count,
       COALESCE(SUM(v_tat), 0.0) AS v_tat_sum, COUNT(v_tat) AS v_tat_count, COALESCE(SUM(c_tat), 0.0) AS c_tat_sum, COUNT(c_tat) AS c_tat_count
FROM bookings GROUP BY 1, 2, 3, 4"""
