"""Ride-booking reports: the business queries, the dashboard tiles and the exploration.

All read the raw ``bookings`` feed "as imported": repeated and later-version rows
count, and text is compared exactly as stored (``'upi'`` is not ``'UPI'``).  Dashboard
tiles accept optional vehicle and status selections, applied first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import contains_ignore_case, round_half_away, utc_date, whole_number_or_zero
from tessera.operators import aggregates as agg
from tessera.operators.binning import cut_bins, histogram
from tessera.operators.cleaning import current_rows
from tessera.operators.encoding import broadcast_small, fit_dictionaries, label_encode
from tessera.operators.filters import filter_in
from tessera.operators.stats import correlation_long
from tessera.operators.windows import gaussian_kde_grid, gaussian_smooth, stacked_offsets
from tessera.sources.tables import read_table

SUCCESS = "Success"
# Statuses shown on the dashboard's payment chart, in stacking order.
DASHBOARD_STATUSES = ["Success", "Canceled by Customer", "Canceled by Driver", "Driver Not Found"]
# Driver-rating bands: right-closed edges and their labels.
RATING_BAND_EDGES = [0, 2, 3, 4, 4.5, 5]
RATING_BAND_LABELS = ["Poor", "Below Avg", "Good", "Very Good", "Excellent"]
# Columns left out of the correlation matrix: identifiers, free timestamps and links.
NON_BUSINESS_COLUMNS = ["booking_id", "customer_id", "booking_ts", "booking_time", "vehicle_images", "loaded_at"]


def bookings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bookings")


def select_rides(df: DataFrame, vehicles: Sequence[str] = (), statuses: Sequence[str] = ()) -> DataFrame:
    """Apply the dashboard's vehicle and status selections (exact match; empty keeps all)."""
    return filter_in(df, {"vehicle_type": vehicles, "booking_status": statuses})


def _is_success():
    return F.col("booking_status") == F.lit(SUCCESS)


def _sum0(c):
    return F.coalesce(F.sum(c), F.lit(0.0))


# ----------------------------------------------------------------- business queries

def successful_rides(df: DataFrame) -> DataFrame:
    """Every row whose status is exactly Success, all columns, repeats kept."""
    return df.where(_is_success())


def avg_distance_by_vehicle(df: DataFrame) -> DataFrame:
    """Mean distance per vehicle type over all rows; null vehicle forms its own group."""
    return df.groupBy("vehicle_type").agg(F.avg("ride_distance").alias("avg_ride_distance"))


def customer_cancellation_total(df: DataFrame) -> DataFrame:
    """Sum of the customer-cancellation field where it reads as a whole number, else 0."""
    return df.agg(F.coalesce(F.sum(whole_number_or_zero("canceled_rides_by_customer")), F.lit(0))
                  .cast("bigint").alias("total_customer_cancellations"))


def rides_top_customers(df: DataFrame, descending: bool = False, k: int = 5) -> DataFrame:
    """Five customers by count of non-null booking ids, ascending unless ``descending``."""
    g = df.groupBy("customer_id").agg(F.count("booking_id").alias("total_rides"))
    metric = F.col("total_rides").desc() if descending else F.col("total_rides").asc()
    out = agg.top_k(g, [metric, F.col("customer_id").asc_nulls_last()], k)
    return out.select("rank", "customer_id", F.col("total_rides").cast("bigint"))


def driver_issue_incompletes(df: DataFrame, reasons: Sequence[str] = ("Personal Issue", "Car Issue")) -> DataFrame:
    return df.agg(F.count_if(F.col("incomplete_rides_reason").isin(list(reasons))).cast("bigint")
                  .alias("driver_cancellations_personal_car"))


def prime_sedan_rating_range(df: DataFrame, vehicle: str = "Prime Sedan") -> DataFrame:
    kept = df.where(F.col("vehicle_type") == F.lit(vehicle))
    return kept.agg(F.max("driver_ratings").alias("max_driver_rating"), F.min("driver_ratings").alias("min_driver_rating"))


def upi_rides(df: DataFrame, method: str = "UPI") -> DataFrame:
    return df.where(F.col("payment_method") == F.lit(method))


def avg_customer_rating_by_vehicle(df: DataFrame) -> DataFrame:
    return df.groupBy("vehicle_type").agg(F.avg("customer_rating").alias("avg_customer_rating"))


def successful_booking_value(df: DataFrame) -> DataFrame:
    return df.where(_is_success()).agg(F.sum("booking_value").alias("total_successful_booking_value"))


def incomplete_rides_list(df: DataFrame, status: str = "Incomplete") -> DataFrame:
    return df.where(F.col("booking_status") == F.lit(status)).select("booking_id", "incomplete_rides_reason")


# ----------------------------------------------------------------- dashboard tiles

def ride_kpis(df: DataFrame, vehicles: Sequence[str] = (), statuses: Sequence[str] = ()) -> DataFrame:
    """Bookings, success percentage, mean and total successful revenue, mean customer rating."""
    kept = select_rides(df, vehicles, statuses)
    ok = _is_success()
    value_ok = F.when(ok, F.col("booking_value"))
    return kept.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_bookings"),
        F.try_divide(F.count_if(ok) * 100.0, F.count(F.lit(1))).alias("success_pct"),
        F.avg(value_ok).alias("avg_revenue"),
        F.avg("customer_rating").alias("avg_customer_rating"),
        _sum0(value_ok).alias("total_revenue"),
    )


def ride_status_counts(df: DataFrame, vehicles: Sequence[str] = (), statuses: Sequence[str] = ()) -> DataFrame:
    kept = select_rides(df, vehicles, statuses).where(F.col("booking_status").isNotNull())
    g = kept.groupBy("booking_status").agg(F.count(F.lit(1)).cast("bigint").alias("rides"))
    return agg.ranked(g, [F.col("rides").desc(), F.col("booking_status").asc()]).select("rank", "booking_status", "rides")


def ride_fulfillment_by_vehicle(df: DataFrame, vehicles: Sequence[str] = (), statuses: Sequence[str] = ()) -> DataFrame:
    kept = select_rides(df, vehicles, statuses).where(F.col("vehicle_type").isNotNull())
    g = kept.groupBy("vehicle_type").agg((F.count_if(_is_success()) * 100.0 / F.count(F.lit(1))).alias("success_pct"))
    return agg.ranked(g, [F.col("success_pct").desc(), F.col("vehicle_type").asc()]).select("rank", "vehicle_type", "success_pct")


def ride_revenue_by_vehicle(
    df: DataFrame, success_only: bool = True, vehicles: Sequence[str] = (), statuses: Sequence[str] = ()
) -> DataFrame:
    kept = select_rides(df, vehicles, statuses)
    if success_only:
        kept = kept.where(_is_success())
    g = kept.where(F.col("vehicle_type").isNotNull()).groupBy("vehicle_type").agg(_sum0("booking_value").alias("revenue"))
    return agg.ranked(g, [F.col("revenue").desc(), F.col("vehicle_type").asc()]).select("rank", "vehicle_type", "revenue")


def ride_success_distance(df: DataFrame, vehicles: Sequence[str] = (), statuses: Sequence[str] = ()) -> DataFrame:
    kept = select_rides(df, vehicles, statuses).where(_is_success() & F.col("vehicle_type").isNotNull())
    g = kept.groupBy("vehicle_type").agg(F.avg("ride_distance").alias("avg_distance"))
    return agg.ranked(g, [F.col("avg_distance").desc_nulls_last(), F.col("vehicle_type").asc()]).select(
        "rank", "vehicle_type", "avg_distance")


def ride_turnaround(df: DataFrame, vehicles: Sequence[str] = (), statuses: Sequence[str] = ()) -> DataFrame:
    kept = select_rides(df, vehicles, statuses)
    a = kept.agg(F.avg("v_tat").alias("v_tat"), F.avg("c_tat").alias("c_tat"))
    return a.unpivot([], ["v_tat", "c_tat"], "metric", "value")


def ride_demand_leakage(df: DataFrame, vehicles: Sequence[str] = (), statuses: Sequence[str] = ()) -> DataFrame:
    """Bookings lost per cause by case-blind match on status; overlaps are counted in each cause."""
    kept = select_rides(df, vehicles, statuses)
    s = F.col("booking_status")
    a = kept.agg(
        F.count_if(contains_ignore_case(s, "customer")).alias("c"),
        F.count_if(contains_ignore_case(s, "driver")).alias("d"),
        F.count_if(contains_ignore_case(s, "not found")).alias("n"),
    )
    rows = F.array(
        F.struct(F.lit("Cancelled by Customer").alias("cause"), F.col("c").alias("rides")),
        F.struct(F.lit("Cancelled by Driver").alias("cause"), F.col("d").alias("rides")),
        F.struct(F.lit("Driver Not Found").alias("cause"), F.col("n").alias("rides")),
    )
    return a.select(F.explode(rows).alias("r")).select("r.cause", F.col("r.rides").cast("bigint").alias("rides"))


def status_column(status: str) -> str:
    return status.lower().replace(" ", "_")


def ride_payment_by_status(df: DataFrame, vehicles: Sequence[str] = (), statuses: Sequence[str] = ()) -> DataFrame:
    """Cross-tab of booking value: one row per payment method, one zero-filled column per status."""
    kept = select_rides(df, vehicles, statuses).where(
        F.col("payment_method").isNotNull() & F.col("booking_status").isNotNull())
    order = ["Canceled by Customer", "Canceled by Driver", "Driver Not Found", "Success"]
    return kept.groupBy("payment_method").agg(*[
        _sum0(F.when(F.col("booking_status") == F.lit(s), F.col("booking_value"))).alias(status_column(s)) for s in order
    ])


def ride_payment_stack(df: DataFrame) -> DataFrame:
    """Value per payment method and status with each segment's running base and label position."""
    kept = df.where(F.col("payment_method").isNotNull() & F.col("booking_status").isin(DASHBOARD_STATUSES))
    sums = kept.groupBy("payment_method", "booking_status").agg(F.sum("booking_value").alias("v"))
    order = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(s).alias("booking_status"))
                      for i, s in enumerate(DASHBOARD_STATUSES)])
    grid = kept.select("payment_method").distinct().select("payment_method", F.explode(order).alias("o")).select(
        "payment_method", "o.ordinal", "o.booking_status")
    full = grid.join(sums, ["payment_method", "booking_status"], "left").withColumn(
        "value", F.coalesce(F.col("v"), F.lit(0.0)))
    out = stacked_offsets(full, "payment_method", "ordinal", "value")
    return out.select("payment_method", "booking_status", "value", "base", "label_mid")


def _in_month(df: DataFrame, month: int, year: int | None) -> DataFrame:
    d = utc_date("booking_ts")
    cond = F.month(d) == F.lit(month)
    if year is not None:
        cond = cond & (F.year(d) == F.lit(year))
    return df.where(F.col("booking_ts").isNotNull() & cond).withColumn("day", F.dayofmonth(d).cast("int"))


def ride_daily_bookings(
    df: DataFrame, month: int = 7, year: int | None = None, vehicles: Sequence[str] = (), statuses: Sequence[str] = ()
) -> DataFrame:
    kept = _in_month(select_rides(df, vehicles, statuses), month, year)
    return kept.groupBy("day").agg(F.count(F.lit(1)).cast("bigint").alias("bookings"))


def ride_daily_revenue(
    df: DataFrame, month: int = 7, year: int | None = None, vehicles: Sequence[str] = (), statuses: Sequence[str] = ()
) -> DataFrame:
    kept = _in_month(select_rides(df, vehicles, statuses).where(_is_success()), month, year)
    return kept.groupBy("day").agg(_sum0("booking_value").alias("revenue"))


def ride_metrics_rows(df: DataFrame) -> DataFrame:
    """Headline aggregates as ordered (position, metric, value) rows, from one aggregate pass."""
    a = df.agg(
        F.count(F.lit(1)).cast("double").alias("total_bookings"),
        F.count_distinct("customer_id").cast("double").alias("distinct_customers"),
        F.count("canceled_rides_by_customer").cast("double").alias("customer_cancellations"),
        F.count("canceled_rides_by_driver").cast("double").alias("driver_cancellations"),
        F.sum("booking_value").alias("total_value"),
        F.avg("ride_distance").alias("avg_distance"),
    )
    names = ["total_bookings", "distinct_customers", "customer_cancellations", "driver_cancellations",
             "total_value", "avg_distance"]
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("metric"), F.col(n).cast("double").alias("value"))
                     for i, n in enumerate(names)])
    return a.select(F.explode(rows).alias("r")).select(F.col("r.position").cast("int").alias("position"), "r.metric", "r.value")


def ride_distinct_values(df: DataFrame, columns: Sequence[str] = ("vehicle_type", "booking_status", "payment_method")) -> DataFrame:
    """Distinct non-null values of the filter columns with counts and code-point ordinals."""
    counts = agg.long_values(df, columns, "column_name", "value").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    ordinal = F.row_number().over(Window.partitionBy("column_name").orderBy("value")).cast("int")
    return counts.select("column_name", "value", ordinal.alias("ordinal"), "rows")


# ----------------------------------------------------------------- exploration

def ride_cancellation_owner(df: DataFrame) -> DataFrame:
    a = df.agg(F.count("canceled_rides_by_customer").alias("c"), F.count("canceled_rides_by_driver").alias("d"))
    rows = F.array(F.struct(F.lit("Customer").alias("cancellation_source"), F.col("c").alias("total_cancellations")),
                   F.struct(F.lit("Driver").alias("cancellation_source"), F.col("d").alias("total_cancellations")))
    return a.select(F.explode(rows).alias("r")).select(
        "r.cancellation_source", F.col("r.total_cancellations").cast("bigint").alias("total_cancellations"))


def ride_fare_curve(df: DataFrame, bins: int = 20, sigma: float = 1.2) -> DataFrame:
    """Mean fare in equal-width distance bins, and its Gaussian smoothing over the non-empty bins."""
    binned = cut_bins(df, "ride_distance", bins, "bin", "distance_mid")
    g = binned.where(F.col("booking_value").isNotNull()).groupBy("bin", "distance_mid").agg(
        F.avg("booking_value").alias("avg_booking_value"))
    out = gaussian_smooth(g, "distance_mid", "avg_booking_value", "smoothed_booking_value", sigma)
    return out.select("distance_mid", "avg_booking_value", "smoothed_booking_value")


def ride_rating_distribution(df: DataFrame, bins: int = 10) -> DataFrame:
    return histogram(df, "customer_rating", bins, "ride_count")


def ride_rating_density(df: DataFrame) -> DataFrame:
    return gaussian_kde_grid(df, "customer_rating", points=200, hist_bins=10)


def ride_value_by_rating_band(df: DataFrame) -> DataFrame:
    from tessera.functions import bin_labeled

    band = bin_labeled("driver_ratings", RATING_BAND_EDGES, RATING_BAND_LABELS)
    kept = df.select(band.alias("rating_band"), "booking_value").where(
        F.col("rating_band").isNotNull() & F.col("booking_value").isNotNull())
    return kept.groupBy("rating_band").agg(F.avg("booking_value").alias("avg_booking_value"))


def ride_rating_by_turnaround(df: DataFrame, bins: int = 10) -> DataFrame:
    parts = []
    for measure in ("v_tat", "c_tat"):
        b = cut_bins(df.select(measure, "customer_rating"), measure, bins, "bin", "tat_mid")
        parts.append(b.where(F.col("customer_rating").isNotNull()).groupBy("bin", "tat_mid").agg(
            F.avg("customer_rating").alias("avg_customer_rating")).select(
            F.lit(measure).alias("measure"), "tat_mid", "avg_customer_rating"))
    return parts[0].unionByName(parts[1])


def ride_payment_share(df: DataFrame) -> DataFrame:
    g = df.where(F.col("payment_method").isNotNull()).groupBy("payment_method").agg(
        F.count(F.lit(1)).cast("bigint").alias("rides"))
    total = F.sum("rides").over(Window.partitionBy())
    return g.select("payment_method", "rides", round_half_away(F.col("rides") * 100.0 / total, 1).alias("share_pct"))


def ride_incomplete_counts(df: DataFrame) -> DataFrame:
    return df.where(F.col("incomplete_rides").isNotNull()).groupBy("incomplete_rides").agg(
        F.count(F.lit(1)).cast("bigint").alias("rides"))


def ride_correlations(df: DataFrame) -> DataFrame:
    """Pearson matrix after dropping identifiers and coding text (null as the level 'nan')."""
    kept = df.drop(*NON_BUSINESS_COLUMNS)
    text = [f.name for f in kept.schema.fields if f.dataType.simpleString() == "string"]
    codes = broadcast_small(fit_dictionaries(kept, text, null_text="nan"))
    coded = label_encode(kept, text, null_text="nan", dictionaries=codes)
    return correlation_long(coded, coded.columns)


def ride_status_share_by_day(df: DataFrame) -> DataFrame:
    kept = df.where(F.col("booking_status").isNotNull() & F.col("booking_ts").isNotNull())
    g = kept.groupBy(utc_date("booking_ts").alias("booking_date"), "booking_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("bookings"))
    day_total = F.sum("bookings").over(Window.partitionBy("booking_date"))
    return g.select("booking_date", "booking_status", "bookings", (F.col("bookings") * 100.0 / day_total).alias("share_pct"))


def ride_busiest_customers(df: DataFrame, k: int = 10) -> DataFrame:
    """Customers with the most current bookings (latest version per booking), with their share."""
    cur = current_rows(df.select("booking_id", "customer_id", "loaded_at"))
    cur = cur.where(F.col("customer_id").isNotNull())
    g = cur.groupBy("customer_id").agg(F.count(F.lit(1)).cast("bigint").alias("rides"))
    total = cur.select(F.count(F.lit(1))).scalar()
    top = agg.top_k(g, [F.col("rides").desc(), F.col("customer_id").asc()], k)
    return top.select("rank", "customer_id", "rides", (F.col("rides") * 100.0 / total).alias("share_pct"))


def ride_value_quantiles_approx(
    df: DataFrame, probabilities: Sequence[float] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of booking value per vehicle type (rank error about 1/accuracy).

    ``percentile_approx`` keeps a bounded sketch per group, so a vehicle type holding a
    large share of the rows costs no more memory than a small one.
    """
    g = df.where(F.col("booking_value").isNotNull()).groupBy("vehicle_type").agg(
        F.percentile_approx("booking_value", list(probabilities), accuracy).alias("q"),
        F.count(F.lit(1)).cast("bigint").alias("rides"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q").alias("value"))
    return g.select("vehicle_type", "rides", F.explode(pairs).alias("z")).select(
        "vehicle_type", F.col("z.p").alias("p"), F.col("z.value").alias("value"), "rides")


def ride_daily_customers_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Bookings (exact) and distinct customers (HyperLogLog++, relative sd ``rsd``) per UTC day."""
    kept = df.where(F.col("booking_ts").isNotNull())
    return kept.groupBy(utc_date("booking_ts").alias("booking_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("bookings"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"))


# ----------------------------------------------------------------- entry points: (spark, table folder)


def run_successful_rides(spark: SparkSession, root: str) -> DataFrame:
    return successful_rides(bookings(spark, root))


def run_avg_distance_by_vehicle(spark: SparkSession, root: str) -> DataFrame:
    return avg_distance_by_vehicle(bookings(spark, root))


def run_customer_cancellation_total(spark: SparkSession, root: str) -> DataFrame:
    return customer_cancellation_total(bookings(spark, root))


def run_rides_top_customers(spark: SparkSession, root: str) -> DataFrame:
    return rides_top_customers(bookings(spark, root))


def run_driver_issue_incompletes(spark: SparkSession, root: str) -> DataFrame:
    return driver_issue_incompletes(bookings(spark, root))


def run_prime_sedan_rating_range(spark: SparkSession, root: str) -> DataFrame:
    return prime_sedan_rating_range(bookings(spark, root))


def run_upi_rides(spark: SparkSession, root: str) -> DataFrame:
    return upi_rides(bookings(spark, root))


def run_avg_customer_rating_by_vehicle(spark: SparkSession, root: str) -> DataFrame:
    return avg_customer_rating_by_vehicle(bookings(spark, root))


def run_successful_booking_value(spark: SparkSession, root: str) -> DataFrame:
    return successful_booking_value(bookings(spark, root))


def run_incomplete_rides_list(spark: SparkSession, root: str) -> DataFrame:
    return incomplete_rides_list(bookings(spark, root))


def run_ride_kpis(spark: SparkSession, root: str) -> DataFrame:
    return ride_kpis(bookings(spark, root))


def run_ride_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return ride_status_counts(bookings(spark, root))


def run_ride_fulfillment_by_vehicle(spark: SparkSession, root: str) -> DataFrame:
    return ride_fulfillment_by_vehicle(bookings(spark, root))


def run_ride_revenue_by_vehicle(spark: SparkSession, root: str) -> DataFrame:
    return ride_revenue_by_vehicle(bookings(spark, root))


def run_ride_success_distance(spark: SparkSession, root: str) -> DataFrame:
    return ride_success_distance(bookings(spark, root))


def run_ride_turnaround(spark: SparkSession, root: str) -> DataFrame:
    return ride_turnaround(bookings(spark, root))


def run_ride_demand_leakage(spark: SparkSession, root: str) -> DataFrame:
    return ride_demand_leakage(bookings(spark, root))


def run_ride_payment_by_status(spark: SparkSession, root: str) -> DataFrame:
    return ride_payment_by_status(bookings(spark, root))


def run_ride_payment_stack(spark: SparkSession, root: str) -> DataFrame:
    return ride_payment_stack(bookings(spark, root))


def run_ride_daily_bookings(spark: SparkSession, root: str) -> DataFrame:
    return ride_daily_bookings(bookings(spark, root))


def run_ride_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ride_daily_revenue(bookings(spark, root))


def run_ride_metrics_rows(spark: SparkSession, root: str) -> DataFrame:
    return ride_metrics_rows(bookings(spark, root))


def run_ride_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return ride_distinct_values(bookings(spark, root))


def run_ride_cancellation_owner(spark: SparkSession, root: str) -> DataFrame:
    return ride_cancellation_owner(bookings(spark, root))


def run_ride_fare_curve(spark: SparkSession, root: str) -> DataFrame:
    return ride_fare_curve(bookings(spark, root))


def run_ride_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return ride_rating_distribution(bookings(spark, root))


def run_ride_rating_density(spark: SparkSession, root: str) -> DataFrame:
    return ride_rating_density(bookings(spark, root))


def run_ride_value_by_rating_band(spark: SparkSession, root: str) -> DataFrame:
    return ride_value_by_rating_band(bookings(spark, root))


def run_ride_rating_by_turnaround(spark: SparkSession, root: str) -> DataFrame:
    return ride_rating_by_turnaround(bookings(spark, root))


def run_ride_payment_share(spark: SparkSession, root: str) -> DataFrame:
    return ride_payment_share(bookings(spark, root))


def run_ride_incomplete_counts(spark: SparkSession, root: str) -> DataFrame:
    return ride_incomplete_counts(bookings(spark, root))


def run_ride_correlations(spark: SparkSession, root: str) -> DataFrame:
    return ride_correlations(bookings(spark, root))


def run_ride_status_share_by_day(spark: SparkSession, root: str) -> DataFrame:
    return ride_status_share_by_day(bookings(spark, root))


def run_ride_busiest_customers(spark: SparkSession, root: str) -> DataFrame:
    return ride_busiest_customers(bookings(spark, root))


def run_ride_value_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return ride_value_quantiles_approx(bookings(spark, root))


def run_ride_daily_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    return ride_daily_customers_approx(bookings(spark, root))


# ----------------------------------------------------------------- reference SQL (DuckDB, over views named by table)
# Each statement states what the query of the same name returns; tests compare the two.

_UTC_DATE = "CAST(timezone('UTC', booking_ts) AS DATE)"

SUCCESSFUL_RIDES_SQL = "SELECT * FROM bookings WHERE booking_status = 'Success'"
AVG_DISTANCE_BY_VEHICLE_SQL = "SELECT vehicle_type, AVG(ride_distance) AS avg_ride_distance FROM bookings GROUP BY vehicle_type"
CUSTOMER_CANCELLATION_TOTAL_SQL = """
SELECT CAST(COALESCE(SUM(CASE WHEN regexp_full_match(trim(canceled_rides_by_customer), '[+-]?[0-9]+')
                              THEN CAST(trim(canceled_rides_by_customer) AS BIGINT) ELSE 0 END), 0) AS BIGINT)
       AS total_customer_cancellations
FROM bookings"""
RIDES_TOP_CUSTOMERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_rides, customer_id NULLS LAST) AS INTEGER) AS rank, customer_id, total_rides
FROM (SELECT customer_id, CAST(COUNT(booking_id) AS BIGINT) AS total_rides FROM bookings GROUP BY customer_id
      ORDER BY total_rides, customer_id NULLS LAST LIMIT 5) t"""
DRIVER_ISSUE_INCOMPLETES_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE incomplete_rides_reason IN ('Personal Issue', 'Car Issue')) AS BIGINT)
       AS driver_cancellations_personal_car FROM bookings"""
PRIME_SEDAN_RATING_RANGE_SQL = """
SELECT MAX(driver_ratings) AS max_driver_rating, MIN(driver_ratings) AS min_driver_rating
FROM bookings WHERE vehicle_type = 'Prime Sedan'"""
UPI_RIDES_SQL = "SELECT * FROM bookings WHERE payment_method = 'UPI'"
AVG_CUSTOMER_RATING_BY_VEHICLE_SQL = """
SELECT vehicle_type, AVG(customer_rating) AS avg_customer_rating FROM bookings GROUP BY vehicle_type"""
SUCCESSFUL_BOOKING_VALUE_SQL = """
SELECT SUM(booking_value) AS total_successful_booking_value FROM bookings WHERE booking_status = 'Success'"""
INCOMPLETE_RIDES_LIST_SQL = "SELECT booking_id, incomplete_rides_reason FROM bookings WHERE booking_status = 'Incomplete'"
RIDE_KPIS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_bookings,
       100.0 * COUNT(*) FILTER (WHERE booking_status = 'Success') / NULLIF(COUNT(*), 0) AS success_pct,
       AVG(booking_value) FILTER (WHERE booking_status = 'Success') AS avg_revenue,
       AVG(customer_rating) AS avg_customer_rating,
       COALESCE(SUM(booking_value) FILTER (WHERE booking_status = 'Success'), 0.0) AS total_revenue
FROM bookings"""
RIDE_STATUS_COUNTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rides DESC, booking_status) AS INTEGER) AS rank, booking_status, rides
FROM (SELECT booking_status, CAST(COUNT(*) AS BIGINT) AS rides FROM bookings
      WHERE booking_status IS NOT NULL GROUP BY booking_status) t"""
RIDE_FULFILLMENT_BY_VEHICLE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY success_pct DESC, vehicle_type) AS INTEGER) AS rank, vehicle_type, success_pct
FROM (SELECT vehicle_type, 100.0 * COUNT(*) FILTER (WHERE booking_status = 'Success') / COUNT(*) AS success_pct
      FROM bookings WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type) t"""
RIDE_REVENUE_BY_VEHICLE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, vehicle_type) AS INTEGER) AS rank, vehicle_type, revenue
FROM (SELECT vehicle_type, COALESCE(SUM(booking_value), 0.0) AS revenue FROM bookings
      WHERE booking_status = 'Success' AND vehicle_type IS NOT NULL GROUP BY vehicle_type) t"""
RIDE_SUCCESS_DISTANCE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_distance DESC NULLS LAST, vehicle_type) AS INTEGER) AS rank, vehicle_type, avg_distance
FROM (SELECT vehicle_type, AVG(ride_distance) AS avg_distance FROM bookings
      WHERE booking_status = 'Success' AND vehicle_type IS NOT NULL GROUP BY vehicle_type) t"""
RIDE_TURNAROUND_SQL = """
SELECT 'v_tat' AS metric, AVG(v_tat) AS value FROM bookings
UNION ALL SELECT 'c_tat', AVG(c_tat) FROM bookings"""
RIDE_DEMAND_LEAKAGE_SQL = """
SELECT 'Cancelled by Customer' AS cause, CAST(COUNT(*) FILTER (WHERE lower(booking_status) LIKE '%customer%') AS BIGINT) AS rides FROM bookings
UNION ALL SELECT 'Cancelled by Driver', CAST(COUNT(*) FILTER (WHERE lower(booking_status) LIKE '%driver%') AS BIGINT) FROM bookings
UNION ALL SELECT 'Driver Not Found', CAST(COUNT(*) FILTER (WHERE lower(booking_status) LIKE '%not found%') AS BIGINT) FROM bookings"""
RIDE_PAYMENT_BY_STATUS_SQL = """
SELECT payment_method,
       COALESCE(SUM(booking_value) FILTER (WHERE booking_status = 'Canceled by Customer'), 0.0) AS canceled_by_customer,
       COALESCE(SUM(booking_value) FILTER (WHERE booking_status = 'Canceled by Driver'), 0.0) AS canceled_by_driver,
       COALESCE(SUM(booking_value) FILTER (WHERE booking_status = 'Driver Not Found'), 0.0) AS driver_not_found,
       COALESCE(SUM(booking_value) FILTER (WHERE booking_status = 'Success'), 0.0) AS success
FROM bookings WHERE payment_method IS NOT NULL AND booking_status IS NOT NULL GROUP BY payment_method"""
RIDE_PAYMENT_STACK_SQL = """
WITH s(ordinal, booking_status) AS (VALUES (0, 'Success'), (1, 'Canceled by Customer'), (2, 'Canceled by Driver'), (3, 'Driver Not Found')),
kept AS (SELECT * FROM bookings WHERE payment_method IS NOT NULL AND booking_status IN (SELECT booking_status FROM s)),
grid AS (SELECT m.payment_method, s.ordinal, s.booking_status FROM (SELECT DISTINCT payment_method FROM kept) m, s),
v AS (SELECT g.payment_method, g.ordinal, g.booking_status, COALESCE(SUM(k.booking_value), 0.0) AS value
      FROM grid g LEFT JOIN kept k ON k.payment_method = g.payment_method AND k.booking_status = g.booking_status
      GROUP BY ALL)
SELECT payment_method, booking_status, value,
       COALESCE(SUM(value) OVER (PARTITION BY payment_method ORDER BY ordinal ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS base,
       CASE WHEN value > 0 THEN COALESCE(SUM(value) OVER (PARTITION BY payment_method ORDER BY ordinal
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) + value / 2 END AS label_mid
FROM v"""
RIDE_DAILY_BOOKINGS_SQL = f"""
SELECT CAST(day({_UTC_DATE}) AS INTEGER) AS day, CAST(COUNT(*) AS BIGINT) AS bookings
FROM bookings WHERE booking_ts IS NOT NULL AND month({_UTC_DATE}) = 7 GROUP BY 1"""
RIDE_DAILY_REVENUE_SQL = f"""
SELECT CAST(day({_UTC_DATE}) AS INTEGER) AS day, COALESCE(SUM(booking_value), 0.0) AS revenue
FROM bookings WHERE booking_ts IS NOT NULL AND month({_UTC_DATE}) = 7 AND booking_status = 'Success' GROUP BY 1"""
RIDE_METRICS_ROWS_SQL = """
SELECT * FROM (VALUES
  (1, 'total_bookings', (SELECT CAST(COUNT(*) AS DOUBLE) FROM bookings)),
  (2, 'distinct_customers', (SELECT CAST(COUNT(DISTINCT customer_id) AS DOUBLE) FROM bookings)),
  (3, 'customer_cancellations', (SELECT CAST(COUNT(canceled_rides_by_customer) AS DOUBLE) FROM bookings)),
  (4, 'driver_cancellations', (SELECT CAST(COUNT(canceled_rides_by_driver) AS DOUBLE) FROM bookings)),
  (5, 'total_value', (SELECT SUM(booking_value) FROM bookings)),
  (6, 'avg_distance', (SELECT AVG(ride_distance) FROM bookings))) t(position, metric, value)"""
RIDE_DISTINCT_VALUES_SQL = """
WITH v AS (
  SELECT 'vehicle_type' AS column_name, vehicle_type AS value FROM bookings
  UNION ALL SELECT 'booking_status', booking_status FROM bookings
  UNION ALL SELECT 'payment_method', payment_method FROM bookings)
SELECT column_name, value, CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") AS INTEGER) AS ordinal,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM v WHERE value IS NOT NULL GROUP BY column_name, value"""
RIDE_CANCELLATION_OWNER_SQL = """
SELECT 'Customer' AS cancellation_source, CAST(COUNT(canceled_rides_by_customer) AS BIGINT) AS total_cancellations FROM bookings
UNION ALL SELECT 'Driver', CAST(COUNT(canceled_rides_by_driver) AS BIGINT) FROM bookings"""
RIDE_VALUE_BY_RATING_BAND_SQL = """
SELECT rating_band, AVG(booking_value) AS avg_booking_value FROM (
  SELECT CASE WHEN driver_ratings > 0 AND driver_ratings <= 2 THEN 'Poor'
              WHEN driver_ratings > 2 AND driver_ratings <= 3 THEN 'Below Avg'
              WHEN driver_ratings > 3 AND driver_ratings <= 4 THEN 'Good'
              WHEN driver_ratings > 4 AND driver_ratings <= 4.5 THEN 'Very Good'
              WHEN driver_ratings > 4.5 AND driver_ratings <= 5 THEN 'Excellent' END AS rating_band, booking_value
  FROM bookings) t
WHERE rating_band IS NOT NULL AND booking_value IS NOT NULL GROUP BY rating_band"""
RIDE_PAYMENT_SHARE_SQL = """
SELECT payment_method, rides, ROUND(100.0 * rides / SUM(rides) OVER (), 1) AS share_pct
FROM (SELECT payment_method, CAST(COUNT(*) AS BIGINT) AS rides FROM bookings WHERE payment_method IS NOT NULL GROUP BY 1) t"""
RIDE_INCOMPLETE_COUNTS_SQL = """
SELECT incomplete_rides, CAST(COUNT(*) AS BIGINT) AS rides FROM bookings WHERE incomplete_rides IS NOT NULL GROUP BY 1"""
RIDE_STATUS_SHARE_BY_DAY_SQL = f"""
SELECT booking_date, booking_status, bookings, 100.0 * bookings / SUM(bookings) OVER (PARTITION BY booking_date) AS share_pct
FROM (SELECT {_UTC_DATE} AS booking_date, booking_status, CAST(COUNT(*) AS BIGINT) AS bookings FROM bookings
      WHERE booking_status IS NOT NULL AND booking_ts IS NOT NULL GROUP BY 1, 2) t"""
CURRENT_BOOKINGS_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY booking_id ORDER BY loaded_at DESC) AS rn
                            FROM bookings WHERE booking_id IS NOT NULL) t WHERE rn = 1"""
RIDE_BUSIEST_CUSTOMERS_SQL = f"""
WITH cur AS ({CURRENT_BOOKINGS_SQL}), c AS (SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS rides FROM cur
                                            WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY rides DESC, customer_id) AS INTEGER) AS rank, customer_id, rides,
       100.0 * rides / (SELECT COUNT(*) FROM cur WHERE customer_id IS NOT NULL) AS share_pct
FROM c ORDER BY rides DESC, customer_id LIMIT 10"""
RIDE_RATING_DISTRIBUTION_SQL = """
WITH st AS (SELECT MIN(customer_rating) AS a, MAX(customer_rating) AS b FROM bookings),
fr AS (SELECT a, b, CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo, CASE WHEN a = b THEN a + 0.5 ELSE b END AS hi FROM st WHERE a IS NOT NULL),
bins AS (SELECT i AS bin_index, lo + i * ((hi - lo) / 10) AS bin_lo,
                CASE WHEN i + 1 >= 10 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 10) END AS bin_hi
         FROM fr, range(10) r(i)),
x AS (SELECT customer_rating AS v FROM bookings WHERE customer_rating IS NOT NULL)
SELECT CAST(bin_index AS INTEGER) AS bin_index, bin_lo, bin_hi,
       CAST((SELECT COUNT(*) FROM x WHERE v >= bin_lo AND (v < bin_hi OR (bin_index = 9 AND v <= bin_hi))) AS BIGINT) AS ride_count
FROM bins"""


def _turnaround_bins_sql(measure: str, n: int = 10) -> str:
    """Right-closed equal-width bins of one turnaround measure, edges built as in ``cut_bins``."""
    return f"""
SELECT '{measure}' AS measure, (lo + hi) / 2 AS tat_mid, AVG(customer_rating) AS avg_customer_rating
FROM bookings
JOIN (
  SELECT l.e AS lo, h.e AS hi FROM
    (SELECT i, CASE WHEN i <= 0 THEN first_edge WHEN i >= {n} THEN top ELSE base + i * ((top - base) / {n}) END AS e
     FROM frame, range(0, {n + 1}) r(i)) l
  JOIN
    (SELECT i, CASE WHEN i <= 0 THEN first_edge WHEN i >= {n} THEN top ELSE base + i * ((top - base) / {n}) END AS e
     FROM frame, range(0, {n + 1}) r(i)) h ON h.i = l.i + 1
) bins ON {measure} > lo AND {measure} <= hi
WHERE customer_rating IS NOT NULL
GROUP BY lo, hi"""


def _turnaround_frame_sql(measure: str) -> str:
    pad = "CASE WHEN a = 0 THEN 0.001 ELSE abs(a) * 0.001 END"
    return f"""SELECT CASE WHEN a = b THEN a - {pad} ELSE a END AS base,
       CASE WHEN a = b THEN a + {pad} ELSE b END AS top,
       CASE WHEN a = b THEN a - {pad} ELSE a - (b - a) * 0.001 END AS first_edge
FROM (SELECT MIN({measure}) AS a, MAX({measure}) AS b FROM bookings) s"""


RIDE_RATING_BY_TURNAROUND_SQL = " UNION ALL ".join(
    f"SELECT * FROM (WITH frame AS ({_turnaround_frame_sql(m)}) {_turnaround_bins_sql(m)})" for m in ("v_tat", "c_tat"))
