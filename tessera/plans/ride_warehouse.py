"""The daily warehouse load of bookings, and what each day's rows changed in the figures published before.

A booking counts once, by its latest valid row.  When a later row replaces it, the old row's share is taken back from
its booking date and the new one's is added to its own, so a load touches only the dates that it changes.  Any number of
days are loaded in one pass: the rows of a booking are put in order of loading, not the days one after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import session
from tessera.functions import utc_date
from tessera.plans.rides_etl import read_feed, rejection_reason
from tessera.sources.warehouse import latest_run, run_folder

#: Sums of money are exact, so that taking a share back leaves no remainder.
MONEY = "decimal(38,8)"
SHARE = f"booking_date date, successful bigint, revenue {MONEY}"
FIGURES = f"booking_date date, bookings bigint, successful bigint, revenue {MONEY}"
CHANGES = ["load_date", "booking_date", "bookings", "successful", "revenue", "revenue_before"]


def load_days(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Load feed rows of one or more days into the warehouse at ``path`` and return what changed, per load and booking date.

    Each run writes four tables: ``quarantine`` (invalid rows with a reason), ``changes`` (the result), ``figures`` (the
    latest per booking date) and ``current`` (the row that counts of each booking), which comes last and marks the run as
    complete; a run that failed is passed over.  Days must come in order; rows loaded before a booking's current one,
    copies and repeated loads change nothing.
    """
    last = latest_run(spark, path, "current/_SUCCESS")
    read = lambda name, schema: (spark.createDataFrame([], schema) if last is None else spark.read.schema(schema).parquet(f"{run_folder(path, last)}/{name}"))
    out = run_folder(path, 0 if last is None else last + 1)

    reason = F.coalesce(rejection_reason(), F.when(F.col("loaded_at").isNull(), F.lit("missing loaded_at")))
    checked = rows.withColumn("reason", reason)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(out + "/quarantine")

    success = F.col("booking_status") == "Success"
    share = F.struct(utc_date("booking_ts").alias("booking_date"), success.cast("bigint").alias("successful"),
                     F.when(success, F.coalesce(F.col("booking_value").cast(MONEY), F.lit(0))).otherwise(0).cast(MONEY).alias("revenue"))
    # Within a day only a booking's latest row counts; copies meet here too.
    arrived = (checked.where(F.col("reason").isNull()).groupBy("booking_id", utc_date("loaded_at").alias("load_date"))
               .agg(F.max("loaded_at").alias("loaded_at"), F.max_by(share, "loaded_at").alias("share")))
    known = read("current", f"booking_id string, loaded_at timestamp, share struct<{SHARE}>").withColumn("load_date", F.lit(None).cast("date"))
    of_booking = Window.partitionBy("booking_id")
    in_order = of_booking.orderBy("loaded_at")
    stored_at = F.max(F.when(F.col("load_date").isNull(), F.col("loaded_at"))).over(of_booking)
    versions = (arrived.unionByName(known).withColumn("stored_at", stored_at)
                .where(F.col("load_date").isNull() | F.col("stored_at").isNull() | (F.col("loaded_at") > F.col("stored_at")))
                .withColumn("replaced", F.lag("share").over(in_order)).withColumn("latest", F.lead("loaded_at").over(in_order).isNull()))
    versions = session.cut_lineage(versions.drop("stored_at"))

    one = F.lit(1).cast("bigint")
    added = F.struct("share.booking_date", one.alias("bookings"), "share.successful", "share.revenue")
    taken_back = F.struct("replaced.booking_date", (-one).alias("bookings"), (-F.col("replaced.successful")).alias("successful"),
                          (-F.col("replaced.revenue")).alias("revenue"))
    effects = (versions.where(F.col("load_date").isNotNull()).select("load_date", F.inline(F.array(added, taken_back)))
               .where(F.col("booking_date").isNotNull()))
    before = read("figures", FIGURES).withColumn("load_date", F.lit(None).cast("date"))
    names = ["bookings", "successful", "revenue"]
    steps = effects.groupBy("load_date", "booking_date").agg(*[F.sum(n).cast(effects.schema[n].dataType).alias(n) for n in names]).unionByName(before)
    # One row per load and booking date from here on.
    so_far = Window.partitionBy("booking_date").orderBy(F.asc_nulls_first("load_date"))
    until_then = so_far.rowsBetween(Window.unboundedPreceding, -1)
    reached = session.cut_lineage(steps.select("load_date", "booking_date", *[F.sum(n).over(so_far).alias(n) for n in names],
                                               F.coalesce(F.sum("revenue").over(until_then), F.lit(0)).alias("revenue_before"),
                                               F.lead("booking_date").over(so_far).isNull().alias("latest")))
    (reached.where(F.col("load_date").isNotNull())
     .select("load_date", "booking_date", "bookings", "successful", F.col("revenue").cast("double"), F.col("revenue_before").cast("double"))
     .write.mode("overwrite").parquet(out + "/changes"))
    reached.where("latest").select("booking_date", "bookings", "successful", F.col("revenue").cast(MONEY)).write.mode("overwrite").parquet(out + "/figures")
    versions.where("latest").select("booking_id", "loaded_at", "share").write.mode("overwrite").parquet(out + "/current")
    return spark.read.parquet(out + "/changes").select(*CHANGES)


def published_figures(spark: SparkSession, path: str) -> DataFrame:
    """Bookings, successful ones and their revenue per booking date, as of the last load."""
    return spark.read.parquet(f"{run_folder(path, latest_run(spark, path, 'current/_SUCCESS'))}/figures")


def run_ride_daily_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    return load_days(spark, read_feed(spark, root), session.work_path(spark, "ride_warehouse"))
