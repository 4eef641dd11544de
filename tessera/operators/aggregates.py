"""Profiling and grouped aggregates returned as long tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.quantiles import exact_quantiles


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: name, position, declared Spark type, non-null and null counts, row count.

    One aggregate pass computes every count; the result is unpivoted into rows.
    """
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(_q(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("spark_type"),
            F.col(f"c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return agg.select(F.col("__rows").alias("total_rows"), F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name",
        F.col("e.position").cast("int").alias("position"),
        "e.spark_type",
        F.col("e.non_null").cast("bigint").alias("non_null"),
        (F.col("total_rows") - F.col("e.non_null")).cast("bigint").alias("nulls"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column as (column_name, nulls)."""
    return table_profile(df).select("column_name", "nulls")


def long_values(df: DataFrame, columns: Sequence[str], name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Unpivot the named columns (as text) into (name, value) rows, nulls dropped."""
    return (
        df.select(*[_q(c).cast("string").alias(c) for c in columns])
        .unpivot([], list(columns), name_col, value_col)
        .where(F.col(value_col).isNotNull())
    )


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Count of each non-null value."""
    return df.where(_q(column).isNotNull()).groupBy(_q(column)).agg(F.count(F.lit(1)).alias(count_name))


def answer_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column and distinct non-null value: count and percentage of that column's non-null values."""
    counts = long_values(df, columns, "question", "answer").groupBy("question", "answer").agg(
        F.count(F.lit(1)).alias("respondents")
    )
    total = F.sum("respondents").over(Window.partitionBy("question"))
    return counts.select("question", "answer", "respondents", (F.col("respondents") * 100.0 / total).alias("share_pct"))


def modes_with_ties(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every value tied for the highest count in each column (nulls ignored).

    Counts are computed once for all columns; the per-column maximum is a window over
    the counted values only, never over raw rows.
    """
    counts = long_values(df, columns, "column_name", "mode_value").groupBy("column_name", "mode_value").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    top = F.max("occurrences").over(Window.partitionBy("column_name"))
    return counts.withColumn("__top", top).where(F.col("occurrences") == F.col("__top")).drop("__top")


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample sd, min, quartiles (linear interpolation) and max per column."""
    exprs = []
    for i, c in enumerate(columns):
        x = _q(c).cast("double")
        exprs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
        ]
    agg = df.agg(*exprs)
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("std"),
            F.col(f"lo{i}").alias("min"),
            *[F.lit(q).cast("double").alias(name) for q, name in zip(quartiles[c], ("q25", "q50", "q75"))],
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def group_mean_stderr(
    df: DataFrame, factors: Sequence[str], value: str, level_type: str = "bigint"
) -> DataFrame:
    """Mean and standard error (sample sd / sqrt(n), null for one row) per level of each factor.

    The factors are unpivoted so one grouped aggregate covers them all.
    """
    base = df.where(_q(value).isNotNull())
    stacked = base.select(
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("factor"), _q(f).cast(level_type).alias("level")) for f in factors
        ])).alias("k"),
        _q(value).cast("double").alias("__v"),
    ).select("k.factor", "k.level", "__v").where(F.col("level").isNotNull())
    g = stacked.groupBy("factor", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg("__v").alias("mean"), F.stddev_samp("__v").alias("sd")
    )
    return g.select(
        "factor", "level", F.col("n").cast("bigint").alias("students"), F.col("mean").alias("mean_score"),
        F.when(F.col("n") > 1, F.col("sd") / F.sqrt(F.col("n").cast("double"))).alias("std_error"),
    )


def share_of_total(df: DataFrame, value: str, name: str = "share_pct", partition: Sequence[str] = ()) -> DataFrame:
    """Add each row's percentage of the column total (within ``partition``) over aggregated rows."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return df.withColumn(name, F.try_divide(_q(value) * 100.0, F.sum(_q(value)).over(w)))


def ranked(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number already-aggregated rows 1.. in the given order (use on small results only)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows in the given order, numbered 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps k rows), so only
    k rows per task reach the final merge.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
