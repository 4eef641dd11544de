"""Equal-width binning driven by data statistics.

Two conventions are offered, because reports use both:

* ``cut_bins``: n right-closed bins ``(e[i-1], e[i]]`` over ``[min, max]``, the first
  edge lowered by 0.1% of the range so the minimum falls in bin 1 (the convention of
  spreadsheet-style "cut" binning).  Used for grouped means over a continuous measure.
* ``histogram``: n left-closed bins ``[e[i], e[i+1])`` with the last bin closed
  (``[e[n-1], max]``), every bin present even when empty.

Edges are ``a + i * ((b - a) / n)`` with the last edge exactly ``b``; a row is placed
by a division and then checked against the exact neighbouring edges, so values lying
on an edge land where the comparison says.  Statistics come from scalar subqueries,
so each call is one lazy plan: one small aggregate, then one pass over the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.quantiles import exact_quantiles


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _range_stats(df: DataFrame, column: str) -> Column:
    return df.select(F.struct(F.min(_q(column)).alias("a"), F.max(_q(column)).alias("b"))).scalar()


# ------------------------------------------------------------------ right-closed bins

def _cut_edge(i: Column, n: int) -> Column:
    """Edge i of right-closed bins, from the frame columns added by ``cut_bins``."""
    return (F.when(i <= 0, F.col("__first")).when(i >= n, F.col("__top"))
            .otherwise(F.col("__base") + i * F.col("__step")))


def cut_bins(df: DataFrame, column: str, n: int, bin_col: str = "bin", mid_col: str = "mid") -> DataFrame:
    """Rows with a non-null ``column`` plus their right-closed bin number (1..n) and midpoint.

    Each step is its own projection column, so the plan stays small: the frame
    (base, step, first and last edge), a guess by division, then the correction
    against the exact neighbouring edges.
    """
    st = _range_stats(df, column)
    a, b = F.col("__st.a"), F.col("__st.b")
    degenerate = a == b
    pad = F.when(a == 0, F.lit(0.001)).otherwise(F.abs(a) * 0.001)
    x = _q(column)
    framed = df.where(x.isNotNull()).select("*", st.alias("__st")).select(
        "*",
        F.when(degenerate, a - pad).otherwise(a).alias("__base"),
        F.when(degenerate, a + pad).otherwise(b).alias("__top"),
        F.when(degenerate, a - pad).otherwise(a - (b - a) * 0.001).alias("__first"),
    ).withColumn("__step", (F.col("__top") - F.col("__base")) / F.lit(n))
    guessed = framed.withColumn(
        "__g", F.least(F.greatest(F.ceil((x - F.col("__base")) / F.col("__step")), F.lit(1)), F.lit(n)).cast("int"))
    g = F.col("__g")
    fixed = guessed.withColumn(
        bin_col,
        F.when((g > 1) & (x <= _cut_edge(g - 1, n)), g - 1).when((g < n) & (x > _cut_edge(g, n)), g + 1).otherwise(g),
    )
    f = F.col(bin_col)
    out = fixed.withColumn(mid_col, (_cut_edge(f - 1, n) + _cut_edge(f, n)) / 2.0)
    return out.drop("__st", "__base", "__top", "__first", "__step", "__g")


# ------------------------------------------------------------------ histograms

def _hist_frame(a: Column, b: Column, n: int):
    degenerate = a == b
    lo = F.when(degenerate, a - 0.5).otherwise(a)
    hi = F.when(degenerate, a + 0.5).otherwise(b)
    return lo, hi, (hi - lo) / n


def _hist_edge(i: Column, n, lo: Column, hi: Column, step: Column) -> Column:
    return F.when(i >= n, hi).otherwise(lo + i * step)


def histogram_from_stats(
    values: DataFrame, column: str, stats: DataFrame, n_col: str = "k", count_name: str = "count"
) -> DataFrame:
    """Histogram with a bin count taken from a one-row ``stats`` frame.

    ``stats`` has columns ``a`` (min), ``b`` (max) and ``n_col`` (number of bins).
    Returns ``bin_index, bin_lo, bin_hi, <count_name>`` for every bin, empty ones
    included; no rows when there is no non-null value.
    """
    st = stats.select(F.struct("a", "b", F.col(n_col).alias("k")).alias("s")).scalar()
    x = _q(column)
    framed = values.where(x.isNotNull()).select(x.alias("__x"), st.alias("__st"))
    lo, hi, step = _hist_frame(F.col("__st.a"), F.col("__st.b"), F.col("__st.k"))
    framed = framed.select("__x", F.col("__st.k").alias("__k"), lo.alias("__lo"), hi.alias("__hi"), step.alias("__step"))
    k, lo, hi, step = F.col("__k"), F.col("__lo"), F.col("__hi"), F.col("__step")
    guessed = framed.withColumn(
        "__g", F.least(F.greatest(F.floor((F.col("__x") - lo) / step), F.lit(0)), k - 1).cast("int"))
    g, xv = F.col("__g"), F.col("__x")
    placed = guessed.select(
        F.when((g > 0) & (xv < _hist_edge(g, k, lo, hi, step)), g - 1)
        .when((g < k - 1) & (xv >= _hist_edge(g + 1, k, lo, hi, step)), g + 1)
        .otherwise(g).alias("bin_index"))
    counts = placed.groupBy("bin_index").agg(F.count(F.lit(1)).alias(count_name))
    bins = stats.where(F.col("a").isNotNull()).select(
        F.explode(F.sequence(F.lit(0), F.col(n_col).cast("int") - 1)).alias("bin_index"),
        F.col("a"), F.col("b"), F.col(n_col).alias("k"),
    )
    blo, bhi, bstep = _hist_frame(F.col("a"), F.col("b"), F.col("k"))
    bins = bins.select(
        F.col("bin_index").cast("int").alias("bin_index"),
        _hist_edge(F.col("bin_index"), F.col("k"), blo, bhi, bstep).alias("bin_lo"),
        _hist_edge(F.col("bin_index") + 1, F.col("k"), blo, bhi, bstep).alias("bin_hi"),
    )
    return bins.join(counts, "bin_index", "left").select(
        "bin_index", "bin_lo", "bin_hi", F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)
    )


def histogram(df: DataFrame, column: str, n: int = 10, count_name: str = "count") -> DataFrame:
    """Fixed-count equal-width histogram over [min, max] of the non-null values."""
    stats = df.agg(F.min(_q(column)).cast("double").alias("a"), F.max(_q(column)).cast("double").alias("b")).select(
        "a", "b", F.lit(n).alias("k")
    )
    return histogram_from_stats(df, column, stats, "k", count_name)


def auto_bin_count(df: DataFrame, column: str) -> DataFrame:
    """One-row stats frame (a, b, k) with k = max(Sturges, Freedman-Diaconis) bins.

    Sturges is ceil(log2 n) + 1; Freedman-Diaconis is ceil((b - a) / (2 IQR n^(-1/3))),
    ignored when the IQR is 0.  Quartiles interpolate linearly (exact percentile).
    """
    x = _q(column)
    st = df.where(x.isNotNull()).agg(
        F.count(x).alias("n"), F.min(x).cast("double").alias("a"), F.max(x).cast("double").alias("b"),
    )
    q1, q3 = exact_quantiles(df, [column], [0.25, 0.75])[column]
    iqr = F.lit(None if q1 is None else q3 - q1).cast("double")
    sturges = F.ceil(F.log2(F.col("n").cast("double"))) + 1
    fd = F.when(iqr > 0, F.ceil((F.col("b") - F.col("a")) / (2 * iqr * F.pow(F.col("n").cast("double"), -1.0 / 3))))
    k = F.greatest(sturges, F.coalesce(fd, sturges)).cast("int")
    return st.where(F.col("n") > 0).select("a", "b", F.greatest(k, F.lit(1)).alias("k"))
