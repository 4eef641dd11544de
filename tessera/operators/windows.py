"""Series operators over ordered, already-aggregated rows: Gaussian smoothing, stacking, density."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gaussian_weights(sigma: float, truncate: float = 4.0) -> list[float]:
    """Normalised Gaussian kernel weights for offsets -r..r, r = int(truncate*sigma + 0.5)."""
    radius = int(truncate * sigma + 0.5)
    raw = [math.exp(-(k * k) / (2.0 * sigma * sigma)) for k in range(-radius, radius + 1)]
    total = sum(raw)
    return [w / total for w in raw]


def gaussian_smooth(
    df: DataFrame, order_col: str, value_col: str, out_col: str, sigma: float = 1.2, partition: Sequence[str] = ()
) -> DataFrame:
    """Smooth a series by position with a Gaussian kernel, reflecting at both ends.

    Rows are numbered in ``order_col`` order; each row is paired with the rows at
    offsets -r..r (reflected: v[-1] = v[0], v[m] = v[m-1], ...) by an equi-join on the
    reflected position, and the weighted values are summed.  Meant for series of
    aggregated points (one per bin), so the numbering window is small.
    """
    weights = gaussian_weights(sigma)
    radius = (len(weights) - 1) // 2
    w = Window.partitionBy(*partition).orderBy(order_col)
    pos = df.withColumn("__pos", F.row_number().over(w) - 1).withColumn(
        "__m", F.count(F.lit(1)).over(Window.partitionBy(*partition))
    )
    kernel = F.array(*[F.struct(F.lit(k - radius).alias("off"), F.lit(wt).alias("wt")) for k, wt in enumerate(weights)])
    expanded = pos.select(*partition, "__pos", "__m", F.explode(kernel).alias("k")).select(
        *partition, "__pos", "__m", F.col("k.wt").alias("__wt"),
        F.pmod(F.col("__pos") + F.col("k.off"), 2 * F.col("__m")).alias("__mm"),
    )
    expanded = expanded.withColumn(
        "__src", F.when(F.col("__mm") < F.col("__m"), F.col("__mm")).otherwise(2 * F.col("__m") - 1 - F.col("__mm"))
    )
    src = pos.select(*partition, F.col("__pos").alias("__src"), F.col(value_col).alias("__v"))
    smoothed = (
        expanded.join(src, [*partition, "__src"])
        .groupBy(*partition, "__pos")
        .agg(F.sum(F.col("__wt") * F.col("__v")).alias(out_col))
    )
    return pos.join(smoothed, [*partition, "__pos"]).drop("__pos", "__m")


def stacked_offsets(
    df: DataFrame, group_col: str, ordinal_col: str, value_col: str, base_col: str = "base", label_col: str = "label_mid"
) -> DataFrame:
    """Running base of each segment within a group and the label midpoint of positive segments."""
    w = Window.partitionBy(group_col).orderBy(ordinal_col).rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.sum(value_col).over(w), F.lit(0.0))
    out = df.withColumn(base_col, base)
    return out.withColumn(label_col, F.when(F.col(value_col) > 0, F.col(base_col) + F.col(value_col) / 2.0))


# Beyond this many bandwidths the standard normal density underflows to exactly 0.0 in
# double precision, so skipping those grid points leaves every sum unchanged.
_KERNEL_REACH = 39.0


def gaussian_kde_grid(df: DataFrame, column: str, points: int = 200, hist_bins: int = 10) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid from min to max, scaled to counts.

    Bandwidth is Scott's rule, ``h = s * n^(-1/5)`` with the sample sd.  Values are first
    counted per distinct value; each distinct value then contributes only to the grid
    points within reach of its kernel (a bounded explode per value, not a cross product).
    ``expected_count`` is density x n x the ten-bin histogram width.  Empty when n < 2 or s = 0.
    """
    x = F.col(f"`{column}`").cast("double")
    vals = df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    st = df.where(x.isNotNull()).agg(
        F.count(x).alias("n"), F.stddev_samp(x).alias("s"), F.min(x).alias("lo"), F.max(x).alias("hi")
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    st = st.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2)).withColumn(
        "step", (F.col("hi") - F.col("lo")) / (points - 1)
    )
    s = st.select(F.struct(*st.columns).alias("s")).scalar()
    framed = vals.select("v", "c", s.alias("__s")).where(F.col("__s").isNotNull()).select(
        "v", "c", *[F.col(f"__s.{k}").alias(k) for k in ("lo", "hi", "h", "step", "n")])
    reach = F.lit(_KERNEL_REACH) * F.col("h")
    first = F.coalesce(F.greatest(F.lit(0), F.ceil(F.try_divide(F.col("v") - reach - F.col("lo"), F.col("step")))),
                       F.lit(0)).cast("int")
    last = F.coalesce(F.least(F.lit(points - 1), F.floor(F.try_divide(F.col("v") + reach - F.col("lo"), F.col("step")))),
                      F.lit(points - 1)).cast("int")
    spans = framed.select("*", first.alias("__first"), last.alias("__last"))
    contrib = spans.select(
        "v", "c", "lo", "hi", "h", "step", "__last",
        F.explode(F.sequence(F.col("__first"), F.greatest(F.col("__first"), F.col("__last")))).alias("grid_index"),
    ).where(F.col("grid_index") <= F.col("__last"))
    gx = F.when(F.col("grid_index") == points - 1, F.col("hi")).otherwise(F.col("lo") + F.col("grid_index") * F.col("step"))
    weighted = contrib.select("grid_index", (F.col("c") * F.exp(-0.5 * F.pow((gx - F.col("v")) / F.col("h"), 2))).alias("__w"))
    dens = weighted.groupBy("grid_index").agg(F.sum("__w").alias("__k"))
    grid = st.select("lo", "hi", "h", "step", "n", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index"))
    out = grid.join(dens, "grid_index", "left")
    xv = F.when(F.col("grid_index") == points - 1, F.col("hi")).otherwise(F.col("lo") + F.col("grid_index") * F.col("step"))
    density = F.coalesce(F.col("__k"), F.lit(0.0)) / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))
    return out.select(
        F.col("grid_index").cast("int").alias("grid_index"),
        xv.alias("x_value"),
        density.alias("density"),
        (density * F.col("n") * ((F.col("hi") - F.col("lo")) / hist_bins)).alias("expected_count"),
    )
