"""Statistics: pairwise correlation matrices and the pooled two-sample t-test."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> Column:
    return F.col(f"`{name}`").cast("double")


_MOMENTS = ["n", "sx", "sy", "sxx", "syy", "sxy"]
_MOMENT_SCHEMA = ("i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double, "
                  "xmin double, xmax double, ymin double, ymax double")


def _pair_moment_rows(n_cols: int):
    """Per-partition pairwise moments of centred columns, as Gram matrices.

    With ``Z`` the centred values (null as 0) and ``M`` the non-null mask, every pair's
    count, sums and cross products over the rows where both sides are present are
    ``M'M``, ``Z'M``, ``(Z*Z)'M`` and ``Z'Z``: a handful of BLAS calls per Arrow batch.
    The least and greatest value of each side over the same rows are kept too, so a side
    that is constant on a pair's rows is recognised exactly rather than by rounding.
    """
    def run(batches):
        n, s, ss, sxy = (np.zeros((n_cols, n_cols)) for _ in range(4))
        lo = np.full((n_cols, n_cols), np.inf)
        hi = np.full((n_cols, n_cols), -np.inf)
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan)
            m = (~np.isnan(x)).astype("float64")
            z = np.where(m > 0, x, 0.0)
            n += m.T @ m
            s += z.T @ m
            ss += (z * z).T @ m
            sxy += z.T @ z
            for j in range(n_cols):
                rows = x[m[:, j] > 0]
                lo[:, j] = np.fmin(lo[:, j], np.where(np.isnan(rows), np.inf, rows).min(axis=0, initial=np.inf))
                hi[:, j] = np.fmax(hi[:, j], np.where(np.isnan(rows), -np.inf, rows).max(axis=0, initial=-np.inf))
        i, j = np.triu_indices(n_cols)
        yield pd.DataFrame({"i": i.astype("int32"), "j": j.astype("int32"), "n": n[i, j], "sx": s[i, j],
                            "sy": s[j, i], "sxx": ss[i, j], "syy": ss[j, i], "sxy": sxy[i, j],
                            "xmin": lo[i, j], "xmax": hi[i, j], "ymin": lo[j, i], "ymax": hi[j, i]})
    return run


def correlation_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair (diagonal included), each pair on its own complete rows.

    A first JVM aggregate finds each column's mean.  Each task then reduces its rows to
    the pairwise moments of the values centred by those means (see ``_pair_moment_rows``),
    emitting one row per unordered pair whatever its row count, and a grouped sum of
    those few rows gives the totals.  Centring keeps ``sum(dx*dy) - sum(dx)*sum(dy)/n``
    well conditioned even for columns with a large offset.  A side that is constant on
    the pair's rows, or fewer than two complete rows, gives null.  Results are mirrored
    to both orders.
    """
    cols = list(columns)
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], "col_a string, col_b string, r double")
    means = df.agg(*[F.avg(_q(c)).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    centred = df.select(*[
        (_q(c) - F.lit(means[f"m{i}"] if means[f"m{i}"] is not None else 0.0)).alias(f"d{i}")
        for i, c in enumerate(cols)
    ])
    parts = centred.mapInPandas(_pair_moment_rows(len(cols)), _MOMENT_SCHEMA)
    # Every pair gets a row even when the input has no partitions at all.
    empty = [(i, j, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, math.inf, -math.inf, math.inf, -math.inf)
             for i in range(len(cols)) for j in range(i, len(cols))]
    parts = parts.unionByName(spark.createDataFrame(empty, _MOMENT_SCHEMA))
    g = parts.groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in _MOMENTS],
        F.min("xmin").alias("xmin"), F.max("xmax").alias("xmax"), F.min("ymin").alias("ymin"), F.max("ymax").alias("ymax"))
    n = F.col("n")
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    ok = (n >= 2) & (F.col("xmin") < F.col("xmax")) & (F.col("ymin") < F.col("ymax")) & (cxx > 0) & (cyy > 0)
    r = F.when(F.col("i") == F.col("j"), F.when(ok, F.lit(1.0))).otherwise(
        F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cxy / F.sqrt(cxx * cyy)))))
    names = F.array(*[F.lit(c) for c in cols])
    one = g.select(F.element_at(names, F.col("i") + 1).alias("col_a"), F.element_at(names, F.col("j") + 1).alias("col_b"),
                   r.cast("double").alias("r"))
    mirrored = one.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r")
    return one.unionByName(mirrored)


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided Student t p-value, I_x(dof/2, 1/2) with x = dof / (dof + t^2).

    Evaluated on the JVM with Apache Commons Math's regularized incomplete beta.
    """
    x = dof / (dof + t * t)
    return F.call_function(
        "try_reflect", F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
        x.cast("double"), (dof / 2.0).cast("double"), F.lit(0.5).cast("double"),
    ).cast("double")


def pooled_ttest(df: DataFrame, value: str, group: str, group_a: str, group_b: str, alpha: float = 0.05) -> DataFrame:
    """Pooled-variance two-sample t-test of ``value`` between two exact group labels.

    Also gives the 95% interval of the mean difference with unpooled variances.  One
    conditional aggregate pass; no row when either group has fewer than two values.
    """
    v = _q(value)
    in_a = F.col(f"`{group}`") == F.lit(group_a)
    in_b = F.col(f"`{group}`") == F.lit(group_b)
    va, vb = F.when(in_a, v), F.when(in_b, v)
    st = df.where(in_a | in_b).agg(
        F.count(va).alias("na"), F.count(vb).alias("nb"), F.avg(va).alias("ma"), F.avg(vb).alias("mb"),
        F.var_samp(va).alias("sa"), F.var_samp(vb).alias("sb"),
    ).where((F.col("na") >= 2) & (F.col("nb") >= 2))
    dof = F.col("na") + F.col("nb") - 2
    sp2 = ((F.col("na") - 1) * F.col("sa") + (F.col("nb") - 1) * F.col("sb")) / dof
    diff = F.col("ma") - F.col("mb")
    t = F.try_divide(diff, F.sqrt(sp2 * (1.0 / F.col("na") + 1.0 / F.col("nb"))))
    half = 1.96 * F.sqrt(F.col("sa") / F.col("na") + F.col("sb") / F.col("nb"))
    out = st.select(
        F.lit(group_a).alias("group_a"), F.lit(group_b).alias("group_b"),
        F.col("na").cast("bigint").alias("n_a"), F.col("nb").cast("bigint").alias("n_b"),
        t.alias("t_stat"), dof.cast("bigint").alias("df"), (diff - half).alias("ci_low"), (diff + half).alias("ci_high"),
    )
    p = student_t_two_sided_p(F.col("t_stat"), F.col("df").cast("double"))
    out = out.withColumn("p_value", p).withColumn("reject", F.col("p_value") < F.lit(alpha))
    return out.select("group_a", "group_b", "n_a", "n_b", "t_stat", "df", "p_value", "reject", "ci_low", "ci_high")
