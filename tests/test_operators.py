"""Operators on small rows built here, including edge cases (nulls, ties, exact bin edges)."""

from __future__ import annotations

import math

import pytest

from tessera.functions import first_digits, parse_day_month_year, to_decimal_or_zero, whole_number_or_zero
from tessera.operators.aggregates import describe_numeric, modes_with_ties, table_profile
from tessera.operators.binning import cut_bins, histogram
from tessera.operators.columns import normalize_columns, normalize_name
from tessera.operators.encoding import broadcast_small, fit_dictionaries, fit_indicators, indicator_names, indicator_vectors, label_encode
from tessera.operators.stats import correlation_long, pooled_ttest
from tessera.operators.windows import gaussian_smooth, gaussian_weights


def one_col(spark, values, kind="double"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id long, x {kind}")


def xs(df, col="x"):
    return [r[col] for r in df.orderBy("id").collect()]


def test_cut_bins_two_bins_midpoints(spark):
    df = one_col(spark, [0.0, 5.0, 10.0])
    rows = cut_bins(df, "x", 2).orderBy("id").collect()
    assert [r.bin for r in rows] == [1, 1, 2]
    assert rows[0].mid == pytest.approx((-0.01 + 5.0) / 2)
    assert rows[2].mid == pytest.approx(7.5)


def test_histogram_two_bins_and_constant(spark):
    counts = [r.c for r in histogram(one_col(spark, [0.0, 5.0, 10.0]), "x", 2, "c").orderBy("bin_index").collect()]
    assert counts == [1, 2]
    const = histogram(one_col(spark, [3.0, 3.0]), "x", 10, "c").orderBy("bin_index").collect()
    assert len(const) == 10 and sum(r.c for r in const) == 2
    assert const[0].bin_lo == pytest.approx(2.5) and const[-1].bin_hi == pytest.approx(3.5)
    assert histogram(one_col(spark, [None, None]), "x", 10, "c").count() == 0


def test_label_codes_with_null_as_text(spark):
    df = one_col(spark, ["b", None, "a", "z"], "string")
    assert xs(label_encode(df, ["x"], null_text="nan")) == [1, 2, 0, 3]
    assert xs(label_encode(df, ["x"])) == [1, None, 0, 2]


def test_indicators_drop_first_level(spark):
    df = one_col(spark, ["b", "a", None, "c"], "string")
    model, levels = fit_indicators(df, ["x"])
    assert indicator_names(levels) == ["x_b", "x_c"] and indicator_vectors(levels) == ["x_indicators"]
    rows = model.transform(df).orderBy("id").collect()
    assert [tuple(r.x_indicators.toArray()) for r in rows] == [(1, 0), (0, 0), (0, 0), (0, 1)]
    unseen = model.transform(one_col(spark, ["d", "c"], "string")).orderBy("id").collect()
    assert [tuple(r.x_indicators.toArray()) for r in unseen] == [(0, 0), (0, 1)]


def test_indicators_of_many_levels_of_two_and_of_one(spark):
    df = spark.range(3000).selectExpr("id", "format_string('%05d', id) AS x", "IF(id % 2 = 0, 'even', 'odd') AS w", "'same' AS y",
                                      "CAST(NULL AS STRING) AS z")
    model, levels = fit_indicators(df, ["x", "w", "y", "z"])
    assert indicator_vectors(levels) == ["x_indicators", "w_indicators"] and len(indicator_names(levels)) == 3000
    last = model.transform(df).where("id = 2999").first()
    assert last.x_indicators.size == 2999 and last.x_indicators.indices.tolist() == [2998]
    assert last.w_indicators.toArray().tolist() == [1]


def test_date_parsing_day_month_year(spark):
    df = one_col(spark, ["1-2-2024", "31-02-2024", "2024-03-20", None, "01-12-2023"], "string")
    out = xs(df.select("id", parse_day_month_year("x").alias("x")))
    assert [str(v) if v else None for v in out] == ["2024-02-01", None, None, None, "2023-12-01"]


def test_text_numbers(spark):
    # Mixed answers as a survey export holds them (made up for the test).
    df = one_col(spark, ["Over 60 minutes", "unsure", None, " 3 ", "+2", "1.5", "Maybe"], "string")
    out = df.select("id", first_digits("x").alias("a"), to_decimal_or_zero("x").alias("b"),
                    whole_number_or_zero("x").alias("c")).orderBy("id").collect()
    assert [r.a for r in out] == [60.0, None, None, 3.0, 2.0, 1.0, None]
    assert [r.b for r in out] == [0.0, 0.0, 0.0, 3.0, 2.0, 1.5, 0.0]
    assert [r.c for r in out] == [0, 0, 0, 3, 2, 0, 0]


def test_correlation_of_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, None)], "a double, b double, c double")
    r = {(x.col_a, x.col_b): x.r for x in correlation_long(df, ["a", "b", "c"]).collect()}
    assert r[("a", "b")] is None and r[("b", "b")] is None
    assert r[("a", "a")] == 1.0 and r[("a", "c")] == pytest.approx(1.0)
    assert len(r) == 9


def test_correlation_matches_pairwise_complete_brute_force(spark):
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(7)
    n = 500
    base = rng.normal(size=n)
    pdf = pd.DataFrame({
        "a": base,
        "b": 1e9 + 3.0 * base + rng.normal(scale=0.5, size=n),
        "c": rng.integers(0, 4, size=n).astype("float64"),
        "tenth": np.full(n, 0.1),
    })
    for col, frac in [("a", 0.1), ("b", 0.2), ("c", 0.05)]:
        pdf.loc[rng.random(n) < frac, col] = np.nan
    pdf.loc[pdf["c"] == 3.0, "tenth"] = np.nan
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "a double, b double, c double, tenth double")
    got = {(x.col_a, x.col_b): x.r for x in correlation_long(df.repartition(5), list(pdf.columns)).collect()}
    want = pdf.corr()
    for (ca, cb), r in got.items():
        if ca == "tenth" or cb == "tenth":
            assert r is None
        else:
            assert r == pytest.approx(want.loc[ca, cb], abs=1e-9)
    assert len(got) == 16
    empty = correlation_long(df.where("a > 1e12"), ["a", "b"]).collect()
    assert len(empty) == 4 and all(x.r is None for x in empty)


def test_dictionary_codes_follow_code_point_order_across_tasks(spark):
    import random

    from tessera.operators.encoding import code_dictionary, fit_code_dictionaries

    rnd = random.Random(3)
    rows = [(rnd.choice([f"x{rnd.randint(0, 3000):05d}", None, "é", "", "Z"]),
             rnd.choice(["a", "b", None, f"c{rnd.randint(0, 50)}"])) for _ in range(20000)]
    df = spark.createDataFrame(rows, "p string, q string").repartition(6)
    got = {(r.column, r.value): r.code for r in fit_code_dictionaries(df, ["p", "q"], "nan").collect()}
    want = {}
    for i, c in enumerate(["p", "q"]):
        levels = sorted({r[i] if r[i] is not None else "nan" for r in rows}, key=lambda t: t.encode("utf-8"))
        want.update({(c, v): code for code, v in enumerate(levels)})
    assert got == want
    single = {r[0]: r[1] for r in code_dictionary(df, "p").collect()}
    levels = sorted({r[0] for r in rows if r[0] is not None}, key=lambda t: t.encode("utf-8"))
    assert single == {v: code for code, v in enumerate(levels)}


def test_ttest_p_value_matches_table(spark):
    # Two groups chosen so that t = 2.228138852 with 10 degrees of freedom (two-sided p = 0.05).
    a = [0.0, 1.0, 2.0, 3.0, 4.0, 5.0]
    d = 2.228138852 * math.sqrt(3.5 * (1 / 6 + 1 / 6))
    rows = [("A", v + d) for v in a] + [("B", v) for v in a]
    t = pooled_ttest(spark.createDataFrame(rows, "g string, v double"), "v", "g", "A", "B").first()
    assert t.df == 10 and t.t_stat == pytest.approx(2.228138852, rel=1e-9)
    assert t.p_value == pytest.approx(0.05, abs=1e-8)
    assert pooled_ttest(spark.createDataFrame([("A", 1.0), ("B", 2.0)], "g string, v double"), "v", "g", "A", "B").count() == 0


def test_gaussian_smooth_reflects_at_ends(spark):
    vals = [1.0, 4.0, 2.0, 8.0]
    df = spark.createDataFrame(list(enumerate(vals)), "pos long, v double")
    out = [r.s for r in gaussian_smooth(df, "pos", "v", "s", 1.2).orderBy("pos").collect()]
    w = gaussian_weights(1.2)
    radius = (len(w) - 1) // 2
    m = len(vals)

    def src(i):
        k = (i % (2 * m))
        return k if k < m else 2 * m - 1 - k

    expected = [sum(w[j + radius] * vals[src(i + j)] for j in range(-radius, radius + 1)) for i in range(m)]
    assert out == pytest.approx(expected)


def test_profile_modes_describe(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None), ("a", 3.0), ("b", 4.0)], "t string, v double")
    prof = {r.column_name: (r.non_null, r.nulls, r.total_rows, r.spark_type) for r in table_profile(df).collect()}
    assert prof == {"t": (4, 0, 4, "string"), "v": (3, 1, 4, "double")}
    modes = {(r.column_name, r.mode_value, r.occurrences) for r in modes_with_ties(df, ["t"]).collect()}
    assert modes == {("t", "a", 2), ("t", "b", 2)}
    d = describe_numeric(df, ["v"]).first()
    assert (d["count"], d["min"], d["q50"], d["max"]) == (3, 1.0, 3.0, 4.0)
    assert d["q25"] == pytest.approx(2.0)


def test_header_normalisation_is_idempotent(spark):
    # Headers in the style of a survey export (made up for the test).
    raw = ["Perference(P1)", "Freshness ", "Medium (P1)", "Family size", "Good.Taste"]
    assert [normalize_name(h) for h in raw] == ["perference(p1)", "freshness", "medium_(p1)", "family_size", "goodtaste"]
    assert all(normalize_name(normalize_name(h)) == normalize_name(h) for h in raw)
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a b ` int")
    with pytest.raises(ValueError):
        normalize_columns(df)


def test_rows_stay_in_place_when_their_codes_are_few(spark):
    rows = spark.createDataFrame([("b",), (None,), ("a",), (None,)], "x string").repartition(3)
    codes = broadcast_small(fit_dictionaries(rows, ["x"], null_text="nan"))
    coded = label_encode(rows, ["x"], null_text="nan", dictionaries=codes)
    assert sorted(r.x for r in coded.collect()) == [0, 1, 2, 2]
    plan = coded._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
