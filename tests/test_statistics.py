"""Statistics operators against the worked examples and plain-Python statements.

Samples built here are made up (or drawn from seeded generators) for the tests.
"""

import math
import random
from statistics import NormalDist

import pytest

import brute
from paylens.functions.normal import (normal_quantile, normal_quantile_scalar,
                                     with_normal_quantile)
from paylens.operators import correlation, distribution, normality, regression

SAMPLE = [1, 2, 3, 4, 5, 6, 7, 20]


def _values(spark, values, group="g"):
    return spark.createDataFrame([(group, float(v)) for v in values], "g string, v double")


def test_quartiles_bins_histogram_and_box(spark):
    df = _values(spark, SAMPLE)
    s = distribution.quantile_summary(df, "v").first()
    assert (s.n, s.min, s.q1, s.median, s.q3, s.max, s.iqr) == (8, 1, 2.75, 4.5, 6.25, 20, 3.5)
    rule = distribution.fd_bin_rule(distribution.quantile_summary(df, "v"))
    assert rule.first().bins == 6
    hist = distribution.histogram_of(df, "v", rule).orderBy("bin").collect()
    assert [h["count"] for h in hist] == [4, 3, 0, 0, 0, 1]
    assert hist[0].label == "1–4" and hist[-1].hi == 20.0
    box = distribution.box_stats(df, "v", ["g"]).first()
    assert (box.whisker_lo, box.whisker_hi, box.n_outliers) == (1.0, 7.0, 1)


def test_single_value_histogram_and_empty_summary(spark):
    df = _values(spark, [5, 5, 5])
    rule = distribution.fd_bin_rule(distribution.quantile_summary(df, "v"))
    assert tuple(rule.first()) == (None, 1)
    [h] = distribution.histogram_of(df, "v", rule).collect()
    assert (h.lo, h.hi, h["count"], h.label) == (4.5, 5.5, 3, "4–5")
    empty = spark.createDataFrame([], "v double")
    assert tuple(distribution.quantile_summary(empty, "v").first()) == (0,) + (None,) * 6


def test_ranked_quantiles_equal_percentile(spark):
    rng = random.Random(3)
    vals = [round(rng.gauss(0, 10), 1) for _ in range(3000)]
    df = _values(spark, vals)
    probs = {"a": 0.1, "b": 0.25, "c": 0.5, "d": 0.9}
    exact = distribution.exact_quantiles(df, "v", probs, ["g"]).first()
    ranked = distribution.ranked_quantiles(df, "v", probs, ["g"]).first()
    for k in probs:
        assert ranked[k] == pytest.approx(exact[k])


def test_running_counts_with_many_buckets(spark):
    rng = random.Random(5)
    vals = [rng.randint(0, 300) for _ in range(4000)]
    vc = distribution.value_counts(_values(spark, vals), "v", ["g"])
    got = {r._v: r._before for r in distribution.running_counts(vc, ["g"], buckets=9).collect()}
    for v, before in got.items():
        assert before == sum(1 for x in vals if x < v)


def test_density_integrates_to_one(spark):
    rng = random.Random(7)
    df = _values(spark, [rng.gauss(100, 15) for _ in range(500)])
    curve = distribution.density_curves(df, "v", ["g"], points=100, cut=3).orderBy("i").collect()
    step = curve[1].x - curve[0].x
    assert sum(c.density for c in curve) * step == pytest.approx(1.0, abs=0.02)
    assert distribution.density_curves(_values(spark, [3, 3]), "v", ["g"]).count() == 0


def test_regression_example_and_t_tail():
    assert regression.t_two_sided_p(1.5, 1) == pytest.approx(1 - 2 / math.pi * math.atan(1.5))
    assert regression.t_two_sided_p(2.0, 2) == pytest.approx(1 - 2 / math.sqrt(6))
    assert regression.t_two_sided_p(0.0, 7) == pytest.approx(1.0)


def test_grouped_regression_example(spark):
    xy = spark.createDataFrame([("k", float(a), float(b)) for a, b in
                                zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])] + [("c", 1.0, 2.0)] * 3,
                               "g string, x double, y double")
    got = {r.g: r for r in regression.grouped_regression(xy, "x", "y", ["g"]).collect()}
    k = got["k"]
    assert (k.n, round(k.slope, 6), round(k.intercept, 6)) == (5, 0.6, 2.2)
    assert round(k.std_err, 6) == 0.282843 and round(k.p_value, 6) == 0.124027
    assert got["c"].slope is None and got["c"].r is None and got["c"].p_value is None


def test_correlation_example_and_brute_force(spark):
    xy = spark.createDataFrame([(float(a), float(b)) for a, b in
                                zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])], "x double, y double")
    p = {(r.var_x, r.var_y): r.r for r in correlation.pearson_matrix(xy, ["x", "y"]).collect()}
    s = {(r.var_x, r.var_y): r.r for r in correlation.spearman_matrix(xy, ["x", "y"]).collect()}
    assert round(p[("x", "y")], 6) == 0.774597 and p[("x", "x")] == 1.0
    assert round(s[("y", "x")], 6) == 0.737865
    rng = random.Random(11)
    rows = [(rng.choice([None, float(rng.randint(0, 9))]), float(rng.randint(0, 30)),
             rng.choice([None, rng.random()])) for _ in range(400)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.var_x, r.var_y): r.r for r in correlation.spearman_matrix(df, ["a", "b", "c"]).collect()}
    for i, x in enumerate("abc"):
        for j, y in enumerate("abc"):
            pairs = [(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None]
            want = brute.pearson(brute.average_ranks([p[0] for p in pairs]),
                                 brute.average_ranks([p[1] for p in pairs]))
            assert got[(x, y)] == pytest.approx(want), (x, y)


def test_spearman_ranks_nan_last_and_keeps_empty_pairs(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1.0, 3.0, None), (2.0, 2.0, None), (nan, 1.0, None), (nan, 1.0, None)],
                               "a double, b double, c double")
    got = {(r.var_x, r.var_y): r.r for r in correlation.spearman_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9 and got[("a", "b")] == got[("b", "a")] == pytest.approx(-1.0)
    assert got[("a", "c")] is None and got[("c", "b")] is None


def test_density_from_a_fine_grid_follows_the_exact_curve(spark):
    rng = random.Random(5)
    rows = [(g, rng.gauss(0, 1) if rng.random() < 0.7 else rng.gauss(8, 0.5))
            for g in ("a", "b") for _ in range(3000)] + [("a", None), ("b", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    for by in (["g"], []):
        exact, fast = ({(r.g if by else "", r.i): r.density for r in distribution.density_curves(
            df, "v", by, cells=cells).collect()} for cells in (None, 16))
        assert exact.keys() == fast.keys() and len(exact) == 100 * (2 if by else 1)
        peak = max(exact.values())
        assert max(abs(exact[k] - fast[k]) for k in exact) < peak / 1000
    assert distribution.density_curves(df.where("v = 1e9"), "v", [], cells=16).isEmpty()


def test_summary_from_running_counts_equals_percentiles(spark):
    df = spark.range(1001).selectExpr("(id * 7919) % 1001 / 3.0D AS v")
    assert tuple(distribution.quantile_summary(df, "v", distribution.ranked_quantiles).first()) == \
        pytest.approx(tuple(distribution.quantile_summary(df, "v").first()))
    empty = distribution.quantile_summary(df.where("v < 0"), "v", distribution.ranked_quantiles)
    assert tuple(empty.first()) == (0,) + (None,) * 6


def test_normal_quantile_matches_python():
    nd = NormalDist()
    for p in [1e-300, 1e-12, 0.01, 0.0751, 0.3, 0.5, 0.924, 0.99, 1 - 1e-12]:
        assert normal_quantile_scalar(p) == nd.inv_cdf(p)


def test_normal_quantile_column(spark):
    nd = NormalDist()
    ps = [1e-10, 0.02, 0.4, 0.5, 0.77, 0.999999]
    df = with_normal_quantile(spark.createDataFrame([(p,) for p in ps], "p double"), "p", "m")
    df = df.withColumn("one_expression", normal_quantile(df["p"]))
    for r in df.collect():
        assert r.m == pytest.approx(nd.inv_cdf(r.p), rel=1e-14, abs=1e-14)
        assert r.one_expression == pytest.approx(r.m, rel=1e-15, abs=1e-15)


def test_shapiro_wilk_example_and_small_cases(spark):
    vals = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    long = spark.createDataFrame(
        [("h", float(v)) for v in vals] + [("three", 1.0), ("three", 2.0), ("three", 4.0)]
        + [("flat", 2.0)] * 6 + [("two", 1.0), ("two", 2.0)],
        "variable string, value double")
    got = {r.variable: r for r in normality.shapiro_wilk(long).collect()}
    assert round(got["h"].w, 6) == 0.788815 and round(got["h"].p_value, 6) == 0.006704
    assert got["h"].is_normal is False and got["h"].p_reliable is True
    w3, p3 = brute.shapiro_wilk([1.0, 2.0, 4.0])
    assert got["three"].w == pytest.approx(w3) and got["three"].p_value == pytest.approx(p3)
    assert got["flat"].w is None and got["flat"].is_normal is None
    assert got["two"].w is None


def test_shapiro_wilk_chunked_positions_match_direct_sum(spark, monkeypatch):
    monkeypatch.setattr(normality, "CHUNK", 7)  # force many chunks per repeated value
    rng = random.Random(2)
    samples = {"normal": [round(rng.gauss(50, 8), 1) for _ in range(700)],
               "skewed": [float(round(rng.expovariate(0.2))) for _ in range(500)],
               "small": [3.0, 1.0, 4.0, 1.0, 5.0]}
    long = spark.createDataFrame([(k, v) for k, vs in samples.items() for v in vs],
                                 "variable string, value double")
    got = {r.variable: r for r in normality.shapiro_wilk(long).collect()}
    for k, vs in samples.items():
        w, p = brute.shapiro_wilk(vs)
        assert got[k].n == len(vs)
        assert got[k].w == pytest.approx(w, rel=1e-9)
        assert got[k].p_value == pytest.approx(p, rel=1e-6, abs=1e-12)


def test_line_band_brute_force(spark):
    pts = [(float(x), 100 + 0.5 * x + (x % 7) - 3) for x in range(18, 80)]
    df = spark.createDataFrame(pts, "x double, y double")
    band = {r.i: r for r in regression.line_band(df, "x", "y").collect()}
    n = len(pts)
    xbar = sum(p[0] for p in pts) / n
    ybar = sum(p[1] for p in pts) / n
    sxx = sum((p[0] - xbar) ** 2 for p in pts)
    b = sum((p[0] - xbar) * (p[1] - ybar) for p in pts) / sxx
    a = ybar - b * xbar
    for i in (0, 37, 99):
        x0 = 18 + i * (79 - 18) / 99
        se = math.sqrt(sum((p[1] - a - b * p[0]) ** 2 * (1 / n + (x0 - xbar) * (p[0] - xbar)
                                                          / sxx) ** 2 for p in pts))
        assert band[i].fit == pytest.approx(a + b * x0)
        assert band[i].hi - band[i].fit == pytest.approx(1.959964 * se)


def test_correlation_constant_and_empty_columns(spark):
    rows = [(1.0, 5.0, None), (2.0, 5.0, None), (3.0, 5.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    for matrix in (correlation.pearson_matrix, correlation.spearman_matrix):
        got = {(r.var_x, r.var_y): r.r for r in matrix(df, ["a", "b", "c"]).collect()}
        assert len(got) == 9
        assert got[("a", "a")] == 1.0
        assert got[("b", "b")] is None and got[("a", "b")] is None
        assert got[("c", "c")] is None and got[("a", "c")] is None


def test_regression_tiny_groups(spark):
    xy = spark.createDataFrame([("one", 1.0, 2.0), ("two", 1.0, 2.0), ("two", 2.0, 4.0),
                                ("line", 1.0, 1.0), ("line", 2.0, 2.0), ("line", 3.0, 3.0)],
                               "g string, x double, y double")
    got = {r.g: r for r in regression.grouped_regression(xy, "x", "y", ["g"]).collect()}
    assert got["one"].slope is None and got["one"].p_value is None
    assert got["two"].slope == pytest.approx(2.0) and got["two"].std_err is None
    assert got["line"].r == pytest.approx(1.0) and got["line"].p_value == 0.0
