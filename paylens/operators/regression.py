"""Least-squares lines, robust confidence bands and grouped regressions.

All of them reduce the data to a few moment sums in one or two aggregate
passes; only one row per group is ever formed.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf

# Ship this module's code with its pandas UDFs, so Python workers need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Z_975 = 1.959964  # two-sided 95% normal quantile


def line_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """``n, slope, intercept`` of ``y = intercept + slope·x`` over rows with both set."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    return df.agg(F.count(F.when(xs.isNotNull() & ys.isNotNull(), 1)).alias("n"),
                  F.regr_slope(ys, xs).alias("slope"),
                  F.regr_intercept(ys, xs).alias("intercept"))


def line_band(df: DataFrame, x: str, y: str, points: int = 100,
              by: list[str] | None = None) -> DataFrame:
    """Fitted line and 95% heteroscedasticity-robust band on an even grid of ``x``.

    ``se(x0)² = Σ e_j² (1/n + (x0 − x̄)(x_j − x̄)/Sxx)²`` expands into three sums
    ``Σe²``, ``Σe²d`` and ``Σe²d²`` (``d = x − x̄``), so the band takes
    two passes over the points and a grid of ``points`` rows per group.
    """
    keys = by or []
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    pts = df.select(*keys, xs.alias("_x"), ys.alias("_y")).filter(
        F.col("_x").isNotNull() & F.col("_y").isNotNull())
    fit = pts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.regr_slope("_y", "_x").alias("_b"),
        F.regr_intercept("_y", "_x").alias("_a"), F.avg("_x").alias("_xbar"),
        F.regr_sxx("_y", "_x").alias("_sxx"), F.min("_x").alias("_lo"),
        F.max("_x").alias("_hi")).filter(F.col("_b").isNotNull())
    e = F.col("_y") - (F.col("_a") + F.col("_b") * F.col("_x"))
    d = F.col("_x") - F.col("_xbar")
    with_fit = (pts.join(fit, keys) if keys
                else pts.select("*", fit.select(F.struct("*")).scalar().alias("_f"))
                .select("_x", "_y", "_f.*"))
    sums = with_fit.groupBy(*keys).agg(
        F.sum(e * e).alias("_ee"), F.sum(e * e * d).alias("_eed"),
        F.sum(e * e * d * d).alias("_eedd"))
    stats = (fit.join(sums, keys) if keys
             else fit.select("*", sums.select(F.struct("*")).scalar().alias("_s"))
             .select(*fit.columns, "_s.*"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    x0 = F.col("_lo") + F.col("i") * (F.col("_hi") - F.col("_lo")) / F.lit(points - 1)
    dx = F.col("x") - F.col("_xbar")
    var = (F.col("_ee") / (F.col("_n") * F.col("_n"))
           + 2 * dx * F.col("_eed") / (F.col("_n") * F.col("_sxx"))
           + dx * dx * F.col("_eedd") / (F.col("_sxx") * F.col("_sxx")))
    se = F.sqrt(F.greatest(var, F.lit(0.0)))
    out = grid.withColumn("x", x0).withColumn("fit", F.col("_a") + F.col("_b") * F.col("x"))
    return out.select(*keys, F.col("i").cast("int").alias("i"), "x", "fit",
                      (F.col("fit") - Z_975 * se).alias("lo"),
                      (F.col("fit") + Z_975 * se).alias("hi"))


def _incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta ``I_x(a, b)`` by Lentz's continued fraction."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x))
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - _incomplete_beta(b, a, 1.0 - x)
    tiny = 1e-300
    c, dd = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    dd = 1.0 / (dd if abs(dd) > tiny else tiny)
    h = dd
    for m in range(1, 500):
        for num in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                    -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            dd = 1.0 + num * dd
            dd = 1.0 / (dd if abs(dd) > tiny else tiny)
            c = 1.0 + num / c
            c = c if abs(c) > tiny else tiny
            h *= dd * c
        if abs(dd * c - 1.0) < 1e-15:
            break
    return front * h / a


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided Student t probability ``P(|T| ≥ |t|)`` with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return _incomplete_beta(df / 2.0, 0.5, df / (df + t * t))


@pandas_udf(T.DoubleType())
def t_test_p(t: pd.Series, df: pd.Series) -> pd.Series:
    """Column form of ``t_two_sided_p``; runs on aggregated rows (one per group)."""
    return pd.Series([None if (pd.isna(a) or pd.isna(b)) else t_two_sided_p(float(a), float(b))
                      for a, b in zip(t, df)], dtype="float64")


def grouped_regression(df: DataFrame, x: str, y: str, by: list[str]) -> DataFrame:
    """Per group: ``n, slope, intercept, r, r2, std_err, p_value`` of ``y`` on ``x``.

    Moments come from one hash aggregation with map-side combine; the t tail
    is evaluated on the aggregated rows only.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    pts = df.select(*by, xs.alias("_x"), ys.alias("_y")).filter(
        F.col("_x").isNotNull() & F.col("_y").isNotNull())
    g = pts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("_y", "_x").alias("slope"),
        F.regr_intercept("_y", "_x").alias("intercept"),
        F.regr_sxx("_y", "_x").alias("_sxx"), F.regr_syy("_y", "_x").alias("_syy"),
        F.regr_sxy("_y", "_x").alias("_sxy"))
    defined = (F.col("_sxx") > 0) & (F.col("_syy") > 0)
    r = F.when(defined, F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")))
    r = F.when(r > 1.0, 1.0).when(r < -1.0, -1.0).otherwise(r)
    g = g.withColumn("r", r).withColumn("r2", F.col("r") * F.col("r"))
    ok = (F.col("n") >= 3) & F.col("r").isNotNull()
    dof = (F.col("n") - 2).cast("double")
    std_err = F.sqrt((1 - F.col("r2")) * F.col("_syy") / F.col("_sxx") / dof)
    perfect = F.abs(F.col("r")) >= 1.0
    t = F.abs(F.col("r")) * F.sqrt(dof / (1 - F.col("r2")))
    p = F.when(perfect, F.lit(0.0)).otherwise(t_test_p(F.when(~perfect, t), dof))
    return g.select(*by, "n", "slope", "intercept", "r", "r2",
                    F.when(ok, std_err).alias("std_err"), F.when(ok, p).alias("p_value"))
