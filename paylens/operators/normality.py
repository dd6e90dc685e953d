"""Shapiro–Wilk normality test on every row of a column, never a sample.

Follows Royston's approximation (1992; 1995, algorithm AS R94).  The test needs
the expected normal order statistics ``m_i = Φ⁻¹((i − 3/8)/(n + 1/4))`` for
every position ``i`` of the sorted data.  Positions come from running counts of
the value-count table; each value's run of positions is cut into chunks that
are spread over the cluster before they are expanded, so a value repeated
millions of times is still shared among tasks.  Only one row per variable is
formed at the end.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.normal import normal_upper_tail, with_normal_quantile
from paylens.operators.distribution import running_counts

CHUNK = 1 << 16  # positions expanded per task-sized piece of a value's run

# Royston's polynomial corrections for the two largest weights, in powers of u = 1/sqrt(n).
A_N_POLY = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
A_N1_POLY = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
# p-value: mean and log-sd of the normalising transform, 4 <= n <= 11 (powers of n).
SMALL_GAMMA = (-2.273, 0.459)
SMALL_MU = (0.544, -0.39978, 0.025054, -6.714e-4)
SMALL_LOG_SIGMA = (1.3822, -0.77857, 0.062767, -0.0020322)
# n >= 12 (powers of log n).
LARGE_MU = (-1.5861, -0.31082, -0.083751, 0.0038915)
LARGE_LOG_SIGMA = (-0.4803, -0.082676, 0.0030302)


def _poly_up(coefs: tuple[float, ...], x: Column) -> Column:
    """c0 + c1·x + c2·x² + … (ascending powers)."""
    acc = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def shapiro_wilk(long: DataFrame, by: str = "variable", value: str = "value",
                 alpha: float = 0.05, reliable_up_to: int = 5000) -> DataFrame:
    """``by, n, w, p_value, is_normal, p_reliable`` for each group of ``long``."""
    x = F.col(value).cast("double")
    vals = long.select(by, x.alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    moments = vals.groupBy(by).agg(F.count(F.lit(1)).alias("n"),
                                   (F.var_pop("_v") * F.count(F.lit(1))).alias("_ss"))
    vc = vals.groupBy(by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    runs = running_counts(vc, [by]).join(moments.select(by, "n"), by)

    chunks = runs.select(by, "n", "_v", "_before", "_c", F.explode(
        F.sequence(F.lit(0), F.floor((F.col("_c") - 1) / CHUNK).cast("long"))).alias("_k"))
    start = F.col("_before") + 1 + F.col("_k") * CHUNK
    end = F.least(F.col("_before") + F.col("_c"), start + CHUNK - 1)
    chunks = chunks.select(by, "n", "_v", start.alias("_s"), end.alias("_e")).repartition(
        by, "_s")
    pos = chunks.select(by, "n", "_v", F.explode(F.sequence("_s", "_e")).alias("_i"))
    pos = with_normal_quantile(
        pos.withColumn("_p", (F.col("_i") - 0.375) / (F.col("n") + 0.25)), "_p", "_m")
    m = F.col("_m")
    sums = pos.groupBy(by).agg(F.sum(F.col("_v") * m).alias("_t"),
                               F.sum(m * m).alias("_S"),
                               F.max(F.when(F.col("_i") == F.col("n"), m)).alias("_mn"),
                               F.max(F.when(F.col("_i") == F.col("n") - 1, m)).alias("_mn1"))

    def at(p: Column) -> Column:
        return F.min(F.when((F.col("_before") <= p) & (p < F.col("_before") + F.col("_c")),
                            F.col("_v")))

    ends = runs.groupBy(by).agg(at(F.lit(0)).alias("_x1"), at(F.lit(1)).alias("_x2"),
                                at(F.col("n") - 2).alias("_xn1"),
                                at(F.col("n") - 1).alias("_xn"))
    g = moments.join(sums, by).join(ends, by)

    n = F.col("n").cast("double")
    u = 1.0 / F.sqrt(n)
    mn, mn1 = F.col("_mn"), F.col("_mn1")
    root_s = F.sqrt(F.col("_S"))
    an = mn / root_s + _poly_up(A_N_POLY, u)
    an1 = mn1 / root_s + _poly_up(A_N1_POLY, u)
    phi_big = (F.col("_S") - 2 * mn * mn - 2 * mn1 * mn1) / (1 - 2 * an * an - 2 * an1 * an1)
    phi_small = (F.col("_S") - 2 * mn * mn) / (1 - 2 * an * an)
    big = (F.col("_t") / F.sqrt(phi_big)
           + (an - mn / F.sqrt(phi_big)) * (F.col("_xn") - F.col("_x1"))
           + (an1 - mn1 / F.sqrt(phi_big)) * (F.col("_xn1") - F.col("_x2")))
    small = (F.col("_t") / F.sqrt(phi_small)
             + (an - mn / F.sqrt(phi_small)) * (F.col("_xn") - F.col("_x1")))
    three = F.lit(math.sqrt(0.5)) * (F.col("_xn") - F.col("_x1"))
    sum_ax = F.when(F.col("n") == 3, three).when(F.col("n") <= 5, small).otherwise(big)
    defined = (F.col("n") >= 3) & (F.col("_ss") > 0)
    w = F.when(defined, F.least(sum_ax * sum_ax / F.col("_ss"), F.lit(1.0)))
    g = g.withColumn("w", w)

    wc = F.col("w")
    log_n = F.log(n)
    gamma = _poly_up(SMALL_GAMMA, n)
    y_small = -F.log(gamma - F.log(1 - wc))
    z_small = (y_small - _poly_up(SMALL_MU, n)) / F.exp(_poly_up(SMALL_LOG_SIGMA, n))
    z_large = ((F.log(1 - wc) - _poly_up(LARGE_MU, log_n))
               / F.exp(_poly_up(LARGE_LOG_SIGMA, log_n)))
    z = F.when(F.col("n") <= 11, F.when(F.log(1 - wc) < gamma, z_small)).otherwise(z_large)
    p_three = F.greatest(F.lit(0.0), F.lit(6.0 / math.pi)
                         * (F.asin(F.sqrt(wc)) - F.lit(math.pi / 3.0)))
    p_tail = normal_upper_tail(F.when(wc < 1, z))
    p = (F.when(wc.isNull(), F.lit(None))
         .when(F.col("n") == 3, p_three)
         .when(wc >= 1, F.lit(1.0))
         .when((F.col("n") <= 11) & (F.log(1 - wc) >= gamma), F.lit(1e-99))
         .otherwise(p_tail))
    return g.select(by, F.col("n").cast("long").alias("n"), "w", p.alias("p_value")).select(
        by, "n", "w", "p_value", (F.col("p_value") > alpha).alias("is_normal"),
        (F.col("n") <= reliable_up_to).alias("p_reliable"))
