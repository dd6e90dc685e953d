"""Distributions, correlations, regressions and normality tests of payments.

Each chart of the exploratory analysis becomes a job returning the numbers
behind it.  Values are doubles; NULL group keys are dropped, as a data-frame
group-by would.  Exact statistics use the value-count machinery of
``paylens.operators.distribution``; the approximate jobs use Spark's sketches
for data too large for exact answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import correlation, distribution, regression
from paylens.operators.normality import shapiro_wilk
from paylens.plans import analysis
from paylens.plans.analysis import LINE_ITEMS_STEP_SQL, USER_AGE_STEP_SQL
from paylens.plans.inputs import (LOADED_TABLES_SQL, PRODUCTS_AND_BRIDGE_SQL,
                                  approved_payments)
from paylens.sources.catalog import materialize

VARIABLES = ["age", "amount", "price"]


def _ages(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.user_age(spark, folder).select("age").filter(F.col("age").isNotNull())


def age_quantile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartile summary of user ages (linear interpolation)."""
    return distribution.quantile_summary(_ages(spark, folder), "age")


_AGE_SUMMARY_STEP_SQL = """,
age_summary AS (
  SELECT count(age)::BIGINT AS n, min(age)::DOUBLE AS min,
         quantile_cont(age::DOUBLE, 0.25) AS q1, quantile_cont(age::DOUBLE, 0.5) AS median,
         quantile_cont(age::DOUBLE, 0.75) AS q3, max(age)::DOUBLE AS max,
         quantile_cont(age::DOUBLE, 0.75) - quantile_cont(age::DOUBLE, 0.25) AS iqr
  FROM user_age_years WHERE age IS NOT NULL)
"""

AGE_QUANTILE_SUMMARY_SQL = (LOADED_TABLES_SQL + USER_AGE_STEP_SQL + _AGE_SUMMARY_STEP_SQL
                            + "SELECT * FROM age_summary")


def age_bin_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Freedman–Diaconis bin width and bin count for user ages."""
    return distribution.fd_bin_rule(age_quantile_summary(spark, folder))


_AGE_BINS_STEP_SQL = """,
age_bins AS (
  SELECT CASE WHEN iqr > 0 THEN 2 * iqr / pow(n, 1.0 / 3) END AS bin_width,
         (CASE WHEN n = 0 THEN NULL WHEN iqr = 0 OR max = min THEN 1
               ELSE ceil((max - min) / (2 * iqr / pow(n, 1.0 / 3))) END)::INTEGER AS bins
  FROM age_summary)
"""

AGE_BIN_RULE_SQL = (LOADED_TABLES_SQL + USER_AGE_STEP_SQL + _AGE_SUMMARY_STEP_SQL
                    + _AGE_BINS_STEP_SQL + "SELECT * FROM age_bins")


def age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """User ages in Freedman–Diaconis equal-width bins, empty bins included."""
    return distribution.histogram_of(_ages(spark, folder), "age",
                                     age_bin_rule(spark, folder))


AGE_HISTOGRAM_SQL = (LOADED_TABLES_SQL + USER_AGE_STEP_SQL + _AGE_SUMMARY_STEP_SQL
                     + _AGE_BINS_STEP_SQL + """,
frame AS (
  SELECT CASE WHEN min = max THEN min - 0.5 ELSE min END AS lo0,
         CASE WHEN min = max THEN max + 0.5 ELSE max END AS hi0, bins AS b
  FROM age_summary, age_bins WHERE bins IS NOT NULL),
counted AS (
  SELECT least(floor((a.age - f.lo0) / ((f.hi0 - f.lo0) / f.b)) + 1, f.b)::INTEGER AS bin,
         count(*) AS c
  FROM user_age_years a, frame f WHERE a.age IS NOT NULL GROUP BY 1),
grid AS (
  SELECT g.bin::INTEGER AS bin, f.lo0 + (g.bin - 1) * (f.hi0 - f.lo0) / f.b AS lo,
         CASE WHEN g.bin = f.b THEN f.hi0 ELSE f.lo0 + g.bin * (f.hi0 - f.lo0) / f.b END AS hi
  FROM frame f, range(1, f.b + 1) g(bin))
SELECT g.bin, g.lo, g.hi,
       trunc(g.lo)::BIGINT::VARCHAR || '–' || trunc(g.hi)::BIGINT::VARCHAR AS label,
       coalesce(c.c, 0)::BIGINT AS count
FROM grid g LEFT JOIN counted c ON g.bin = c.bin
""")


def _approved_amounts(spark: SparkSession, folder: str) -> DataFrame:
    pwu = analysis.approved_with_user(spark, folder)
    return pwu.filter(F.col("amount").isNotNull() & F.col("country").isNotNull()).select(
        "country", F.col("amount").cast("double").alias("amount"))


def amount_box_stats_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of approved amounts per user country."""
    amounts = materialize(_approved_amounts(spark, folder))
    return distribution.box_stats(amounts, "amount", ["country"])


_AMOUNTS_STEP_SQL = """,
amounts AS (
  SELECT country, amount::DOUBLE AS amount FROM payments_with_user
  WHERE declined = false AND amount IS NOT NULL AND country IS NOT NULL)
"""

AMOUNT_BOX_STATS_BY_COUNTRY_SQL = LOADED_TABLES_SQL + USER_AGE_STEP_SQL + _AMOUNTS_STEP_SQL + """,
q AS (
  SELECT country, count(*)::BIGINT AS n, quantile_cont(amount, 0.25) AS q1,
         quantile_cont(amount, 0.5) AS median, quantile_cont(amount, 0.75) AS q3
  FROM amounts GROUP BY country),
w AS (
  SELECT q.country, min(a.amount) FILTER (WHERE a.amount >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lo,
         max(a.amount) FILTER (WHERE a.amount <= q.q3 + 1.5 * (q.q3 - q.q1)) AS hi
  FROM q JOIN amounts a ON a.country = q.country GROUP BY q.country)
SELECT q.country, q.n, q.q1, q.median, q.q3, w.lo AS whisker_lo, w.hi AS whisker_hi,
       (SELECT count(*) FROM amounts a WHERE a.country = q.country
          AND (a.amount < w.lo OR a.amount > w.hi))::BIGINT AS n_outliers
FROM q JOIN w ON q.country = w.country
"""


def amount_outliers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """The approved payments beyond the whiskers of their user country's box plot."""
    amounts = materialize(analysis.approved_with_user(spark, folder).filter(
        F.col("amount").isNotNull() & F.col("country").isNotNull())
        .select("transaction_id", "country", "amount"))
    value = F.col("amount").cast("double")
    boxes = distribution.box_stats(amounts.select("country", value.alias("amount")), "amount",
                                   ["country"]).select("country", "whisker_lo", "whisker_hi")
    return (amounts.join(boxes, "country")
            .filter((value < F.col("whisker_lo")) | (value > F.col("whisker_hi")))
            .select("transaction_id", "country", "amount"))


AMOUNT_OUTLIERS_BY_COUNTRY_SQL = LOADED_TABLES_SQL + USER_AGE_STEP_SQL + """,
amounts AS (
  SELECT transaction_id, country, amount FROM payments_with_user
  WHERE declined = false AND amount IS NOT NULL AND country IS NOT NULL),
q AS (
  SELECT country, quantile_cont(amount::DOUBLE, 0.25) AS q1,
         quantile_cont(amount::DOUBLE, 0.75) AS q3
  FROM amounts GROUP BY country)
SELECT a.transaction_id, a.country, a.amount FROM amounts a JOIN q ON q.country = a.country
WHERE a.amount::DOUBLE < q.q1 - 1.5 * (q.q3 - q.q1) OR a.amount::DOUBLE > q.q3 + 1.5 * (q.q3 - q.q1)
"""


def amount_density_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian KDE of approved amounts per country on 100 points (violin shape)."""
    amounts = materialize(_approved_amounts(spark, folder))
    return distribution.density_curves(amounts, "amount", ["country"], points=100, cut=2.0)


AMOUNT_DENSITY_BY_COUNTRY_SQL = LOADED_TABLES_SQL + USER_AGE_STEP_SQL + _AMOUNTS_STEP_SQL + """,
s AS (
  SELECT country, count(*) AS n, stddev_samp(amount) AS sd, min(amount) AS mn,
         max(amount) AS mx, stddev_samp(amount) * pow(count(*), -0.2) AS h
  FROM amounts GROUP BY country HAVING count(*) >= 2 AND stddev_samp(amount) > 0),
grid AS (
  SELECT s.country, g.i::INTEGER AS i,
         (s.mn - 2 * s.h) + g.i * ((s.mx + 2 * s.h) - (s.mn - 2 * s.h)) / 99.0 AS x, s.n, s.h
  FROM s, range(100) g(i))
SELECT g.country, g.i, g.x,
       sum(exp(-0.5 * pow((g.x - a.amount) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi()))
         AS density
FROM grid g JOIN amounts a ON a.country = g.country
GROUP BY g.country, g.i, g.x, g.n, g.h
"""


def amount_age_regression_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per user country: least-squares amount on age with r², standard error and p."""
    pwu = analysis.approved_with_user(spark, folder).filter(
        F.col("country").isNotNull() & F.col("age").isNotNull() & F.col("amount").isNotNull())
    return regression.grouped_regression(pwu, "age", "amount", ["country"])


def amount_age_band_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per user country: line of amount on age over all payments, with its 95% robust band."""
    points = materialize(analysis.approved_with_user(spark, folder).filter(
        F.col("country").isNotNull() & F.col("age").isNotNull() & F.col("amount").isNotNull())
        .select("country", "age", "amount"))
    return regression.line_band(points, "age", "amount", by=["country"])


AMOUNT_AGE_BAND_BY_COUNTRY_SQL = LOADED_TABLES_SQL + USER_AGE_STEP_SQL + """,
points AS (
  SELECT country, age::DOUBLE AS age, amount::DOUBLE AS amount FROM payments_with_user
  WHERE declined = false AND country IS NOT NULL AND age IS NOT NULL AND amount IS NOT NULL),
fit AS (
  SELECT country, count(*) AS n, regr_slope(amount, age) AS b, regr_intercept(amount, age) AS a,
         avg(age) AS xbar, regr_sxx(amount, age) AS sxx, min(age) AS lo, max(age) AS hi
  FROM points GROUP BY country HAVING min(age) < max(age)),
grid AS (
  SELECT *, i::INTEGER AS step, lo + i * (hi - lo) / 99.0 AS x FROM fit, range(100) t(i)),
bands AS (
  SELECT g.country, g.step, g.x, g.a + g.b * g.x AS fit,
         sqrt(sum(power(p.amount - (g.a + g.b * p.age), 2)
                  * power(1.0 / g.n + (g.x - g.xbar) * (p.age - g.xbar) / g.sxx, 2))) AS se
  FROM grid g JOIN points p ON p.country = g.country GROUP BY g.country, g.step, g.x, g.a, g.b)
SELECT country, step AS i, x, fit, fit - 1.959964 * se AS lo, fit + 1.959964 * se AS hi FROM bands
"""


def _line_values(spark: SparkSession, folder: str) -> DataFrame:
    """Age, amount and price of approved line items, materialised once.

    The correlation and normality jobs read these three columns several times
    (ranks, joins back, diagonals); checkpointing them to the shared
    checkpoint folder avoids re-running version resolution and the joins.
    """
    return materialize(analysis.line_items(spark, folder).select(
        *[F.col(c).cast("double").alias(c) for c in VARIABLES]))


def pearson_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson matrix of age, amount and price over approved line items."""
    return correlation.pearson_matrix(_line_values(spark, folder), VARIABLES)


_LINE_VALUES_STEP_SQL = """,
lv AS (SELECT age::DOUBLE AS age, amount::DOUBLE AS amount, price::DOUBLE AS price
       FROM line_items)
"""


def _pair_sql(body: str) -> str:
    cells = []
    for a in VARIABLES:
        for b in VARIABLES:
            cells.append(body.format(a=a, b=b))
    return " UNION ALL ".join(cells)


PEARSON_MATRIX_SQL = (LOADED_TABLES_SQL + PRODUCTS_AND_BRIDGE_SQL + USER_AGE_STEP_SQL
                      + LINE_ITEMS_STEP_SQL + _LINE_VALUES_STEP_SQL + _pair_sql(
    """SELECT '{a}' AS var_x, '{b}' AS var_y,
       CASE WHEN count(*) >= 2 AND var_samp({a}) > 0 AND var_samp({b}) > 0
            THEN greatest(-1.0, least(1.0, corr({a}, {b}))) END AS r
FROM lv WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""))


def spearman_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman matrix of age, amount and price over approved line items."""
    return correlation.spearman_matrix(_line_values(spark, folder), VARIABLES)


SPEARMAN_MATRIX_SQL = (LOADED_TABLES_SQL + PRODUCTS_AND_BRIDGE_SQL + USER_AGE_STEP_SQL
                       + LINE_ITEMS_STEP_SQL + _LINE_VALUES_STEP_SQL + _pair_sql(
    """SELECT '{a}' AS var_x, '{b}' AS var_y,
       CASE WHEN count(*) >= 2 AND var_samp(rx) > 0 AND var_samp(ry) > 0
            THEN greatest(-1.0, least(1.0, corr(rx, ry))) END AS r
FROM (SELECT rank() OVER (ORDER BY {a}) + (count(*) OVER (PARTITION BY {a}) - 1) / 2.0 AS rx,
             rank() OVER (ORDER BY {b}) + (count(*) OVER (PARTITION BY {b}) - 1) / 2.0 AS ry
      FROM lv WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"""))


def _long_values(lv: DataFrame) -> DataFrame:
    return lv.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).alias("value")) for c in VARIABLES
    ])).alias("v")).select("v.*")


def _normality(lv: DataFrame, alpha: float) -> DataFrame:
    names = lv.sparkSession.createDataFrame([(v,) for v in VARIABLES], "variable string")
    tested = shapiro_wilk(_long_values(lv), "variable", "value", alpha)
    return names.join(tested, "variable", "left").select(
        "variable", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "w", "p_value",
        "is_normal", F.coalesce(F.col("p_reliable"), F.lit(True)).alias("p_reliable"))


def normality_tests(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    """Shapiro–Wilk test of age, amount and price over every approved line item."""
    return _normality(_line_values(spark, folder), alpha)


def auto_correlation(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    """Pearson matrix when all three variables pass the normality test, else Spearman.

    The line items are written once for both steps; only the three test rows
    reach the driver, to choose which matrix to build.
    """
    lv = _line_values(spark, folder)
    flags = [r["is_normal"] for r in _normality(lv, alpha).collect()]
    if flags and all(f is True for f in flags):
        return correlation.pearson_matrix(lv, VARIABLES).select(
            F.lit("pearson").alias("method"), "*")
    return correlation.spearman_matrix(lv, VARIABLES).select(
        F.lit("spearman").alias("method"), "*")


def approx_amount_quantiles_by_country(spark: SparkSession, folder: str,
                                       accuracy: int = 10000) -> DataFrame:
    """Quartiles of approved amounts per country from a bounded-memory sketch.

    ``percentile_approx`` keeps a summary of about ``accuracy`` entries per
    group, returns values from the data, and is within ``n / accuracy`` ranks
    of exact (exact for small groups).
    """
    amounts = _approved_amounts(spark, folder)
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy)
    return (amounts.groupBy("country")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("country", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def approx_distinct_cards_by_company(spark: SparkSession, folder: str, size_log2: int = 14
                                     ) -> DataFrame:
    """Estimated distinct cards with approved payments per company (theta sketch).

    A sketch keeps at least ``2 ** size_log2`` hashed cards.  Up to that many the
    count is exact; beyond, its standard error is ``2 ** (-size_log2 / 2)``, below
    1% by default.
    """
    cards = F.theta_sketch_agg("credit_card_id", size_log2)
    return (approved_payments(spark, folder, "company_id", "credit_card_id")
            .filter(F.col("company_id").isNotNull() & F.col("credit_card_id").isNotNull())
            .groupBy("company_id")
            .agg(F.theta_sketch_estimate(cards).cast("long").alias("n_cards")))


def pair_grid(spark: SparkSession, folder: str, points: int = 200, cut: float = 3.0
              ) -> DataFrame:
    """Pair-plot data for age and amount over all payments, coloured by ``declined``.

    Off the diagonal: one scatter point per payment (``kind = 'scatter'``) for
    each ordered pair.  On the diagonal: each class's Gaussian KDE on
    ``points`` x values reaching ``cut`` bandwidths past the data, scaled by the
    class's share of rows so the curves add up to the overall density.
    """
    pwu = materialize(analysis.payments_with_user(spark, folder)
                      .filter(F.col("declined").isNotNull())
                      .select(F.col("declined").cast("string").alias("hue"),
                              F.col("age").cast("double").alias("age"),
                              F.col("amount").cast("double").alias("amount")))
    pts = pwu.filter(F.col("age").isNotNull() & F.col("amount").isNotNull())
    scatter = pts.select(F.explode(F.array(
        F.struct(F.lit("age").alias("var_x"), F.lit("amount").alias("var_y"), "hue",
                 F.col("age").alias("x"), F.col("amount").alias("y")),
        F.struct(F.lit("amount").alias("var_x"), F.lit("age").alias("var_y"), "hue",
                 F.col("amount").alias("x"), F.col("age").alias("y")))).alias("p")
    ).select("p.*").withColumn("kind", F.lit("scatter"))
    curves = []
    for var in ("age", "amount"):
        col = pwu.select("hue", var).filter(F.col(var).isNotNull())
        share = (col.groupBy("hue").agg(F.count(F.lit(1)).alias("_k"))
                 .withColumn("_all", col.agg(F.count(F.lit(1))).scalar()))
        kde = distribution.density_curves(col, var, ["hue"], points=points, cut=cut)
        curves.append(kde.join(share, "hue").select(
            F.lit(var).alias("var_x"), F.lit(var).alias("var_y"), "hue",
            F.col("x"), (F.col("density") * F.col("_k") / F.col("_all")).alias("y"))
            .withColumn("kind", F.lit("kde")))
    cols = ["var_x", "var_y", "hue", "kind", "x", "y"]
    return scatter.select(*cols).unionByName(curves[0].select(*cols)).unionByName(
        curves[1].select(*cols))


def joint_summary(spark: SparkSession, folder: str, points: int = 100) -> DataFrame:
    """Joint-plot data for payment amount (y) against mean basket price (x).

    Panels: ``fit`` (line and 95% robust band on ``points`` prices),
    ``hist_x``/``hist_y`` (bins by the larger of the Freedman–Diaconis and
    Sturges counts; ``value`` is the count, ``lo``/``hi`` the edges) and
    ``kde_x``/``kde_y`` (Gaussian KDE on 200 points within the data range).  Mean
    prices have no bounded set of values, so quartiles come from running counts and
    densities from counts on a fine grid.
    """
    pairs = materialize(analysis.basket_price(spark, folder).select(
        F.col("price").alias("x"), F.col("amount").cast("double").alias("y")))
    fit = regression.line_band(pairs, "x", "y", points).select(
        F.lit("fit").alias("panel"), "i", "x", F.col("fit").alias("value"), "lo", "hi")
    panels = [fit]
    for axis in ("x", "y"):
        col = pairs.select(axis).filter(F.col(axis).isNotNull())
        summary = materialize(distribution.quantile_summary(
            col, axis, distribution.ranked_quantiles))
        sturges = summary.select((F.ceil(F.log2(F.col("n"))) + 1).cast("int")).scalar()
        bins = distribution.fd_bin_rule(summary).select(
            F.greatest(F.coalesce("bins", F.lit(1)), sturges).alias("bins"))
        hist = distribution.histogram_of(col, axis, bins).select(
            F.lit(f"hist_{axis}").alias("panel"), F.col("bin").alias("i"),
            F.col("lo").alias("x"), F.col("count").cast("double").alias("value"), "lo", "hi")
        kde = distribution.density_curves(col, axis, [], points=200, cut=0.0, cells=16).select(
            F.lit(f"kde_{axis}").alias("panel"), "i", "x", F.col("density").alias("value"),
            F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"))
        panels += [hist, kde]
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def bootstrap_trend_band(spark: SparkSession, folder: str, replicates: int = 1000,
                         points: int = 100, seed: int = 0, level: float = 0.95
                         ) -> DataFrame:
    """Resampled confidence band of the age trend, as a regression chart draws it.

    Each replicate reweights the per-age points with Poisson(1) counts drawn
    from a hash of (seed, replicate, age), the distributed form of resampling
    with replacement; replicate lines are evaluated on ``points`` ages and the
    band is the central ``level`` percentile interval at each age.  The result
    is reproducible for a given seed.
    """
    pts = materialize(analysis.avg_amount_by_age(spark, folder).select(
        F.col("age").cast("double").alias("_x"), F.col("amount").alias("_y")))
    u = (F.abs(F.xxhash64(F.lit(seed), F.col("_b"), F.col("_x"))) % (1 << 53)) / float(1 << 53)
    weighted = (pts.select("*", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1)))
                           .alias("_b"))
                .withColumn("_w", _poisson1(u)).filter(F.col("_w") > 0))
    sw = F.sum("_w")
    fits = weighted.groupBy("_b").agg(
        sw.alias("_sw"), F.sum(F.col("_w") * F.col("_x")).alias("_sx"),
        F.sum(F.col("_w") * F.col("_y")).alias("_sy"),
        F.sum(F.col("_w") * F.col("_x") * F.col("_x")).alias("_sxx"),
        F.sum(F.col("_w") * F.col("_x") * F.col("_y")).alias("_sxy"))
    den = F.col("_sw") * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    slope = F.when(den != 0, (F.col("_sw") * F.col("_sxy") - F.col("_sx") * F.col("_sy")) / den)
    fits = fits.select("_b", slope.alias("_slope"),
                       ((F.col("_sy") - slope * F.col("_sx")) / F.col("_sw")).alias("_icpt")
                       ).filter(F.col("_slope").isNotNull())
    base = regression.line_band(pts, "_x", "_y", points).select("i", "x", "fit")
    span = pts.select(F.struct(F.min("_x").alias("lo"), F.max("_x").alias("hi"))).scalar()
    grid_x = span["lo"] + F.col("i") * (span["hi"] - span["lo"]) / F.lit(points - 1)
    curves = (fits.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
              .select("i", (F.col("_icpt") + F.col("_slope") * grid_x).alias("_v"))
              .join(base, "i"))
    tail = (1.0 - level) / 2.0
    return (curves.groupBy("i", "x", "fit")
            .agg(F.percentile("_v", F.lit(tail)).alias("lo"),
                 F.percentile("_v", F.lit(1.0 - tail)).alias("hi"),
                 F.count(F.lit(1)).alias("replicates")))


def _poisson1(u):
    """Poisson(1) draw from a uniform ``u`` by inverting its CDF (terms to k = 20)."""
    import math as _m

    out = F.lit(21)
    cdf, term = 0.0, _m.exp(-1.0)
    cuts = []
    for k in range(21):
        cdf += term
        cuts.append((k, cdf))
        term /= (k + 1)
    for k, c in reversed(cuts):
        out = F.when(u < F.lit(c), F.lit(k)).otherwise(out)
    return out

