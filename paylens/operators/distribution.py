"""Exact order statistics, histograms, box plots and density curves at scale.

Everything starts from a value-count table ``(group…, value, count)``: a value
repeated a billion times is one row, so skewed data costs nothing extra.
Running counts over the sorted values are split into value buckets whose split
points are per-group approximate quantiles; split points only balance the
work, the result is exact whatever they are.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.sources.catalog import checkpoint_folder

SQRT_2PI = math.sqrt(2.0 * math.pi)


def value_counts(df: DataFrame, value: str, by: list[str] | None = None) -> DataFrame:
    """``(by…, _v, _c)``: each distinct non-null value (as double) and its count."""
    keys = by or []
    return (df.select(*keys, F.col(value).cast("double").alias("_v"))
            .filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
            .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))


def value_buckets(vc: DataFrame, by: list[str], value: str, buckets: int) -> DataFrame:
    """``vc`` with ``_bucket``: an order-preserving bucket of ``value`` within each group.

    Split points are approximate per-group quantiles of the distinct values,
    computed inside the plan (one small row of splits per group), so every
    group is cut into buckets of similar size however its values are spread.
    """
    if buckets <= 1:
        return vc.withColumn("_bucket", F.lit(0))
    probs = [i / buckets for i in range(1, buckets)]
    splits = vc.groupBy(*by).agg(
        F.array_distinct(F.percentile_approx(value, probs, 1000)).alias("_splits"))
    joined = (vc.join(splits, by) if by
              else vc.withColumn("_splits", splits.select("_splits").scalar()))
    bucket = F.size(F.filter("_splits", lambda sp: sp <= F.col(value)))
    return joined.withColumn("_bucket", bucket).drop("_splits")


def running_counts(vc: DataFrame, by: list[str], value: str = "_v", count: str = "_c",
                   buckets: int | None = None) -> DataFrame:
    """Add ``_before``: total ``count`` of smaller values in the same group.

    Per-bucket totals are offset with a window over the small bucket table; the
    rows themselves are summed within ``(group, bucket)`` windows only.  The
    value-count table is checkpointed first, so computing split points does
    not recompute whatever produced it.
    """
    spark = vc.sparkSession
    nb = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_folder(spark)
    b = value_buckets(vc.checkpoint(eager=True), by, value, nb)
    totals = b.groupBy(*by, "_bucket").agg(F.sum(count).alias("_bsum"))
    over_buckets = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_bucket",
                            F.coalesce(F.sum("_bsum").over(over_buckets), F.lit(0))
                            .alias("_boff"))
    within = Window.partitionBy(*by, "_bucket").orderBy(value).rowsBetween(
        Window.unboundedPreceding, -1)
    local = b.withColumn("_local", F.coalesce(F.sum(count).over(within), F.lit(0)))
    return (local.join(offsets, [*by, "_bucket"])
            .withColumn("_before", (F.col("_boff") + F.col("_local")).cast("long"))
            .drop("_bucket", "_boff", "_local"))


def _at_position(pos: Column) -> Column:
    """The value whose run of sorted positions (0-based) contains ``pos``."""
    return F.min(F.when((F.col("_before") <= pos) & (pos < F.col("_before") + F.col("_c")),
                        F.col("_v")))


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float],
                    by: list[str] | None = None) -> DataFrame:
    """Linearly interpolated quantiles at 0-based position ``(n − 1)·p`` per group.

    Uses Spark's exact ``percentile`` aggregate, which combines a value-to-count
    map on the map side, so memory follows the number of distinct values in a
    group (ages, cents), not its rows.  For columns with unbounded distinct
    values use ``ranked_quantiles``.
    """
    keys = by or []
    x = F.col(value).cast("double")
    vals = df.select(*keys, x.alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    ps = list(probs.values())
    q = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                F.percentile("_v", F.array(*[F.lit(p) for p in ps])).alias("_q"))
    return q.select(*keys, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(probs)])


def ranked_quantiles(df: DataFrame, value: str, probs: dict[str, float],
                     by: list[str] | None = None) -> DataFrame:
    """The same quantiles from running counts of the value-count table.

    Nothing holds a group's distinct values in memory: positions come from
    bucketed running counts, so any number of distinct values works.
    """
    keys = by or []
    vc = value_counts(df, value, keys)
    cum = running_counts(vc, keys)
    n = cum.groupBy(*keys).agg(F.sum("_c").cast("long").alias("n"))
    j = cum.join(n, keys) if keys else cum.withColumn("n", n.select("n").scalar())
    aggs = []
    for name, p in probs.items():
        h = (F.col("n") - 1) * F.lit(p)
        aggs += [_at_position(F.floor(h)).alias(f"_{name}_lo"),
                 _at_position(F.ceil(h)).alias(f"_{name}_hi"),
                 F.first(h - F.floor(h)).alias(f"_{name}_f")]
    q = j.groupBy(*keys, "n").agg(*aggs)
    return q.select(*keys, "n", *[
        (F.col(f"_{k}_lo") + F.col(f"_{k}_f") * (F.col(f"_{k}_hi") - F.col(f"_{k}_lo")))
        .alias(k) for k in probs])


def quantile_summary(df: DataFrame, value: str,
                     quantiles: Callable[..., DataFrame] = exact_quantiles) -> DataFrame:
    """``n, min, q1, median, q3, max, iqr`` of a column; one row, all NULL when empty.

    Pass ``ranked_quantiles`` for a column whose distinct values grow with the data.
    """
    q = quantiles(df, value, {"min": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max": 1.0})
    one = df.sparkSession.range(1).select(F.lit(1).alias("_k"))
    q = one.join(q.withColumn("_k", F.lit(1)), "_k", "left")
    return q.select(F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "min", "q1",
                    "median", "q3", "max", (F.col("q3") - F.col("q1")).alias("iqr"))


def fd_bin_rule(summary: DataFrame) -> DataFrame:
    """Freedman–Diaconis ``bin_width = 2·IQR / n^(1/3)`` and ``bins`` from a summary row."""
    width = F.when(F.col("iqr") > 0, 2 * F.col("iqr") / F.pow(F.col("n"), F.lit(1.0 / 3)))
    bins = (F.when(F.col("n") == 0, F.lit(None))
            .when((F.col("iqr") == 0) | (F.col("max") == F.col("min")), F.lit(1))
            .otherwise(F.ceil((F.col("max") - F.col("min")) / width)))
    return summary.select(width.alias("bin_width"), bins.cast("int").alias("bins"))


def histogram_of(df: DataFrame, value: str, bins_frame: DataFrame) -> DataFrame:
    """Equal-width histogram of ``value`` with ``bins`` taken from a one-row frame.

    Edges split ``[min, max]`` (widened by ±0.5 when they are equal).  Bins are
    closed below and open above except the last, which includes the maximum.
    Output: ``bin, lo, hi, label, count`` with empty bins included.  The range
    and bin count are one small row fetched first; counting is one aggregation.
    """
    spark = df.sparkSession
    vals = df.select(F.col(value).cast("double").alias("_x")).filter(
        F.col("_x").isNotNull() & ~F.isnan("_x"))
    edges = vals.agg(F.min("_x").alias("mn"), F.max("_x").alias("mx")).select(
        "mn", "mx", F.lit(bins_frame.select("bins").scalar()).alias("b")).first()
    schema = "bin int, lo double, hi double, label string, count bigint"
    if edges is None or edges.mn is None or edges.b is None:
        return spark.createDataFrame([], schema)
    lo0, hi0 = (edges.mn - 0.5, edges.mx + 0.5) if edges.mn == edges.mx else (edges.mn, edges.mx)
    b, width = int(edges.b), (hi0 - lo0) / edges.b
    idx = F.least(F.floor((F.col("_x") - F.lit(lo0)) / F.lit(width)) + 1, F.lit(b))
    counts = vals.groupBy(idx.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, b + 1).select(F.col("id").cast("int").alias("bin"))
    lo = F.lit(lo0) + (F.col("bin") - 1) * F.lit(width)
    hi = F.when(F.col("bin") == b, F.lit(hi0)).otherwise(F.lit(lo0) + F.col("bin") * F.lit(width))
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int"), lo.alias("lo"), hi.alias("hi"),
                    F.concat(lo.cast("int").cast("string"), F.lit("–"),
                             hi.cast("int").cast("string")).alias("label"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def box_stats(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Per group: ``n, q1, median, q3, whisker_lo, whisker_hi, n_outliers``.

    Whiskers are the furthest values within 1.5·IQR of the box; they and the
    outlier count come from the value-count table joined to each group's fences.
    """
    q = exact_quantiles(df, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by)
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*by, (F.col("q1") - 1.5 * iqr).alias("_flo"),
                      (F.col("q3") + 1.5 * iqr).alias("_fhi"))
    vc = value_counts(df, value, by).join(fences, by)
    w = vc.groupBy(*by).agg(
        F.min(F.when(F.col("_v") >= F.col("_flo"), F.col("_v"))).alias("whisker_lo"),
        F.max(F.when(F.col("_v") <= F.col("_fhi"), F.col("_v"))).alias("whisker_hi"),
        F.sum(F.when((F.col("_v") < F.col("_flo")) | (F.col("_v") > F.col("_fhi")),
                     F.col("_c")).otherwise(0)).cast("long").alias("n_outliers"))
    return (q.join(w, by)
            .select(*by, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"))


def _cell_counts(df: DataFrame, value: str, by: list[str], stats: DataFrame, cells: int
                 ) -> DataFrame:
    """``by…, _v, _c``: values shared out to the grid points on both sides of them.

    Grid points lie ``1 / cells`` bandwidths apart; the nearer one gets the larger share.
    """
    vals = df.select(*by, F.col(value).cast("double").alias("_x")).where(
        "_x IS NOT NULL AND NOT isnan(_x)")
    scale = stats.select(*by, "_mn", (F.col("_h") / cells).alias("_step"))
    if by:
        vals = vals.join(scale, by)
    else:
        one = scale.select(F.struct("*")).scalar()
        vals = vals.select("*", one["_mn"].alias("_mn"), one["_step"].alias("_step")).where(
            "_step IS NOT NULL")
    at = (F.col("_x") - F.col("_mn")) / F.col("_step")
    share = at - F.floor(at)
    return (vals.groupBy(*by, "_mn", "_step", F.floor(at).alias("_cell"))
            .agg(F.sum(1 - share).alias("_left"), F.sum(share).alias("_right"))
            .select(*by, "_mn", "_step", F.explode(F.array(
                F.struct(F.col("_cell").alias("at"), F.col("_left").alias("c")),
                F.struct((F.col("_cell") + 1).alias("at"), F.col("_right").alias("c")))).alias("s"))
            .groupBy(*by, (F.col("_mn") + F.col("s.at") * F.col("_step")).alias("_v"))
            .agg(F.sum("s.c").alias("_c")))


def density_curves(df: DataFrame, value: str, by: list[str], points: int = 100,
                   cut: float = 2.0, bandwidth_factor: float = 1.0,
                   cells: int | None = None) -> DataFrame:
    """Gaussian KDE per group on ``points`` x values from ``min − cut·h`` to ``max + cut·h``.

    ``h = s·n^(−1/5)`` (Scott's rule with the sample standard deviation).  The
    sum over data runs over distinct values weighted by their counts, so the
    cost is distinct values × grid points.  Groups with fewer than two values or
    no spread get no rows.

    For a column whose distinct values grow with the data, give ``cells``: values are
    first counted on a grid of that many points per bandwidth.  With 16 the curve
    moves by less than a thousandth of its peak.
    """
    stats = (df.select(*by, F.col(value).cast("double").alias("_x"))
             .filter(F.col("_x").isNotNull() & ~F.isnan("_x"))
             .groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_x").alias("_s"),
                               F.min("_x").alias("_mn"), F.max("_x").alias("_mx"))
             .filter((F.col("_n") >= 2) & (F.col("_s") > 0))
             .withColumn("_h", F.lit(bandwidth_factor) * F.col("_s")
                         * F.pow(F.col("_n"), F.lit(-0.2))))
    vc = (_cell_counts(df, value, by, stats, cells) if cells
          else value_counts(df, value, by))
    start = F.col("_mn") - cut * F.col("_h")
    stop = F.col("_mx") + cut * F.col("_h")
    stats = stats.select(*by, "_n", "_h", start.alias("_start"), stop.alias("_stop"))
    steps = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    # Every distinct value meets every grid point of its group: that product is
    # the estimate itself, so it is generated per value rather than joined.
    if by:
        joined = vc.join(stats, by)
    else:
        params = stats.select(F.struct("*")).scalar()
        joined = vc.select("*", *[params[c].alias(c) for c in ("_n", "_h", "_start", "_stop")]
                           ).filter(F.col("_n").isNotNull())
    joined = joined.select("*", steps).withColumn(
        "x", F.col("_start") + F.col("i") * (F.col("_stop") - F.col("_start"))
        / F.lit(points - 1))
    z = (F.col("x") - F.col("_v")) / F.col("_h")
    return (joined.groupBy(*by, "i", "x", "_n", "_h")
            .agg(F.sum(F.col("_c") * F.exp(-0.5 * z * z)).alias("_k"))
            .select(*by, F.col("i").cast("int").alias("i"), "x",
                    (F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(SQRT_2PI)))
                    .alias("density")))
