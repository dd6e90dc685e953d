"""Pearson and Spearman correlation matrices over pairwise-complete rows."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.operators.distribution import running_counts
from paylens.sources.catalog import materialize


def _corr(x: Column, y: Column) -> Column:
    """Sample correlation that is NULL, not an error, when a column is constant."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def _safe_corr(x: Column, y: Column) -> list[Column]:
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    return [F.count(F.when(both, 1)), F.var_samp(xs), F.var_samp(ys), _corr(xs, ys)]


def _defined(n: Column, vx: Column, vy: Column, r: Column) -> Column:
    ok = (n >= 2) & (vx > 0) & (vy > 0) & r.isNotNull() & ~F.isnan(r)
    return F.when(ok, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def pearson_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """``var_x, var_y, r`` for every ordered pair of ``columns``, diagonal included.

    All pairs come from one aggregate pass.  ``r`` is NULL with fewer than two
    complete rows or when either column is constant on them.
    """
    cols = {c: F.col(c).cast("double") for c in columns}
    aggs, cells = [], []
    for a, b in [(a, a) for a in columns] + list(combinations(columns, 2)):
        parts = _safe_corr(cols[a], cols[b])
        names = [f"_{k}_{a}_{b}" for k in ("n", "vx", "vy", "r")]
        aggs += [p.alias(nm) for p, nm in zip(parts, names)]
        cells.append((a, b, names))
    one = df.agg(*aggs)
    rows = []
    for a, b, (n, vx, vy, r) in cells:
        val = _defined(F.col(n), F.col(vx), F.col(vy),
                       F.lit(1.0) if a == b else F.col(r))
        rows.append(F.struct(F.lit(a).alias("var_x"), F.lit(b).alias("var_y"),
                             val.alias("r")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("var_x"), F.lit(a).alias("var_y"),
                                 val.alias("r")))
    return one.select(F.explode(F.array(*rows)).alias("c")).select("c.*")


def _pair_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``pair, x, y, _c``: each distinct complete value pair of two columns and its count."""
    out = None
    for i, (a, b) in enumerate(combinations(columns, 2)):
        counts = (df.select(F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                  .where("x IS NOT NULL AND y IS NOT NULL")
                  .groupBy("x", "y").agg(F.count(F.lit(1)).alias("_c"))
                  .select(F.lit(i).alias("pair"), "x", "y", "_c"))
        out = counts if out is None else out.unionByName(counts)
    return out


def spearman_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Spearman ``r`` for every ordered pair: Pearson on average ranks, NaN ranked last.

    Rows are first counted per distinct value pair, for each pair of columns on its
    complete rows; ranks and sums are weighted by these counts.  Ranks are kept
    as distances from the mean rank, so the sums lose no precision.
    """
    pairs = list(combinations(columns, 2))
    diagonal = pearson_matrix(df, columns).filter(F.col("var_x") == F.col("var_y"))
    if not pairs:
        return diagonal
    counts = materialize(_pair_counts(df, columns))
    values = (counts.select("pair", "_c", F.explode(F.create_map(
        F.lit("x"), F.col("x"), F.lit("y"), F.col("y"))).alias("side", "_v"))
        .groupBy("pair", "side", "_v").agg(F.sum("_c").alias("_c")))
    totals = counts.groupBy("pair").agg(F.sum("_c").alias("n"))
    ranks = running_counts(values, ["pair", "side"]).join(F.broadcast(totals), "pair").select(
        "pair", "side", "_v", (F.col("_before") + (F.col("_c") - F.col("n")) / 2.0).alias("rank"))
    for side in ("x", "y"):
        counts = counts.join(ranks.where(F.col("side") == side).select(
            "pair", F.col("_v").alias(side), F.col("rank").alias(f"r{side}")), ["pair", side])

    def total(a: str, b: str) -> Column:
        return F.sum(F.col("_c") * F.col(a) * F.col(b))

    by_pair = counts.groupBy("pair").agg(
        F.sum("_c").alias("n"), total("rx", "rx").alias("xx"), total("ry", "ry").alias("yy"),
        total("rx", "ry").alias("xy"))
    r = _defined(F.col("n"), F.col("xx"), F.col("yy"),
                 F.try_divide(F.col("xy"), F.sqrt("xx") * F.sqrt("yy")))
    names = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    off = by_pair.select(names[F.col("pair")].alias("names"), r.alias("r"))
    off = off.select(F.explode(F.array(
        F.struct(F.col("names.a").alias("var_x"), F.col("names.b").alias("var_y"), "r"),
        F.struct(F.col("names.b").alias("var_x"), F.col("names.a").alias("var_y"), "r"))
    ).alias("c")).select("c.*")
    # Pairs with no complete row still get their two cells, as NULL.
    cells = df.sparkSession.createDataFrame(
        [(a, b) for a in columns for b in columns if a != b], "var_x string, var_y string")
    return diagonal.unionByName(cells.join(off, ["var_x", "var_y"], "left"))
