"""Table constraints as Spark jobs: keys, references, domains and identity columns.

Parquet tables enforce no keys, so each constraint a relational database would
check on insert is a check that returns the offending rows (empty when it
holds), or, for identity columns, a numbering job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.operators.ordering import continue_ids


def primary_key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """``keys…, n``: key values (single or composite) that are NULL or repeated."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .filter(any_null | (F.col("n") > 1)))


def foreign_key_violations(child: DataFrame, parent: DataFrame, on: dict[str, str]
                           ) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent row (NULL is allowed)."""
    known = parent.select(*[F.col(p).alias(c) for c, p in on.items()]).distinct()
    present = F.lit(True)
    for c in on:
        present = present & F.col(c).isNotNull()
    return child.filter(present).join(known, list(on), "left_anti")


def domain_violations(df: DataFrame, key: str, not_null: list[str] | None = None,
                      enums: dict[str, tuple] | None = None,
                      lengths: dict[str, int] | None = None,
                      ranges: dict[str, tuple] | None = None) -> DataFrame:
    """``key, column_name, rule`` for every broken NOT NULL, enum, length or range rule.

    All rules are evaluated in one pass over ``df``.
    """
    checks: list[Column] = []

    def rule(cond: Column, column: str, name: str) -> Column:
        return F.when(cond, F.struct(F.lit(column).alias("column_name"),
                                     F.lit(name).alias("rule")))

    for c in not_null or []:
        checks.append(rule(F.col(c).isNull(), c, "not_null"))
    for c, allowed in (enums or {}).items():
        checks.append(rule(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), c, "enum"))
    for c, n in (lengths or {}).items():
        checks.append(rule(F.length(c) > n, c, "length"))
    for c, (lo, hi) in (ranges or {}).items():
        checks.append(rule((F.col(c) < lo) | (F.col(c) > hi), c, "range"))
    if not checks:
        return df.sparkSession.createDataFrame([], f"{key} string, column_name string, rule string")
    return (df.select(F.col(key), F.explode(F.array_compact(F.array(*checks))).alias("v"))
            .select(key, "v.column_name", "v.rule"))


def assign_ids(df: DataFrame, id_col: str, order_by: list[str],
               existing: DataFrame | None = None) -> DataFrame:
    """Auto-increment: keep supplied ids, number the others after the current maximum.

    The maximum covers ``df`` and, when given, the ``existing`` table; new
    numbers follow ``order_by`` and are assigned without a single-partition
    sort (see ``number_rows``).
    """
    top = df.agg(F.max(id_col).alias("m"))
    if existing is not None:
        top = top.unionByName(existing.agg(F.max(id_col).alias("m"))).agg(F.max("m").alias("m"))
    start = top.first()["m"] or 0
    missing = df.filter(F.col(id_col).isNull()).drop(id_col)
    numbered = continue_ids(missing, order_by, F.lit(start).cast("long"), id_col)
    return df.filter(F.col(id_col).isNotNull()).unionByName(
        numbered.select(*df.columns))


def retype_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Change column types in place, keeping column order (values that don't fit are NULL)."""
    return df.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c)
                       for c in df.columns])


def with_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Add columns that are missing, filled with a default value on every row."""
    return df.withColumns({c: F.lit(v) for c, v in defaults.items() if c not in df.columns})
