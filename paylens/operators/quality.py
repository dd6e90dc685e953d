"""Data-quality checks on raw rows, run before a load writes anything.

Each check returns the offending rows in a compact report shape; an empty
report means the rule holds.  They replace the key, foreign-key, length and
enum constraints a relational database would enforce on insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_repeats(df: DataFrame, table: str, key: str) -> DataFrame:
    """Keys that are NULL or occur more than once, with row and version counts.

    Repeated keys are found from a count of the key column alone, so only
    those keys' rows are then grouped by every column; the whole table is
    never shuffled on all its columns.
    """
    repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col(key).isNull() | (F.col("_n") > 1)).select(key))
    rows = df.join(repeated, df[key].eqNullSafe(repeated[key]), "left_semi")
    versions = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return versions.groupBy(key).agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    ).select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"),
             F.col("n_rows").cast("long"), F.col("n_versions").cast("long"))


def orphan_references(child: DataFrame, child_key: str, column: str, parent: DataFrame,
                      parent_key: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no ``parent_key`` value."""
    known = parent.select(F.col(parent_key).alias(column)).distinct()
    return (child.filter(F.col(column).isNotNull()).select(child_key, column)
            .join(known, column, "left_anti")
            .groupBy(child_key, column).agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(column).alias("child_column"),
                    F.col(child_key).alias("transaction_id"),
                    F.col(column).cast("string").alias("ref_value"),
                    F.col("n_rows").cast("long")))


def rule_violations(df: DataFrame, table: str, lengths: dict[str, int],
                    enums: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """One pass over ``df``: every broken length or enum rule, counted per row key."""
    checks = [F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"),
                                               F.lit("length").alias("rule")))
              for c, n in lengths.items()]
    for c, allowed in (enums or {}).items():
        checks.append(F.when(~F.coalesce(F.col(c).isin(*allowed), F.lit(False)),
                             F.struct(F.lit(c).alias("column_name"),
                                      F.lit("enum").alias("rule"))))
    key = df.columns[0]
    broken = df.select(F.col(key).cast("string").alias("row_key"),
                       F.explode(F.array_compact(F.array(*checks))).alias("v"))
    return (broken.groupBy("row_key", "v.column_name", "v.rule")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(table).alias("table_name"), "row_key", "column_name", "rule",
                    F.col("n_rows").cast("long")))
