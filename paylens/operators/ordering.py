"""Global ordering without funnelling rows through one task.

A window ``row_number() OVER (ORDER BY k)`` with no partition sends every row to
a single task.  ``number_rows`` instead range-partitions on the order key (Spark
samples split points), numbers rows inside each partition, and adds the running
count of all earlier partitions.  Only one count per partition reaches the
broadcast side, so its size is bounded by the partition count, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.sources.catalog import checkpoint_folder

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order_by: list[str], name: str = "row_no",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in ascending ``order_by`` order.

    The ordered, tagged rows are checkpointed to the session's shared
    checkpoint folder, so the per-partition counts and the final numbers come
    from the same materialised partitions even if an executor is lost.
    """
    spark = df.sparkSession
    checkpoint_folder(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _INDEX_BITS)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + local + F.lit(1))
            .drop("_part", "_mono", "_offset"))


def continue_ids(df: DataFrame, order_by: list[str], start_after: Column, name: str = "id"
                 ) -> DataFrame:
    """Number rows in ``order_by`` order, continuing after ``start_after`` (one value)."""
    numbered = number_rows(df, order_by, "_row_no")
    return numbered.withColumn(name, (start_after + F.col("_row_no")).cast("long")).drop(
        "_row_no")


def with_previous(df: DataFrame, group: str, order_by: list[str], columns: list[str],
                  name: str = "previous", block: int = 100_000) -> DataFrame:
    """Add ``name``: a struct of the ``columns`` of the row before, within the same ``group``.

    It is null on a group's first row.  Rows are numbered in one global order and
    compared in blocks of it, each with the last row of the block before, so a
    group of any size spreads over tasks.
    """
    numbered = number_rows(df, [group, *order_by], "_row_no")
    own = F.floor(F.col("_row_no") / block)
    ends = F.col("_row_no") % block == block - 1
    before = F.lag(F.struct(F.col(group).alias("_group"), *columns)).over(
        Window.partitionBy("_block").orderBy("_row_no"))
    return (numbered.withColumn("_block", F.explode(F.when(ends, F.array(own, own + 1))
                                                    .otherwise(F.array(own))))
            .withColumn("_before", before).where(F.col("_block") == own)
            .withColumn(name, F.when(F.col("_before._group") == F.col(group),
                                     F.struct(*[F.col(f"_before.{c}").alias(c) for c in columns])))
            .drop("_row_no", "_block", "_before"))
