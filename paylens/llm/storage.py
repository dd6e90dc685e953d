"""Intermediate tables in the cluster's shared folder, and joins to small sides."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.sources.catalog import checkpoint_folder

BROADCAST_ROWS = 500_000


def new_folder(spark, name: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``, which every executor reaches."""
    return f"{checkpoint_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it from there.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(df: DataFrame, side: DataFrame, on: list[str], how: str = "left",
           rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``side`` (a stored table of narrow rows) to ``df``.

    It is broadcast only while it has at most ``rows`` rows.  A larger one takes
    a shuffle join, whose skewed partitions adaptive execution splits.
    """
    return df.join(F.broadcast(side) if side.count() <= rows else side, on, how)


def release_memory() -> None:
    """Return what Arrow and the C library hold but don't use to the system.

    Python workers outlive a task, and other stages need the memory.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
    if trim:
        trim(0)


def chunks_of(batch: pa.RecordBatch, most: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``most`` bytes each, so that long texts bound the memory."""
    rows = max(1, int(batch.num_rows * most / max(batch.nbytes, 1)))
    for first in range(0, batch.num_rows, rows):
        yield batch.slice(first, rows)
    release_memory()
