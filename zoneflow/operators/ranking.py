"""Global positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-sorted across many partitions, each partition's size
is counted (one small row per partition), and a row's position is its
partition's offset plus its place inside the partition. The sorted data is
checkpointed first, so the counts and the numbering see the same partitions
even when tasks are recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         checkpoint: bool = True) -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order``.

    ``order`` must be a total order (end it with a unique key) for the
    numbering to be deterministic.
    """
    ordered = df.orderBy(*order)
    ordered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_rid", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    if checkpoint:
        shared_dir(df.sparkSession)
        ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a proven bound, so broadcasting the offsets is safe.
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    out = (ordered.join(F.broadcast(offsets), "_pid")
           .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_rid") + 1)
                       .cast("bigint"))
           .drop("_pid", "_rid", "_offset"))
    return out


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based position.

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by one
    merge of at most k rows per partition, so only k rows are ever numbered.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
