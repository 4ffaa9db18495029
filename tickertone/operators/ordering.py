"""Ordered positions without funnelling a whole table through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.session import checkpoint_root

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Number every row 1, 2, ... in ``order`` across the whole table.

    A window with no partition would move every row to one task. Instead the
    table is range-partitioned and sorted on the order, each row gets its
    position inside its partition, and a per-partition count (one row per
    partition, so its size is bounded) is turned into offsets. The numbered
    rows are checkpointed so a retried task sees the same partitions. ``order``
    must be a total order (end it with a unique column).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    placed = (placed.withColumn("_pid", F.shiftright("_mid", _PARTITION_SHIFT))
              .withColumn("_local", F.col("_mid") - F.shiftleft("_pid", _PARTITION_SHIFT) + 1))
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (placed.join(F.broadcast(offsets), "_pid")
            .select(*df.columns, (F.col("_off") + F.col("_local")).alias(name)))


def top_rows(df: DataFrame, order: Sequence[Column], k: int, name: str = "row_number") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k. Each task keeps at most ``k`` rows."""
    first = df.orderBy(*order).limit(k)
    return first.withColumn(name, F.row_number().over(Window.orderBy(*order)))


# Positions below this are read from the ordered first rows (each task keeps
# at most position + 1 rows); larger ones number the whole table instead.
DIRECT_POSITION_LIMIT = 100_000


def row_at(df: DataFrame, order: Sequence[Column], position: int) -> DataFrame:
    """The row at a zero-based ``position`` in ``order``; empty when past the end."""
    if position < 0:
        raise ValueError("position must be zero or more")
    if position < DIRECT_POSITION_LIMIT:
        numbered = top_rows(df, order, position + 1, "_rn")
    else:
        numbered = global_row_number(df, order, "_rn")
    return numbered.where(F.col("_rn") == position + 1).drop("_rn")
