"""Sorting and 1-based positions without funnelling rows through one task.

``with_position`` numbers rows in a total order the way a distributed zip with
index does: one range-partitioned sort, stored in the shared folder, a count per partition (a table with
one row per partition), running offsets over those counts, and a broadcast of
that partition-sized table back onto the sorted rows. No step puts all rows in
one task, unlike ``row_number()`` over an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grainwise.session import checkpoint_dir


def order_metrics(result: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sort a result, e.g. by a measure descending or by dimensions ascending."""
    return result.orderBy(*keys)


def recent_detail(df: DataFrame, time_col: str, tie_breaker: str | None = None) -> DataFrame:
    """Detail rows, newest first; NULL times last."""
    keys = [F.col(time_col).desc_nulls_last()]
    if tie_breaker:
        keys.append(F.col(tie_breaker).asc_nulls_last())
    return df.orderBy(*keys)


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position in the total order ``order``.

    Rows that tie on every sort key get consecutive positions in an
    unspecified order, so ``order`` should end with a unique key when the
    tied rows can differ.
    """
    # A row id taken before the sort breaks ties last, so even a huge group of
    # identical rows is range-split over many partitions instead of one.
    keyed = df.withColumn("__tie", F.monotonically_increasing_id())
    full_order = [*order, F.col("__tie").asc()]
    # Without an explicit count, adaptive execution may merge small
    # neighbouring ranges, which keeps the order.
    if num_partitions:
        ranged = keyed.repartitionByRange(num_partitions, *full_order)
    else:
        ranged = keyed.repartitionByRange(*full_order)
    ranged = ranged.sortWithinPartitions(*full_order)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__mono"),
    )
    # The counts and the numbering must see the same partitions. Planned apart,
    # each would sort on its own, into ranges that need not agree.
    checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint()
    local = F.col("__mono") - F.shiftleft(F.col("__part").cast("long"), 33)
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    running = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__part", F.coalesce(F.sum("__rows").over(running), F.lit(0)).alias("__offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "__part", "inner")
    return numbered.select(
        (F.col("__offset") + local + 1).alias(name),
        *[F.col(c) for c in df.columns],
    )
