"""What changed between two versions of a table, without reading what did not."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def part_checks(table: DataFrame, part: str, columns: Sequence[str]) -> DataFrame:
    """Row count and checksum of each part of a table, whatever the order of its rows.

    No row may occur twice in a part, as two equal rows would cancel out.
    """
    values = [value for name in columns for value in (F.col(name).isNull(), F.col(name))]
    return table.groupBy(part).agg(
        F.count(F.lit(1)).alias("row_count"), F.bit_xor(F.xxhash64(*values)).alias("checksum")
    )


def changed_parts(old: DataFrame, new: DataFrame, part: str) -> list:
    """The parts whose checks differ, or that only one table has. There must be few parts."""
    both = old.withColumn("side", F.lit(0)).unionByName(new.withColumn("side", F.lit(1)))
    same = both.groupBy(part, "row_count", "checksum").agg(F.count(F.lit(1)).alias("sides"))
    return [row[0] for row in same.where("sides = 1").select(part).distinct().collect()]


def in_parts(part: str, parts: list) -> Column:
    """Rows of the given parts; the condition prunes a table's files."""
    known = [value for value in parts if value is not None]
    return F.col(part).isin(known) | (F.col(part).isNull() if None in parts else F.lit(False))


def compare_rows(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys whose ``columns`` differ, with ``change`` and the values of both sides.

    ``change`` is 'added', 'removed' or 'changed'; NULL equals NULL. Keys are unique.
    """
    sides = [
        table.select(key, F.struct(*columns).alias(name)) for table, name in ((old, "old"), (new, "new"))
    ]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
    return (
        sides[0]
        .join(sides[1], key, "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(key, change.otherwise("changed").alias("change"), "old", "new")
    )
