"""Releasing detail rows only where enough people share what they show."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainwise.session import checkpoint_dir


def release_levels(
    rows: DataFrame, person: str, levels: Sequence[Sequence[str]], k: int
) -> DataFrame:
    """The first level at which each combination of attributes covers ``k`` persons.

    ``levels`` lists the columns shown at each level, the most detailed first,
    which must determine those of all later levels. A level counts only rows
    that no earlier level released; NULL is a value. Returns the columns of the
    first level with ``level`` (from 1), without combinations that are never
    released, and raises if one of the released groups covers fewer persons.

    Only distinct combinations with a person are compared, so repeated rows and
    large groups cost no task more than others.
    """
    checkpoint_dir(rows.sparkSession)
    columns = sorted({name for level in levels for name in level})
    people = rows.select(*columns, F.col(person).alias("person")).distinct()
    people = people.withColumn("level", F.lit(None).cast("int")).checkpoint()
    for number, shown in enumerate(levels, 1):
        groups = (
            people.where("level IS NULL")
            .groupBy(*[F.col(name).alias(f"shared_{name}") for name in shown])
            .agg(F.count_distinct("person").alias("persons"))
            .where(F.col("persons") >= k)
        )
        same = F.lit(True)
        for name in shown:
            same &= F.col(name).eqNullSafe(F.col(f"shared_{name}"))
        reached = F.when(F.col("persons").isNotNull(), number)
        people = (
            people.join(groups, same, "left")
            .select(*columns, "person", F.coalesce("level", reached).alias("level"))
            .checkpoint()
        )
    for number, shown in enumerate(levels, 1):
        groups = people.where(F.col("level") == number).groupBy(*shown)
        few = groups.agg(F.count_distinct("person").alias("persons")).where(F.col("persons") < k)
        if not few.isEmpty():
            raise RuntimeError(f"a group at level {number} covers fewer than {k} persons")
    return people.where("level IS NOT NULL").select(*columns, "level").distinct()
