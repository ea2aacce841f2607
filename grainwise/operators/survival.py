"""How long things take when some have not happened yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kaplan_meier(units: DataFrame, group: str, time: str, happened: str) -> DataFrame:
    """Share of units whose event has happened by each time, per group.

    ``time`` is when a unit's event happened or, where ``happened`` is false,
    until when it was watched. Returns, per group and time with an event,
    ``waiting`` (units still watched just before), ``events`` and ``share``, the
    Kaplan-Meier estimate, which counts units that drop out for as long as they
    were watched. NULL is a group of its own.

    Units are counted per group and time first; only these few rows are ordered.
    """
    later = Window.partitionBy(group).orderBy(F.desc(time))
    earlier = Window.partitionBy(group).orderBy(time)
    counts = units.groupBy(group, time).agg(
        F.count(F.lit(1)).alias("units"), F.count_if(happened).alias("events")
    )
    steps = counts.withColumn("waiting", F.sum("units").over(later)).where("events > 0")
    left = F.product(1 - F.col("events") / F.col("waiting")).over(earlier)
    return steps.select(group, time, "waiting", "events", (1 - left).alias("share"))
