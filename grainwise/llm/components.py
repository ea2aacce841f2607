"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainwise.session import checkpoint_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest node reachable from every node that has an edge.

    ``edges`` joins the BIGINT columns ``a`` and ``b``; direction, repeats and
    self-loops do not matter, and edges with a NULL end are ignored. Returns
    ``node`` and ``component``; a node without edges to others is absent.

    Each round hangs every node on the smallest node its neighbours know
    (first over larger, then over smaller neighbours), which shortens paths
    by a constant factor. Minima are combined before the shuffle and attached
    by a join that Spark can split, so a node with very many edges needs no
    task of its own. Rounds are cut off from each other by reliable
    checkpoints.
    """
    checkpoint_dir(edges.sparkSession)
    current = (
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where((F.col(a) != F.col(b)))
        .distinct()
        .checkpoint()
    )
    state = _state(current)
    while True:
        known = (
            current.select(F.col("v").alias("n"), F.col("v").alias("m"))
            .unionAll(current.select(F.col("u").alias("n"), F.col("v").alias("m")))
            .groupBy("n")
            .agg(F.min("m").alias("m"))
        )
        larger = (
            current.join(known, F.col("v") == F.col("n"))
            .select("u", F.col("m").alias("v"))
            .distinct()
        )
        lowest = larger.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("m"))
        smaller = (
            larger.join(lowest, F.col("u") == F.col("n"))
            .where("v != m")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
        )
        current = smaller.unionAll(lowest.select(F.col("n").alias("u"), F.col("m").alias("v")))
        current = current.distinct().checkpoint()
        before, state = state, _state(current)
        if state == before:
            break
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of a set of edges: one row for the driver."""
    key = F.xxhash64("u", "v").cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(key)).first())
