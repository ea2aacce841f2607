"""Data audits: lookup orphans and key uniqueness.

Each audit is one Spark job whose work grows with the tables. Key checks
aggregate per key value first (a map-side combine handles a key that holds
a third of the rows) and then summarise those per-key counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LookupRef:
    """A fact column that should find a row in a lookup table."""

    label: str
    fact_key: str
    lookup: DataFrame
    lookup_key: str


def orphan_audit(fact: DataFrame, refs: Sequence[LookupRef], amount: str) -> DataFrame:
    """Per lookup: total rows, NULL keys, unmatched keys and the amount at stake.

    For each lookup the fact is first reduced to one row per key value (rows
    and amount, combined map-side), and only those per-key totals are matched
    against the lookup's distinct keys. The fact itself is never shuffled for
    a join, and a key holding a third of all rows is one row by then.
    """
    integral = {"tinyint", "smallint", "int", "bigint"}
    fact_types = {fact.schema[r.fact_key].dataType.simpleString() for r in refs}
    key_type = "bigint" if fact_types <= integral else "string"
    # One (lookup, key) pair per fact row and lookup, from a single scan.
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("__ref"), F.col(r.fact_key).cast(key_type).alias("__key"))
                for i, r in enumerate(refs)
            ]
        )
    )
    per_key = (
        fact.select(pairs.alias("__p"), F.col(amount).alias("__value"))
        .groupBy(F.col("__p.__ref").alias("__ref"), F.col("__p.__key").alias("__key"))
        .agg(F.count(F.lit(1)).alias("__rows"), F.sum("__value").alias("__amount"))
    )
    known = [
        r.lookup.select(F.lit(i).alias("__ref"), F.col(r.lookup_key).cast(key_type).alias("__key"))
        for i, r in enumerate(refs)
    ]
    keys = known[0]
    for k in known[1:]:
        keys = keys.unionByName(k)
    keys = keys.distinct().withColumn("__hit", F.lit(True))
    matched = per_key.join(keys, ["__ref", "__key"], "left")
    missing = F.col("__key").isNotNull() & F.col("__hit").isNull()
    labels = F.element_at(F.array(*[F.lit(r.label) for r in refs]), F.col("__ref") + 1)
    totals = matched.groupBy("__ref").agg(
        F.sum("__rows").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("__key").isNull(), F.col("__rows"))), F.lit(0)).alias(
            "null_key_rows"
        ),
        F.coalesce(F.sum(F.when(missing, F.col("__rows"))), F.lit(0)).alias("unmatched_rows"),
        # The same total as one sum over the rows, so it keeps that type.
        F.sum(F.when(missing, F.col("__amount")))
        .cast(per_key.schema["__amount"].dataType)
        .alias("unmatched_amount"),
    )
    # Every lookup gets its row, even over an empty fact.
    every = fact.sparkSession.range(len(refs)).select(F.col("id").cast("int").alias("__ref"))
    report = every.join(totals, "__ref", "left")
    return report.select(
        labels.alias("lookup_name"),
        F.coalesce(F.col("total_rows"), F.lit(0).cast("long")).alias("total_rows"),
        F.coalesce(F.col("null_key_rows"), F.lit(0).cast("long")).alias("null_key_rows"),
        F.coalesce(F.col("unmatched_rows"), F.lit(0).cast("long")).alias("unmatched_rows"),
        "unmatched_amount",
    )


def key_report(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row: total rows, NULL keys, distinct keys, repeated keys and a pass flag."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    k = F.col(key)
    return per_key.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("__n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(k.isNotNull()).alias("distinct_keys"),
        F.count_if(k.isNotNull() & (F.col("__n") > 1)).alias("repeated_keys"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        "total_rows",
        "null_keys",
        "distinct_keys",
        "repeated_keys",
        ((F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)).alias("passed"),
    )


def key_uniqueness(checks: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Stack ``key_report`` over (table name, key column, table) triples."""
    parts = [key_report(df, name, key) for name, key, df in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_keys_pass(report: DataFrame, tables: Sequence[str]) -> None:
    """Raise when any of the named tables fails its key check."""
    failed = (
        report.filter(F.col("table_name").isin(list(tables)) & ~F.col("passed"))
        .select("table_name", "key_column")
        .collect()
    )
    if failed:
        names = [f"{r.table_name}.{r.key_column}" for r in failed]
        raise ValueError(f"lookup key check failed for {names}")

