"""Stored claims over time: month-end closes compared, and new rows loaded into the current table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainwise.operators.changes import changed_parts, compare_rows, in_parts, part_checks
from grainwise.plans.claims_followup import judge_claims, utc_date
from grainwise.session import version_path
from grainwise.sources.stored import publish_stored, read_stored
from grainwise.sources.tables import table_scan, write_table

DECISION = ["status", "paid_amount", "denial_reason"]


def store_close(spark: SparkSession, base_dir: str, close: dt.date) -> dict[str, DataFrame]:
    """Store how every claim stood at the end of ``close``, with checksums per month.

    Months are those in which claims were first sent. Decisions mostly concern
    recent claims, so old months stay equal from close to close.
    """
    last = F.struct(F.col("submission_status").alias("status"), "paid_amount", "denial_reason")
    claims = (
        table_scan(spark, base_dir, "claim_submissions")
        .where(utc_date("submitted_at") <= F.lit(close))
        .groupBy("claim_id")
        .agg(
            F.trunc(utc_date(F.min("submitted_at")), "MM").alias("sent_month"),
            F.max_by(last, "submission_seq").alias("last"),
        )
        .select("claim_id", "sent_month", "last.*")
    )
    name = f"claims_close_{close}"
    stored = publish_stored(
        spark, base_dir, name, {"claims": claims.hint("rebalance", "sent_month")}, {"claims": ["sent_month"]}
    )
    checks = part_checks(stored["claims"], "sent_month", ["claim_id", *DECISION])
    return stored | publish_stored(spark, base_dir, f"{name}_checks", {"checks": checks})


def claims_close_compare(
    spark: SparkSession,
    base_dir: str,
    old_close: dt.date = dt.date(2025, 9, 30),
    new_close: dt.date = dt.date(2025, 12, 31),
) -> DataFrame:
    """Claims added, removed or decided differently between two closes, with the money moved.

    Only months whose checksums differ are read from the stored closes.
    """
    old, new = (store_close(spark, base_dir, close) for close in (old_close, new_close))
    touched = in_parts("sent_month", changed_parts(old["checks"], new["checks"], "sent_month"))
    changes = compare_rows(
        old["claims"].where(touched), new["claims"].where(touched), "claim_id", DECISION
    )
    paid = [F.coalesce(f"{side}.paid_amount", F.lit(0)).cast("decimal(27,2)") for side in ("new", "old")]
    return changes.select(
        "claim_id",
        "change",
        *[F.col(f"{side}.{name}").alias(f"{side}_{name}") for name in DECISION for side in ("old", "new")],
        (paid[0] - paid[1]).cast("decimal(28,2)").alias("paid_change"),
    )


LOAD_DATES = (dt.date(2024, 12, 31), dt.date(2025, 6, 30), dt.date(2025, 12, 31), dt.date(2026, 12, 31))


def load_claims_until(spark: SparkSession, base_dir: str, load_date: dt.date) -> None:
    """Merge the claims rows received since the last load into ``claims_loaded``.

    ``claims_loaded`` has every claim's latest row if there is one only;
    ``conflicts`` has the others, which a later row may settle. Claims without
    new rows are copied as they are. All tables and the log of loads change
    together, and a load that is in the log already changes nothing.
    """
    before = {
        name: read_stored(spark, base_dir, "claims_loaded", name)
        for name in ("claims_loaded", "conflicts", "log")
    }
    claims = table_scan(spark, base_dir, "claims")
    received = utc_date("received_at")
    new = claims.where(received <= F.lit(load_date))
    totals = (0, 0)
    if before["log"] is not None:
        last = before["log"].orderBy(F.desc("load_date")).first()
        if load_date <= last.load_date:
            if before["log"].where(F.col("load_date") == F.lit(load_date)).isEmpty():
                raise ValueError(f"{load_date} lies before the last load, {last.load_date}")
            return
        new = new.where(received > F.lit(last.load_date))
        totals = (last.current_claims, last.total_billed)
    else:
        before |= {name: claims.limit(0) for name in ("claims_loaded", "conflicts")}

    # Most new rows are of new claims. The few stored claims that have new rows are
    # found by their ids and noted, so that Spark knows how few they are and need not
    # shuffle the whole stored table to pick them.
    stored_ids = before["claims_loaded"].select("claim_id").union(before["conflicts"].select("claim_id"))
    touched = write_table(
        stored_ids.join(new.select("claim_id"), "claim_id", "left_semi").distinct(),
        version_path(spark, base_dir, "claims_touched"),
    )
    held = {name: before[name].join(touched, "claim_id", "left_semi").select(*claims.columns) for name in
            ("claims_loaded", "conflicts")}
    judged = write_table(
        judge_claims(
            new.unionByName(held["claims_loaded"]).unionByName(held["conflicts"]),
            table_scan(spark, base_dir, "patients", ["patient_id"]),
            table_scan(spark, base_dir, "procedures", ["procedure_id"]),
        ),
        version_path(spark, base_dir, "claims_load"),
    )

    def merged(name: str, outcome: str) -> DataFrame:
        untouched = before[name].join(touched, "claim_id", "left_anti").select(*claims.columns)
        return untouched.unionByName(judged.where(F.col("outcome") == outcome).select(*claims.columns))

    now = judged.where("outcome = 'current'")
    billed = F.coalesce("new.billed_amount", F.lit(0)) - F.coalesce("old.billed_amount", F.lit(0))
    again = now.join(touched, "claim_id", "left_semi")
    first = now.join(touched, "claim_id", "left_anti").select(
        F.lit("added").alias("change"), F.col("billed_amount").alias("billed")
    )
    changes = (
        compare_rows(held["claims_loaded"], again, "claim_id", claims.columns)
        .select("change", billed.alias("billed"))
        .unionByName(first)
    )
    added, updated, removed = (
        F.count_if(F.col("change") == kind).alias(f"{kind}_claims") for kind in ("added", "changed", "removed")
    )
    log = (
        changes.agg(added, updated, removed, F.coalesce(F.sum("billed"), F.lit(0)).alias("billed"))
        .crossJoin(new.agg(F.count(F.lit(1)).alias("received_rows")))
        .select(
            F.lit(load_date).alias("load_date"),
            "received_rows",
            "added_claims",
            F.col("changed_claims").alias("updated_claims"),
            "removed_claims",
            (F.lit(totals[0]) + F.col("added_claims") - F.col("removed_claims")).cast("bigint").alias("current_claims"),
            (F.lit(totals[1]) + F.col("billed")).cast("decimal(28,2)").alias("total_billed"),
        )
    )
    if before["log"] is not None:
        log = log.unionByName(before["log"])
    tables = {
        "claims_loaded": merged("claims_loaded", "current"),
        "conflicts": merged("conflicts", "conflict"),
        "log": log.coalesce(1),
    }
    publish_stored(spark, base_dir, "claims_loaded", tables)


def claims_incremental_load(
    spark: SparkSession, base_dir: str, load_dates: Sequence[dt.date] = LOAD_DATES
) -> DataFrame:
    """Bring the stored current claims up to each date in turn; report what every load did."""
    for load_date in sorted(load_dates):
        load_claims_until(spark, base_dir, load_date)
    log = read_stored(spark, base_dir, "claims_loaded", "log")
    return log.where(F.col("load_date").isin(list(load_dates)))
