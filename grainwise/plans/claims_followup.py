"""Claims work lists: current versions, denials, open receivables and readmissions.

A claim is sent to its payer one or more times; ``claim_submissions`` holds
every attempt. Days are UTC days whatever the session's time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainwise.functions.dates import calendar_dim
from grainwise.operators.definition import model_from_mapping
from grainwise.plans.claims import CALENDAR_END, CALENDAR_START
from grainwise.session import version_path
from grainwise.sources.stored import publish_stored
from grainwise.sources.tables import table_scan, write_table

OPEN_STATUSES = ["Pending", "Under Review", "Appealed"]


def utc_date(c: str) -> Column:
    """The UTC day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def judge_claims(claims: DataFrame, patients: DataFrame, procedures: DataFrame) -> DataFrame:
    """Claims rows with an ``outcome`` and ``copies``, the number of equal rows each stands for.

    Rows without a patient or procedure are 'unmatched' and stay as they are.
    Of the others, equal rows become one. Per claim, the row received last is
    'current', or all of these are 'conflict' if several differ; earlier ones are
    'superseded'. Equal rows are merged before the shuffle, so a row repeated
    very often is no burden to one task.
    """
    known_patient = patients.select("patient_id", F.lit(True).alias("__patient")).distinct()
    known_procedure = procedures.select("procedure_id", F.lit(True).alias("__procedure")).distinct()
    rows = claims.join(known_patient, "patient_id", "left").join(
        known_procedure, "procedure_id", "left"
    )
    matched = F.col("__patient").isNotNull() & F.col("__procedure").isNotNull()
    unmatched = rows.where(~matched).select(
        *claims.columns, F.lit(1).cast("bigint").alias("copies"), F.lit("unmatched").alias("outcome")
    )
    latest_first = Window.partitionBy("claim_id").orderBy(F.col("received_at").desc())
    same_time = latest_first.rangeBetween(Window.currentRow, Window.currentRow)
    judged = (
        rows.where(matched)
        .groupBy(*claims.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumns({"__rank": F.rank().over(latest_first), "__ties": F.count("*").over(same_time)})
    )
    outcome = (
        F.when(F.col("__rank") > 1, "superseded")
        .when(F.col("__ties") > 1, "conflict")
        .otherwise("current")
    )
    return judged.select(*claims.columns, "copies", outcome.alias("outcome")).unionByName(unmatched)


def claims_current_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the current claims and the quarantined rows; report every received row by outcome.

    ``read_stored`` gives both tables of ``claims_current`` to any session: the
    one of that name and ``claims_quarantine``.
    """
    claims = table_scan(spark, base_dir, "claims")
    judged = write_table(
        judge_claims(
            claims,
            table_scan(spark, base_dir, "patients", ["patient_id"]),
            table_scan(spark, base_dir, "procedures", ["procedure_id"]),
        ),
        version_path(spark, base_dir, "claims_judged"),
        partition_by=["outcome"],
    )
    unusable = judged.where("outcome IN ('unmatched', 'conflict')")
    tables = {
        "claims_current": judged.where("outcome = 'current'").select(*claims.columns),
        "claims_quarantine": unusable.select(*claims.columns, "outcome"),
    }
    publish_stored(spark, base_dir, "claims_current", tables)
    stays = F.struct("outcome", F.lit(1).cast("bigint").alias("n"))
    repeats = F.struct(F.lit("repeat").alias("outcome"), (F.col("copies") - 1).alias("n"))
    parts = F.when(F.col("copies") > 1, F.array(stays, repeats)).otherwise(F.array(stays))
    counted = judged.select("claim_id", "billed_amount", F.inline(parts))
    billed = (F.col("billed_amount") * F.col("n").cast("decimal(10,0)")).cast("decimal(28,2)")
    return counted.groupBy("outcome").agg(
        F.sum("n").alias("row_count"),
        F.count_distinct("claim_id").alias("claim_count"),
        F.sum(billed).cast("decimal(28,2)").alias("total_billed"),
    )


def denial_cases_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store one row per claim that was ever denied: first reason, attempts and how it ended."""
    denied = F.col("submission_status") == "Denied"
    first = F.min_by(
        F.struct("submitted_at", "denial_reason"), F.when(denied, F.col("submission_seq"))
    )
    last = F.max_by(F.struct("submission_status", "paid_amount", "submitted_at"), "submission_seq")
    cases = (
        table_scan(spark, base_dir, "claim_submissions")
        .groupBy("claim_id")
        .agg(
            F.count(F.lit(1)).alias("submissions"),
            F.count_if(denied).alias("denials"),
            first.alias("first"),
            last.alias("last"),
        )
        .where("denials > 0")
    )
    billed = (
        table_scan(spark, base_dir, "claims", ["claim_id", "billed_amount"])
        .groupBy("claim_id")
        .agg(F.max("billed_amount").alias("billed_amount"))
    )
    status = F.col("last.submission_status")
    days = F.datediff(utc_date("last.submitted_at"), utc_date("first.submitted_at"))
    listed = cases.join(billed, "claim_id", "left").select(
        "claim_id",
        "submissions",
        "denials",
        F.col("first.submitted_at").alias("first_denied_at"),
        F.lower(F.trim("first.denial_reason")).alias("first_denial_reason"),
        status.alias("last_status"),
        F.col("last.paid_amount").alias("last_paid_amount"),
        F.when(status == "Paid", "recovered")
        .when(status == "Denied", "denied")
        .otherwise("open")
        .alias("outcome"),
        F.when(status == "Paid", days).alias("recovery_days"),
        "billed_amount",
    )
    return publish_stored(spark, base_dir, "denial_cases", {"denial_cases": listed})["denial_cases"]


def payer_denial_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Denied claims by payer, diagnosis group and reason, with their share of the payer's denials.

    A claim denied for two reasons counts under each, so shares may exceed one in total.
    """
    reason = F.lower(F.trim("denial_reason")).alias("denial_reason")
    denials = (
        table_scan(spark, base_dir, "claim_submissions")
        .where("submission_status = 'Denied'")
        .select("claim_id", reason)
        .distinct()
    )
    group = F.substring(F.upper(F.translate("primary_diagnosis_code", " .", "")), 1, 3)
    claims = table_scan(spark, base_dir, "claims").select(
        "claim_id", "patient_id", group.alias("diagnosis_group")
    )
    payers = table_scan(spark, base_dir, "patients", ["patient_id", "insurance_type"])
    matched = claims.join(denials, "claim_id").join(payers, "patient_id", "left")
    claim_count = F.count_distinct("claim_id")
    by_reason = matched.groupBy("insurance_type", "diagnosis_group", "denial_reason").agg(
        claim_count.alias("denied_claims")
    )
    by_payer = matched.groupBy(F.col("insurance_type").alias("payer")).agg(claim_count.alias("all"))
    return by_reason.join(by_payer, F.col("insurance_type").eqNullSafe(F.col("payer"))).select(
        *by_reason.columns, (F.col("denied_claims") / F.col("all")).alias("payer_share")
    )


def receivables_aging(
    spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    """Claims still undecided on ``as_of`` and their billed amounts, by payer and age.

    Age counts from the claim's first submission. An amount is the largest
    billed on any row of the claim, so repeated and corrected rows add nothing.
    """
    end = F.expr(f"TIMESTAMP'{as_of + dt.timedelta(days=1)}T00:00:00Z'")
    age = F.datediff(F.lit(as_of), utc_date("first_sent"))
    band = F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90")
    waiting = (
        table_scan(spark, base_dir, "claim_submissions")
        .where(F.col("submitted_at") < end)
        .groupBy("claim_id")
        .agg(
            F.max_by("submission_status", "submission_seq").alias("status"),
            F.min_by("submitted_at", "submission_seq").alias("first_sent"),
        )
        .where(F.col("status").isin(OPEN_STATUSES))
        .select("claim_id", band.when(age <= 120, "91-120").otherwise("over 120").alias("age_band"))
    )
    claims = table_scan(spark, base_dir, "claims", ["claim_id", "patient_id", "billed_amount"])
    largest = F.max("billed_amount").over(Window.partitionBy("claim_id"))
    billed = (
        waiting.join(claims, "claim_id")
        .groupBy("claim_id", "age_band", "patient_id")
        .agg(F.max("billed_amount").alias("billed_amount"))
        .withColumn("billed_amount", largest)
    )
    payers = table_scan(spark, base_dir, "patients", ["patient_id", "insurance_type"])
    return (
        billed.join(payers, "patient_id", "left")
        .select("claim_id", "insurance_type", "age_band", "billed_amount")
        .distinct()
        .groupBy("insurance_type", "age_band")
        .agg(
            F.count(F.lit(1)).alias("open_claims"),
            F.sum("billed_amount").cast("decimal(28,2)").alias("open_amount"),
        )
    )


def readmissions_30_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays followed by another stay of the patient within 30 days, per discharging facility.

    Admissions and discharges of a patient lie on one time line, where a window
    looks 30 days ahead of each discharge; stays are never paired.
    """
    rows = table_scan(spark, base_dir, "claims").where(
        "length_of_stay_days > 0 AND discharge_date IS NOT NULL"
    )
    stays = rows.select("patient_id", "facility_id", "claim_date", "discharge_date").distinct()
    discharge = F.struct(F.unix_date("discharge_date").alias("day"), F.lit(0).alias("admitted"))
    admission = F.struct(F.unix_date("claim_date").alias("day"), F.lit(1).alias("admitted"))
    events = stays.select("patient_id", "facility_id", F.inline(F.array(discharge, admission)))
    ahead = Window.partitionBy("patient_id").orderBy("day").rangeBetween(1, 30)
    returned = (F.sum("admitted").over(ahead) > 0) & F.col("patient_id").isNotNull()
    found = (
        events.withColumn("returned", returned)
        .where("admitted = 0")
        .groupBy("facility_id")
        .agg(
            F.count(F.lit(1)).alias("stays"), F.count_if("returned").alias("readmitted_stays")
        )
    )
    recorded = rows.groupBy(F.col("facility_id").alias("recorded_at")).agg(
        F.count_distinct(F.when(F.col("is_readmission"), F.col("claim_id"))).alias(
            "recorded_readmissions"
        )
    )
    names = table_scan(spark, base_dir, "facilities", ["facility_id", "facility_name"])
    return (
        found.join(recorded, F.col("facility_id").eqNullSafe(F.col("recorded_at")))
        .join(names, "facility_id", "left")
        .select(
            "facility_id",
            "facility_name",
            "stays",
            "readmitted_stays",
            (F.col("readmitted_stays") / F.col("stays")).alias("readmission_rate"),
            "recorded_readmissions",
        )
    )


#: Claims load by calendar day and procedure, as plain data.
CLAIMS_LOAD = {
    "source": "claims",
    "joins": [
        {"name": "proc", "source": "procedures", "using": ["procedure_id"]},
        {"name": "dt", "source": "calendar", "on": "claim_date = dt.date_key"},
    ],
    "dimensions": [
        {"name": "day_name", "expr": "dt.day_name", "display_name": "Day of Week"},
        {"name": "is_weekend", "expr": "dt.is_weekend", "display_name": "Weekend"},
        {"name": "procedure_category", "expr": "proc.procedure_category"},
    ],
    "measures": [
        {"name": "claim_count", "expr": "COUNT(DISTINCT claim_id)"},
        {"name": "total_billed", "expr": "SUM(billed_amount)"},
        {
            "name": "denied_claims",
            "expr": "COUNT(DISTINCT claim_id) FILTER (WHERE claim_status = 'Denied')",
        },
        {"name": "avg_claim_value", "expr": "MEASURE(total_billed) / MEASURE(claim_count)"},
        {"name": "denial_rate", "expr": "MEASURE(denied_claims) / MEASURE(claim_count)"},
    ],
}


def claims_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims, billed amount and denial rate by day of the week and procedure category."""
    tables = {name: table_scan(spark, base_dir, name) for name in ("claims", "procedures")}
    tables["calendar"] = calendar_dim(spark, CALENDAR_START, CALENDAR_END)
    return model_from_mapping(CLAIMS_LOAD, tables).query(
        ["day_name", "is_weekend", "procedure_category"],
        ["claim_count", "total_billed", "avg_claim_value", "denial_rate"],
    )
