"""Claims studies: patient reach, detail that can be shared, care episodes, time to payment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grainwise.functions.dates import age_band, age_years
from grainwise.operators.disclosure import release_levels
from grainwise.operators.survival import kaplan_meier
from grainwise.plans.claims_followup import utc_date
from grainwise.sources.stored import publish_stored
from grainwise.sources.tables import table_scan

#: Size of a patient sketch, as a power of two: 0.6% standard error in 32 KB.
SKETCH_BITS = 15


def reach_summary(claims: DataFrame, facilities: DataFrame) -> DataFrame:
    """Billed amount and a mergeable sketch of the patients, per claim month and region."""
    regions = facilities.select("facility_id", F.col("region").alias("facility_region"))
    return (
        claims.join(regions, "facility_id", "left")
        .groupBy(F.trunc("claim_date", "MM").alias("claim_month"), "facility_region")
        .agg(
            F.hll_sketch_agg("patient_id", F.lit(SKETCH_BITS)).alias("patients"),
            F.sum("billed_amount").alias("total_billed"),
        )
    )


def roll_up_reach(summary: DataFrame) -> DataFrame:
    """Patients and billed amount per region and year, region, year and overall.

    A patient seen in several months or regions counts once, as sketches are
    merged rather than counts added.
    """
    region, year = F.col("facility_region"), F.col("claim_year")
    level = F.element_at(
        F.array(*map(F.lit, ("region_year", "region", "year", "total"))),
        (F.grouping_id() + 1).cast("int"),
    )
    return (
        summary.withColumn("claim_year", F.year("claim_month"))
        .groupingSets([[region, year], [region], [year], []], region, year)
        .agg(
            level.alias("level"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).cast("double").alias("estimated_patients"),
            F.sum("total_billed").cast("decimal(28,2)").alias("total_billed"),
        )
        .select("level", "facility_region", "claim_year", "estimated_patients", "total_billed")
    )


def patient_reach_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the monthly reach summary, and roll it up to regions, years and the total."""
    claims = table_scan(
        spark, base_dir, "claims", ["facility_id", "claim_date", "patient_id", "billed_amount"]
    )
    summary = reach_summary(claims, table_scan(spark, base_dir, "facilities", ["facility_id", "region"]))
    return roll_up_reach(
        publish_stored(spark, base_dir, "patient_reach", {"patient_reach": summary})["patient_reach"]
    )


def shareable_claim_detail(spark: SparkSession, base_dir: str, k: int = 11) -> DataFrame:
    """Store claim rows whose age, place and date at least ``k`` patients share, and return them.

    Each row shows the finest detail that is safe: age, state and month; age
    group, state and month; age group, state and year; or age group and year.
    """
    claims = table_scan(spark, base_dir, "claims")
    patients = table_scan(spark, base_dir, "patients", ["patient_id", "dob", "state"])
    procedures = table_scan(spark, base_dir, "procedures", ["procedure_id", "procedure_category"])
    age = age_years("claim_date", "dob")
    rows = claims.join(patients, "patient_id", "left").select(
        "patient_id", "procedure_id", "claim_status", "billed_amount", "paid_amount", "state",
        age.cast("string").alias("age"),
        age_band(age).alias("age_group"),
        F.date_format("claim_date", "yyyy-MM").alias("month"),
        F.date_format("claim_date", "yyyy").alias("year"),
    )
    levels = [
        ["age", "age_group", "state", "month", "year"],
        ["age_group", "state", "month", "year"],
        ["age_group", "state", "year"],
        ["age_group", "year"],
    ]
    safe = release_levels(rows, "patient_id", levels, k).select(
        "level", *[F.col(name).alias(f"safe_{name}") for name in ("age", "age_group", "state", "month")]
    )
    same = F.lit(True)
    for name in ("age", "age_group", "state", "month"):
        same &= F.col(name).eqNullSafe(F.col(f"safe_{name}"))
    released = (
        rows.join(safe, same)
        .join(procedures, "procedure_id", "left")
        .select(
            "level",
            F.when(F.col("level") == 1, F.col("age")).otherwise(F.col("age_group")).alias("age"),
            F.when(F.col("level") < 4, F.col("state")).alias("state"),
            F.when(F.col("level") < 3, F.col("month")).otherwise(F.col("year")).alias("period"),
            "procedure_category", "claim_status", "billed_amount", "paid_amount",
        )
    )
    return publish_stored(spark, base_dir, "shareable_claims", {"shareable_claims": released})[
        "shareable_claims"
    ]


def care_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inpatient stays of a patient that overlap or adjoin, merged into episodes.

    Stays are reduced to one row per patient and day first, so the ordered rows
    of a patient are bounded by the calendar however many claims there are.
    """
    claims = table_scan(spark, base_dir, "claims")
    is_stay = (F.col("length_of_stay_days") > 0) & (F.col("discharge_date") >= F.col("claim_date"))
    rows = claims.select(
        "patient_id", "claim_date", "claim_id", "billed_amount",
        F.coalesce(is_stay, F.lit(False)).alias("is_stay"), "discharge_date", "facility_id",
    )
    days = rows.groupBy("patient_id", "claim_date").agg(
        F.max(F.when(F.col("is_stay"), F.col("discharge_date"))).alias("until")
    )
    in_order = Window.partitionBy("patient_id").orderBy("claim_date")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.col("until").isNotNull() & (
        F.col("reached").isNull() | (F.col("claim_date") > F.date_add("reached", 1))
    )
    inside = F.col("until").isNotNull() | (F.col("claim_date") <= F.col("reached"))
    episodes = (
        days.withColumn("reached", F.max("until").over(before))
        .withColumn("episode_start", F.max(F.when(opens, F.col("claim_date"))).over(in_order))
        .where(inside)
        .select("patient_id", "claim_date", "episode_start")
    )
    stay = F.col("is_stay")
    per_claim = (
        rows.join(episodes, ["patient_id", "claim_date"])
        .groupBy("patient_id", "episode_start", "claim_id")
        .agg(
            F.max("billed_amount").alias("billed"),
            F.max(F.when(stay, F.col("discharge_date"))).alias("until"),
            F.collect_set(F.when(stay, F.col("facility_id"))).alias("facilities"),
        )
    )
    return (
        per_claim.groupBy("patient_id", "episode_start")
        .agg(
            F.max("until").alias("episode_end"),
            F.count("until").alias("stay_claims"),
            F.size(F.array_distinct(F.flatten(F.collect_set("facilities")))).cast("bigint").alias("facilities"),
            F.sum("billed").cast("decimal(28,2)").alias("total_billed"),
        )
        .select(
            "patient_id", "episode_start", "episode_end",
            (F.datediff("episode_end", "episode_start") + 1).alias("episode_days"),
            "stay_claims", "facilities", "total_billed",
        )
    )


def payment_delay_curve(
    spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    """Share of claims paid within any number of days of service, per payer.

    Claims not paid by ``as_of`` count for as long as they have been waiting.
    """
    end = F.lit(as_of)
    claims = table_scan(spark, base_dir, "claims", ["claim_id", "patient_id", "claim_date"])
    payers = table_scan(spark, base_dir, "patients", ["patient_id", "insurance_type"])
    started = (
        claims.where(F.col("claim_date") <= end)
        .join(payers, "patient_id", "left")
        .groupBy("claim_id", "insurance_type")
        .agg(F.min("claim_date").alias("start"))
    )
    paid = (
        table_scan(spark, base_dir, "claim_submissions")
        .where("submission_status = 'Paid'")
        .groupBy("claim_id")
        .agg(F.min("submitted_at").alias("paid_at"))
        .select("claim_id", utc_date("paid_at").alias("paid_on"))
        .where(F.col("paid_on") <= end)
    )
    units = started.join(paid, "claim_id", "left").select(
        "insurance_type",
        F.greatest(F.datediff(F.coalesce("paid_on", end), "start"), F.lit(0)).alias("days"),
        F.col("paid_on").isNotNull().alias("is_paid"),
    )
    return kaplan_meier(units, "insurance_type", "days", "is_paid").select(
        "insurance_type", "days", "waiting", F.col("events").alias("paid"), F.col("share").alias("paid_share")
    )
