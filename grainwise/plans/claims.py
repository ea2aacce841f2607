"""Claims star: claims with patients, providers, procedures and facilities.

The claims model declares five lookups (four by shared key, the calendar by
condition) and joins only those a query's fields read. Protected patient
columns are masked before any join for readers outside the exempt group, so
everything derived from them, age bands included, sees masked values.

Claims rows count as given: resubmitted and corrected rows each count, and
distinct-count measures count a claim once however many rows it has.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainwise.functions.dates import age_band_sql, age_sql, fiscal_calendar_dim
from grainwise.functions.dates import fiscal_quarter_sql, fiscal_year_sql
from grainwise.operators.masking import PATIENT_MASKS
from grainwise.operators.measures import measure_distinct, measure_filtered_distinct
from grainwise.operators.measures import measure_filtered_sum, measure_sum, ratio_of
from grainwise.operators.model import Dimension, Join, MetricModel
from grainwise.sources.tables import table_scan

# Calendar span of the claims star.
CALENDAR_START = dt.date(2022, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)


@dataclass
class ClaimsTables:
    claims: DataFrame
    patients: DataFrame
    providers: DataFrame
    procedures: DataFrame
    facilities: DataFrame


def load_claims(spark: SparkSession, base_dir: str, spread: bool = True) -> ClaimsTables:
    """Lazy scans of the claims source tables under ``base_dir``.

    ``spread`` deals claims held in very few files over all cores, at the price
    of a shuffle; without it they are read as they lie.
    """
    return ClaimsTables(
        claims=table_scan(spark, base_dir, "claims", spread=spread),
        patients=table_scan(spark, base_dir, "patients"),
        providers=table_scan(spark, base_dir, "providers"),
        procedures=table_scan(spark, base_dir, "procedures"),
        facilities=table_scan(spark, base_dir, "facilities"),
    )


def load_claims_catalog(spark: SparkSession, database: str) -> ClaimsTables:
    """The claims star as written to the catalog by the claims build.

    Claims and patients read from there keep their bucketing on
    ``patient_id``, so joining them needs no shuffle.
    """
    return ClaimsTables(
        claims=spark.table(f"{database}.claims"),
        patients=spark.table(f"{database}.patients"),
        providers=spark.table(f"{database}.providers"),
        procedures=spark.table(f"{database}.procedures"),
        facilities=spark.table(f"{database}.facilities"),
    )


def _dims() -> list[Dimension]:
    d = "claim_date"
    age = age_sql(d, "patient.dob")

    def of_month(name: str, template: str, label: str) -> Dimension:
        # A function of the claim's month: computed per group when the month is grouped too.
        return Dimension(
            name, template.format(d=d), label, derived_from=("claim_month", template.format(d="claim_month"))
        )

    return [
        # time
        Dimension("claim_date", d, "Claim Date"),
        Dimension(
            "claim_month", f"trunc({d}, 'MM')", "Claim Month",
            derived_from=("claim_date", "trunc(claim_date, 'MM')"),
        ),
        of_month("claim_year", "year({d})", "Claim Year"),
        of_month("quarter", "quarter({d})", "Quarter"),
        of_month("quarter_label", "concat('Q', quarter({d}), ' ', year({d}))", "Quarter Label"),
        of_month("fiscal_year", fiscal_year_sql("{d}"), "Fiscal Year"),
        of_month("fiscal_quarter", fiscal_quarter_sql("{d}"), "Fiscal Quarter"),
        of_month("month_name", "date_format({d}, 'MMMM')", "Month"),
        Dimension("day_name", "dt.day_name", "Day of Week"),
        Dimension("is_weekend", "dt.is_weekend", "Weekend"),
        # clinical
        Dimension("procedure_name", "proc.procedure_name", "Procedure", ("procedure",)),
        Dimension("procedure_category", "proc.procedure_category", "Procedure Category"),
        Dimension("cpt_code", "proc.cpt_code", "CPT Code", ("cpt",)),
        Dimension("is_surgical", "proc.is_surgical", "Surgical"),
        Dimension("primary_diagnosis_code", "primary_diagnosis_code", "Diagnosis Code"),
        # provider
        Dimension("provider_id", "provider_id", "Provider ID"),
        Dimension("provider_name", "provider.provider_name", "Provider", ("doctor",)),
        Dimension("specialty", "provider.specialty", "Specialty"),
        Dimension("provider_title", "provider.title", "Provider Title"),
        # facility
        Dimension("facility_name", "facility.facility_name", "Facility", ("hospital",)),
        Dimension("facility_type", "facility.facility_type", "Facility Type"),
        Dimension("facility_region", "facility.region", "Facility Region", ("region",)),
        Dimension("facility_state", "facility.state", "Facility State"),
        Dimension("facility_city", "facility.city", "Facility City"),
        # patient
        Dimension("gender", "patient.gender", "Gender"),
        Dimension("ethnicity", "patient.ethnicity", "Ethnicity"),
        Dimension("insurance_type", "patient.insurance_type", "Insurance Type", ("payer",)),
        Dimension("plan_name", "patient.plan_name", "Plan"),
        Dimension("age_group", age_band_sql(age), "Age Group"),
        # claim
        Dimension("claim_status", "claim_status", "Claim Status", ("status",)),
        Dimension("is_readmission", "is_readmission", "Readmission"),
    ]


def claims_measures() -> list:
    """The twenty claims measures: thirteen base, seven composed."""
    key = "claim_id"
    return [
        measure_sum(
            "total_billed",
            "billed_amount",
            display_name="Total Billed",
            format="$2c",
            synonyms=("billed", "gross charges", "total charges"),
        ),
        measure_sum(
            "total_allowed",
            "allowed_amount",
            display_name="Total Allowed",
            format="$2c",
            synonyms=("allowed", "allowed amount"),
        ),
        measure_sum(
            "total_paid",
            "paid_amount",
            display_name="Total Paid",
            format="$2c",
            synonyms=("paid", "payments", "reimbursement"),
        ),
        measure_sum(
            "total_patient_responsibility",
            "patient_responsibility",
            display_name="Patient Responsibility",
            format="$2c",
            synonyms=("patient owes", "out of pocket"),
        ),
        measure_distinct(
            "claim_count",
            key,
            additive="by key",
            display_name="Claim Count",
            format="n0c",
            synonyms=("claims", "number of claims", "claim volume"),
        ),
        measure_distinct(
            "unique_patients",
            "patient_id",
            display_name="Unique Patients",
            format="n0c",
            synonyms=("patients", "patient count"),
        ),
        measure_distinct(
            "unique_providers",
            "provider_id",
            display_name="Unique Providers",
            format="n0c",
            synonyms=("providers", "provider count"),
        ),
        measure_sum(
            "total_los_days",
            "length_of_stay_days",
            display_name="Total LOS Days",
            format="n0",
            synonyms=("stay days",),
        ),
        measure_filtered_distinct(
            "denied_claims",
            key,
            "claim_status = 'Denied'",
            additive="by key",
            display_name="Denied Claims",
            format="n0",
            synonyms=("denials",),
        ),
        measure_filtered_distinct(
            "readmission_count",
            key,
            "is_readmission",
            additive="by key",
            display_name="Readmissions",
            format="n0",
            synonyms=("readmissions",),
        ),
        measure_filtered_distinct(
            "inpatient_claims",
            key,
            "length_of_stay_days > 0",
            additive="by key",
            display_name="Inpatient Claims",
            format="n0",
        ),
        measure_filtered_sum(
            "surgical_revenue",
            "billed_amount",
            "proc.is_surgical",
            display_name="Surgical Revenue",
            format="$2c",
        ),
        measure_filtered_distinct(
            "emergency_claims",
            key,
            "proc.procedure_category = 'Emergency'",
            additive="by key",
            display_name="Emergency Claims",
            format="n0",
            synonyms=("er claims",),
        ),
        ratio_of(
            "avg_claim_value", "total_billed", "claim_count",
            display_name="Avg Claim Value", format="$2",
        ),
        ratio_of(
            "payment_rate", "total_paid", "total_billed",
            display_name="Payment Rate", format="%1", synonyms=("collection rate",),
        ),
        ratio_of(
            "denial_rate", "denied_claims", "claim_count",
            display_name="Denial Rate", format="%1",
        ),
        ratio_of(
            "avg_patient_responsibility", "total_patient_responsibility", "claim_count",
            display_name="Avg Patient Responsibility", format="$2",
        ),
        ratio_of(
            "avg_length_of_stay", "total_los_days", "inpatient_claims",
            display_name="Avg Length of Stay", format="n1", synonyms=("alos",),
        ),
        ratio_of(
            "readmission_rate", "readmission_count", "claim_count",
            display_name="Readmission Rate", format="%1",
        ),
        ratio_of(
            "revenue_per_patient", "total_billed", "unique_patients",
            display_name="Revenue per Patient", format="$2c",
        ),
    ]


CLAIMS_MEASURE_NAMES = [m.name for m in claims_measures()]


def claims_model(
    tables: ClaimsTables,
    groups: Iterable[str] | None = None,
    calendar: DataFrame | None = None,
    latest_versions: bool = False,
) -> MetricModel:
    """The claims model as a reader in ``groups`` sees it (masked by default).

    With ``latest_versions`` each claim counts once, as its latest received
    version, instead of every row as received.
    """
    spark = tables.claims.sparkSession
    cal = calendar if calendar is not None else fiscal_calendar_dim(
        spark, CALENDAR_START, CALENDAR_END
    )
    source = latest_claim_versions(tables.claims.drop("claim_note")) if latest_versions else tables.claims
    return MetricModel(
        source=source,
        joins=[
            Join("patient", PATIENT_MASKS.apply(tables.patients, groups), using=("patient_id",)),
            Join("provider", tables.providers, using=("provider_id",)),
            Join("proc", tables.procedures, using=("procedure_id",)),
            Join("facility", tables.facilities, using=("facility_id",)),
            Join("dt", cal, on="claim_date = dt.date_key"),
        ],
        dimensions=_dims(),
        measures=claims_measures(),
        name="claims_metrics",
        comment="Healthcare claims KPIs over the claims star",
    )


# Grain of the fixed claims summary, and the measures it stores: every base
# measure except unique_providers, none of them a ratio.
SUMMARY_DIMENSIONS = [
    "claim_month",
    "claim_year",
    "quarter_label",
    "fiscal_year",
    "month_name",
    "procedure_category",
    "is_surgical",
    "specialty",
    "facility_name",
    "facility_type",
    "facility_region",
    "facility_state",
    "gender",
    "ethnicity",
    "insurance_type",
    "plan_name",
    "age_group",
    "claim_status",
]
SUMMARY_MEASURES = [
    "total_billed",
    "total_allowed",
    "total_paid",
    "total_patient_responsibility",
    "claim_count",
    "unique_patients",
    "denied_claims",
    "readmission_count",
    "inpatient_claims",
    "surgical_revenue",
    "emergency_claims",
    "total_los_days",
]


def claims_summary(model: MetricModel) -> DataFrame:
    """Fixed-grain summary with plain columns, for tools that cannot ask for measures."""
    return model.query(SUMMARY_DIMENSIONS, SUMMARY_MEASURES, small_groups=True)


def latest_claim_versions(claims: DataFrame) -> DataFrame:
    """One row per claim: its latest received version.

    Resubmissions are exact copies and corrections arrive later with a new
    status and amount, so the row with the greatest ``received_at`` is the
    claim as it stands; ties are broken by the rest of the row, so the choice
    is deterministic. A ``max`` over a struct combines map-side, so a claim
    with very many rows never gathers them in one task.
    """
    others = [c for c in claims.columns if c not in ("claim_id", "received_at")]
    latest = claims.groupBy("claim_id").agg(F.max(F.struct("received_at", *others)).alias("__v"))
    return latest.select(
        *[F.col("claim_id") if c == "claim_id" else F.col(f"__v.{c}").alias(c) for c in claims.columns]
    )


DETAIL_COLUMNS = [
    "claim_id",
    "claim_date",
    "claim_status",
    "billed_amount",
    "allowed_amount",
    "paid_amount",
    "patient_responsibility",
    "primary_diagnosis_code",
    "length_of_stay_days",
    "is_readmission",
    "patient_name",
    "gender",
    "insurance_type",
    "plan_name",
    "patient_state",
    "provider_name",
    "specialty",
    "procedure_name",
    "procedure_category",
    "cpt_code",
    "is_surgical",
    "facility_name",
    "facility_type",
    "facility_region",
]


def claim_detail(tables: ClaimsTables, groups: Iterable[str] | None = None) -> DataFrame:
    """Row-level claims with masked patient, provider, procedure and facility attributes.

    Inner joins: a claim with any NULL or unknown lookup id drops out. The
    patient identifier and birth date are not output at all.
    """
    patients = PATIENT_MASKS.apply(tables.patients, groups).select(
        "patient_id",
        "patient_name",
        "gender",
        "insurance_type",
        "plan_name",
        F.col("state").alias("patient_state"),
    )
    providers = tables.providers.select("provider_id", "provider_name", "specialty")
    procedures = tables.procedures.select(
        "procedure_id", "procedure_name", "procedure_category", "cpt_code", "is_surgical"
    )
    facilities = tables.facilities.select(
        "facility_id", "facility_name", "facility_type", F.col("region").alias("facility_region")
    )
    return (
        tables.claims.join(patients, "patient_id", "inner")
        .join(providers, "provider_id", "inner")
        .join(procedures, "procedure_id", "inner")
        .join(facilities, "facility_id", "inner")
        .select(*DETAIL_COLUMNS)
    )
