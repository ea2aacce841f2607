"""Claims jobs: model queries, summaries, masked detail, audits and stand-in rules.

Each job takes ``(spark, base_dir)`` and returns a DataFrame over the claims
tables in ``base_dir``. Unless a job says otherwise it reads as a reader
outside the exempt group, so protected patient columns are masked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grainwise.functions.assign import bill_amount, billing_base, cyclic_assign
from grainwise.functions.assign import keyed_date, keyed_identifier
from grainwise.functions.assign import key_mod, key_rate, stay_days, weighted_assign
from grainwise.functions.dates import age_band, age_years, fiscal_quarter, fiscal_year
from grainwise.functions.dates import month_name, quarter_label
from grainwise.functions.text import fold_status
from grainwise.operators.audit import LookupRef, assert_keys_pass, key_uniqueness, orphan_audit
from grainwise.operators.grouping import materialize_summary, measure_aware_agg, rollup_ratio
from grainwise.operators.masking import PATIENT_MASKS
from grainwise.operators.model import MetricModel
from grainwise.operators.ordering import with_position
from grainwise.operators.periods import date_role_metrics, metric_table, mtd_metrics
from grainwise.operators.periods import projection_metrics, reporting_period, share_trend
from grainwise.operators.reports import formatted_metrics
from grainwise.plans.claims import CLAIMS_MEASURE_NAMES, claim_detail, claims_model
from grainwise.plans.claims import SUMMARY_DIMENSIONS, SUMMARY_MEASURES, claims_summary
from grainwise.plans.claims import latest_claim_versions, load_claims
from grainwise.session import checkpoint_dir
from grainwise.sources.tables import publish_view, row_count_audit, table_scan

# The exempt group: its members read protected patient columns unmasked.
EXEMPT = ("admins",)


def claims_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """All twenty claims measures, base and composed, by claim month."""
    m = claims_model(load_claims(spark, base_dir))
    return m.query(["claim_month"], CLAIMS_MEASURE_NAMES)


def claims_latest_version_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """All twenty claims measures by month, counting each claim's latest version only.

    Corrected claims replace the rows they correct, and exact resubmissions
    collapse to one row, so sums are not inflated by repeats.
    """
    m = claims_model(load_claims(spark, base_dir), latest_versions=True)
    return m.query(["claim_month"], CLAIMS_MEASURE_NAMES)


# Claims received more than this many days after their claim date count as late.
LATE_AFTER_DAYS = 90


def claims_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per claim month: rows, late rows and billed amount arriving late, and the longest lag.

    The lag is whole days from the claim date to the UTC day of receipt,
    computed from epoch values so it does not depend on the session time zone.
    """
    claims = table_scan(spark, base_dir, "claims", ["claim_date", "received_at", "billed_amount"])
    lag = F.floor(
        (F.unix_seconds("received_at") - F.unix_date("claim_date").cast("long") * 86400) / 86400
    ).cast("int")
    late = lag > LATE_AFTER_DAYS
    return claims.groupBy(F.trunc("claim_date", "MM").alias("month")).agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.count_if(late).alias("late_rows"),
        (F.count_if(late) / F.count(F.lit(1))).alias("late_share"),
        F.sum(F.when(late, F.col("billed_amount"))).alias("late_billed"),
        F.max(lag).alias("max_lag_days"),
    )


# A provider is an outlier with at least this many claims and a denial rate at
# least this many times its specialty's.
OUTLIER_MIN_CLAIMS = 30
OUTLIER_RATE_FACTOR = 1.5


def provider_denial_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Providers whose denial rate is far above their specialty's, with enough claims."""
    return denial_outliers(claims_model(load_claims(spark, base_dir)))


def denial_outliers(
    m: MetricModel,
    min_claims: int = OUTLIER_MIN_CLAIMS,
    factor: float = OUTLIER_RATE_FACTOR,
) -> DataFrame:
    """Providers with at least ``min_claims`` claims whose denial rate is above,
    and at least ``factor`` times, their specialty's.

    Both rates are the model's denial rate, each at its own grain (provider,
    specialty), so the comparison is of ratios of totals. Claims without a
    provider id are not a provider and are left out.
    """
    keep = "provider_id IS NOT NULL"
    per_provider = m.query(
        ["provider_id", "provider_name", "specialty"],
        ["claim_count", "denied_claims", "denial_rate"],
        where=keep,
    ).alias("p")
    per_specialty = m.query(["specialty"], ["denial_rate"], where=keep).alias("s")
    joined = per_provider.join(
        per_specialty, F.col("p.specialty").eqNullSafe(F.col("s.specialty")), "inner"
    )
    provider_rate, specialty_rate = F.col("p.denial_rate"), F.col("s.denial_rate")
    outliers = joined.filter(
        (F.col("p.claim_count") >= min_claims)
        & (provider_rate > specialty_rate)
        & (provider_rate >= specialty_rate * F.lit(factor))
    )
    return outliers.select(
        "p.provider_id",
        "p.provider_name",
        "p.specialty",
        "p.claim_count",
        "p.denied_claims",
        provider_rate.alias("denial_rate"),
        specialty_rate.alias("specialty_denial_rate"),
        (provider_rate / F.nullif(specialty_rate, F.lit(0.0))).alias("rate_ratio"),
    )


def claims_payer_mix_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed and paid per insurance type and fiscal quarter, gap-free, with shares.

    Fiscal quarters start in October, January, April and July, so each one
    starts on a calendar quarter's first day. Every insurance type present
    gets every quarter from the first to the last claim; a quarter without
    its claims has totals 0. Shares are of the quarter's total over all types.
    """
    t = load_claims(spark, base_dir)
    rows = t.claims.select("patient_id", "claim_date", "billed_amount", "paid_amount").join(
        t.patients.select("patient_id", "insurance_type"), "patient_id", "left"
    )
    mix = share_trend(
        rows,
        "claim_date",
        "insurance_type",
        {"total_billed": "billed_amount", "total_paid": "paid_amount"},
        step_months=3,
    )
    start = F.col("period_start")
    return mix.select(
        start.alias("fiscal_quarter_start"),
        fiscal_year(start).alias("fiscal_year"),
        fiscal_quarter(start).alias("fiscal_quarter"),
        "insurance_type",
        "total_billed",
        "total_paid",
        F.col("total_billed_share").alias("billed_share"),
        F.col("total_paid_share").alias("paid_share"),
    )


def claim_status_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim statuses after trimming and case folding, with the raw spellings they merge.

    The claims measures match statuses exactly (only 'Denied' is a denial),
    so this report shows how many rows and claims arrive under variant
    spellings and how much is billed under them.
    """
    claims = table_scan(spark, base_dir, "claims", ["claim_id", "claim_status", "billed_amount"])
    folded = fold_status("claim_status")
    return claims.groupBy(folded.alias("status")).agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.count_distinct("claim_id").alias("claim_count"),
        F.count_distinct("claim_status").alias("spellings"),
        F.count_if(F.col("claim_status") != folded).alias("variant_rows"),
        F.sum(F.when(F.col("claim_status") != folded, F.col("billed_amount"))).alias("variant_billed"),
    )


def facility_bed_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inpatient stay days per facility and claim month against bed capacity.

    Each claim counts once, as its latest received version.
    Claims are totalled per (facility id, month) first, so only those totals
    meet the facility table. utilization = stay days / (beds x days in the
    month), NULL when the bed count is NULL or 0; claims without a known
    facility are left out.
    """
    columns = ["claim_id", "received_at", "facility_id", "claim_date", "length_of_stay_days"]
    claims = latest_claim_versions(table_scan(spark, base_dir, "claims", columns))
    per_month = claims.filter(F.col("facility_id").isNotNull()).groupBy(
        "facility_id", F.trunc("claim_date", "MM").alias("month")
    ).agg(
        F.sum("length_of_stay_days").cast("long").alias("stay_days"),
        F.count_if(F.col("length_of_stay_days") > 0).alias("inpatient_rows"),
    )
    facilities = table_scan(
        spark, base_dir, "facilities", ["facility_id", "facility_name", "facility_type", "bed_count"]
    )
    joined = per_month.join(facilities, "facility_id", "inner")
    capacity = F.col("bed_count").cast("double") * F.dayofmonth(F.last_day("month")).cast("double")
    return joined.select(
        "facility_id",
        "facility_name",
        "facility_type",
        "month",
        "bed_count",
        "stay_days",
        "inpatient_rows",
        (F.col("stay_days").cast("double") / F.nullif(capacity, F.lit(0.0))).alias("utilization"),
    )


def claims_grand_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """One grand-total row with all twenty claims measures, even over no claims."""
    m = claims_model(load_claims(spark, base_dir))
    return m.query([], CLAIMS_MEASURE_NAMES)


def claims_by_payer_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, billing, payment and denial rates by insurance type and claim year."""
    m = claims_model(load_claims(spark, base_dir))
    return m.query(
        ["insurance_type", "claim_year"],
        ["claim_count", "unique_patients", "total_billed", "total_paid", "payment_rate", "denial_rate"],
    )


def claims_west_by_specialty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures by provider specialty for facilities in the West region only.

    The region filter applies before aggregation and is not in the output;
    Spark turns the facility left join into an inner join and pushes the
    region predicate into the facility scan.
    """
    m = claims_model(load_claims(spark, base_dir))
    return m.query(
        ["specialty"],
        ["claim_count", "total_billed", "avg_claim_value", "denial_rate"],
        where="facility_region = 'West'",
    )


def claims_by_quarter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed, paid, payment rate and average stay per calendar quarter."""
    m = claims_model(load_claims(spark, base_dir))
    return m.query(
        [("claim_quarter", "trunc(claim_date, 'quarter')")],
        [
            "total_billed",
            "total_paid",
            "payment_rate",
            "total_los_days",
            "inpatient_claims",
            "avg_length_of_stay",
        ],
    )


def claims_summary_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve additive or distinct measures at eighteen dimensions, as a named view.

    The summary is built by the exempt owner, so age bands use real birth dates.
    """
    m = claims_model(load_claims(spark, base_dir), groups=EXEMPT)
    return publish_view(claims_summary(m), "claims_summary")


def claims_summary_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the claims summary as the current ``claims_summary`` and return it read back."""
    m = claims_model(load_claims(spark, base_dir), groups=EXEMPT)
    return materialize_summary(
        m, SUMMARY_DIMENSIONS, SUMMARY_MEASURES, base_dir, "claims_summary", small_groups=True
    )


def masked_claim_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim detail as a non-exempt reader sees it, published as a named view."""
    return publish_view(claim_detail(load_claims(spark, base_dir)), "claims_detail")


def claim_time_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month, year, quarter, labels, fiscal year and quarter, month name of every claim."""
    claims = table_scan(spark, base_dir, "claims", ["claim_id", "claim_date"])
    d = F.col("claim_date")
    return claims.select(
        "claim_id",
        "claim_date",
        F.trunc(d, "MM").alias("claim_month"),
        F.year(d).alias("claim_year"),
        F.quarter(d).alias("quarter"),
        quarter_label(d).alias("quarter_label"),
        fiscal_year(d).alias("fiscal_year"),
        fiscal_quarter(d).alias("fiscal_quarter"),
        month_name(d).alias("month_name"),
    )


def _age_at_claim(spark: SparkSession, base_dir: str, groups) -> DataFrame:
    t = load_claims(spark, base_dir)
    patients = PATIENT_MASKS.apply(t.patients, groups).select("patient_id", "dob")
    claims = t.claims.select("claim_id", "patient_id", "claim_date", "billed_amount")
    joined = claims.join(patients, "patient_id", "left")
    age = age_years("claim_date", "dob")
    return joined.withColumns({"age": age, "age_group": age_band(age)})


def patient_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age at each claim and its band, from the unmasked birth date (exempt reader)."""
    return _age_at_claim(spark, base_dir, EXEMPT).select(
        "claim_id", "patient_id", "claim_date", "age", "age_group"
    )


def masked_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patients as a non-exempt reader sees them: name, identifier and birth date masked."""
    return PATIENT_MASKS.apply(table_scan(spark, base_dir, "patients"))


def claims_by_age_group_masked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims by age band as a non-exempt analyst sees them (ages from masked birth dates)."""
    m = claims_model(load_claims(spark, base_dir))
    return m.query(["age_group"], ["claim_count", "unique_patients", "total_billed"])


def lookup_orphan_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims whose lookup ids are NULL or unmatched, per lookup, with billed at stake."""
    t = load_claims(spark, base_dir)
    refs = [
        LookupRef("patient", "patient_id", t.patients, "patient_id"),
        LookupRef("provider", "provider_id", t.providers, "provider_id"),
        LookupRef("procedure", "procedure_id", t.procedures, "procedure_id"),
        LookupRef("facility", "facility_id", t.facilities, "facility_id"),
    ]
    out = orphan_audit(t.claims, refs, "billed_amount")
    return out.withColumnRenamed("unmatched_amount", "unmatched_billed")


# Checked keys: (table, key column, whether it is a lookup that must pass).
KEY_CHECKS = [
    ("claims", "claim_id", False),
    ("patients", "patient_id", True),
    ("providers", "provider_id", True),
    ("procedures", "procedure_id", True),
    ("facilities", "facility_id", True),
    ("retail_orders", "order_id", False),
    ("accounts", "customer_id", True),
    ("products", "product_id", True),
    ("reps", "rep_id", True),
    ("support_tickets", "ticket_id", False),
]


def key_uniqueness_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key report for lookups and facts; fails when a lookup key is NULL or repeated.

    Repeated lookup keys would inflate every joined sum, so the run stops
    there. Fact keys are reported only: resubmitted rows repeat them.
    """
    checks = [(t, k, table_scan(spark, base_dir, t, [k])) for t, k, _ in KEY_CHECKS]
    # Checkpointed to the shared folder: the check and the caller read one computation.
    checkpoint_dir(spark)
    report = key_uniqueness(checks).checkpoint(eager=True)
    assert_keys_pass(report, [t for t, _, lookup in KEY_CHECKS if lookup])
    return report


def bill_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in billed amount per claim from its key and its procedure's category."""
    claims = table_scan(spark, base_dir, "claims", ["claim_id", "procedure_id"])
    procs = table_scan(
        spark, base_dir, "procedures", ["procedure_id", "procedure_category", "is_surgical"]
    )
    base = billing_base("claim_id")
    return claims.join(procs, "procedure_id", "inner").select(
        "claim_id",
        "procedure_id",
        base.alias("base_amount"),
        bill_amount(base, F.col("is_surgical"), F.col("procedure_category")).alias("billed"),
    )


# Statuses that are paid nothing yet.
UNPAID_STATUSES = ["Denied", "Pending", "Under Review"]


def settle_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in allowed, paid and patient amounts from billed, status and key rates."""
    claims = table_scan(spark, base_dir, "claims", ["claim_id", "claim_status", "billed_amount"])
    k, billed, status = "claim_id", F.col("billed_amount"), F.col("claim_status")
    allowed_raw = billed * key_rate(k, 60, 17, 30)
    paid_raw = allowed_raw * key_rate(k, 75, 23, 25)
    zero = F.lit(0).cast("decimal(18,2)")
    return claims.select(
        "claim_id",
        "claim_status",
        "billed_amount",
        F.round(allowed_raw, 2).cast("decimal(18,2)").alias("allowed"),
        F.when(status.isin(UNPAID_STATUSES), zero)
        .otherwise(F.round(paid_raw, 2).cast("decimal(18,2)"))
        .alias("paid"),
        F.when(status == "Denied", billed)
        .otherwise(F.round(billed * key_rate(k, 5, 11, 15), 2).cast("decimal(18,2)"))
        .alias("patient"),
    )


def length_of_stay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in stay per claim: surgical and inpatient procedures stay, others do not."""
    claims = table_scan(spark, base_dir, "claims", ["claim_id", "procedure_id"])
    procs = table_scan(
        spark, base_dir, "procedures", ["procedure_id", "procedure_category", "is_surgical"]
    )
    return claims.join(procs, "procedure_id", "inner").select(
        "claim_id",
        "procedure_id",
        stay_days("claim_id", F.col("is_surgical"), F.col("procedure_category")).alias("stay_days"),
    )


# Weighted claim statuses: (cut-off on 7k mod 100, status), first above wins.
STATUS_CUTOFFS = [(70, "Paid"), (82, "Denied"), (92, "Pending"), (97, "Under Review")]
STATUS_ELSE = "Appealed"


def weighted_assign_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in status and readmission flag per distinct claim key."""
    keys = table_scan(spark, base_dir, "claims", ["claim_id"]).distinct()
    return keys.select(
        "claim_id",
        weighted_assign("claim_id", 7, 100, STATUS_CUTOFFS, STATUS_ELSE).alias("assigned_status"),
        (key_mod("claim_id", 41, 100) < 5).alias("assigned_readmission"),
    )


# Lookup sizes for round-robin foreign keys.
CYCLE_SIZES = {"patient_key": 5000, "provider_key": 15, "procedure_key": 25, "facility_key": 15}


def cyclic_assign_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in foreign keys per distinct claim key, round-robin over fixed sizes."""
    keys = table_scan(spark, base_dir, "claims", ["claim_id"]).distinct()
    return keys.select(
        "claim_id", *[cyclic_assign("claim_id", n).alias(name) for name, n in CYCLE_SIZES.items()]
    )


def keyed_attributes_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in identifier, birth date and enrollment date from each patient key."""
    keys = table_scan(spark, base_dir, "patients", ["patient_id"]).distinct()
    return keys.select(
        "patient_id",
        keyed_identifier("patient_id").alias("stand_in_ssn"),
        keyed_date("patient_id", "1930-01-01", 397, 28000).alias("stand_in_dob"),
        keyed_date("patient_id", "2020-01-01", 53, 1400).alias("stand_in_enrollment"),
    )


def reporting_period_claims(
    spark: SparkSession, base_dir: str, anchor: dt.date | str | None = None
) -> DataFrame:
    """The shared reporting anchor (by default the latest claim date), month bounds and day counts."""
    claims = table_scan(spark, base_dir, "claims", ["claim_date"])
    return reporting_period(claims, "claim_date", anchor)


def mtd_claims_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-to-date claims measures by facility region through the anchor date."""
    t = load_claims(spark, base_dir)
    period = reporting_period(t.claims.select("claim_date"), "claim_date")
    return mtd_metrics(
        claims_model(t),
        period,
        "claim_date",
        ["facility_region"],
        ["total_billed", "total_paid", "claim_count", "denial_rate"],
    )


def projected_claims_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-end run rate of billed and paid by facility region."""
    t = load_claims(spark, base_dir)
    period = reporting_period(t.claims.select("claim_date"), "claim_date")
    return projection_metrics(
        claims_model(t),
        period,
        "claim_date",
        ["facility_region"],
        {
            "total_billed": ("mtd_billed", "projected_billed"),
            "total_paid": ("mtd_paid", "projected_paid"),
        },
    )


def summary_rollup_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment and denial rates per facility region from the summary's additive parts."""
    m = claims_model(load_claims(spark, base_dir), groups=EXEMPT)
    parts = ["total_billed", "total_paid", "claim_count", "denied_claims"]
    summary = m.query(SUMMARY_DIMENSIONS, parts, small_groups=True)
    return rollup_ratio(
        summary,
        ["facility_region"],
        {"payment_rate": ("total_paid", "total_billed"), "denial_rate": ("denied_claims", "claim_count")},
    ).select(
        "facility_region",
        "total_billed",
        "total_paid",
        "claim_count",
        "denied_claims",
        "payment_rate",
        "denial_rate",
    )


def measure_aware_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """A BI tool's SUM/AVG/MAX of measures by insurance type returns the measures."""
    m = claims_model(load_claims(spark, base_dir))
    return measure_aware_agg(
        m,
        ["insurance_type"],
        ["SUM(total_billed)", "AVG(payment_rate)", "MAX(denial_rate)", "SUM(claim_count)"],
    )


def formatted_claims_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures by insurance type with display names, synonyms and display text."""
    m = claims_model(load_claims(spark, base_dir))
    return formatted_metrics(m, ["insurance_type"], ["billed", "claims", "payment_rate"])


def ranked_specialties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Specialties by total billed, largest first, with their 1-based position."""
    m = claims_model(load_claims(spark, base_dir))
    by_specialty = m.query(["specialty"], ["total_billed", "claim_count"])
    return with_position(
        by_specialty,
        [F.col("total_billed").desc_nulls_last(), F.col("specialty").asc_nulls_last()],
    )


# Every source table of the two stars and the metric catalog.
SOURCE_TABLES = [
    "claims",
    "patients",
    "providers",
    "procedures",
    "facilities",
    "retail_orders",
    "accounts",
    "products",
    "reps",
    "support_tickets",
    "budgets",
    "metric_catalog",
]


def source_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One labelled row count per source table, stacked into one result."""
    return row_count_audit({t: table_scan(spark, base_dir, t) for t in SOURCE_TABLES})


# Date roles of a claim: label and date column.
DATE_ROLES = {"admit": "claim_date", "discharge": "discharge_date", "posting": "posted_date"}


def claims_by_date_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billed and claim count by month of admission, discharge and posting date."""
    claims = table_scan(
        spark, base_dir, "claims", ["claim_id", "billed_amount", *DATE_ROLES.values()]
    )
    return date_role_metrics(
        claims,
        DATE_ROLES,
        {
            "total_billed": F.sum("billed_amount"),
            "claim_count": F.count_distinct("claim_id"),
        },
    )


def metric_table_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty claims measures per claim year in long form with catalog names."""
    m = claims_model(load_claims(spark, base_dir))
    by_year = m.query(["claim_year"], CLAIMS_MEASURE_NAMES)
    catalog = table_scan(spark, base_dir, "metric_catalog")
    return metric_table(by_year, ["claim_year"], CLAIMS_MEASURE_NAMES, catalog)


def approx_unique_patients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct patients per claim month (HyperLogLog++, 1% relative error)."""
    claims = table_scan(spark, base_dir, "claims", ["claim_date", "patient_id"])
    return claims.groupBy(F.trunc("claim_date", "MM").alias("month")).agg(
        F.approx_count_distinct("patient_id", rsd=0.01).cast("double").alias("estimated_patients"),
        F.count(F.lit(1)).alias("claim_rows"),
    )
