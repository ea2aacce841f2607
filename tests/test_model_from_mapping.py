"""Models given as plain data answer like models built in Python."""

from __future__ import annotations

import datetime as dt

import pytest

from grainwise.functions.dates import fiscal_calendar_dim
from grainwise.operators.definition import model_from_mapping
from grainwise.sources.stored import read_stored
from grainwise.plans import sales_jobs
from grainwise.plans.claims import CALENDAR_END, CALENDAR_START
from grainwise.sources.tables import table_scan

SUMS = {
    "total_billed": "billed_amount",
    "total_allowed": "allowed_amount",
    "total_paid": "paid_amount",
    "total_patient_responsibility": "patient_responsibility",
    "total_los_days": "length_of_stay_days",
}
COUNTS = {"claim_count": "claim_id", "unique_patients": "patient_id", "unique_providers": "provider_id"}
FILTERED = {
    "denied_claims": "claim_status = 'Denied'",
    "readmission_count": "is_readmission = true",
    "inpatient_claims": "length_of_stay_days > 0",
    "emergency_claims": "proc.procedure_category = 'Emergency'",
}
RATIOS = {
    "avg_claim_value": ("total_billed", "claim_count"),
    "payment_rate": ("total_paid", "total_billed"),
    "denial_rate": ("denied_claims", "claim_count"),
    "avg_patient_responsibility": ("total_patient_responsibility", "claim_count"),
    "avg_length_of_stay": ("total_los_days", "inpatient_claims"),
    "readmission_rate": ("readmission_count", "claim_count"),
    "revenue_per_patient": ("total_billed", "unique_patients"),
}
MONEY = {
    "type": "currency",
    "decimal_places": {"type": "exact", "places": 2},
    "abbreviation": "compact",
}
CLAIMS = {
    "source": "claims",
    "joins": [
        {"name": "patient", "source": "patients", "using": ["patient_id"]},
        {"name": "proc", "source": "procedures", "using": ["procedure_id"]},
        {"name": "dt", "source": "calendar", "on": "claim_date = dt.date_key"},
    ],
    "dimensions": [
        {"name": "claim_month", "expr": "trunc(claim_date, 'MM')"},
        {"name": "fiscal_year", "expr": "dt.fiscal_year"},
        {"name": "insurance_type", "expr": "patient.insurance_type", "synonyms": ["payer"]},
    ],
    "measures": [
        *[{"name": n, "expr": f"SUM({c})", "format": MONEY} for n, c in SUMS.items()],
        *[{"name": n, "expr": f"COUNT(DISTINCT {c})"} for n, c in COUNTS.items()],
        *[
            {"name": n, "expr": f"COUNT(DISTINCT claim_id) FILTER (WHERE {w})"}
            for n, w in FILTERED.items()
        ],
        {"name": "surgical_revenue", "expr": "SUM(billed_amount) FILTER (WHERE proc.is_surgical)"},
        *[{"name": n, "expr": f"MEASURE({a}) / MEASURE({b})"} for n, (a, b) in RATIOS.items()],
    ],
}


def claims_from_mapping(spark, base_dir):
    names = ("claims", "patients", "procedures")
    tables = {name: table_scan(spark, base_dir, name) for name in names}
    tables["calendar"] = fiscal_calendar_dim(spark, CALENDAR_START, CALENDAR_END)
    return model_from_mapping(CLAIMS, tables)


def test_synonyms_and_formats_are_kept(spark, sf_tiny):
    model = claims_from_mapping(spark, sf_tiny)
    assert model.canonical("payer") == "insurance_type"
    assert model.measure("total_billed").format == "$2c"


@pytest.mark.parametrize("expr", ["billed_amount + 1", "SUM(billed_amount) / paid_amount", "1 + 1"])
def test_other_expressions_are_refused(spark, expr):
    wrong = CLAIMS | {"measures": [{"name": "m", "expr": expr}]}
    tables = dict.fromkeys(("claims", "patients", "procedures", "calendar"), spark.range(1))
    with pytest.raises(ValueError, match="neither an aggregate"):
        model_from_mapping(wrong, tables)


SALES_MEASURES = {
    "Total Revenue": "SUM(revenue)",
    "Total Profit": "SUM(profit)",
    "Total Cost": "SUM(cost)",
    "Order Count": "COUNT(1)",
    "Avg Order Value": "SUM(revenue) / NULLIF(COUNT(1), 0)",
    "Profit Margin": "SUM(profit) / NULLIF(SUM(revenue), 0)",
    "Revenue Completed": "SUM(revenue) FILTER (WHERE order_status = 'Completed')",
    "Total Quantity": "SUM(quantity)",
}


def test_brackets_and_words_inside_texts_do_not_end_an_aggregate(spark):
    rows = spark.createDataFrame([("a)", 2), ("sum(", 3), ("a)", 5)], "kind string, n int")
    measures = {
        "share": "100 * SUM(n) FILTER (WHERE kind IN ('a)')) / SUM(coalesce(n, 0))",
        "kinds": "COUNT(DISTINCT kind) + MEASURE(`all rows`) - COUNT(*)",
        "all rows": "count(*)",
        "none": "SUM(n) / COUNT(1) FILTER (WHERE kind = 'sum')",
    }
    definition = {
        "source": "rows",
        "dimensions": [],
        "measures": [{"name": n, "expr": e} for n, e in measures.items()],
    }
    result = model_from_mapping(definition, {"rows": rows}).query([], list(measures))
    assert tuple(result.first()) == (70.0, 2.0, 3, None)


def test_scorecard_keeps_other_anchors_and_replaces_its_own(spark, sf_tiny):
    october, november = dt.date(2025, 10, 31), dt.date(2025, 11, 18)
    first = sales_jobs.month_end_scorecard(spark, sf_tiny, october).collect()
    second = sales_jobs.month_end_scorecard(spark, sf_tiny, november).collect()
    again = sales_jobs.month_end_scorecard(spark, sf_tiny, november)
    assert sorted(map(str, again.collect())) == sorted(map(str, second))
    kept = read_stored(spark, sf_tiny, "scorecard").where(f"anchor_date = DATE'{october}'")
    assert kept.count() == len(first) > 0


def test_scorecard_rerun_without_rows_leaves_none(spark, sf_tiny, tmp_path, monkeypatch):
    anchor = dt.date(2025, 9, 30)
    assert sales_jobs.month_end_scorecard(spark, sf_tiny, anchor).count() > 0
    monkeypatch.setattr(sales_jobs, "scorecard", lambda *a: nothing)
    nothing = read_stored(spark, sf_tiny, "scorecard").limit(0)
    assert sales_jobs.month_end_scorecard(spark, sf_tiny, anchor).count() == 0
