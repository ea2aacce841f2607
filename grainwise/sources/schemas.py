"""Declared column order and types of every source table.

Reading with a declared schema conforms each table on the way in and spares
Spark a schema-inference pass over file footers.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

DECLARED = {
    "claims": (
        "claim_id bigint, patient_id bigint, provider_id bigint, procedure_id int, "
        "facility_id int, claim_date date, claim_status string, "
        "billed_amount decimal(18,2), allowed_amount decimal(18,2), "
        "paid_amount decimal(18,2), patient_responsibility decimal(18,2), "
        "primary_diagnosis_code string, length_of_stay_days int, is_readmission boolean, "
        "discharge_date date, posted_date date, received_at timestamp, claim_note string"
    ),
    "claim_submissions": (
        "claim_id bigint, submission_seq bigint, payer_claim_number string, "
        "submitted_at timestamp, submission_status string, paid_amount decimal(18,2), "
        "denial_reason string"
    ),
    "patients": (
        "patient_id bigint, patient_name string, ssn string, dob date, gender string, "
        "ethnicity string, insurance_type string, plan_name string, state string, "
        "zip_code string, enrollment_date date"
    ),
    "providers": (
        "provider_id bigint, provider_name string, specialty string, npi_number string, "
        "title string"
    ),
    "procedures": (
        "procedure_id int, cpt_code string, procedure_name string, procedure_category string, "
        "avg_duration_mins int, is_surgical boolean"
    ),
    "facilities": (
        "facility_id int, facility_name string, facility_type string, city string, "
        "state string, region string, bed_count int"
    ),
    "retail_orders": (
        "order_id bigint, customer_id bigint, product_id int, rep_id int, order_date date, "
        "quantity int, discount_pct decimal(3,2), order_status string"
    ),
    "accounts": (
        "customer_id bigint, customer_name string, segment string, industry string, "
        "region string, state string, city string, signup_date string"
    ),
    "products": (
        "product_id int, product_name string, product_type string, category string, "
        "list_price decimal(7,2), cost decimal(7,2)"
    ),
    "reps": (
        "rep_id int, rep_name string, territory string, title string, hire_date string, "
        "annual_quota decimal(10,2)"
    ),
    "support_tickets": (
        "ticket_id bigint, customer_id bigint, created_at string, resolved_at string, "
        "priority string, status string, issue_description string, "
        "resolution_hours decimal(6,2), csat_score int"
    ),
    "budgets": (
        "budget_month date, product_category string, territory string, "
        "budget_amount decimal(14,2)"
    ),
    "metric_catalog": (
        "metric_name string, model_name string, display_name string, definition string, "
        "format_kind string, owner_team string"
    ),
}

# Written tables that are derived rather than read as given.
SALES_FACT = (
    "order_id bigint, customer_id bigint, product_id int, rep_id int, order_date date, "
    "quantity int, unit_price decimal(7,2), discount_pct decimal(3,2), "
    "revenue decimal(18,2), cost decimal(18,2), profit decimal(18,2), order_status string"
)


def schema_of(name: str) -> StructType:
    """The declared schema of a source table."""
    return StructType.fromDDL(DECLARED[name])
