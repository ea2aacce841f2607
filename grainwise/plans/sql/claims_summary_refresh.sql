-- The stored claims summary equals the summary view.
WITH joined AS (
  SELECT c.*, p.gender, p.ethnicity, p.insurance_type, p.plan_name, p.dob,
         pr.provider_name, pr.specialty, pr.title AS provider_title,
         pc.procedure_name, pc.procedure_category, pc.cpt_code, pc.is_surgical,
         f.facility_name, f.facility_type, f.region AS facility_region, f.state AS facility_state
  FROM claims c
  LEFT JOIN patients p ON c.patient_id = p.patient_id
  LEFT JOIN providers pr ON c.provider_id = pr.provider_id
  LEFT JOIN procedures pc ON c.procedure_id = pc.procedure_id
  LEFT JOIN facilities f ON c.facility_id = f.facility_id
),
dims AS (
  SELECT *, CAST(date_trunc('month', claim_date) AS DATE) AS claim_month, year(claim_date) AS claim_year,
         'Q' || CAST(quarter(claim_date) AS VARCHAR) || ' ' || CAST(year(claim_date) AS VARCHAR) AS quarter_label,
         'FY' || CAST(year(claim_date) + CASE WHEN month(claim_date) >= 10 THEN 1 ELSE 0 END AS VARCHAR) AS fiscal_year,
         monthname(claim_date) AS month_name,
         CASE WHEN CAST(floor(datediff('day', dob, claim_date) / 365.25) AS INTEGER) < 18 THEN 'Pediatric (<18)' WHEN CAST(floor(datediff('day', dob, claim_date) / 365.25) AS INTEGER) < 40 THEN 'Young Adult (18-39)' WHEN CAST(floor(datediff('day', dob, claim_date) / 365.25) AS INTEGER) < 65 THEN 'Adult (40-64)' ELSE 'Senior (65+)' END AS age_group
  FROM joined
),
summary AS (
  SELECT claim_month, claim_year, quarter_label, fiscal_year, month_name, procedure_category, is_surgical,
         specialty, facility_name, facility_type, facility_region, facility_state, gender, ethnicity,
         insurance_type, plan_name, age_group, claim_status,
         sum(billed_amount) AS total_billed,
       sum(allowed_amount) AS total_allowed,
       sum(paid_amount) AS total_paid,
       sum(patient_responsibility) AS total_patient_responsibility,
       count(DISTINCT claim_id) AS claim_count,
       count(DISTINCT patient_id) AS unique_patients,
       count(DISTINCT claim_id) FILTER (WHERE claim_status = 'Denied') AS denied_claims,
       count(DISTINCT claim_id) FILTER (WHERE is_readmission) AS readmission_count,
       count(DISTINCT claim_id) FILTER (WHERE length_of_stay_days > 0) AS inpatient_claims,
       sum(billed_amount) FILTER (WHERE is_surgical) AS surgical_revenue,
       count(DISTINCT claim_id) FILTER (WHERE procedure_category = 'Emergency') AS emergency_claims,
       CAST(sum(length_of_stay_days) AS BIGINT) AS total_los_days
  FROM dims
  GROUP BY ALL
)
SELECT * FROM summary
