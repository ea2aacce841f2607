-- Twenty claims measures per year in long form with catalog names.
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
y AS (SELECT year(claim_date) AS claim_year,
             CAST(sum(billed_amount) AS DOUBLE) AS total_billed,CAST(sum(allowed_amount) AS DOUBLE) AS total_allowed,CAST(sum(paid_amount) AS DOUBLE) AS total_paid,CAST(sum(patient_responsibility) AS DOUBLE) AS total_patient_responsibility,CAST(count(DISTINCT claim_id) AS DOUBLE) AS claim_count,CAST(count(DISTINCT patient_id) AS DOUBLE) AS unique_patients,CAST(count(DISTINCT provider_id) AS DOUBLE) AS unique_providers,CAST(CAST(sum(length_of_stay_days) AS BIGINT) AS DOUBLE) AS total_los_days,CAST(count(DISTINCT claim_id) FILTER (WHERE claim_status = 'Denied') AS DOUBLE) AS denied_claims,CAST(count(DISTINCT claim_id) FILTER (WHERE is_readmission) AS DOUBLE) AS readmission_count,CAST(count(DISTINCT claim_id) FILTER (WHERE length_of_stay_days > 0) AS DOUBLE) AS inpatient_claims,CAST(sum(billed_amount) FILTER (WHERE is_surgical) AS DOUBLE) AS surgical_revenue,CAST(count(DISTINCT claim_id) FILTER (WHERE procedure_category = 'Emergency') AS DOUBLE) AS emergency_claims,CAST(CAST(sum(billed_amount) AS DOUBLE) / NULLIF(CAST(count(DISTINCT claim_id) AS DOUBLE), 0) AS DOUBLE) AS avg_claim_value,CAST(CAST(sum(paid_amount) AS DOUBLE) / NULLIF(CAST(sum(billed_amount) AS DOUBLE), 0) AS DOUBLE) AS payment_rate,CAST(CAST(count(DISTINCT claim_id) FILTER (WHERE claim_status = 'Denied') AS DOUBLE) / NULLIF(CAST(count(DISTINCT claim_id) AS DOUBLE), 0) AS DOUBLE) AS denial_rate,CAST(CAST(sum(patient_responsibility) AS DOUBLE) / NULLIF(CAST(count(DISTINCT claim_id) AS DOUBLE), 0) AS DOUBLE) AS avg_patient_responsibility,CAST(CAST(CAST(sum(length_of_stay_days) AS BIGINT) AS DOUBLE) / NULLIF(CAST(count(DISTINCT claim_id) FILTER (WHERE length_of_stay_days > 0) AS DOUBLE), 0) AS DOUBLE) AS avg_length_of_stay,CAST(CAST(count(DISTINCT claim_id) FILTER (WHERE is_readmission) AS DOUBLE) / NULLIF(CAST(count(DISTINCT claim_id) AS DOUBLE), 0) AS DOUBLE) AS readmission_rate,CAST(CAST(sum(billed_amount) AS DOUBLE) / NULLIF(CAST(count(DISTINCT patient_id) AS DOUBLE), 0) AS DOUBLE) AS revenue_per_patient
      FROM joined GROUP BY 1),
long AS (UNPIVOT y ON total_billed, total_allowed, total_paid, total_patient_responsibility, claim_count, unique_patients, unique_providers, total_los_days, denied_claims, readmission_count, inpatient_claims, surgical_revenue, emergency_claims, avg_claim_value, payment_rate, denial_rate, avg_patient_responsibility, avg_length_of_stay, readmission_rate, revenue_per_patient INTO NAME metric_name VALUE value)
SELECT l.claim_year, l.metric_name, l.value, c.display_name, c.format_kind
FROM long l LEFT JOIN metric_catalog c ON l.metric_name = c.metric_name
