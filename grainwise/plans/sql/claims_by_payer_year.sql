-- Volume, billing, payment and denial rates by insurance type and year.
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
)
SELECT insurance_type, year(claim_date) AS claim_year,
       count(DISTINCT claim_id) AS claim_count,
       count(DISTINCT patient_id) AS unique_patients,
       sum(billed_amount) AS total_billed,
       sum(paid_amount) AS total_paid,
       CAST(sum(paid_amount) AS DOUBLE) / NULLIF(CAST(sum(billed_amount) AS DOUBLE), 0) AS payment_rate,
       CAST(count(DISTINCT claim_id) FILTER (WHERE claim_status = 'Denied') AS DOUBLE) / NULLIF(CAST(count(DISTINCT claim_id) AS DOUBLE), 0) AS denial_rate
FROM joined GROUP BY 1, 2
