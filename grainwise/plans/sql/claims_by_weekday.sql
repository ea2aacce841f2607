-- Claims load and denials by day of the week and procedure category.
WITH days AS (
  SELECT c.*, p.procedure_category,
         CASE WHEN claim_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31' THEN claim_date END AS day
  FROM claims c LEFT JOIN procedures p ON c.procedure_id = p.procedure_id
)
SELECT dayname(day) AS day_name, isodow(day) >= 6 AS is_weekend, procedure_category,
       count(DISTINCT claim_id) AS claim_count, sum(billed_amount) AS total_billed,
       CAST(sum(billed_amount) AS DOUBLE) / count(DISTINCT claim_id) AS avg_claim_value,
       count(DISTINCT claim_id) FILTER (WHERE claim_status = 'Denied') / CAST(count(DISTINCT claim_id) AS DOUBLE) AS denial_rate
FROM days GROUP BY 1, 2, 3
