-- Billed and paid per insurance type and fiscal quarter, gap-free, with shares.
WITH rows AS (
  SELECT c.claim_date, c.billed_amount, c.paid_amount, p.insurance_type
  FROM claims c LEFT JOIN patients p ON c.patient_id = p.patient_id
), bounds AS (
  SELECT CAST(date_trunc('quarter', min(claim_date)) AS DATE) AS lo,
         CAST(date_trunc('quarter', max(claim_date)) AS DATE) AS hi FROM rows
), quarters AS (
  SELECT CAST(q AS DATE) AS q FROM bounds, generate_series(lo, hi, INTERVAL 3 MONTH) AS g(q)
), types AS (SELECT DISTINCT insurance_type FROM rows),
totals AS (
  SELECT insurance_type, CAST(date_trunc('quarter', claim_date) AS DATE) AS q,
         sum(billed_amount) AS billed, sum(paid_amount) AS paid, count(*) AS n
  FROM rows GROUP BY 1, 2
), grid AS (
  SELECT m.q, t.insurance_type,
         CASE WHEN x.n IS NULL THEN 0 ELSE x.billed END AS total_billed,
         CASE WHEN x.n IS NULL THEN 0 ELSE x.paid END AS total_paid
  FROM types t CROSS JOIN quarters m
  LEFT JOIN totals x ON x.insurance_type IS NOT DISTINCT FROM t.insurance_type AND x.q = m.q
)
SELECT q AS fiscal_quarter_start,
       'FY' || CAST(year(q) + CASE WHEN month(q) >= 10 THEN 1 ELSE 0 END AS VARCHAR) AS fiscal_year,
       'FQ' || CAST(CASE WHEN month(q) >= 10 THEN 1 WHEN month(q) <= 3 THEN 2 WHEN month(q) <= 6 THEN 3 ELSE 4 END AS VARCHAR) AS fiscal_quarter,
       insurance_type, total_billed, total_paid,
       CAST(total_billed AS DOUBLE) / NULLIF(sum(CAST(total_billed AS DOUBLE)) OVER (PARTITION BY q), 0) AS billed_share,
       CAST(total_paid AS DOUBLE) / NULLIF(sum(CAST(total_paid AS DOUBLE)) OVER (PARTITION BY q), 0) AS paid_share
FROM grid
