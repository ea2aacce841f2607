-- Billed and claims by month of admission, discharge and posting dates.
SELECT 'admit' AS date_role, CAST(date_trunc('month', claim_date) AS DATE) AS month,
       sum(billed_amount) AS total_billed, count(DISTINCT claim_id) AS claim_count
FROM claims WHERE claim_date IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'discharge', CAST(date_trunc('month', discharge_date) AS DATE), sum(billed_amount), count(DISTINCT claim_id)
FROM claims WHERE discharge_date IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'posting', CAST(date_trunc('month', posted_date) AS DATE), sum(billed_amount), count(DISTINCT claim_id)
FROM claims WHERE posted_date IS NOT NULL GROUP BY 1, 2
