-- Monthly claims totals over every claim row.
SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month, count(*) AS claim_rows,
       sum(billed_amount) AS total_billed, count(DISTINCT claim_id) AS claim_count,
       count(DISTINCT claim_id) FILTER (WHERE claim_status = 'Denied') AS denied_claims
FROM claims GROUP BY 1
