-- Time dimensions of every claim.
SELECT claim_id, claim_date, CAST(date_trunc('month', claim_date) AS DATE) AS claim_month, year(claim_date) AS claim_year,
       quarter(claim_date) AS quarter,
       'Q' || CAST(quarter(claim_date) AS VARCHAR) || ' ' || CAST(year(claim_date) AS VARCHAR) AS quarter_label,
       'FY' || CAST(year(claim_date) + CASE WHEN month(claim_date) >= 10 THEN 1 ELSE 0 END AS VARCHAR) AS fiscal_year,
       'FQ' || CAST(CASE WHEN month(claim_date) >= 10 THEN 1 WHEN month(claim_date) <= 3 THEN 2
                         WHEN month(claim_date) <= 6 THEN 3 ELSE 4 END AS VARCHAR) AS fiscal_quarter,
       monthname(claim_date) AS month_name
FROM claims
