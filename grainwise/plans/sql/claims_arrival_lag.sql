-- Late-arriving claims per claim month.
WITH l AS (
  SELECT claim_date, billed_amount,
         CAST(floor((epoch(received_at) - epoch(claim_date)) / 86400) AS INTEGER) AS lag
  FROM claims
)
SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month, count(*) AS claim_rows,
       count(*) FILTER (WHERE lag > 90) AS late_rows,
       CAST(count(*) FILTER (WHERE lag > 90) AS DOUBLE) / count(*) AS late_share,
       sum(billed_amount) FILTER (WHERE lag > 90) AS late_billed,
       max(lag) AS max_lag_days
FROM l GROUP BY 1
