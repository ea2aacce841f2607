-- Scorecard of 2025-11-18: month to date, run rate, budget and prior month.
WITH sold AS (
  SELECT p.category, r.territory, o.order_date,
         round(o.quantity * p.list_price * (1 - o.discount_pct), 2) AS revenue
  FROM retail_orders o JOIN products p ON o.product_id = p.product_id JOIN reps r ON o.rep_id = r.rep_id
  WHERE o.order_date BETWEEN DATE '2025-10-01' AND DATE '2025-11-18'
), cells AS (
  SELECT category, territory FROM sold
  UNION SELECT product_category, territory FROM budgets WHERE budget_month = DATE '2025-11-01'
), totals AS (
  SELECT c.category, c.territory,
         (SELECT sum(revenue) FROM sold s WHERE s.category IS NOT DISTINCT FROM c.category
            AND s.territory IS NOT DISTINCT FROM c.territory AND order_date >= DATE '2025-11-01') AS mtd,
         (SELECT sum(revenue) FROM sold s WHERE s.category IS NOT DISTINCT FROM c.category
            AND s.territory IS NOT DISTINCT FROM c.territory AND order_date < DATE '2025-11-01') AS prior,
         (SELECT sum(budget_amount) FROM budgets b WHERE b.product_category IS NOT DISTINCT FROM c.category
            AND b.territory IS NOT DISTINCT FROM c.territory AND budget_month = DATE '2025-11-01') AS budget
  FROM cells c
)
SELECT DATE '2025-11-18' AS anchor_date, category AS product_category, territory, mtd AS mtd_revenue,
       CAST(mtd AS DOUBLE) * 30 / 18 AS projected_revenue, budget AS budget_amount,
       CAST(mtd AS DOUBLE) * 30 / 18 - CAST(budget AS DOUBLE) AS projected_variance,
       (CAST(mtd AS DOUBLE) * 30 / 18 - CAST(budget AS DOUBLE)) / NULLIF(CAST(budget AS DOUBLE), 0) AS projected_variance_pct,
       prior AS prior_month_revenue
FROM totals
