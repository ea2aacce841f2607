-- Actual revenue against budget per month, category and territory.
WITH priced AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.rep_id, o.order_date, o.quantity,
         p.list_price AS unit_price, o.discount_pct,
         round(o.quantity * p.list_price * (1 - o.discount_pct), 2) AS revenue,
         round(o.quantity * p.cost, 2) AS cost,
         round(o.quantity * p.list_price * (1 - o.discount_pct) - o.quantity * p.cost, 2) AS profit,
         o.order_status, p.product_name, p.category AS product_category, p.product_type, p.list_price
  FROM retail_orders o JOIN products p ON o.product_id = p.product_id
  WHERE o.order_date <= DATE '2025-12-31'
),
actual AS (
  SELECT CAST(date_trunc('month', pr.order_date) AS DATE) AS month, pr.product_category, r.territory,
         sum(pr.revenue) AS actual_revenue
  FROM priced pr JOIN reps r ON pr.rep_id = r.rep_id GROUP BY 1, 2, 3
),
budget AS (
  SELECT budget_month AS month, product_category, territory, sum(budget_amount) AS budget_amount
  FROM budgets GROUP BY 1, 2, 3
)
SELECT coalesce(a.month, b.month) AS month,
       coalesce(a.product_category, b.product_category) AS product_category,
       coalesce(a.territory, b.territory) AS territory,
       a.actual_revenue, b.budget_amount,
       a.actual_revenue - NULLIF(b.budget_amount, 0) AS variance,
       CAST(a.actual_revenue - b.budget_amount AS DOUBLE) / NULLIF(CAST(b.budget_amount AS DOUBLE), 0) AS variance_pct
FROM actual a FULL OUTER JOIN budget b
  ON a.month IS NOT DISTINCT FROM b.month
 AND a.product_category IS NOT DISTINCT FROM b.product_category
 AND a.territory IS NOT DISTINCT FROM b.territory
