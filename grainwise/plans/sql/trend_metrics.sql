-- Gap-free monthly revenue per product category.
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
bounds AS (SELECT CAST(date_trunc('month', min(order_date)) AS DATE) AS lo,
                  CAST(date_trunc('month', max(order_date)) AS DATE) AS hi FROM priced),
months AS (SELECT CAST(m AS DATE) AS month FROM bounds, generate_series(lo, hi, INTERVAL 1 MONTH) AS g(m)),
cats AS (SELECT DISTINCT product_category FROM priced),
monthly AS (SELECT product_category, CAST(date_trunc('month', order_date) AS DATE) AS month,
                   sum(revenue) AS rev, count(*) AS n FROM priced GROUP BY 1, 2),
grid AS (
  SELECT c.product_category, m.month, CASE WHEN x.n IS NULL THEN 0 ELSE x.rev END AS total_revenue
  FROM cats c CROSS JOIN months m
  LEFT JOIN monthly x ON x.product_category IS NOT DISTINCT FROM c.product_category AND x.month = m.month
)
SELECT product_category, month, total_revenue,
       lag(total_revenue) OVER w AS prior_month_revenue,
       total_revenue - lag(total_revenue) OVER w AS change,
       avg(CAST(total_revenue AS DOUBLE)) OVER (PARTITION BY product_category ORDER BY month
                                                ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS three_month_avg
FROM grid WINDOW w AS (PARTITION BY product_category ORDER BY month)
