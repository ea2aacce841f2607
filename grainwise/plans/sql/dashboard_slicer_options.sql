-- Slicer options with 2024 and two segments selected.
WITH dataset AS (
WITH priced AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.rep_id, o.order_date, o.quantity,
         p.list_price AS unit_price, o.discount_pct,
         round(o.quantity * p.list_price * (1 - o.discount_pct), 2) AS revenue,
         round(o.quantity * p.cost, 2) AS cost,
         round(o.quantity * p.list_price * (1 - o.discount_pct) - o.quantity * p.cost, 2) AS profit,
         o.order_status, p.product_name, p.category AS product_category, p.product_type, p.list_price
  FROM retail_orders o JOIN products p ON o.product_id = p.product_id
  WHERE o.order_date <= DATE '2025-12-31'
), star AS (
  SELECT pr.*, r.rep_name, r.territory, r.title AS rep_title,
         a.customer_name, a.segment AS customer_segment, a.region, a.city, a.state,
         monthname(pr.order_date) AS month_name, quarter(pr.order_date) AS quarter,
         year(pr.order_date) AS year, dayofweek(pr.order_date) + 1 AS day_of_week
  FROM priced pr JOIN reps r ON pr.rep_id = r.rep_id JOIN accounts a ON pr.customer_id = a.customer_id
)
SELECT order_date, order_status, product_name, product_category, rep_name, territory, customer_name, customer_segment, region, year, quarter, CAST(year AS VARCHAR) || ' Q' || CAST(quarter AS VARCHAR) AS quarter_label,
       sum(revenue) AS total_revenue,
       sum(profit) AS total_profit,
       count(*) AS order_count,
       CAST(sum(profit) AS DOUBLE) / NULLIF(CAST(sum(revenue) AS DOUBLE), 0) AS profit_margin,
       CAST(sum(revenue) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) AS avg_order_value,
       sum(revenue) FILTER (WHERE order_status = 'Completed') AS revenue_completed,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM star GROUP BY order_date, order_status, product_name, product_category, rep_name, territory, customer_name, customer_segment, region, year, quarter
), marked AS (
  SELECT *, coalesce(year = 2024, false) AS y,
         coalesce(customer_segment IN ('Enterprise', 'SMB'), false) AS s FROM dataset
)
SELECT 'year' AS slicer, CAST(year AS VARCHAR) AS option, y AS is_selected, count(*) AS row_count,
       count(*) FILTER (WHERE s) AS associated_rows FROM marked GROUP BY year, y
UNION ALL SELECT 'customer_segment', customer_segment, s, count(*), count(*) FILTER (WHERE y)
FROM marked GROUP BY customer_segment, s
UNION ALL SELECT 'region', region, false, count(*), count(*) FILTER (WHERE y AND s) FROM marked GROUP BY region
