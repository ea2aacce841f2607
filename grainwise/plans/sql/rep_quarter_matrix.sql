-- Rep by quarter matrix of revenue and margin.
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
SELECT rep_name,
       sum(revenue) FILTER (WHERE year = 2023 AND quarter = 1) AS revenue_2023_q1,
       CAST(sum(profit) FILTER (WHERE year = 2023 AND quarter = 1) AS DOUBLE) / NULLIF(CAST(sum(revenue) FILTER (WHERE year = 2023 AND quarter = 1) AS DOUBLE), 0) AS margin_2023_q1,
       sum(revenue) FILTER (WHERE year = 2023 AND quarter = 2) AS revenue_2023_q2,
       CAST(sum(profit) FILTER (WHERE year = 2023 AND quarter = 2) AS DOUBLE) / NULLIF(CAST(sum(revenue) FILTER (WHERE year = 2023 AND quarter = 2) AS DOUBLE), 0) AS margin_2023_q2,
       sum(revenue) FILTER (WHERE year = 2023 AND quarter = 3) AS revenue_2023_q3,
       CAST(sum(profit) FILTER (WHERE year = 2023 AND quarter = 3) AS DOUBLE) / NULLIF(CAST(sum(revenue) FILTER (WHERE year = 2023 AND quarter = 3) AS DOUBLE), 0) AS margin_2023_q3,
       sum(revenue) FILTER (WHERE year = 2023 AND quarter = 4) AS revenue_2023_q4,
       CAST(sum(profit) FILTER (WHERE year = 2023 AND quarter = 4) AS DOUBLE) / NULLIF(CAST(sum(revenue) FILTER (WHERE year = 2023 AND quarter = 4) AS DOUBLE), 0) AS margin_2023_q4,
       sum(revenue) FILTER (WHERE year = 2024 AND quarter = 1) AS revenue_2024_q1,
       CAST(sum(profit) FILTER (WHERE year = 2024 AND quarter = 1) AS DOUBLE) / NULLIF(CAST(sum(revenue) FILTER (WHERE year = 2024 AND quarter = 1) AS DOUBLE), 0) AS margin_2024_q1,
       sum(revenue) FILTER (WHERE year = 2024 AND quarter = 2) AS revenue_2024_q2,
       CAST(sum(profit) FILTER (WHERE year = 2024 AND quarter = 2) AS DOUBLE) / NULLIF(CAST(sum(revenue) FILTER (WHERE year = 2024 AND quarter = 2) AS DOUBLE), 0) AS margin_2024_q2,
       sum(revenue) FILTER (WHERE year = 2024 AND quarter = 3) AS revenue_2024_q3,
       CAST(sum(profit) FILTER (WHERE year = 2024 AND quarter = 3) AS DOUBLE) / NULLIF(CAST(sum(revenue) FILTER (WHERE year = 2024 AND quarter = 3) AS DOUBLE), 0) AS margin_2024_q3,
       sum(revenue) FILTER (WHERE year = 2024 AND quarter = 4) AS revenue_2024_q4,
       CAST(sum(profit) FILTER (WHERE year = 2024 AND quarter = 4) AS DOUBLE) / NULLIF(CAST(sum(revenue) FILTER (WHERE year = 2024 AND quarter = 4) AS DOUBLE), 0) AS margin_2024_q4,
       sum(revenue) FILTER (WHERE year = 2025 AND quarter = 1) AS revenue_2025_q1,
       CAST(sum(profit) FILTER (WHERE year = 2025 AND quarter = 1) AS DOUBLE) / NULLIF(CAST(sum(revenue) FILTER (WHERE year = 2025 AND quarter = 1) AS DOUBLE), 0) AS margin_2025_q1,
       sum(revenue) FILTER (WHERE year = 2025 AND quarter = 2) AS revenue_2025_q2,
       CAST(sum(profit) FILTER (WHERE year = 2025 AND quarter = 2) AS DOUBLE) / NULLIF(CAST(sum(revenue) FILTER (WHERE year = 2025 AND quarter = 2) AS DOUBLE), 0) AS margin_2025_q2,
       sum(revenue) FILTER (WHERE year = 2025 AND quarter = 3) AS revenue_2025_q3,
       CAST(sum(profit) FILTER (WHERE year = 2025 AND quarter = 3) AS DOUBLE) / NULLIF(CAST(sum(revenue) FILTER (WHERE year = 2025 AND quarter = 3) AS DOUBLE), 0) AS margin_2025_q3,
       sum(revenue) FILTER (WHERE year = 2025 AND quarter = 4) AS revenue_2025_q4,
       CAST(sum(profit) FILTER (WHERE year = 2025 AND quarter = 4) AS DOUBLE) / NULLIF(CAST(sum(revenue) FILTER (WHERE year = 2025 AND quarter = 4) AS DOUBLE), 0) AS margin_2025_q4
FROM star GROUP BY rep_name
