-- Legacy dashboard tiles computed literally over the datasets.
WITH priced AS (
  SELECT o.*, p.product_name, p.category AS product_category,
         round(o.quantity * p.list_price * (1 - o.discount_pct), 2) AS revenue,
         round(o.quantity * p.list_price * (1 - o.discount_pct) - o.quantity * p.cost, 2) AS profit
  FROM retail_orders o JOIN products p ON o.product_id = p.product_id
  WHERE o.order_date <= DATE '2025-12-31'
), star AS (
  SELECT pr.*, r.rep_name, r.territory, a.customer_name, a.segment AS customer_segment, a.region,
         year(pr.order_date) AS year, quarter(pr.order_date) AS quarter
  FROM priced pr JOIN reps r ON pr.rep_id = r.rep_id JOIN accounts a ON pr.customer_id = a.customer_id
), sales_rows AS (
  SELECT CAST(sum(profit) AS DOUBLE) / NULLIF(CAST(sum(revenue) AS DOUBLE), 0) AS profit_margin
  FROM star
  GROUP BY order_date, order_status, product_name, product_category, rep_name, territory,
           customer_name, customer_segment, region, year, quarter
), support_rows AS (
  SELECT count(*) FILTER (WHERE status <> 'Resolved') AS open_tickets, avg(csat_score) AS avg_csat,
         avg(resolution_hours) AS avg_resolution_hours
  FROM support_tickets GROUP BY created_at, priority, status
)
SELECT (SELECT sum(profit_margin) FROM sales_rows) AS sum_of_margins,
       (SELECT count(open_tickets) FROM support_rows) AS open_tile,
       (SELECT sum(avg_csat) FROM support_rows) AS csat_tile,
       (SELECT CAST(sum(avg_resolution_hours) AS DOUBLE) FROM support_rows) AS hours_tile
