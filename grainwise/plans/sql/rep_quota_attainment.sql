-- Completed revenue against annual quota per rep and year.
WITH priced AS (
  SELECT o.rep_id, o.order_date, o.order_status,
         round(o.quantity * p.list_price * (1 - o.discount_pct), 2) AS revenue
  FROM (SELECT DISTINCT * FROM retail_orders) o JOIN products p ON o.product_id = p.product_id
  WHERE o.order_date <= DATE '2025-12-31'
)
SELECT r.rep_id, r.rep_name, year(pr.order_date) AS year, r.annual_quota,
       sum(pr.revenue) FILTER (WHERE pr.order_status = 'Completed') AS revenue_completed,
       count(*) AS order_count,
       CAST(sum(pr.revenue) FILTER (WHERE pr.order_status = 'Completed') AS DOUBLE)
         / NULLIF(CAST(r.annual_quota AS DOUBLE), 0) AS attainment
FROM priced pr JOIN reps r ON pr.rep_id = r.rep_id
GROUP BY r.rep_id, r.rep_name, year(pr.order_date), r.annual_quota
