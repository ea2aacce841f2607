-- The priced sales fact: orders on or before the cut-off with a known product.
WITH priced AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.rep_id, o.order_date, o.quantity,
         p.list_price AS unit_price, o.discount_pct,
         round(o.quantity * p.list_price * (1 - o.discount_pct), 2) AS revenue,
         round(o.quantity * p.cost, 2) AS cost,
         round(o.quantity * p.list_price * (1 - o.discount_pct) - o.quantity * p.cost, 2) AS profit,
         o.order_status, p.product_name, p.category AS product_category, p.product_type, p.list_price
  FROM retail_orders o JOIN products p ON o.product_id = p.product_id
  WHERE o.order_date <= DATE '2025-12-31'
)
SELECT order_id, customer_id, product_id, rep_id, order_date, quantity, unit_price, discount_pct,
       revenue, cost, profit, order_status
FROM priced
