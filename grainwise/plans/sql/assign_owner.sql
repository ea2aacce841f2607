-- Stand-in rep per order from the customer's region and key parity.
SELECT DISTINCT o.order_id, a.region,
  CASE WHEN a.region = 'West' THEN CASE WHEN o.order_id % 2 = 0 THEN 201 ELSE 204 END
       WHEN a.region = 'East' THEN CASE WHEN o.order_id % 2 = 0 THEN 202 ELSE 205 END
       ELSE 203 END AS assigned_rep_id
FROM retail_orders o JOIN accounts a ON o.customer_id = a.customer_id
