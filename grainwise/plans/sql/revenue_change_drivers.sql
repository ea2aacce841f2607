-- Volume, mix and price effects from 2024 to 2025 per product category and territory.
WITH sold AS (
  SELECT p.category, r.territory, product_id, year(order_date) = 2025 AS now, quantity,
         round(quantity * list_price * (1 - discount_pct), 2) AS revenue
  FROM retail_orders JOIN products p USING (product_id) JOIN reps r USING (rep_id)
  WHERE year(order_date) IN (2024, 2025)
), items AS (
  SELECT category, territory, product_id,
         coalesce(sum(revenue) FILTER (WHERE NOT now), 0) AS r0, coalesce(sum(revenue) FILTER (WHERE now), 0) AS r1,
         coalesce(sum(quantity) FILTER (WHERE NOT now), 0) AS q0, coalesce(sum(quantity) FILTER (WHERE now), 0) AS q1
  FROM sold WHERE revenue IS NOT NULL AND quantity > 0 GROUP BY ALL
), cells AS (
  SELECT category, territory, sum(r0) AS r0, sum(r1) AS r1, sum(q0) AS q0, sum(q1) AS q1,
         sum(CASE WHEN q0 > 0 THEN q1 * CAST(r0 AS DOUBLE) / q0 ELSE r1 END) AS old_prices
  FROM items GROUP BY ALL
), effects AS (
  SELECT *, CASE WHEN q0 = 0 THEN r1 ELSE (q1 - q0) * CAST(r0 AS DOUBLE) / q0 END AS volume,
         CASE WHEN q0 = 0 THEN 0 ELSE old_prices - q1 * CAST(r0 AS DOUBLE) / q0 END AS mix,
         CASE WHEN q0 = 0 THEN 0 ELSE r1 - old_prices END AS price
  FROM cells
)
SELECT category AS product_category, territory, r0 AS prior_revenue, r1 AS revenue,
       if(abs(volume) < 0.001, 0, volume) AS volume_effect, if(abs(mix) < 0.001, 0, mix) AS mix_effect,
       if(abs(price) < 0.001, 0, price) AS price_effect
FROM effects
