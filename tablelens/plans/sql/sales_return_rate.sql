-- Orders, returned orders and their share per order year, bad row excluded.
WITH o AS (
  SELECT DISTINCT CAST(year(order_date) AS INT) AS order_year, order_id
  FROM order_lines WHERE row_id <> 3407
), r AS (SELECT DISTINCT order_id FROM order_returns WHERE order_id IS NOT NULL)
SELECT order_year, CAST(count(o.order_id) AS BIGINT) AS total_orders,
       CAST(count(r.order_id) AS BIGINT) AS returned_orders,
       round(CAST(count(r.order_id) AS DOUBLE) / CAST(NULLIF(count(o.order_id), 0) AS DOUBLE) * 100, 5) AS return_percentage
FROM o LEFT JOIN r ON o.order_id = r.order_id
GROUP BY order_year
