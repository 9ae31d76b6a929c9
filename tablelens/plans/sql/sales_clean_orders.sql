-- One row per row id whose line has every required field.
SELECT DISTINCT * FROM order_lines
WHERE order_date IS NOT NULL AND order_id IS NOT NULL AND segment IS NOT NULL
  AND customer_id IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL
  AND product_id IS NOT NULL
