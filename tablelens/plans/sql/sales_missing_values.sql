-- Lines missing any field the retail analyses rely on, repeats counted.
SELECT CAST(count(*) AS BIGINT) AS missing_values
FROM order_lines
WHERE order_date IS NULL OR order_id IS NULL OR segment IS NULL OR customer_id IS NULL
   OR state IS NULL OR country IS NULL OR product_id IS NULL
