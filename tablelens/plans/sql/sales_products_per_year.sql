-- Distinct products per order year, the year not shown.
SELECT CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products
FROM order_lines GROUP BY year(order_date)
