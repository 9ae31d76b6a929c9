-- Distinct products per order year.
SELECT CAST(year(order_date) AS INT) AS order_year,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products
FROM order_lines GROUP BY 1
