-- Rows per order year, NULL dates in their own group.
SELECT CAST(year(order_date) AS INT) AS order_year, CAST(count(*) AS BIGINT) AS row_count
FROM order_lines GROUP BY 1
