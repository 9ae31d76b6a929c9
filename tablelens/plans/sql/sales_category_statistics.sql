-- Per category and year: revenue, orders, products, order value and unit price.
SELECT category, CAST(year(order_date) AS INT) AS order_year,
       CAST(round(sum(sales), 2) AS DOUBLE) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS no_of_orders,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products,
       round(CAST(sum(sales) AS DOUBLE) / CAST(NULLIF(count(DISTINCT order_id), 0) AS DOUBLE), 2) AS order_value,
       round(CAST(sum(sales) AS DOUBLE) / CAST(NULLIF(sum(quantity), 0) AS DOUBLE), 2) AS unit_price
FROM order_lines
WHERE category IN ('Furniture', 'Technology', 'Office Supplies')
GROUP BY category, year(order_date)
ORDER BY 2 NULLS FIRST, 4 DESC
