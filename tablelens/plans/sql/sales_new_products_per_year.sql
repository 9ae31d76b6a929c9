-- Products first sold in each year, next to all products sold that year.
WITH py AS (
  SELECT DISTINCT product_id, CAST(year(order_date) AS INT) AS order_year
  FROM order_lines WHERE product_id IS NOT NULL AND order_date IS NOT NULL
), firsts AS (
  SELECT order_year, count(*) AS new_products
  FROM (SELECT product_id, min(order_year) AS order_year FROM py GROUP BY 1) GROUP BY 1
), sold AS (
  SELECT order_year, count(*) AS products_sold FROM py GROUP BY 1
)
SELECT f.order_year, CAST(new_products AS BIGINT) AS new_products,
       CAST(products_sold AS BIGINT) AS products_sold
FROM firsts f JOIN sold s ON f.order_year = s.order_year
