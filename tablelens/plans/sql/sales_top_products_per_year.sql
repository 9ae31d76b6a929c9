-- The ten products with the highest revenue in each order year.
WITH g AS (
  SELECT CAST(year(order_date) AS INT) AS order_year, product_id,
         sum(sales) AS revenue, sum(quantity) AS quantity
  FROM order_lines WHERE product_id IS NOT NULL AND order_date IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY order_year
                               ORDER BY revenue DESC NULLS LAST, product_id) AS position
  FROM g
)
SELECT order_year, CAST(position AS INT) AS position, product_id,
       CAST(revenue AS DOUBLE) AS revenue, CAST(quantity AS BIGINT) AS quantity
FROM r WHERE position <= 10
