-- Each category's share of its year's revenue, and its orders.
WITH g AS (
  SELECT CAST(year(order_date) AS INT) AS order_year, category,
         sum(sales) AS r, count(DISTINCT order_id) AS orders
  FROM order_lines GROUP BY 1, 2
)
SELECT order_year, category, CAST(r AS DOUBLE) AS revenue,
       CAST(r AS DOUBLE) / CAST(NULLIF(sum(r) OVER (PARTITION BY order_year), 0) AS DOUBLE) * 100 AS revenue_share,
       CAST(orders AS BIGINT) AS orders
FROM g
