-- The fifteen most profitable region, year and sub-category groups with discount measures.
WITH g AS (
  SELECT region, CAST(year(order_date) AS INT) AS order_year, sub_category,
         sum(sales) AS revenue, sum(quantity) AS quantity_bought,
         count(DISTINCT order_id) AS orders,
         sum(CAST(sales - profit AS DOUBLE) / NULLIF(CAST(1 - discount AS DOUBLE), 0)) AS cost,
         sum(profit) AS profit,
         sum(CAST(sales AS DOUBLE) / NULLIF(CAST(1 - discount AS DOUBLE), 0) - CAST(sales AS DOUBLE)) AS discount_value,
         sum(CAST(sales AS DOUBLE) / NULLIF(CAST(1 - discount AS DOUBLE), 0)) AS undiscounted_revenue,
         round(avg(discount) * 100, 1) AS average_discount
  FROM order_lines
  GROUP BY 1, 2, 3
)
SELECT region, order_year, sub_category, CAST(revenue AS DOUBLE) AS revenue,
       CAST(quantity_bought AS BIGINT) AS quantity_bought, CAST(orders AS BIGINT) AS orders,
       cost, CAST(profit AS DOUBLE) AS profit, discount_value, undiscounted_revenue,
       CAST(average_discount AS DOUBLE) AS average_discount,
       round(discount_value / NULLIF(undiscounted_revenue, 0) * 100, 1) AS discount_percentage
FROM g
ORDER BY profit DESC NULLS LAST, region NULLS FIRST, order_year NULLS FIRST, sub_category NULLS FIRST
LIMIT 15
