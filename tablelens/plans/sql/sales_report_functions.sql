-- The sub-category report for Tables, per region and year.
WITH g AS (
  SELECT region, sub_category, CAST(year(order_date) AS INT) AS order_year,
         sum(sales) AS revenue, sum(quantity) AS quantity_bought,
         count(DISTINCT order_id) AS orders,
         sum(CAST(sales - profit AS DOUBLE) / NULLIF(CAST(1 - discount AS DOUBLE), 0)) AS cost,
         sum(profit) AS profit,
         sum(CAST(sales AS DOUBLE) / NULLIF(CAST(1 - discount AS DOUBLE), 0) - CAST(sales AS DOUBLE)) AS discount_value,
         sum(CAST(sales AS DOUBLE) / NULLIF(CAST(1 - discount AS DOUBLE), 0)) AS undiscounted_revenue
  FROM order_lines
  WHERE sub_category = 'Tables'
  GROUP BY 1, 2, 3
)
SELECT region, sub_category, order_year, CAST(revenue AS DOUBLE) AS revenue,
       CAST(quantity_bought AS BIGINT) AS quantity_bought, CAST(orders AS BIGINT) AS orders,
       cost, CAST(profit AS DOUBLE) AS profit, discount_value, undiscounted_revenue,
       round(discount_value / NULLIF(undiscounted_revenue, 0) * 100, 1) AS discount_percentage
FROM g
ORDER BY discount_percentage DESC
