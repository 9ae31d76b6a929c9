-- Revenue, profit, orders and margin by region, category and year with every subtotal.
WITH levels AS (
  SELECT region, category, CAST(year(order_date) AS INT) AS order_year,
         grouping(region) AS all_regions, grouping(category) AS all_categories, grouping(year(order_date)) AS all_years,
         sum(sales) AS revenue, sum(profit) AS profit, count(DISTINCT order_id) AS orders
  FROM order_lines GROUP BY CUBE (region, category, year(order_date))
)
SELECT *, round(CAST(profit AS DOUBLE) / CAST(NULLIF(revenue, 0) AS DOUBLE) * 100, 1) AS profit_margin
FROM levels
