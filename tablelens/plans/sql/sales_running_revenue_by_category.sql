-- Yearly and cumulative revenue and profit per category over dated lines.
WITH g AS (
  SELECT category, CAST(year(order_date) AS INT) AS order_year,
         sum(sales) AS r, sum(profit) AS p
  FROM order_lines WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT category, order_year, CAST(r AS DOUBLE) AS revenue, CAST(p AS DOUBLE) AS profit,
       CAST(sum(r) OVER (PARTITION BY category ORDER BY order_year) AS DOUBLE) AS running_revenue,
       CAST(sum(p) OVER (PARTITION BY category ORDER BY order_year) AS DOUBLE) AS running_profit
FROM g
