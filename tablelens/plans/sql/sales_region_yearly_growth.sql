-- Revenue, orders and profit per region and year with growth against the region's previous year.
WITH g AS (
  SELECT region, CAST(year(order_date) AS INT) AS order_year,
         sum(sales) AS s, sum(profit) AS p, count(DISTINCT order_id) AS n
  FROM order_lines WHERE row_id <> 3407
  GROUP BY 1, 2
), w AS (
  SELECT *, lag(s) OVER (PARTITION BY region ORDER BY order_year NULLS FIRST) AS ps,
            lag(p) OVER (PARTITION BY region ORDER BY order_year NULLS FIRST) AS pp
  FROM g
)
SELECT region, order_year,
       CAST(round(s, 0) AS DOUBLE) AS revenue,
       CAST(n AS BIGINT) AS orders,
       CAST(round(p, 0) AS DOUBLE) AS profit,
       round(CAST(s - ps AS DOUBLE) / CAST(NULLIF(ps, 0) AS DOUBLE) * 100, 2) AS revenue_growth_percentage,
       round(CAST(p - pp AS DOUBLE) / CAST(NULLIF(pp, 0) AS DOUBLE) * 100, 2) AS profit_growth_percentage
FROM w
