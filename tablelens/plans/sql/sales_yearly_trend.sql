-- Yearly revenue, orders and profit with growth against the previous year present.
WITH g AS (
  SELECT CAST(year(order_date) AS INT) AS order_year,
         sum(sales) AS s, sum(quantity) AS q, sum(profit) AS p,
         count(DISTINCT order_id) AS n
  FROM order_lines WHERE row_id <> 3407
  GROUP BY 1
), w AS (
  SELECT *, lag(s) OVER (ORDER BY order_year NULLS FIRST) AS ps,
            lag(q) OVER (ORDER BY order_year NULLS FIRST) AS pq,
            lag(p) OVER (ORDER BY order_year NULLS FIRST) AS pp
  FROM g
)
SELECT order_year,
       CAST(round(s, 0) AS DOUBLE) AS revenue,
       CAST(n AS BIGINT) AS no_of_orders,
       CAST(round(p, 0) AS DOUBLE) AS profit,
       round(CAST(s - ps AS DOUBLE) / CAST(NULLIF(ps, 0) AS DOUBLE) * 100, 2) AS revenue_growth_percentage,
       round(CAST(q - pq AS DOUBLE) / CAST(NULLIF(pq, 0) AS DOUBLE) * 100, 2) AS volume_growth_percentage,
       round(CAST(p - pp AS DOUBLE) / CAST(NULLIF(pp, 0) AS DOUBLE) * 100, 2) AS profit_growth_percentage
FROM w
