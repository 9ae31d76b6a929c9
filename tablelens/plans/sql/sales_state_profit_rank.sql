-- Revenue, profit and margin per region and state, ranked within the region.
WITH g AS (
  SELECT region, state, sum(sales) AS s, sum(profit) AS p
  FROM order_lines GROUP BY 1, 2
)
SELECT region, state, CAST(s AS DOUBLE) AS revenue, CAST(p AS DOUBLE) AS profit,
       round(CAST(p AS DOUBLE) / CAST(NULLIF(s, 0) AS DOUBLE) * 100, 1) AS profit_margin,
       CAST(dense_rank() OVER (PARTITION BY region
            ORDER BY round(CAST(p AS DOUBLE) / CAST(NULLIF(s, 0) AS DOUBLE), 13) DESC NULLS LAST) AS INT) AS region_rank
FROM g
