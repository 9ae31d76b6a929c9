-- Profit and margin of each category and sub-category, dense-ranked by unrounded margin.
WITH g AS (
  SELECT category, sub_category, sum(profit) AS p, sum(sales) AS s
  FROM order_lines GROUP BY 1, 2
)
SELECT CAST(round(p, 0) AS DOUBLE) AS profit, sub_category, category,
       round(CAST(p AS DOUBLE) / CAST(NULLIF(s, 0) AS DOUBLE) * 100, 1) AS profit_margin,
       CAST(dense_rank() OVER (ORDER BY round(CAST(p AS DOUBLE) / CAST(NULLIF(s, 0) AS DOUBLE), 13) DESC NULLS LAST) AS INT) AS margin_rank
FROM g
