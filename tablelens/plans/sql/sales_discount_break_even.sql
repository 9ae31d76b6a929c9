-- Per sub-category: the lowest discount level whose lines lose money, and the revenue sold at or beyond it.
WITH lines AS (
  SELECT DISTINCT row_id, sub_category, discount, sales, profit FROM order_lines
  WHERE sub_category IS NOT NULL AND discount IS NOT NULL
), levels AS (
  SELECT sub_category, discount, sum(sales) AS s, sum(profit) AS p,
         CAST(sum(profit) AS DOUBLE) / NULLIF(CAST(sum(sales) AS DOUBLE), 0) * 100 AS margin
  FROM lines GROUP BY 1, 2
), marked AS (
  SELECT *, min(CASE WHEN margin < 0 THEN discount END) OVER (PARTITION BY sub_category) AS be
  FROM levels
)
SELECT sub_category, CAST(count(*) AS BIGINT) AS discount_levels,
       round(max(CASE WHEN discount = 0 THEN margin END), 1) AS margin_without_discount,
       CAST(min(be) AS DOUBLE) AS break_even_discount,
       round(CAST(sum(CASE WHEN discount >= be THEN s END) AS DOUBLE) / NULLIF(CAST(sum(s) AS DOUBLE), 0) * 100, 1) AS revenue_share_beyond
FROM marked GROUP BY sub_category
