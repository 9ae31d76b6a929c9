-- A region's margin in a sub-category beside what its discounts alone would give.
WITH r AS (
  SELECT region, sub_category, discount, coalesce(sum(sales), 0) AS s, coalesce(sum(profit), 0) AS p
  FROM order_lines GROUP BY ALL
), l AS (
  SELECT sub_category, discount, CASE WHEN sum(s) = 0 THEN 0 ELSE CAST(sum(p) AS DOUBLE) / CAST(sum(s) AS DOUBLE) END AS m
  FROM r GROUP BY ALL
), w AS (SELECT sub_category, CAST(sum(p) AS DOUBLE) / nullif(CAST(sum(s) AS DOUBLE), 0) * 100 AS m FROM r GROUP BY ALL)
SELECT r.region, r.sub_category, sum(s), CAST(sum(p) AS DOUBLE) / nullif(CAST(sum(s) AS DOUBLE), 0) * 100,
       sum(CAST(s AS DOUBLE) * l.m) / nullif(CAST(sum(s) AS DOUBLE), 0) * 100, any_value(w.m)
FROM r JOIN l ON r.sub_category IS NOT DISTINCT FROM l.sub_category AND r.discount IS NOT DISTINCT FROM l.discount
JOIN w ON r.sub_category IS NOT DISTINCT FROM w.sub_category
GROUP BY r.region, r.sub_category
