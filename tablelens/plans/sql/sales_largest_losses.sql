-- The fifteen year and sub-category groups with the lowest total profit.
SELECT CAST(year(order_date) AS INT) AS order_year, CAST(sum(profit) AS DOUBLE) AS profit,
       sub_category, category
FROM order_lines
GROUP BY year(order_date), sub_category, category
ORDER BY sum(profit) ASC NULLS FIRST, 1 NULLS FIRST, category NULLS FIRST, sub_category NULLS FIRST
LIMIT 15
