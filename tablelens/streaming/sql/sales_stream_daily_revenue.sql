-- Lines, orders, revenue and profit per order date and region over distinct lines.
WITH d AS (SELECT DISTINCT * FROM order_lines)
SELECT order_date, region, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(sales) AS DECIMAL(28,4)) AS revenue, CAST(sum(profit) AS DECIMAL(28,4)) AS profit
FROM d GROUP BY 1, 2
