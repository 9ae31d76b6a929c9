-- Lines, orders, revenue, profit, margin and mean discount per ship mode and segment, each row id once.
WITH lines AS (
  SELECT row_id, any_value(ship_mode) AS ship_mode, any_value(segment) AS segment,
         any_value(order_id) AS order_id, any_value(sales) AS sales,
         any_value(profit) AS profit, any_value(discount) AS discount
  FROM order_lines GROUP BY row_id
)
SELECT ship_mode, segment, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(round(sum(sales), 2) AS DOUBLE) AS revenue,
       CAST(round(sum(profit), 2) AS DOUBLE) AS profit,
       round(CAST(sum(profit) AS DOUBLE) / NULLIF(CAST(sum(sales) AS DOUBLE), 0) * 100, 1) AS profit_margin,
       round(CAST(avg(discount) AS DOUBLE) * 100, 1) AS average_discount
FROM lines GROUP BY 1, 2
