-- Per customer over distinct lines: orders, lines, quantity, revenue, profit, first and last order.
WITH d AS (SELECT DISTINCT * FROM order_lines)
SELECT customer_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(sales) AS DECIMAL(28,4)) AS revenue, CAST(sum(profit) AS DECIMAL(28,4)) AS profit,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM d GROUP BY customer_id
