-- Customers holding at least one percent of distinct lines, with line and revenue shares.
WITH d AS (SELECT DISTINCT * FROM order_lines),
t AS (SELECT count(*) AS n, sum(sales) AS s FROM d)
SELECT customer_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) AS DOUBLE) / CAST(max(t.n) AS DOUBLE) AS line_share,
       CAST(sum(sales) AS DOUBLE) AS revenue,
       CAST(sum(sales) AS DOUBLE) / CAST(NULLIF(max(t.s), 0) AS DOUBLE) AS revenue_share
FROM d, t
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING CAST(count(*) AS DOUBLE) / CAST(max(t.n) AS DOUBLE) >= 0.01
