-- One row per order: year of its earliest dated line and whether a return was reported.
SELECT o.order_id, CAST(year(min(o.order_date)) AS INT) AS order_year,
       CAST(max(CASE WHEN r.order_id IS NOT NULL THEN 1 ELSE 0 END) AS INT) AS returned
FROM order_lines o
LEFT JOIN (SELECT DISTINCT order_id FROM order_returns) r ON o.order_id = r.order_id
WHERE o.order_id IS NOT NULL
GROUP BY o.order_id
