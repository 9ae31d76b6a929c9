-- Pairs of sub-categories that share more orders than chance would have it.
WITH b AS (SELECT DISTINCT order_id, sub_category AS s FROM order_lines WHERE order_id IS NOT NULL AND sub_category IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS total FROM b),
x AS (SELECT s, count(*) AS n FROM b GROUP BY s),
p AS (SELECT a.s AS a, c.s AS b, count(*) AS n FROM b a JOIN b c ON a.order_id = c.order_id AND a.s < c.s GROUP BY ALL)
SELECT p.a, p.b, p.n, p.n / total, CAST(p.n * total AS DOUBLE) / (xa.n * xb.n)
FROM p, n, x xa, x xb WHERE xa.s = p.a AND xb.s = p.b AND p.n * total > xa.n * xb.n
