-- Days from order to last parcel per ship mode and order year.
WITH o AS (
  SELECT order_id, min(order_date) FILTER (WHERE order_date <> DATE '1900-01-01') AS ordered
  FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id
), s AS (SELECT order_id, max(ship_date) AS shipped FROM order_shipments GROUP BY order_id),
d AS (
  SELECT m.ship_mode, year(ordered) AS order_year, shipped, shipped - ordered AS days
  FROM (SELECT DISTINCT order_id, ship_mode FROM order_lines WHERE order_id IS NOT NULL) m
  JOIN o USING (order_id) LEFT JOIN s USING (order_id)
)
SELECT ship_mode, order_year, count(*), count(*) FILTER (WHERE shipped IS NULL), count(*) FILTER (WHERE days < 0),
       avg(days) FILTER (WHERE days >= 0), quantile_disc(days, 0.5) FILTER (WHERE days >= 0),
       quantile_disc(days, 0.95) FILTER (WHERE days >= 0)
FROM d GROUP BY ship_mode, order_year
