-- Order lines with one spelling per place, segment, ship mode and category.
WITH s AS (
  SELECT name, lower(value) AS same, value, count(*) AS n
  FROM (SELECT name, trim(value, E' \t\n\r') AS value FROM (
    UNPIVOT (SELECT country, state, region, segment, ship_mode, category, sub_category FROM order_lines)
    ON COLUMNS(*) INTO NAME name VALUE value)) GROUP BY ALL
), u AS (SELECT name, same, value FROM s QUALIFY row_number() OVER (PARTITION BY name, same ORDER BY n DESC, value) = 1),
m AS (SELECT map_from_entries(list((name || ':' || same, value))) AS m FROM u)
SELECT row_id, order_id, order_date, m['ship_mode:' || lower(trim(ship_mode, E' \t\n\r'))], customer_id,
       m['segment:' || lower(trim(segment, E' \t\n\r'))], m['country:' || lower(trim(country, E' \t\n\r'))],
       m['state:' || lower(trim(state, E' \t\n\r'))], m['region:' || lower(trim(region, E' \t\n\r'))], product_id,
       m['category:' || lower(trim(category, E' \t\n\r'))], m['sub_category:' || lower(trim(sub_category, E' \t\n\r'))],
       product_name, sales, quantity, discount, profit, loaded_at
FROM order_lines, m
