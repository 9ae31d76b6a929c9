-- Mean app rating per genre and quarter, and that of apps rated in both quarters.
WITH r AS (
  SELECT app_table_id, CAST(date_trunc('quarter', scraped_on) AS DATE) AS q, user_rating_value AS v
  FROM app_ratings WHERE app_table_id IS NOT NULL AND scraped_on IS NOT NULL AND user_rating_value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY app_table_id, date_trunc('quarter', scraped_on)
    ORDER BY scraped_on DESC, user_rating_count DESC NULLS LAST, user_rating_value DESC) = 1
), g AS (SELECT app_table_id, any_value(genre_code) AS genre_code FROM app_genre WHERE app_table_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
SELECT g.genre_code, n.q, count(*), avg(n.v), count(b.v), avg(b.v), avg(n.v) FILTER (WHERE b.v IS NOT NULL)
FROM r n JOIN g USING (app_table_id) LEFT JOIN r b ON b.app_table_id = n.app_table_id AND b.q = n.q - INTERVAL 3 MONTH
GROUP BY 1, 2
