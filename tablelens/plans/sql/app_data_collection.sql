-- The twenty genres whose labelled apps collect the most data.
WITH a AS (
  SELECT id, app_id, title, developer, CAST(coalesce(price, 0) AS DECIMAL(10,2)) AS price,
         upper(country_code) AS country_code, has_in_app_purchases, user_rating_value,
         user_rating_count
  FROM app_data
  WHERE id IS NULL OR id IN (SELECT id FROM app_data GROUP BY id HAVING count(*) = 1)
), s AS (
  SELECT * FROM app_privacy_labels
  WHERE app_table_id IS NULL
     OR app_table_id IN (SELECT app_table_id FROM app_privacy_labels GROUP BY 1 HAVING count(*) = 1)
), g AS (
  SELECT * FROM app_genre
  WHERE app_table_id IS NULL
     OR app_table_id IN (SELECT app_table_id FROM app_genre GROUP BY 1 HAVING count(*) = 1)
), p AS (
  SELECT * FROM app_policy
  WHERE app_table_id IS NULL
     OR app_table_id IN (SELECT app_table_id FROM app_policy GROUP BY 1 HAVING count(*) = 1)
)
SELECT g.genre_code, CAST(sum(s.privacy_type_track + s.privacy_type_linked) AS BIGINT) AS data_collected,
       avg(a.user_rating_value) AS avg_rating
FROM a JOIN g ON a.id = g.app_table_id JOIN s ON a.id = s.app_table_id
GROUP BY g.genre_code
ORDER BY data_collected DESC NULLS LAST, genre_code NULLS FIRST
LIMIT 20
