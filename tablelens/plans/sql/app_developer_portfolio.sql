-- Per developer over the cleaned tables: listings, ratings, paid share and privacy-friendly share of labelled listings.
WITH a AS (
  SELECT id, developer, CAST(coalesce(price, 0) AS DECIMAL(10,2)) AS price, user_rating_value
  FROM app_data
  WHERE id IS NULL OR id IN (SELECT id FROM app_data GROUP BY id HAVING count(*) = 1)
), s AS (
  SELECT * FROM app_privacy_labels
  WHERE app_table_id IS NULL
     OR app_table_id IN (SELECT app_table_id FROM app_privacy_labels GROUP BY 1 HAVING count(*) = 1)
)
SELECT a.developer, CAST(count(*) AS BIGINT) AS apps,
       CAST(count(a.user_rating_value) AS BIGINT) AS rated_apps,
       avg(a.user_rating_value) AS avg_rating,
       CAST(count(*) FILTER (WHERE a.price > 0) AS DOUBLE) / count(*) AS paid_share,
       CAST(count(s.app_table_id) AS BIGINT) AS labelled_apps,
       CAST(count(*) FILTER (WHERE s.privacy_type_track = 0 AND s.privacy_type_linked = 0) AS DOUBLE)
         / NULLIF(count(s.app_table_id), 0) AS friendly_share
FROM a LEFT JOIN s ON a.id = s.app_table_id
GROUP BY a.developer
