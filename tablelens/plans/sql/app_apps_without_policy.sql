-- Apps with an id but no usable (non-blank) policy link.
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
SELECT id, app_id, title FROM a
WHERE id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.app_table_id = a.id AND trim(p.privacy_policy_url) <> '')
