-- Reference keys of the raw app tables with NULL shown as -1.
SELECT 'app_data' AS table_name, CAST(coalesce(app_id, -1) AS BIGINT) AS key FROM app_data
UNION ALL SELECT 'app_privacy_labels', coalesce(app_table_id, -1) FROM app_privacy_labels
UNION ALL SELECT 'app_genre', coalesce(app_table_id, -1) FROM app_genre
UNION ALL SELECT 'app_policy', coalesce(app_table_id, -1) FROM app_policy
