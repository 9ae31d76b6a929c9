-- App listings with a missing price set to zero.
SELECT id, app_id, title, developer, CAST(coalesce(price, 0) AS DECIMAL(10,2)) AS price,
       country_code, has_in_app_purchases, user_rating_value, user_rating_count
FROM app_data
