-- App listings with upper-cased country codes.
SELECT id, app_id, title, developer, price, upper(country_code) AS country_code,
       has_in_app_purchases, user_rating_value, user_rating_count
FROM app_data
