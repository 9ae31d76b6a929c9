-- Distinct categories, segments, sub-categories, states and countries, bad row excluded.
SELECT CAST(count(DISTINCT category) AS BIGINT) AS no_of_category,
       CAST(count(DISTINCT segment) AS BIGINT) AS no_of_segment,
       CAST(count(DISTINCT sub_category) AS BIGINT) AS no_of_subcategory,
       CAST(count(DISTINCT state) AS BIGINT) AS no_of_states,
       CAST(count(DISTINCT country) AS BIGINT) AS no_of_countries
FROM order_lines
WHERE row_id <> 3407
