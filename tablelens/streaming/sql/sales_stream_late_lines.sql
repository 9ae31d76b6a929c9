-- Lines loaded more than 30 days after their order date, once per row id.
SELECT DISTINCT row_id, order_id, order_date, loaded_at,
       CAST(date_diff('day', order_date, CAST(loaded_at AS DATE)) AS INT) AS delay_days
FROM order_lines
WHERE date_diff('day', order_date, CAST(loaded_at AS DATE)) > 30
