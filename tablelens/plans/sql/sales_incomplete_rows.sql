-- Every line missing a required field, with its row id and those fields.
SELECT row_id, order_date, order_id, segment, customer_id, state, country, product_id
FROM order_lines
WHERE order_date IS NULL OR order_id IS NULL OR segment IS NULL OR customer_id IS NULL
   OR state IS NULL OR country IS NULL OR product_id IS NULL
