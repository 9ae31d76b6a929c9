-- Second and later lines equal in the fingerprint fields themselves, NULL equal to NULL.
WITH numbered AS (
  SELECT order_id, customer_id, product_id, sub_category, segment, sales, quantity, row_id,
         CAST(row_number() OVER (PARTITION BY order_id, customer_id, product_id, sub_category,
                                 segment, sales, quantity ORDER BY row_id) AS INT) AS row_rank
  FROM order_lines
)
SELECT * FROM numbered WHERE row_rank > 1
