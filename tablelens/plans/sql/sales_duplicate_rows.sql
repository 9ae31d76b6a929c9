-- Second and later lines sharing a concatenated content fingerprint, by row id.
WITH fp AS (
  SELECT concat_ws('', order_id, customer_id, product_id, sub_category, segment,
                   CAST(sales AS VARCHAR), CAST(quantity AS VARCHAR)) AS unique_id,
         row_id
  FROM order_lines
), numbered AS (
  SELECT unique_id, row_id,
         CAST(row_number() OVER (PARTITION BY unique_id ORDER BY row_id) AS INT) AS row_rank
  FROM fp
)
SELECT unique_id, row_id, row_rank FROM numbered WHERE row_rank > 1
