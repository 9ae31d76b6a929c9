-- One row per distinct row id, all columns unchanged.
SELECT DISTINCT * FROM order_lines
