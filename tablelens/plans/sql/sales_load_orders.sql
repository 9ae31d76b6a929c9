-- The order lines as stored: every row, repeats included, all columns unchanged.
SELECT * FROM order_lines
