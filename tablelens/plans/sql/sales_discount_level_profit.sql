-- Lines, revenue, profit, margin and loss-making lines per sub-category and discount level.
SELECT sub_category, discount, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(sales) AS DOUBLE) AS revenue, CAST(sum(profit) AS DOUBLE) AS profit,
       round(CAST(sum(profit) AS DOUBLE) / CAST(NULLIF(sum(sales), 0) AS DOUBLE) * 100, 1) AS profit_margin,
       CAST(count(*) FILTER (WHERE profit < 0) AS BIGINT) AS loss_lines
FROM order_lines GROUP BY 1, 2
