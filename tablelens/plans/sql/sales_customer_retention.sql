-- Per first-order-year cohort and later year: customers who ordered, and their share of the cohort.
WITH active AS (
  SELECT DISTINCT customer_id, CAST(year(order_date) AS INT) AS order_year
  FROM order_lines
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_date <> DATE '1900-01-01'
), first AS (
  SELECT customer_id, min(order_year) AS cohort_year FROM active GROUP BY 1
), per AS (
  SELECT f.cohort_year, a.order_year, count(*) AS active_customers
  FROM active a JOIN first f USING (customer_id)
  GROUP BY 1, 2
)
SELECT cohort_year, order_year, order_year - cohort_year AS years_since_first,
       CAST(max(CASE WHEN order_year = cohort_year THEN active_customers END) OVER (PARTITION BY cohort_year) AS BIGINT) AS cohort_customers,
       CAST(active_customers AS BIGINT) AS active_customers,
       round(CAST(active_customers AS DOUBLE)
             / CAST(max(CASE WHEN order_year = cohort_year THEN active_customers END) OVER (PARTITION BY cohort_year) AS DOUBLE) * 100, 2) AS retention_pct
FROM per
