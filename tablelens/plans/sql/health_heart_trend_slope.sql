-- Least-squares slope of the heart-disease death rate on year, per country code.
WITH pts AS (
  SELECT d.code, d.year, CAST(d.cardiovascular AS DOUBLE) / CAST(p.population AS DOUBLE) * 100 AS y
  FROM annual_deaths d JOIN world_population p ON d.code = p.code AND d.year = p.year
  WHERE d.cardiovascular IS NOT NULL AND p.population > 0
)
SELECT code, CAST(count(*) AS BIGINT) AS points, regr_slope(y, CAST(year AS DOUBLE)) AS slope
FROM pts GROUP BY code HAVING count(DISTINCT year) >= 2
