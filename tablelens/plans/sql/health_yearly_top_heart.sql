-- The five countries with the highest heart-disease death rate in each year.
WITH pts AS (
  SELECT d.year, d.entity, d.cardiovascular,
         CAST(d.cardiovascular AS DOUBLE) / CAST(p.population AS DOUBLE) * 100 AS heart_pct
  FROM annual_deaths d JOIN world_population p ON d.code = p.code AND d.year = p.year
  WHERE d.cardiovascular IS NOT NULL AND p.population > 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY heart_pct DESC, entity, cardiovascular) AS position
  FROM pts
)
SELECT year, CAST(position AS INT) AS position, entity AS country, heart_pct FROM r WHERE position <= 5
