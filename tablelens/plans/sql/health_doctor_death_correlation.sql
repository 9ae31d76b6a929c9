-- Per doctor indicator, correlation across country-years of doctors per 10,000 people with each cause-group death rate.
WITH reported AS (
  SELECT d.code, d.year, m.indicator,
         CAST(m.fact_value AS DOUBLE) / CAST(p.population AS DOUBLE) * 10000 AS density,
         CAST(d.acute_hepatitis + d.cirrhosis AS DOUBLE) / CAST(p.population AS DOUBLE) * 100 AS liver,
         CAST(d.cardiovascular AS DOUBLE) / CAST(p.population AS DOUBLE) * 100 AS heart,
         CAST(d.lower_respiratory + d.chronic_respiratory AS DOUBLE) / CAST(p.population AS DOUBLE) * 100 AS lung,
         CAST(d.digestive + d.diarrheal AS DOUBLE) / CAST(p.population AS DOUBLE) * 100 AS git,
         CAST(d.chronic_kidney AS DOUBLE) / CAST(p.population AS DOUBLE) * 100 AS kidney
  FROM annual_deaths d
  JOIN world_population p ON d.code = p.code AND d.year = p.year
  JOIN medical_doctors m ON d.code = m.loc_code AND d.year = m.period
  WHERE p.population > 0 AND m.fact_value IS NOT NULL
), points AS (
  SELECT code, year, indicator, avg(density) AS density, avg(liver) AS liver, avg(heart) AS heart,
         avg(lung) AS lung, avg(git) AS git, avg(kidney) AS kidney
  FROM reported GROUP BY code, year, indicator
), c AS (
  SELECT indicator, count(*) AS points,
         corr(density, liver) AS liver, corr(density, heart) AS heart, corr(density, lung) AS lung,
         corr(density, git) AS git, corr(density, kidney) AS kidney
  FROM points GROUP BY indicator
)
SELECT indicator, CAST(points AS BIGINT) AS points,
       round(CASE WHEN isnan(liver) THEN NULL ELSE liver END, 4) AS liver_correlation,
       round(CASE WHEN isnan(heart) THEN NULL ELSE heart END, 4) AS heart_correlation,
       round(CASE WHEN isnan(lung) THEN NULL ELSE lung END, 4) AS lung_correlation,
       round(CASE WHEN isnan(git) THEN NULL ELSE git END, 4) AS git_correlation,
       round(CASE WHEN isnan(kidney) THEN NULL ELSE kidney END, 4) AS kidney_correlation
FROM c
