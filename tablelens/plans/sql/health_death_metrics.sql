-- Doctor density and cause-group death rates per country, census year and indicator.
WITH m AS (
  SELECT d.entity AS country, c.continent_name AS continent, p.population, d.year,
         md.indicator AS doctor_type, md.fact_value AS doctor_count,
         round(md.fact_value / NULLIF(p.population, 0) * 10000, 2) AS doctors_per_10000,
         round(CAST(d.acute_hepatitis + d.cirrhosis AS DOUBLE) / NULLIF(p.population, 0) * 100, 3) AS liver_related_deaths_pct,
         round(CAST(d.cardiovascular AS DOUBLE) / NULLIF(p.population, 0) * 100, 3) AS heart_related_deaths_pct,
         round(CAST(d.lower_respiratory + d.chronic_respiratory AS DOUBLE) / NULLIF(p.population, 0) * 100, 3) AS lung_related_deaths_pct,
         round(CAST(d.digestive + d.diarrheal AS DOUBLE) / NULLIF(p.population, 0) * 100, 3) AS git_related_deaths_pct,
         round(CAST(d.chronic_kidney AS DOUBLE) / NULLIF(p.population, 0) * 100, 3) AS kidney_related_deaths_pct
  FROM annual_deaths d
  JOIN world_population p ON d.code = p.code AND d.year = p.year
  JOIN country_continents c ON d.code = c.country_code
  JOIN medical_doctors md ON d.code = md.loc_code AND d.year = md.period
  WHERE d.year IN (1990, 2000, 2010, 2019)
)
SELECT * FROM m
