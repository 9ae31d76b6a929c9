-- Specialists per 10,000 people per continent and reported year.
SELECT c.continent_name, md.period, CAST(count(DISTINCT md.loc_code) AS BIGINT) AS countries,
       sum(md.fact_value) AS doctors, CAST(sum(p.population) AS BIGINT) AS population,
       round(sum(md.fact_value) / NULLIF(CAST(sum(p.population) AS DOUBLE), 0) * 10000, 2) AS doctors_per_10000
FROM medical_doctors md
JOIN world_population p ON md.loc_code = p.code AND md.period = p.year
JOIN country_continents c ON md.loc_code = c.country_code
WHERE md.indicator = 'Specialist medical practitioners (number)' AND md.fact_value IS NOT NULL
  AND c.continent_name IS NOT NULL
GROUP BY 1, 2
