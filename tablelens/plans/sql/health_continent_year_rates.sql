-- Heart-disease deaths, population and death rate per continent and year.
SELECT c.continent_name, d.year, CAST(count(DISTINCT d.code) AS BIGINT) AS countries,
       CAST(sum(p.population) AS BIGINT) AS population,
       CAST(sum(d.cardiovascular) AS BIGINT) AS heart_deaths,
       round(CAST(sum(d.cardiovascular) AS DOUBLE) / NULLIF(CAST(sum(p.population) AS DOUBLE), 0) * 100, 3) AS heart_pct
FROM annual_deaths d
JOIN world_population p ON d.code = p.code AND d.year = p.year
JOIN country_continents c ON d.code = c.country_code
WHERE c.continent_name IS NOT NULL
GROUP BY 1, 2
