-- Cumulative heart-disease deaths per country over the years, rows sharing a year share a total.
SELECT d.entity AS country, c.continent_name AS continent, d.year, p.population,
       d.cardiovascular AS heart_disease_deaths,
       CAST(sum(d.cardiovascular) OVER (PARTITION BY d.entity ORDER BY d.year
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_heart_disease_deaths
FROM annual_deaths d
JOIN country_continents c ON d.code = c.country_code
JOIN world_population p ON d.code = p.code AND d.year = p.year
WHERE c.continent_name IS NOT NULL
