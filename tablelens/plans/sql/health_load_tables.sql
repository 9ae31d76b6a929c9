-- Row counts of the four health tables as stored.
SELECT 'annual_deaths' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM annual_deaths
UNION ALL SELECT 'world_population', count(*) FROM world_population
UNION ALL SELECT 'country_continents', count(*) FROM country_continents
UNION ALL SELECT 'medical_doctors', count(*) FROM medical_doctors
