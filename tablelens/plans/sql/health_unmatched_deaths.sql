-- Death records with no population row for their code and year.
SELECT DISTINCT entity, code, year FROM annual_deaths d
WHERE NOT EXISTS (SELECT 1 FROM world_population p WHERE p.code = d.code AND p.year = d.year)
