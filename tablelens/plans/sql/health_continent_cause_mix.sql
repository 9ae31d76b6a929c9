-- Deaths in the five cause groups per continent and year, and each group's share of them.
WITH g AS (
  SELECT c.continent_name, d.year, count(DISTINCT d.code) AS countries,
         sum(coalesce(d.acute_hepatitis, 0) + coalesce(d.cirrhosis, 0)) AS liver,
         sum(coalesce(d.cardiovascular, 0)) AS heart,
         sum(coalesce(d.lower_respiratory, 0) + coalesce(d.chronic_respiratory, 0)) AS lung,
         sum(coalesce(d.digestive, 0) + coalesce(d.diarrheal, 0)) AS git,
         sum(coalesce(d.chronic_kidney, 0)) AS kidney
  FROM annual_deaths d
  JOIN country_continents c ON d.code = c.country_code
  WHERE c.continent_name IS NOT NULL
  GROUP BY 1, 2
)
SELECT continent_name, year, CAST(countries AS BIGINT) AS countries,
       CAST(liver + heart + lung + git + kidney AS BIGINT) AS cause_deaths,
       round(CAST(liver AS DOUBLE) / NULLIF(CAST(liver + heart + lung + git + kidney AS DOUBLE), 0) * 100, 2) AS liver_share_pct,
       round(CAST(heart AS DOUBLE) / NULLIF(CAST(liver + heart + lung + git + kidney AS DOUBLE), 0) * 100, 2) AS heart_share_pct,
       round(CAST(lung AS DOUBLE) / NULLIF(CAST(liver + heart + lung + git + kidney AS DOUBLE), 0) * 100, 2) AS lung_share_pct,
       round(CAST(git AS DOUBLE) / NULLIF(CAST(liver + heart + lung + git + kidney AS DOUBLE), 0) * 100, 2) AS git_share_pct,
       round(CAST(kidney AS DOUBLE) / NULLIF(CAST(liver + heart + lung + git + kidney AS DOUBLE), 0) * 100, 2) AS kidney_share_pct
FROM g
