-- Per location and population: largest death count and infected share.
SELECT location, population, MAX(TRY_CAST(NULLIF(regexp_extract(total_deaths, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)) AS HighestInfectionCount,
       MAX(total_cases / NULLIF(population, 0) * 100) AS PercentPopulationInfected
FROM deaths GROUP BY location, population
