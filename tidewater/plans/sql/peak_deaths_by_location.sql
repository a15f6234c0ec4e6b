-- Highest death count per country.
SELECT location, MAX(TRY_CAST(NULLIF(regexp_extract(total_deaths, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)) AS TotalDeathCount
FROM deaths WHERE continent IS NOT NULL GROUP BY location
