-- Per continent, the worst single country's death count.
SELECT continent, MAX(TRY_CAST(NULLIF(regexp_extract(total_deaths, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)) AS TotalDeathCount
FROM deaths WHERE continent IS NOT NULL GROUP BY continent
