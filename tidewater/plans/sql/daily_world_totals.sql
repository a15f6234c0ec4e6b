-- Per date: case and death sums over country rows and their ratio.
SELECT date, SUM(new_cases) AS TotalCasesWorldwide,
       CAST(SUM(TRY_CAST(NULLIF(regexp_extract(new_deaths, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)) AS BIGINT) AS NewDeathsWorldwide,
       CAST(SUM(TRY_CAST(NULLIF(regexp_extract(new_deaths, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)) AS DOUBLE) / NULLIF(SUM(new_cases), 0) * 100 AS DeathPercentage
FROM deaths WHERE continent IS NOT NULL GROUP BY date
