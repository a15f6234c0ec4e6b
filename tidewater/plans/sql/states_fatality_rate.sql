-- Death share of cases for locations containing 'states' in any case.
SELECT location, date, total_cases, TRY_CAST(NULLIF(regexp_extract(total_deaths, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS total_deaths,
       CAST(TRY_CAST(NULLIF(regexp_extract(total_deaths, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS DOUBLE) / NULLIF(total_cases, 0) * 100 AS DeathPercentage
FROM deaths WHERE location ILIKE '%states%'
