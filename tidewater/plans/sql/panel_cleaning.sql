-- One row per location and date of either panel table, names and counts repaired.
WITH d AS (
  SELECT regexp_replace(location, '^[\x09-\x0D\x20\x{85}\p{Z}]+|[\x09-\x0D\x20\x{85}\p{Z}]+$', '', 'g') AS location, date, continent,
         CASE WHEN NOT isnan(population) THEN population END AS population,
         CASE WHEN NOT isnan(total_cases) THEN total_cases END AS total_cases,
         CASE WHEN NOT isnan(new_cases) THEN new_cases END AS new_cases,
         CASE WHEN NOT isnan(new_cases_smoothed) THEN new_cases_smoothed END AS new_cases_smoothed,
         CASE WHEN NOT isnan(stringency_index) THEN stringency_index END AS stringency_index,
         TRY_CAST(NULLIF(replace(regexp_extract(total_deaths, '^\s*([+-]?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+))(?:\.0+)?\s*$', 1), ',', ''), '') AS BIGINT) AS total_deaths,
         TRY_CAST(NULLIF(replace(regexp_extract(new_deaths, '^\s*([+-]?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+))(?:\.0+)?\s*$', 1), ',', ''), '') AS BIGINT) AS new_deaths
  FROM deaths
), v AS (
  SELECT regexp_replace(location, '^[\x09-\x0D\x20\x{85}\p{Z}]+|[\x09-\x0D\x20\x{85}\p{Z}]+$', '', 'g') AS location, date, continent,
         TRY_CAST(NULLIF(replace(regexp_extract(new_vaccinations, '^\s*([+-]?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+))(?:\.0+)?\s*$', 1), ',', ''), '') AS BIGINT) AS new_vaccinations,
         TRY_CAST(NULLIF(replace(regexp_extract(total_vaccinations, '^\s*([+-]?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+))(?:\.0+)?\s*$', 1), ',', ''), '') AS BIGINT) AS total_vaccinations,
         TRY_CAST(NULLIF(replace(regexp_extract(people_vaccinated, '^\s*([+-]?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+))(?:\.0+)?\s*$', 1), ',', ''), '') AS BIGINT) AS people_vaccinated,
         TRY_CAST(NULLIF(replace(regexp_extract(new_tests, '^\s*([+-]?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+))(?:\.0+)?\s*$', 1), ',', ''), '') AS BIGINT) AS new_tests
  FROM vaccinations
), rows AS (SELECT * FROM d UNION ALL BY NAME SELECT * FROM v
), places AS (SELECT location, max(continent) AS continent, max(population) AS population FROM rows GROUP BY location)
SELECT r.location, r.date, p.continent, p.population,
       max(r.total_cases) AS total_cases,
       max(r.new_cases) AS new_cases,
       max(r.total_deaths) AS total_deaths,
       max(r.new_deaths) AS new_deaths,
       max(r.new_cases_smoothed) AS new_cases_smoothed,
       max(r.stringency_index) AS stringency_index,
       max(r.new_vaccinations) AS new_vaccinations,
       max(r.total_vaccinations) AS total_vaccinations,
       max(r.people_vaccinated) AS people_vaccinated,
       max(r.new_tests) AS new_tests
FROM rows r JOIN places p ON r.location IS NOT DISTINCT FROM p.location
GROUP BY r.location, r.date, p.continent, p.population
