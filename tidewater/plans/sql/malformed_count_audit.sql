-- NULL, readable and unreadable values per text-count column.
SELECT 'deaths' AS table_name, 'total_deaths' AS column_name,
       COUNT(*) FILTER (WHERE total_deaths IS NULL) AS null_values,
       COUNT(*) FILTER (WHERE TRY_CAST(NULLIF(regexp_extract(total_deaths, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NOT NULL) AS readable_values,
       COUNT(*) FILTER (WHERE total_deaths IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(total_deaths, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL) AS unreadable_values,
       MIN(CASE WHEN total_deaths IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(total_deaths, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL THEN total_deaths END) AS example
FROM deaths
UNION ALL
SELECT 'deaths' AS table_name, 'new_deaths' AS column_name,
       COUNT(*) FILTER (WHERE new_deaths IS NULL) AS null_values,
       COUNT(*) FILTER (WHERE TRY_CAST(NULLIF(regexp_extract(new_deaths, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NOT NULL) AS readable_values,
       COUNT(*) FILTER (WHERE new_deaths IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(new_deaths, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL) AS unreadable_values,
       MIN(CASE WHEN new_deaths IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(new_deaths, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL THEN new_deaths END) AS example
FROM deaths
UNION ALL
SELECT 'vaccinations' AS table_name, 'new_vaccinations' AS column_name,
       COUNT(*) FILTER (WHERE new_vaccinations IS NULL) AS null_values,
       COUNT(*) FILTER (WHERE TRY_CAST(NULLIF(regexp_extract(new_vaccinations, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NOT NULL) AS readable_values,
       COUNT(*) FILTER (WHERE new_vaccinations IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(new_vaccinations, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL) AS unreadable_values,
       MIN(CASE WHEN new_vaccinations IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(new_vaccinations, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL THEN new_vaccinations END) AS example
FROM vaccinations
UNION ALL
SELECT 'vaccinations' AS table_name, 'total_vaccinations' AS column_name,
       COUNT(*) FILTER (WHERE total_vaccinations IS NULL) AS null_values,
       COUNT(*) FILTER (WHERE TRY_CAST(NULLIF(regexp_extract(total_vaccinations, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NOT NULL) AS readable_values,
       COUNT(*) FILTER (WHERE total_vaccinations IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(total_vaccinations, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL) AS unreadable_values,
       MIN(CASE WHEN total_vaccinations IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(total_vaccinations, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL THEN total_vaccinations END) AS example
FROM vaccinations
UNION ALL
SELECT 'vaccinations' AS table_name, 'people_vaccinated' AS column_name,
       COUNT(*) FILTER (WHERE people_vaccinated IS NULL) AS null_values,
       COUNT(*) FILTER (WHERE TRY_CAST(NULLIF(regexp_extract(people_vaccinated, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NOT NULL) AS readable_values,
       COUNT(*) FILTER (WHERE people_vaccinated IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(people_vaccinated, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL) AS unreadable_values,
       MIN(CASE WHEN people_vaccinated IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(people_vaccinated, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL THEN people_vaccinated END) AS example
FROM vaccinations
UNION ALL
SELECT 'vaccinations' AS table_name, 'new_tests' AS column_name,
       COUNT(*) FILTER (WHERE new_tests IS NULL) AS null_values,
       COUNT(*) FILTER (WHERE TRY_CAST(NULLIF(regexp_extract(new_tests, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NOT NULL) AS readable_values,
       COUNT(*) FILTER (WHERE new_tests IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(new_tests, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL) AS unreadable_values,
       MIN(CASE WHEN new_tests IS NOT NULL AND TRY_CAST(NULLIF(regexp_extract(new_tests, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) IS NULL THEN new_tests END) AS example
FROM vaccinations
