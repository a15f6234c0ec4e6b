-- Location-date keys on several rows of either panel table.
WITH d AS (SELECT *, COUNT(*) AS n FROM deaths GROUP BY ALL),
     v AS (SELECT *, COUNT(*) AS n FROM vaccinations GROUP BY ALL)
SELECT 'deaths' AS table_name, location, date, CAST(SUM(n) AS BIGINT) AS row_count,
       COUNT(*) AS distinct_rows
FROM d GROUP BY location, date HAVING SUM(n) > 1
UNION ALL
SELECT 'vaccinations', location, date, CAST(SUM(n) AS BIGINT), COUNT(*)
FROM v GROUP BY location, date HAVING SUM(n) > 1
