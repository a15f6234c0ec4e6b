-- Each country's latest total on every date of its continent, added up.
WITH coverage AS (
WITH r AS (
  SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
         CAST(SUM(TRY_CAST(NULLIF(regexp_extract(v.new_vaccinations, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)) OVER (PARTITION BY d.location ORDER BY d.date) AS BIGINT)
           AS RollingPeopleVaccinated
  FROM deaths d JOIN vaccinations v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL
)
SELECT continent, location, date, population, new_vaccinations AS New_vaccination,
       RollingPeopleVaccinated,
       CAST(RollingPeopleVaccinated AS DOUBLE) / NULLIF(population, 0) * 100
         AS PercentPopulationVaccinated
FROM r
), totals AS (
  SELECT location, date, MAX(RollingPeopleVaccinated) AS total FROM coverage GROUP BY ALL
), countries AS (
  SELECT location, arg_max(continent, date) AS continent, arg_max(population, date) FILTER (WHERE population IS NOT NULL) AS population
  FROM deaths WHERE continent IS NOT NULL GROUP BY location HAVING COUNT(population) > 0
), dates AS (
  SELECT DISTINCT continent, date FROM totals JOIN countries USING (location)
), spread AS (
  SELECT c.continent, d.date, c.location, c.population FROM dates d JOIN countries c ON c.continent = d.continent
), latest AS (
  SELECT s.*, t.total FROM spread s ASOF LEFT JOIN (SELECT * FROM totals WHERE total IS NOT NULL) t
    ON s.location = t.location AND s.date >= t.date
)
SELECT continent, date, SUM(population) AS population, CAST(SUM(total) AS BIGINT) AS RollingPeopleVaccinated,
       CAST(SUM(total) AS DOUBLE) / NULLIF(SUM(population), 0) * 100 AS PercentPopulationVaccinated
FROM latest GROUP BY continent, date
