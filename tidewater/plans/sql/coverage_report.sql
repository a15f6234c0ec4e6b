-- The published coverage table: the staged rows.
WITH r AS (
  SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
         CAST(SUM(TRY_CAST(NULLIF(regexp_extract(v.new_vaccinations, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)) OVER (PARTITION BY d.location ORDER BY d.date) AS BIGINT)
           AS RollingPeopleVaccinated
  FROM deaths d JOIN vaccinations v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL
), s AS (
  SELECT continent, location, CAST(date AS TIMESTAMP) AS date,
         CAST(ROUND(population) AS DECIMAL(18,0)) AS population,
         CAST(TRY_CAST(NULLIF(regexp_extract(new_vaccinations, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS DECIMAL(18,0)) AS New_vaccination,
         CAST(RollingPeopleVaccinated AS DECIMAL(18,0)) AS RollingPeopleVaccinated
  FROM r
)
SELECT *, CAST(RollingPeopleVaccinated AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100
            AS PercentPopulationVaccinated
FROM s
