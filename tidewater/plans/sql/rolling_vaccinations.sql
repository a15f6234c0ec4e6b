-- Country rows joined to vaccinations with the running total (ties share).
SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
         CAST(SUM(TRY_CAST(NULLIF(regexp_extract(v.new_vaccinations, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)) OVER (PARTITION BY d.location ORDER BY d.date) AS BIGINT)
           AS RollingPeopleVaccinated
  FROM deaths d JOIN vaccinations v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL
