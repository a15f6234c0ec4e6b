-- Country days by the latest coverage known on the day.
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
), known AS (
  SELECT location, date, MAX(PercentPopulationVaccinated) AS pct FROM coverage
  WHERE PercentPopulationVaccinated IS NOT NULL GROUP BY ALL
), days AS (
  SELECT d.new_cases, TRY_CAST(NULLIF(regexp_extract(d.new_deaths, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS new_deaths,
         CAST(FLOOR(k.pct / 10) * 10 AS INTEGER) AS coverage_band
  FROM (SELECT * FROM deaths WHERE continent IS NOT NULL) d ASOF LEFT JOIN known k ON d.location = k.location AND d.date >= k.date
)
SELECT coverage_band, COUNT(*) AS country_days, SUM(new_cases) AS TotalCases, CAST(SUM(new_deaths) AS BIGINT) AS TotalDeaths,
       CAST(SUM(new_deaths) AS DOUBLE) / NULLIF(SUM(new_cases), 0) * 100 AS DeathPercentage
FROM days GROUP BY coverage_band
