-- Highest coverage per country; continent and population from the best row.
WITH r AS (
  SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
         CAST(SUM(TRY_CAST(NULLIF(regexp_extract(v.new_vaccinations, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT)) OVER (PARTITION BY d.location ORDER BY d.date) AS BIGINT)
           AS RollingPeopleVaccinated
  FROM deaths d JOIN vaccinations v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL
), c AS (
  SELECT *, CAST(RollingPeopleVaccinated AS DOUBLE) / NULLIF(population, 0) * 100 AS pct FROM r
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY location
                               ORDER BY pct DESC NULLS LAST, population ASC NULLS LAST,
                                        continent ASC NULLS FIRST) AS rn
  FROM c
), agg AS (
  SELECT location, MAX(RollingPeopleVaccinated) AS MaxRollingPeopleVaccinated,
         MAX(pct) AS MaxPercentPopulationVaccinated
  FROM c GROUP BY location
)
SELECT a.location, k.continent, k.population, a.MaxRollingPeopleVaccinated,
       a.MaxPercentPopulationVaccinated
FROM agg a JOIN ranked k ON k.location = a.location AND k.rn = 1
