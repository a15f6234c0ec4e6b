-- Share of population with a recorded case, every row.
SELECT location, date, total_cases, population,
       total_cases / NULLIF(population, 0) * 100 AS PercentPopulationInfected
FROM deaths ORDER BY location, date
