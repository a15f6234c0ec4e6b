-- Country rows reduced to six columns.
SELECT location, date, total_cases, new_cases, total_deaths, population
FROM deaths WHERE continent IS NOT NULL ORDER BY location, date
