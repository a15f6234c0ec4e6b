-- Country rows of the case panel, all columns, repeated rows kept.
SELECT * FROM deaths WHERE continent IS NOT NULL ORDER BY location, date
