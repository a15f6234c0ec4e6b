-- The delay at which a country's deaths follow its cases best.
WITH daily AS (
  SELECT DISTINCT location, date, new_cases,
         TRY_CAST(NULLIF(regexp_extract(new_deaths, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS BIGINT) AS new_deaths
  FROM deaths WHERE continent IS NOT NULL
), weekly AS (
  SELECT location, date, SUM(new_cases) OVER w AS cases, SUM(new_deaths) OVER w AS deaths FROM daily
  WINDOW w AS (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
), lags AS (
  SELECT a.location, b.date - a.date AS lag, count(*) AS pairs,
         CASE WHEN count(*) >= 30 AND min(a.cases) < max(a.cases) AND min(b.deaths) < max(b.deaths)
              THEN round(corr(a.cases, b.deaths), 6) END AS r,
         CASE WHEN sum(a.cases) <> 0 THEN sum(b.deaths) / sum(a.cases) * 100 END AS share
  FROM weekly a JOIN weekly b ON a.location = b.location AND b.date - a.date BETWEEN 0 AND 60
  WHERE a.cases IS NOT NULL AND b.deaths IS NOT NULL GROUP BY ALL
), best AS (
  SELECT * FROM lags WHERE r IS NOT NULL QUALIFY row_number() OVER (PARTITION BY location ORDER BY r DESC, lag) = 1
)
SELECT l.location, CAST(b.lag AS INTEGER) AS lag_days, b.r AS correlation, b.pairs, b.share AS DeathPercentage
FROM (SELECT DISTINCT location FROM daily) l LEFT JOIN best b ON l.location = b.location
