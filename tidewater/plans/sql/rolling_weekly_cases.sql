-- Seven-day average and sum of new cases per location, copies counted once.
WITH d AS (SELECT DISTINCT location, date, new_cases FROM deaths)
SELECT location, date, new_cases,
       AVG(new_cases) OVER w AS new_cases_7d_avg,
       SUM(new_cases) OVER w AS new_cases_7d_sum
FROM d
WINDOW w AS (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
