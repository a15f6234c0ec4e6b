-- Fills and realised P&L per instrument and UTC day.
SELECT instrument, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS fills,
       COUNT(TRY_CAST(NULLIF(regexp_extract(pl, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE)) AS pl_values, CAST(SUM(TRY_CAST(NULLIF(regexp_extract(pl, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE)) AS DOUBLE) AS total_pl,
       COUNT(*) FILTER (WHERE TRY_CAST(NULLIF(regexp_extract(pl, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE) > 0) AS winning_fills,
       COUNT(*) FILTER (WHERE TRY_CAST(NULLIF(regexp_extract(pl, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE) < 0) AS losing_fills
FROM fills GROUP BY ALL
