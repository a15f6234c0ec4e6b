-- Total realised P&L per instrument.
SELECT instrument, COUNT(*) AS fills, COUNT(TRY_CAST(NULLIF(regexp_extract(pl, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE)) AS pl_values, CAST(SUM(TRY_CAST(NULLIF(regexp_extract(pl, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE)) AS DOUBLE) AS total_pl,
       timezone('UTC', MAX(time)) AS last_fill_time
FROM fills GROUP BY instrument
