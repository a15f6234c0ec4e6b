-- Streamed trade report: the batch report.
SELECT fill_id, instrument, timezone('UTC', time) AS time, action, units, price, CAST(TRY_CAST(NULLIF(regexp_extract(pl, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS DOUBLE) AS pl,
       CAST(SUM(TRY_CAST(NULLIF(regexp_extract(pl, '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1), '') AS DOUBLE)) OVER (PARTITION BY instrument ORDER BY time, fill_id ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS cum_pl
FROM fills
