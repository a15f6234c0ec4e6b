-- Last history bar per instrument and its freshness.
WITH closes AS (
  SELECT instrument, timezone('UTC', ts) AS ts, c AS close FROM candles
  WHERE epoch_us(candles.ts) BETWEEN epoch_us(TIMESTAMPTZ '2025-03-09 22:18:00+00') - 5 * 86400000000 AND epoch_us(TIMESTAMPTZ '2025-03-09 22:18:00+00') AND c IS NOT NULL
), hist_all AS (
  SELECT instrument, ((epoch_us(ts) // 300000000) + 1) * 300000000 AS be, arg_max(close, ts) AS close FROM closes GROUP BY ALL
), hist AS (
  SELECT instrument, be, close FROM (
    SELECT *, MAX(be) OVER (PARTITION BY instrument) AS last_be FROM hist_all) WHERE be < last_be
)
SELECT instrument, make_timestamp(MAX(be)) AS last_bar_end,
       epoch_us(TIMESTAMPTZ '2025-03-09 22:18:00+00') - MAX(be) < 300000000 AS is_fresh
FROM hist GROUP BY instrument
