-- Non-NULL closes of the five days up to the decision time.
WITH closes AS (
  SELECT instrument, timezone('UTC', ts) AS ts, c AS close FROM candles
  WHERE epoch_us(candles.ts) BETWEEN epoch_us(TIMESTAMPTZ '2025-03-09 22:18:00+00') - 5 * 86400000000 AND epoch_us(TIMESTAMPTZ '2025-03-09 22:18:00+00') AND c IS NOT NULL
)
SELECT * FROM closes
