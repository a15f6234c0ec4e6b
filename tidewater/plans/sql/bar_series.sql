-- History bars then later live bars.
WITH closes AS (
  SELECT instrument, timezone('UTC', ts) AS ts, c AS close FROM candles
  WHERE epoch_us(candles.ts) BETWEEN epoch_us(TIMESTAMPTZ '2025-03-09 22:18:00+00') - 5 * 86400000000 AND epoch_us(TIMESTAMPTZ '2025-03-09 22:18:00+00') AND c IS NOT NULL
), hist_all AS (
  SELECT instrument, ((epoch_us(ts) // 300000000) + 1) * 300000000 AS be, arg_max(close, ts) AS close FROM closes GROUP BY ALL
), hist AS (
  SELECT instrument, be, close FROM (
    SELECT *, MAX(be) OVER (PARTITION BY instrument) AS last_be FROM hist_all) WHERE be < last_be
), real AS (
  SELECT instrument, be, mid FROM (
    SELECT instrument, ((epoch_us(ts) // 300000000) + 1) * 300000000 AS be, (ask + bid) / 2 AS mid,
           ROW_NUMBER() OVER (PARTITION BY instrument, ((epoch_us(ts) // 300000000) + 1) * 300000000 ORDER BY ts DESC, tick_id DESC) AS rn
    FROM ticks WHERE bid IS NOT NULL AND ask IS NOT NULL) WHERE rn = 1
), nexts AS (
  SELECT *, LEAD(be) OVER (PARTITION BY instrument ORDER BY be) AS nxt FROM real
), live AS (
  SELECT instrument, b AS be, mid AS close, b <> be AS is_filled, b + 300000000 = nxt AS is_decision
  FROM (SELECT *, unnest(range(be, nxt, 300000000)) AS b FROM nexts WHERE nxt IS NOT NULL)
), last_hist AS (
  SELECT instrument, MAX(be) AS last_be FROM hist GROUP BY instrument
), series AS (
  SELECT instrument, be, close, false AS is_filled, false AS is_decision, 'history' AS source FROM hist
  UNION ALL
  SELECT l.instrument, l.be, l.close, l.is_filled, l.is_decision, 'live' AS source
  FROM live l LEFT JOIN last_hist h ON h.instrument = l.instrument
  WHERE h.last_be IS NULL OR l.be > h.last_be
)
SELECT instrument, make_timestamp(be) AS bar_end, close, is_filled, source FROM series
