-- Latest bar and target position per instrument.
WITH RECURSIVE closes AS (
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
), numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY instrument ORDER BY be) AS rn FROM series
), ind AS (
  SELECT instrument, rn, be, close,
         close AS s5, CAST(NULL AS DOUBLE) AS e5, close AS s10, CAST(NULL AS DOUBLE) AS e10,
         close AS s20, CAST(NULL AS DOUBLE) AS e20, close AS s12, CAST(NULL AS DOUBLE) AS e12,
         close AS s26, CAST(NULL AS DOUBLE) AS e26,
         CAST(0 AS DOUBLE) AS g, CAST(0 AS DOUBLE) AS l, CAST(NULL AS DOUBLE) AS line, CAST(0 AS DOUBLE) AS s9, CAST(NULL AS DOUBLE) AS e9
  FROM numbered WHERE rn = 1
  UNION ALL
  SELECT x.instrument, x.rn, x.be, x.close,
         CASE WHEN x.rn <= 5 THEN p.s5 + x.close ELSE p.s5 END, CASE WHEN x.rn < 5 THEN NULL WHEN x.rn = 5 THEN (p.s5 + x.close) / 5 ELSE p.e5 + (x.close - p.e5) * (CAST(2 AS DOUBLE) / (5 + 1)) END, CASE WHEN x.rn <= 10 THEN p.s10 + x.close ELSE p.s10 END, CASE WHEN x.rn < 10 THEN NULL WHEN x.rn = 10 THEN (p.s10 + x.close) / 10 ELSE p.e10 + (x.close - p.e10) * (CAST(2 AS DOUBLE) / (10 + 1)) END, CASE WHEN x.rn <= 20 THEN p.s20 + x.close ELSE p.s20 END, CASE WHEN x.rn < 20 THEN NULL WHEN x.rn = 20 THEN (p.s20 + x.close) / 20 ELSE p.e20 + (x.close - p.e20) * (CAST(2 AS DOUBLE) / (20 + 1)) END, CASE WHEN x.rn <= 12 THEN p.s12 + x.close ELSE p.s12 END, CASE WHEN x.rn < 12 THEN NULL WHEN x.rn = 12 THEN (p.s12 + x.close) / 12 ELSE p.e12 + (x.close - p.e12) * (CAST(2 AS DOUBLE) / (12 + 1)) END, CASE WHEN x.rn <= 26 THEN p.s26 + x.close ELSE p.s26 END, CASE WHEN x.rn < 26 THEN NULL WHEN x.rn = 26 THEN (p.s26 + x.close) / 26 ELSE p.e26 + (x.close - p.e26) * (CAST(2 AS DOUBLE) / (26 + 1)) END,
         greatest(x.close - p.close, CAST(0 AS DOUBLE)) + (CAST(1 AS DOUBLE) - CAST(1 AS DOUBLE) / 14) * p.g,
         greatest(p.close - x.close, CAST(0 AS DOUBLE)) + (CAST(1 AS DOUBLE) - CAST(1 AS DOUBLE) / 14) * p.l,
         CASE WHEN x.rn >= 26 THEN (CASE WHEN x.rn < 12 THEN NULL WHEN x.rn = 12 THEN (p.s12 + x.close) / 12 ELSE p.e12 + (x.close - p.e12) * (CAST(2 AS DOUBLE) / (12 + 1)) END) - (CASE WHEN x.rn < 26 THEN NULL WHEN x.rn = 26 THEN (p.s26 + x.close) / 26 ELSE p.e26 + (x.close - p.e26) * (CAST(2 AS DOUBLE) / (26 + 1)) END) END,
         CASE WHEN x.rn >= 26 AND x.rn - 25 <= 9
              THEN p.s9 + ((CASE WHEN x.rn < 12 THEN NULL WHEN x.rn = 12 THEN (p.s12 + x.close) / 12 ELSE p.e12 + (x.close - p.e12) * (CAST(2 AS DOUBLE) / (12 + 1)) END) - (CASE WHEN x.rn < 26 THEN NULL WHEN x.rn = 26 THEN (p.s26 + x.close) / 26 ELSE p.e26 + (x.close - p.e26) * (CAST(2 AS DOUBLE) / (26 + 1)) END))
              ELSE p.s9 END,
         CASE WHEN x.rn - 25 < 9 THEN NULL
              WHEN x.rn - 25 = 9 THEN (p.s9 + ((CASE WHEN x.rn < 12 THEN NULL WHEN x.rn = 12 THEN (p.s12 + x.close) / 12 ELSE p.e12 + (x.close - p.e12) * (CAST(2 AS DOUBLE) / (12 + 1)) END) - (CASE WHEN x.rn < 26 THEN NULL WHEN x.rn = 26 THEN (p.s26 + x.close) / 26 ELSE p.e26 + (x.close - p.e26) * (CAST(2 AS DOUBLE) / (26 + 1)) END))) / 9
              ELSE p.e9 + (((CASE WHEN x.rn < 12 THEN NULL WHEN x.rn = 12 THEN (p.s12 + x.close) / 12 ELSE p.e12 + (x.close - p.e12) * (CAST(2 AS DOUBLE) / (12 + 1)) END) - (CASE WHEN x.rn < 26 THEN NULL WHEN x.rn = 26 THEN (p.s26 + x.close) / 26 ELSE p.e26 + (x.close - p.e26) * (CAST(2 AS DOUBLE) / (26 + 1)) END)) - p.e9) * (CAST(2 AS DOUBLE) / (9 + 1)) END
  FROM ind p JOIN numbered x ON x.instrument = p.instrument AND x.rn = p.rn + 1
), feats AS (
  SELECT n.instrument, n.be, n.close, n.is_filled, n.is_decision, n.source,
         i.e5 AS EMA_5, i.e10 AS EMA_10, i.e20 AS EMA_20,
         CASE WHEN i.rn > 14 AND i.g + i.l <> 0 THEN CAST(100 AS DOUBLE) * i.g / (i.g + i.l) END AS RSI_14,
         i.line AS MACD_LINE, i.line - i.e9 AS MACD_HISTOGRAM, i.e9 AS MACD_SIGNAL_LINE
  FROM numbered n JOIN ind i ON i.instrument = n.instrument AND i.rn = n.rn
), signals AS (
  SELECT *,
         CASE WHEN EMA_5 > EMA_10 AND EMA_5 > EMA_20 THEN 1 ELSE -1 END AS EMA_SIGNAL,
         CASE WHEN RSI_14 > 50 THEN 1 ELSE -1 END AS RSI_SIGNAL
  FROM feats
), confirmed AS (
  SELECT *, CASE WHEN EMA_SIGNAL = RSI_SIGNAL THEN EMA_SIGNAL ELSE 0 END AS FIRST_CONFIRM
  FROM signals
), second AS (
  SELECT *, CASE WHEN MACD_LINE > MACD_SIGNAL_LINE THEN 1 ELSE -1 END AS MACD_CROSS FROM confirmed
), second2 AS (
  SELECT *, CASE WHEN FIRST_CONFIRM = MACD_CROSS THEN FIRST_CONFIRM ELSE 0 END AS SEC_CONFIRM FROM second
)
SELECT instrument, make_timestamp(MAX(be)) AS bar_end, arg_max(close, be) AS close, arg_max(source, be) AS source, arg_max(FIRST_CONFIRM, be) AS target_position FROM confirmed GROUP BY instrument
