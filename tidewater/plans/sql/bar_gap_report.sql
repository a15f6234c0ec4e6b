-- Filled bars and the longest filled run per instrument.
WITH real AS (
  SELECT instrument, be, mid FROM (
    SELECT instrument, ((epoch_us(ts) // 300000000) + 1) * 300000000 AS be, (ask + bid) / 2 AS mid,
           ROW_NUMBER() OVER (PARTITION BY instrument, ((epoch_us(ts) // 300000000) + 1) * 300000000 ORDER BY ts DESC, tick_id DESC) AS rn
    FROM ticks WHERE bid IS NOT NULL AND ask IS NOT NULL) WHERE rn = 1
), nexts AS (
  SELECT *, LEAD(be) OVER (PARTITION BY instrument ORDER BY be) AS nxt FROM real
), live AS (
  SELECT instrument, b AS be, mid AS close, b <> be AS is_filled, b + 300000000 = nxt AS is_decision
  FROM (SELECT *, unnest(range(be, nxt, 300000000)) AS b FROM nexts WHERE nxt IS NOT NULL)
), runs AS (
  SELECT *, SUM(CASE WHEN is_filled THEN 0 ELSE 1 END) OVER (PARTITION BY instrument ORDER BY be ROWS UNBOUNDED PRECEDING) AS run FROM live
), per_run AS (
  SELECT instrument, run, COUNT(*) FILTER (WHERE is_filled) AS filled FROM runs GROUP BY ALL
), longest AS (SELECT instrument, MAX(filled) AS longest FROM per_run GROUP BY instrument)
SELECT l.instrument, COUNT(*) AS live_bars, COUNT(*) FILTER (WHERE is_filled) AS filled_bars,
       MAX(g.longest) AS longest_gap_bars, make_timestamp(MIN(be)) AS first_bar_end, make_timestamp(MAX(be)) AS last_bar_end,
       CAST(COUNT(*) FILTER (WHERE is_filled) AS DOUBLE) / COUNT(*) AS filled_share
FROM live l JOIN longest g ON g.instrument = l.instrument GROUP BY l.instrument
