-- Every live bar with all fills before its end.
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
), valued AS (
  SELECT l.instrument, l.be, any_value(l.close) AS close, CAST(COALESCE(SUM(f.units), 0) AS BIGINT) AS units_held,
         COALESCE(SUM(f.units) * any_value(l.close) - SUM(f.units * f.price), 0) AS total_pl
  FROM live l LEFT JOIN fills f ON f.instrument = l.instrument AND epoch_us(f.time) < l.be
  GROUP BY l.instrument, l.be
)
SELECT instrument, make_timestamp(be) AS bar_end, close, units_held, ROUND(total_pl, 4) AS total_pl,
       ROUND(GREATEST(MAX(total_pl) OVER (PARTITION BY instrument ORDER BY be), 0) - total_pl, 4) AS drawdown
FROM valued
