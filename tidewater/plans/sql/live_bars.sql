-- Closed, gap-filled live bars.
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
)
SELECT instrument, make_timestamp(be) AS bar_end, close, is_filled FROM live
