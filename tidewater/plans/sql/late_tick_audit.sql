-- Ticks arriving after their bar closed, per instrument.
WITH t AS (SELECT DISTINCT tick_id, instrument, ts, received_at FROM ticks), seen AS (
  SELECT *, MAX(ts) OVER (PARTITION BY instrument ORDER BY received_at, tick_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM t
), flagged AS (
  SELECT *, COALESCE(epoch_us(prev_max) >= ((epoch_us(ts) // 300000000) + 1) * 300000000, false) AS is_late FROM seen
)
SELECT instrument, COUNT(*) AS ticks, COUNT(*) FILTER (WHERE is_late) AS late_ticks,
       CAST(COUNT(*) FILTER (WHERE is_late) AS DOUBLE) / COUNT(*) AS late_share,
       MAX(CASE WHEN is_late THEN (epoch_us(received_at) - epoch_us(ts)) / 1e6 END) AS max_delay_seconds
FROM flagged GROUP BY instrument
