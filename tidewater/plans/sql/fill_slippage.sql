-- Each fill against the latest two-sided quote at or before it.
WITH quotes AS (
  SELECT instrument, ts, arg_max(bid, tick_id) AS bid, arg_max(ask, tick_id) AS ask
  FROM ticks WHERE bid IS NOT NULL AND ask IS NOT NULL GROUP BY ALL
), quoted AS (
  SELECT f.*, q.ts, CASE WHEN f.units > 0 THEN q.ask ELSE q.bid END AS quote_price
  FROM fills f ASOF LEFT JOIN quotes q ON f.instrument = q.instrument AND f.time >= q.ts
)
SELECT fill_id, instrument, timezone('UTC', time) AS time, units, price, timezone('UTC', ts) AS quote_ts, quote_price,
       units * (price - quote_price) AS slippage_cost
FROM quoted
