-- Mid price of every quote.
SELECT tick_id, instrument, timezone('UTC', ts) AS ts, timezone('UTC', received_at) AS received_at,
       (ask + bid) / 2 AS mid FROM ticks
