"""Bars from random (made-up) quotes cut into random micro-batches equal those of a plain computation."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidewater.streaming import engine

STEP = 300_000_000  # five minutes in microseconds
START = 1_741_600_200_000_000
TICKS = "instrument string, tick_id long, ts long, received_at long, mid double"


def plain_bars(ticks, delay):
    """Late ticks by the highest time before them, then the last priced tick per
    bucket, silent buckets filled, and the bars closed by the end."""
    ticks, seen, last = sorted(ticks, key=lambda t: (t[3], t[1])), 0, {}
    for _, number, ts, _, mid in ticks:
        end = (ts // STEP + 1) * STEP
        if seen < end + delay and mid is not None:
            last[end] = max(last.get(end, (0, 0, 0)), (ts, number, mid))
        seen = max(seen, ts)
    ends, out = sorted(last), []
    for end, following in zip(ends, ends[1:]):
        if seen < following - STEP + delay:
            break
        out += [(bar, last[end][2], bar != end, bar + STEP == following) for bar in range(end, following, STEP)]
    return out


def streamed_bars(spark, ticks, cuts, delay):
    ticks = sorted(ticks, key=lambda t: (t[3], t[1]))
    open_bars, out = spark.createDataFrame([], engine.OPEN_BARS), []
    for low, high in zip([0, *cuts], [*cuts, len(ticks)]):
        batch = spark.createDataFrame(ticks[low:high], TICKS)
        batch = batch.withColumns({c: F.timestamp_micros(c) for c in ("ts", "received_at")})
        rows = engine.advance_bars(batch, open_bars, [dt.timedelta(minutes=5)], dt.timedelta(microseconds=delay)).collect()
        open_bars = spark.createDataFrame(rows, engine.OPEN_BARS)
        found = engine.emitted_bars(open_bars, dt.timedelta(minutes=5)).withColumn("bar_end", F.unix_micros("bar_end"))
        out += [(r.instrument, (r.bar_end, r.close, r.is_filled, r.is_decision)) for r in found.collect()]
    return out


@pytest.mark.parametrize("delay", [0, STEP // 2, 3 * STEP])
def test_batches_do_not_change_bars(spark, delay):
    rng, ticks = random.Random(delay), []
    for name in ("A", "B", "C", "D", "E", "F"):
        for k in range(rng.choice([1, 5, 60])):
            ts = START + rng.randrange(40 * STEP)
            ticks.append((name, len(ticks), ts, ts + rng.choice([0, 0, rng.randrange(2 * STEP)]), rng.choice([None, *[rng.uniform(1, 2)] * 4])))
    ticks.append(("G", len(ticks), START, START, None))
    ticks += rng.sample(ticks, 5)  # replays
    for cuts in ([], sorted(rng.sample(range(len(ticks)), 3))):
        got = streamed_bars(spark, ticks, cuts, delay)
        for name in "ABCDEFG":
            assert sorted(bar for k, bar in got if k == name) == plain_bars([t for t in ticks if t[0] == name], delay)
