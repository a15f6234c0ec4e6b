"""What one micro-batch does: quotes to closed bars, bars to signals and orders.

Every step is a DataFrame step over the whole micro-batch.  Late quotes are
found by a blocked scan and bars by a combining aggregate keyed by instrument
and bucket, so a busy instrument is spread over many tasks.  Between batches
only small tables remain: the open bars, and one row of state per strategy and
instrument.

Rules, applied in arrival order ``(received_at, tick_id)``:

* A tick is late when an earlier-arriving tick of the same instrument had a
  ``ts`` at or after the end of this tick's bucket plus the allowed ``delay``;
  late ticks are dropped.
* A bar is emitted once, when a priced tick has opened a later bucket and the
  time seen has passed that bucket's start by ``delay``.  The buckets in between
  are emitted as filled bars with the same close, and the last of them is a
  decision bar.  The open bar is never emitted.
* Only bars later than an instrument's last history bar extend its series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import bucket_end, bucket_start_micros, interval_micros, shift
from tidewater.operators import bars as B
from tidewater.operators import signals as S
from tidewater.operators.indicators import STATE, with_indicators
from tidewater.operators.scan import blocked_running
from tidewater.plans.trading import BY, Strategy
from tidewater.sources import TICKS

NONE = dt.timedelta(0)
#: Quotes that files delivered in a batch or that earlier batches held back.
ARRIVALS = T.StructType([*TICKS.fields, T.StructField("released", T.BooleanType()), T.StructField("misplaced", T.BooleanType())])
#: Bars with quotes since they were last emitted; ``closed`` ones are emitted
#: by the batch that wrote them, the others pass to the next batch.
OPEN_BARS = ("every bigint, instrument string, seen timestamp, bar_end timestamp, close double, ts timestamp, tick_id bigint, "
             "closed boolean, edge boolean")
#: The state of a strategy: the end of the instrument's last history bar, its
#: indicators and the position held.
SERIES = f"strategy string, instrument string, history_end timestamp, start {STATE}, position int"


def order_arrivals(ticks: DataFrame, before: DataFrame, wait: dt.timedelta) -> DataFrame:
    """Hold quotes back (``ARRIVALS``) until ``wait`` has passed since their
    ``received_at``, by the newest quote delivered.

    So files may come in any order within ``wait``.  ``before`` is the result
    for the last batch.  ``released`` quotes are due in this batch; those that
    come after quotes received later were released are also ``misplaced``."""
    held, received = before.where("NOT released").select(TICKS.names), F.unix_micros("received_at")
    newest, old = (df.agg(F.max(received)).first()[0] for df in (ticks, held))
    due = [None if t is None else t - interval_micros(wait) for t in (old, max((t for t in (newest, old) if t is not None), default=None))]
    is_due = lambda limit: F.coalesce(received <= F.lit(limit).cast("bigint"), F.lit(False))
    every = ticks.select(*TICKS.names, is_due(due[0]).alias("misplaced")).unionByName(held.withColumn("misplaced", F.lit(False)))
    return every.withColumn("released", is_due(due[1]) | received.isNull()).select(ARRIVALS.names)


def advance_bars(ticks: DataFrame, before: DataFrame, lengths: Sequence[dt.timedelta], delay: dt.timedelta = NONE) -> DataFrame:
    """Real bars of several lengths (``OPEN_BARS``) after new ``ticks``.

    ``ticks`` has ``instrument``, ``tick_id``, ``ts``, ``received_at`` and
    ``mid``; ``before`` is the result for the last batch.  ``edge`` marks the
    bar after an instrument's last closed one."""
    ticks = blocked_running(ticks, BY, ["received_at", "tick_id"], bucket_start_micros("received_at", dt.timedelta(minutes=1)),
                            "ts", "_earlier", "max", inclusive=False)
    seen = before.groupBy("instrument").agg(F.max("seen").alias("_before"))
    ticks = ticks.join(seen, "instrument", "left").withColumn("_earlier", F.greatest("_earlier", "_before"))
    parts = []
    for every in lengths:
        size = interval_micros(every)
        late = F.coalesce(F.col("_earlier") >= shift(bucket_end("ts", every), delay), F.lit(False))
        mid = F.when(~late, F.col("mid"))
        last = F.max(F.when(mid.isNotNull(), F.struct("ts", "tick_id", mid.alias("close"))))
        new = ticks.groupBy("instrument", bucket_end("ts", every).alias("bar_end")).agg(F.max("ts").alias("seen"), last.alias("last"))
        held = before.where((F.col("every") == size) & ~F.col("closed")).select(
            "instrument", "bar_end", "seen", F.when(F.col("close").isNotNull(), F.struct("ts", "tick_id", "close")).alias("last"))
        real = new.unionByName(held).groupBy("instrument", "bar_end").agg(F.max("seen").alias("seen"), F.max("last").alias("last"))
        turn = Window.partitionBy("instrument")
        real = real.withColumn("seen", F.max("seen").over(turn))
        # One row without a price keeps the time seen of an instrument that has no bar yet.
        real = real.withColumn("_some", F.max(F.col("last").isNotNull()).over(turn)).where(F.col("last").isNotNull() | ~F.col("_some"))
        following = F.lead("bar_end").over(turn.orderBy("bar_end"))
        closed = F.coalesce((F.col("seen") >= shift(following - F.make_dt_interval(secs=F.lit(size / 1_000_000)), delay))
                            & F.col("last").isNotNull(), F.lit(False))
        real = real.withColumn("closed", closed)
        edge = ~F.col("closed") & F.coalesce(F.lag("closed").over(turn.orderBy("bar_end")), F.lit(False))
        parts.append(real.select(F.lit(size).alias("every"), "instrument", "seen", "bar_end", "last.close", "last.ts", "last.tick_id",
                                 "closed", edge.alias("edge")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def emitted_bars(bars: DataFrame, every: dt.timedelta) -> DataFrame:
    """The closed bars of one length with the filled ones after them:
    ``instrument``, ``bar_end``, ``close``, ``is_filled``, ``is_decision``."""
    real = bars.where((F.col("every") == interval_micros(every)) & (F.col("closed") | F.col("edge")))
    return B.fill_gaps(real.select("instrument", "bar_end", "close"), BY, every, drop_last=True, decision="is_decision")


def history_states(history: DataFrame, strategy: Strategy) -> DataFrame:
    """The state (``SERIES``) in which history bars leave each instrument."""
    bars = with_indicators(history.select(*BY, "bar_end", "close"), BY, spec=strategy.spec, state="start")
    return bars.groupBy("instrument").agg(F.max("bar_end").alias("history_end"), F.max_by("start", "bar_end").alias("start")).select(
        F.lit(strategy.name).alias("strategy"), "instrument", "history_end", "start", F.lit(0).alias("position"))


def extend_series(bars: DataFrame, states: DataFrame, strategy: Strategy) -> DataFrame:
    """Indicators and signals of new bars, which go on from ``states``.  Adds
    ``state``, the indicators' state after each bar, ``target``, the position to
    hold, and ``held``, the one held before the batch."""
    own = states.where(F.col("strategy") == strategy.name).select("instrument", "history_end", "start", F.col("position").alias("held"))
    bars = bars.join(own, "instrument", "left").where(F.col("history_end").isNull() | (F.col("bar_end") > F.col("history_end")))
    bars = strategy.add_target(with_indicators(bars, BY, spec=strategy.spec, start="start", state="state"))
    return bars.withColumns({"strategy": F.lit(strategy.name), "target": F.col(strategy.target).cast("int"),
                             "held": F.coalesce("held", F.lit(0))}).drop("start", "history_end")


def next_states(series: DataFrame, states: DataFrame) -> DataFrame:
    """The states after a batch; instruments without new bars keep theirs."""
    new = series.groupBy("strategy", "instrument").agg(
        F.max_by("state", "bar_end").alias("_start"), F.max_by(F.when(F.col("is_decision"), F.col("target")), F.when(
            F.col("is_decision"), F.col("bar_end"))).alias("_position"))
    return states.join(new, ["strategy", "instrument"], "full_outer").select(
        "strategy", "instrument", "history_end", F.coalesce("_start", "start").alias("start"),
        F.coalesce("_position", "position", F.lit(0)).alias("position"))


def new_orders(series: DataFrame, strategies: Sequence[Strategy]) -> DataFrame:
    """An order for each decision bar whose target differs from the position
    held: ``strategy``, ``instrument``, ``bar_end``, ``action``, ``units``,
    ``position``."""
    sizes = F.create_map(*(F.lit(x) for s in strategies for x in (s.name, s.units)))
    turn = Window.partitionBy("strategy", "instrument").orderBy("bar_end")
    moves = series.where("is_decision").withColumn("held", F.coalesce(F.lag("target").over(turn), "held")).where("target <> held")
    return moves.select("strategy", "instrument", "bar_end", S.action_label("target").alias("action"),
                        ((F.col("target") - F.col("held")) * sizes[F.col("strategy")]).cast("long").alias("units"),
                        F.col("target").alias("position"))
