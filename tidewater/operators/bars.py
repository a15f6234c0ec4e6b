"""From quotes and candles to bar series.

Ticks are reduced to bars with a combining aggregate keyed by instrument and
bucket, so a busy instrument is spread over many tasks.  Only after that
reduction, when each instrument has one row per bar (bounded by its time
span, not by its tick count), do the per-instrument windows run: gap
filling, dropping the open bar and splicing history to live bars.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import bucket_end, bucket_start_micros, interval_micros, mid_price, shift
from tidewater.operators.scan import blocked_running

FIVE_MINUTES = dt.timedelta(minutes=5)


def _ts_lit(value: dt.datetime) -> Column:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.astimezone(dt.timezone.utc)).cast("timestamp")


def history_closes(candles: DataFrame, as_of: dt.datetime, days: int = 5,
                   instruments: Sequence[str] | None = None, ts: str = "ts",
                   close: str = "c", by: str = "instrument") -> DataFrame:
    """Non-NULL closes with ``as_of - days <= ts <= as_of`` (both ends kept).

    ``as_of`` is a literal, so the range reaches the scan as a pushed filter
    and prunes row groups and date partitions.
    """
    end = _ts_lit(as_of)
    start = _ts_lit(as_of - dt.timedelta(days=days))
    out = candles.where(F.col(ts).between(start, end) & F.col(close).isNotNull())
    if instruments is not None:
        out = out.where(F.col(by).isin(list(instruments)))
    return out.select(by, ts, F.col(close).alias("close"))


def prepare_ticks(ticks: DataFrame, bid: str = "bid", ask: str = "ask") -> DataFrame:
    """Quotes with their mid price; one row per input row, stateless, so it
    serves batch and streaming alike."""
    return ticks.select("tick_id", "instrument", "ts", "received_at",
                        mid_price(bid, ask).alias("mid"))


def resample_last(df: DataFrame, by: Sequence[str], ts: str, value: str,
                  every: dt.timedelta = FIVE_MINUTES, seq: str | None = None,
                  label: str = "bar_end", name: str = "close") -> DataFrame:
    """Last non-NULL ``value`` per ``[s, s + every)`` bucket, labelled by the
    bucket end.  Ties on ``ts`` go to the greatest ``seq``.  Empty buckets
    are absent."""
    order = F.struct(F.col(ts), F.col(seq)) if seq else F.col(ts)
    return (df.where(F.col(value).isNotNull())
            .groupBy(*by, bucket_end(ts, every).alias(label))
            .agg(F.max_by(F.col(value), order).alias(name)))


def _series_window(by: Sequence[str], time: str) -> Window:
    return Window.partitionBy(*by).orderBy(time)


def drop_open_bar(bars: DataFrame, by: Sequence[str], time: str = "bar_end") -> DataFrame:
    """Remove each series' last bar, complete or not."""
    nxt = F.lead(time).over(_series_window(by, time))
    return bars.withColumn("_next", nxt).where(F.col("_next").isNotNull()).drop("_next")


def fill_gaps(bars: DataFrame, by: Sequence[str], every: dt.timedelta = FIVE_MINUTES,
              time: str = "bar_end", value: str = "close", drop_last: bool = False,
              decision: str | None = None) -> DataFrame:
    """Create the missing buckets between consecutive bars, carrying the
    previous close forward, and flag them ``is_filled``.

    With ``drop_last`` the series' last real bar (the open bar) is removed in
    the same pass.  ``decision`` names an optional flag for bars whose next
    bucket holds a real bar, i.e. bars closed by the arrival of a tick.
    """
    step = F.make_dt_interval(secs=F.lit(interval_micros(every) / 1_000_000))
    nxt = F.lead(time).over(_series_window(by, time))
    out = bars.withColumn("_next", nxt)
    if drop_last:
        out = out.where(F.col("_next").isNotNull())
        stop = F.col("_next") - step
    else:
        stop = F.coalesce(F.col("_next") - step, F.col(time))
    out = out.withColumn("_bucket", F.explode(F.sequence(F.col(time), stop, step)))
    cols = {"is_filled": F.col("_bucket") != F.col(time)}
    if decision:
        cols[decision] = F.coalesce(F.col("_bucket") + step == F.col("_next"), F.lit(False))
    out = out.withColumns(cols)
    keep = [c for c in bars.columns if c != time]
    extra = [decision] if decision else []
    return out.select(*by, F.col("_bucket").alias(time),
                      *[c for c in keep if c not in by], "is_filled", *extra)


def latest(df: DataFrame, by: Sequence[str], time: str) -> DataFrame:
    """The last row of each series by ``time``."""
    cols = [c for c in df.columns if c not in by]
    picked = df.groupBy(*by).agg(F.max_by(F.struct(*cols), F.col(time)).alias("_row"))
    return picked.select(*by, *[F.col(f"_row.{c}").alias(c) for c in cols])


def freshness(bars: DataFrame, by: Sequence[str], as_of: dt.datetime,
              every: dt.timedelta = FIVE_MINUTES, time: str = "bar_end") -> DataFrame:
    """Per series, the last bar and whether ``as_of - last < every``."""
    last = bars.groupBy(*by).agg(F.max(time).alias("last_bar_end"))
    limit = F.lit(interval_micros(every))
    age = F.unix_micros(_ts_lit(as_of)) - F.unix_micros(F.col("last_bar_end"))
    return last.withColumn("is_fresh", age < limit)


def splice_history(history: DataFrame, live: DataFrame, by: Sequence[str],
                   time: str = "bar_end") -> DataFrame:
    """History bars followed by live bars later than the series' last history
    bar; history wins any overlap and nothing is filled between the two."""
    hist = history.withColumn("source", F.lit("history"))
    cols = hist.columns
    both = hist.unionByName(live.withColumn("source", F.lit("live")), allowMissingColumns=True)
    last_hist = F.max(F.when(F.col("source") == "history", F.col(time))).over(
        Window.partitionBy(*by))
    both = both.withColumn("_last_hist", last_hist)
    keep = ((F.col("source") == "history") | F.col("_last_hist").isNull()
            | (F.col(time) > F.col("_last_hist")))
    return both.where(keep).select(*cols, *[c for c in both.columns
                                            if c not in cols and c != "_last_hist"])


def flag_late_ticks(ticks: DataFrame, by: str = "instrument", every: dt.timedelta = FIVE_MINUTES,
                    block: dt.timedelta = dt.timedelta(minutes=1),
                    delay: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Flag ticks that arrive after their bar has closed (``is_late``).

    Arrival order is ``(received_at, tick_id)``.  A tick is late when an
    earlier-arriving tick of the same instrument has ``ts`` at or after the
    end of this tick's bucket plus the allowed ``delay``.  The maximum ``ts`` of earlier arrivals is a
    blocked running maximum over arrival-time blocks, so a busy instrument
    is spread over as many tasks as it has blocks.  A repeated delivery of a
    tick (an identical row) gets the same flag as the first one, and is
    marked ``is_copy``.
    """
    seen = blocked_running(ticks, [by], ["received_at", "tick_id"],
                           bucket_start_micros("received_at", block), "ts", "_seen", "max",
                           inclusive=False, repeat_flag="is_copy")
    late = F.coalesce(F.col("_seen") >= shift(bucket_end("ts", every), delay), F.lit(False))
    return seen.withColumn("is_late", late).drop("_seen")


def gap_runs(bars: DataFrame, by: Sequence[str], time: str = "bar_end",
             flag: str = "is_filled") -> DataFrame:
    """Per series: bar count, flagged count, longest run of consecutive flagged
    bars, first and last bar, and the flagged share."""
    w = _series_window(by, time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = bars.withColumn("_run", F.sum(F.when(~F.col(flag), 1).otherwise(0)).over(w))
    per_run = runs.groupBy(*by, "_run").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(flag)).alias("_flagged"),
        F.min(time).alias("_first"), F.max(time).alias("_last"))
    out = per_run.groupBy(*by).agg(
        F.sum("_n").alias("live_bars"), F.sum("_flagged").alias("filled_bars"),
        F.max("_flagged").alias("longest_gap_bars"),
        F.min("_first").alias("first_bar_end"), F.max("_last").alias("last_bar_end"))
    return out.withColumn("filled_share", F.try_divide(F.col("filled_bars").cast("double"),
                                                       F.col("live_bars").cast("double")))


def align(left: DataFrame, right: DataFrame, by: Sequence[str], time: str = "bar_end") -> DataFrame:
    """Inner join of two per-bar frames on the series key and bar time."""
    return left.join(right, [*by, time], "inner")


__all__ = [
    "FIVE_MINUTES", "align", "drop_open_bar", "fill_gaps", "flag_late_ticks", "freshness", "gap_runs",
    "history_closes", "latest", "prepare_ticks", "resample_last", "splice_history",
]
