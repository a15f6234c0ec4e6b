"""Account jobs: what the strategy and the broker's fills earned and cost.

Quotes are reduced to one row per instrument and bar before any window runs,
so a window holds an instrument's bars, not its ticks.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import bucket_end, bucket_start_micros, read_money
from tidewater.operators import bars as B
from tidewater.operators import signals as S
from tidewater.operators.indicators import IndicatorSpec, with_indicators
from tidewater.operators.scan import blocked_running
from tidewater.plans import trading
from tidewater.plans.trading import BY, EVERY, UNITS
from tidewater.session import run_dir
from tidewater.sources import load, write_table

SPEC = IndicatorSpec(ema_lengths=(5, 10, 20), rsi_length=14, macd=None)
SWEEP_MINUTES = (5, 15, 60)
SWEEP_LENGTHS = ((5, 10, 20), (10, 20, 50), (20, 50, 100))


# ---------------------------------------------------------------- building blocks

def _two_sided(ticks: DataFrame) -> DataFrame:
    """Quotes that name both a bid and an ask."""
    return ticks.where(F.col("bid").isNotNull() & F.col("ask").isNotNull())


def _side(units: Column, quote: str) -> Column:
    """The price at which ``units`` trade: the ask to buy, the bid to sell."""
    return F.when(units > 0, F.col(f"{quote}.ask")).otherwise(F.col(f"{quote}.bid"))


def quotes_per_bar(ticks: DataFrame, every: dt.timedelta = EVERY) -> DataFrame:
    """The first and the last two-sided quote since each bar's start, as
    structs; ``bar_start`` equals the end of the bar before."""
    quote = F.struct("ts", "tick_id", "bid", "ask")
    start = F.timestamp_micros(bucket_start_micros("ts", every)).alias("bar_start")
    return _two_sided(ticks).groupBy(*BY, start).agg(F.min(quote).alias("first"), F.max(quote).alias("last"))


def longer_bars(per_bar: DataFrame, every: dt.timedelta) -> DataFrame:
    """:func:`quotes_per_bar` for bars that are a whole number of the bars in
    ``per_bar`` long, without another look at the quotes."""
    start = F.timestamp_micros(bucket_start_micros("bar_start", every)).alias("bar_start")
    return per_bar.groupBy(*BY, start).agg(F.min("first").alias("first"), F.max("last").alias("last"))


def trades(orders: DataFrame, quotes: DataFrame, by: Sequence[str], quote_by: Sequence[str],
           units: int = UNITS) -> DataFrame:
    """Execute ``orders`` (with their close-outs) and pair them into trades.

    An order executes at the first quote at or after its bar's end.  That bar
    was closed by a quote in the next bucket, so this is the bucket's first
    quote.  A close-out executes at the last quote of all.  A trade lasts from
    an order that leaves a position to the series' next order."""
    final = quotes.groupBy(*quote_by).agg(F.max("last").alias("final"))
    first = quotes.select(*quote_by, F.col("bar_start").alias("bar_end"), "first")
    placed = (orders.join(first, [*quote_by, "bar_end"], "left").join(final, list(quote_by), "left")
              .withColumn("at", F.coalesce("first", F.when(F.col("bar_end").isNull(), F.col("final"))))
              .withColumn("price", _side(F.col("units"), "at")))
    series = Window.partitionBy(*by).orderBy(F.col("bar_end").asc_nulls_last())
    pairs = placed.select(*by, F.col("bar_end").alias("opened_at"), F.lead("bar_end").over(series).alias("closed_at"),
                          "position", F.col("price").alias("entry_price"), F.lead("price").over(series).alias("exit_price"))
    pl = F.col("position") * units * (F.col("exit_price") - F.col("entry_price"))
    so_far = Window.partitionBy(*by).orderBy("opened_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pairs.where(F.col("position") != 0).withColumn("pl", pl).withColumn("cum_pl", F.sum("pl").over(so_far))


def latest_quotes(events: DataFrame, ticks: DataFrame, time: str = "time") -> DataFrame:
    """Add ``quote``, the latest two-sided quote of the instrument at or before
    each event (ties: greatest ``tick_id``), else NULL.

    Events and quotes are merged in time order and the greatest quote so far
    is carried along in blocks, so that a busy instrument is spread over many
    tasks."""
    quote = F.struct("ts", "tick_id", "bid", "ask")
    row = F.struct(*events.columns)
    none = _two_sided(ticks).select("instrument", F.col("ts").alias("_at"), F.lit(0).alias("_event"), quote.alias("_quote"))
    merged = none.unionByName(events.select("instrument", F.col(time).alias("_at"), F.lit(1).alias("_event"), row.alias("_row")),
                              allowMissingColumns=True)
    seen = blocked_running(merged, BY, ["_at", "_event"], bucket_start_micros("_at", EVERY), "_quote", "quote", "max")
    return seen.where("_event = 1").select("_row.*", "quote")


# ---------------------------------------------------------------- jobs

def strategy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Every trade of the strategy, executed at the quotes of the time, with its
    profit or loss after the spread and the instrument's running total."""
    ticks = load(spark, folder, "ticks")
    done = trades(trading.position_orders(spark, folder), quotes_per_bar(ticks), BY, BY)
    return done.withColumns({"pl": F.round("pl", 4), "cum_pl": F.round("cum_pl", 4)})


def strategy_parameter_sweep(spark: SparkSession, folder: str, minutes: Sequence[int] = SWEEP_MINUTES,
                             lengths: Sequence[tuple[int, int, int]] = SWEEP_LENGTHS) -> DataFrame:
    """Backtest every bar length with every set of average lengths: trades,
    winners, total profit or loss and the furthest fall from an earlier high,
    per instrument.  All averages of a bar length come from one pass.

    The quotes are reduced once, to the longest bars that make up every bar
    length, and stored; each bar length is put together from those."""
    candles, ticks = load(spark, folder, "candles"), load(spark, folder, "ticks")
    shared = dt.timedelta(minutes=math.gcd(*minutes))
    reduced = write_table(quotes_per_bar(ticks, shared), run_dir(spark, "strategy_parameter_sweep"))
    series, quotes = None, None
    for n in minutes:
        every = dt.timedelta(minutes=n)
        per_bar = longer_bars(reduced, every)
        real = per_bar.select(*BY, (F.col("bar_start") + F.make_dt_interval(mins=F.lit(n))).alias("bar_end"),
                              ((F.col("last.ask") + F.col("last.bid")) / 2).alias("close"))
        live = B.fill_gaps(real, BY, every, drop_last=True, decision="is_decision")
        history = trading.history_bar_rows(candles, every=every).withColumns(
            {"is_filled": F.lit(False), "is_decision": F.lit(False)})
        bars = B.splice_history(history, live, BY).withColumn("bar_minutes", F.lit(n))
        per_bar = per_bar.withColumn("bar_minutes", F.lit(n))
        series = bars if series is None else series.unionByName(bars)
        quotes = per_bar if quotes is None else quotes.unionByName(per_bar)
    quote_by, names = [*BY, "bar_minutes"], ["ema_short", "ema_mid", "ema_long"]
    by = [*quote_by, *names]
    spec = IndicatorSpec(tuple(sorted({n for three in lengths for n in three})), SPEC.rsi_length, None)
    series = series.select(*quote_by, "bar_end", "close", "source", "is_decision")
    decisions = trading.decision_rows(with_indicators(series, quote_by, spec=spec))
    momentum = S.threshold_signal(f"RSI_{spec.rsi_length}")
    setting = lambda three: [F.lit(n).alias(name) for n, name in zip(three, names, strict=True)]
    targets = F.array(*(F.struct(*setting(three), S.confirm(S.trend_signal(*(f"EMA_{n}" for n in three)), momentum).alias("target"))
                        for three in lengths))
    decisions = decisions.select(*quote_by, "bar_end", F.inline(targets))
    orders = S.with_close_out(S.position_changes(decisions, by, "bar_end", "target", UNITS), by, UNITS)
    done = trades(orders, quotes, by, quote_by)
    so_far = Window.partitionBy(*by).orderBy("opened_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fall = F.greatest(F.max("cum_pl").over(so_far), F.lit(0.0)) - F.col("cum_pl")
    totals = done.withColumn("fall", fall).groupBy(*by).agg(
        F.count("*").alias("trades"), F.count_if(F.round("pl", 4) > 0).alias("winning_trades"),
        F.round(F.sum("pl"), 4).alias("total_pl"), F.round(F.max("fall"), 4).alias("max_drawdown"))
    settings = F.array(*(F.struct(F.lit(n).alias("bar_minutes"), *setting(three)) for n in minutes for three in lengths))
    every_setting = ticks.select(*BY).distinct().select(*BY, F.inline(settings))
    return every_setting.join(totals, by, "left").na.fill(0, ["trades", "winning_trades", "total_pl", "max_drawdown"])


def mark_to_market(spark: SparkSession, folder: str) -> DataFrame:
    """Units held, total profit or loss at the bar's close and its fall from the
    highest earlier value, for every live bar.  A fill counts from the first
    bar that ends after it."""
    fills = load(spark, folder, "fills")
    moved = fills.groupBy(*BY, bucket_end("time", EVERY).alias("bar_end")).agg(
        F.sum("units").alias("units"), F.sum(F.col("units") * F.col("price")).alias("cost"))
    bars = trading.live_bar_rows(load(spark, folder, "ticks")).select(*BY, "bar_end", "close", F.lit(True).alias("is_bar"))
    so_far = Window.partitionBy(*BY).orderBy("bar_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sum_so_far = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0))
    # One row per bar end: a fill may come before the first bar or after the last.
    held = (bars.join(moved, [*BY, "bar_end"], "full_outer")
            .withColumns({"units_held": sum_so_far("units"), "paid": sum_so_far("cost")}).where("is_bar"))
    valued = held.withColumn("total_pl", F.col("units_held") * F.col("close") - F.col("paid"))
    fall = F.greatest(F.max("total_pl").over(so_far), F.lit(0.0)) - F.col("total_pl")
    return valued.withColumn("drawdown", fall).select(
        *BY, "bar_end", "close", "units_held", F.round("total_pl", 4).alias("total_pl"), F.round("drawdown", 4).alias("drawdown"))


def fill_slippage(spark: SparkSession, folder: str) -> DataFrame:
    """How much worse each fill's price was than the latest quote before it, in
    the quote currency (negative: better)."""
    fills = load(spark, folder, "fills").select("fill_id", "instrument", "time", "units", "price")
    quoted = latest_quotes(fills, load(spark, folder, "ticks")).withColumn("quote_price", _side(F.col("units"), "quote"))
    return quoted.select(*fills.columns, F.col("quote.ts").alias("quote_ts"), "quote_price",
                         (F.col("units") * (F.col("price") - F.col("quote_price"))).alias("slippage_cost"))


def position_pnl_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Realised profit or loss by the position that each fill ended: the one
    opened by the latest order before the fill's own."""
    fills = load(spark, folder, "fills")
    start = F.timestamp_micros(bucket_start_micros("time", EVERY)).alias("at")
    pl = read_money("pl")
    per_bar = fills.groupBy(*BY, start).agg(F.count("*").alias("fills"), F.count(pl).alias("pl_values"), F.sum(pl).alias("total_pl"))
    orders = trading.position_orders(spark, folder).where("bar_end IS NOT NULL").select(*BY, F.col("bar_end").alias("at"), "position")
    # On equal times fills come first: the order at that time is the one they fill.
    earlier = (Window.partitionBy(*BY).orderBy("at", F.col("position").isNotNull())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = per_bar.unionByName(orders, allowMissingColumns=True).withColumn("held", F.last("position", True).over(earlier))
    name = F.when(F.col("held") == 1, "long").when(F.col("held") == -1, "short").otherwise("flat")
    return both.where("fills IS NOT NULL").groupBy(*BY, name.alias("position")).agg(
        F.sum("fills").alias("fills"), F.sum("pl_values").alias("pl_values"), F.sum("total_pl").alias("total_pl"))
