"""Trading jobs: candles and ticks to bars, indicators, signals, orders and
profit and loss.

Parameters of the strategy are module constants and keyword arguments: the
decision time ``AS_OF`` (the look-back history ends there), five days of
history, five-minute bars, EMA 5 / 10 / 20, RSI 14, MACD 12 / 26 / 9 and
orders of 10,000 units.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import bars as B
from tidewater.operators import pnl
from tidewater.operators import signals as S
from tidewater.operators.indicators import IndicatorSpec, with_indicators
from tidewater.functions import bucket_start_micros, read_money
from tidewater.session import run_dir
from tidewater.sources import load
from tidewater.sources.files import Files

AS_OF = dt.datetime(2025, 3, 9, 22, 18, tzinfo=dt.timezone.utc)
DAYS = 5
EVERY = B.FIVE_MINUTES
UNITS = 10_000
BY = ["instrument"]
SPEC = IndicatorSpec(ema_lengths=(5, 10, 20), rsi_length=14, macd=(12, 26, 9))
SIGNAL_COLUMNS = ["EMA_SIGNAL", "RSI_SIGNAL", "FIRST_CONFIRM"]


# ---------------------------------------------------------------- building blocks

def history_bar_rows(candles: DataFrame, as_of: dt.datetime = AS_OF, days: int = DAYS,
                     every: dt.timedelta = EVERY) -> DataFrame:
    """Closed history bars: last close per bucket, empty buckets absent, the
    open last bar removed."""
    closes = B.history_closes(candles, as_of, days)
    return B.drop_open_bar(B.resample_last(closes, BY, "ts", "close", every), BY)


def live_bar_rows(ticks: DataFrame, every: dt.timedelta = EVERY,
                  decision: str | None = None) -> DataFrame:
    """Closed live bars from ticks with a mid price; silent buckets carry the
    last close and are flagged ``is_filled``; the open bar is removed."""
    mids = B.prepare_ticks(ticks).where(F.col("mid").isNotNull())
    real = B.resample_last(mids, BY, "ts", "mid", every, seq="tick_id")
    return B.fill_gaps(real, BY, every, drop_last=True, decision=decision)


def series_rows(candles: DataFrame, ticks: DataFrame, live: DataFrame | None = None) -> DataFrame:
    """History bars then later live bars per instrument, with source and the
    decision flag (live bars closed by a real tick in the next bucket)."""
    hist = history_bar_rows(candles).withColumns(
        {"is_filled": F.lit(False), "is_decision": F.lit(False)})
    live = live if live is not None else live_bar_rows(ticks, decision="is_decision")
    return B.splice_history(hist, live, BY)


def add_signals(bars: DataFrame, spec: IndicatorSpec = SPEC) -> DataFrame:
    """The trend, momentum and confirmed signals of bars with indicators."""
    ema = [f"EMA_{n}" for n in spec.ema_lengths]
    return bars.withColumns({
        "EMA_SIGNAL": S.trend_signal(*ema),
        "RSI_SIGNAL": S.threshold_signal(f"RSI_{spec.rsi_length}", 50.0),
    }).withColumn("FIRST_CONFIRM", S.confirm("EMA_SIGNAL", "RSI_SIGNAL"))


def signal_rows(series: DataFrame, spec: IndicatorSpec = SPEC) -> DataFrame:
    """Series with indicators and the trend, momentum and confirmed signals."""
    return add_signals(with_indicators(series, BY, "bar_end", "close", spec), spec)


def apply_strategy(series: DataFrame, strategy=None) -> DataFrame:
    """Run a strategy, a ``DataFrame -> DataFrame`` step that adds a target
    position column, over a bar series; the default is :func:`signal_rows`
    (EMA trend confirmed by RSI momentum).  Strategies that need a
    recurrence can use :func:`with_indicators` or their own grouped pass."""
    return series.transform(strategy or signal_rows)


def second_confirm_rows(signals: DataFrame) -> DataFrame:
    return signals.withColumn("MACD_CROSS", S.macd_side("MACD_LINE", "MACD_SIGNAL_LINE")) \
        .withColumn("SEC_CONFIRM", S.confirm("FIRST_CONFIRM", "MACD_CROSS"))


@dataclass(frozen=True)
class Strategy:
    """How to trade a bar series: its bar length, indicators and order size,
    and ``signals``, a ``DataFrame -> DataFrame`` step that adds signal columns to
    bars with indicators, of which ``target`` is the position to hold.  Batch
    and streaming jobs take the same strategies."""

    name: str = "basic"
    every: dt.timedelta = EVERY
    spec: IndicatorSpec = IndicatorSpec(ema_lengths=(5, 10, 20), rsi_length=14, macd=None)
    target: str = "FIRST_CONFIRM"
    units: int = UNITS
    signals: Callable[[DataFrame], DataFrame] | None = None

    def add_target(self, bars: DataFrame) -> DataFrame:
        if self.signals:
            return self.signals(bars)
        bars = add_signals(bars, self.spec)
        return second_confirm_rows(bars) if self.spec.macd else bars


def decision_rows(signals: DataFrame) -> DataFrame:
    return signals.where((F.col("source") == "live") & F.col("is_decision"))


def orders_from(decisions: DataFrame, signal: str = "FIRST_CONFIRM",
                units: int = UNITS) -> DataFrame:
    """Orders from decision bars, without the close-out."""
    return S.position_changes(decisions, BY, "bar_end", signal, units)


def end_trading(spark: SparkSession, orders: DataFrame, table: str) -> DataFrame:
    """Store a finished session's ``orders`` at ``table``, append an order for
    each position they leave open, and return the appended orders.

    Both parts are written once: ending the same session again finds them, and
    a part whose write was cut short is written again."""
    files = Files(spark)
    placed, closing = f"{table}/placed", f"{table}/close_out"
    stored = spark.read.parquet(files.complete(placed) or files.write_attempt(orders, placed))
    return spark.read.parquet(
        files.complete(closing) or files.write_attempt(S.close_out(stored, BY, UNITS), closing))


def read_session_orders(spark: SparkSession, table: str) -> DataFrame:
    """The orders table that :func:`end_trading` leaves: the placed orders and
    their close-outs (``bar_end`` NULL, position 0)."""
    placed, closing = (spark.read.parquet(Files(spark).complete(f"{table}/{part}")) for part in ("placed", "close_out"))
    return placed.unionByName(closing.select(
        *BY, F.lit(None).cast("timestamp").alias("bar_end"), "action", "units", F.lit(0).alias("position")))


def fill_totals(fills: DataFrame) -> DataFrame:
    """Fills added up per instrument and the bar whose order they answer: their
    number, first time, total units, and action (NULL when they differ)."""
    bar_end = F.timestamp_micros(bucket_start_micros("time", EVERY)).alias("bar_end")
    action = F.when(F.min("action") == F.max("action"), F.min("action"))
    return fills.groupBy(*BY, bar_end).agg(
        F.count("*").alias("fills"), F.min("time").alias("fill_time"), action.alias("fill_action"), F.sum("units").alias("fill_units"))


def _tables(spark, folder, *names):
    return [load(spark, folder, n) for n in names]


def _signals(spark, folder, spec: IndicatorSpec = SPEC) -> DataFrame:
    candles, ticks = _tables(spark, folder, "candles", "ticks")
    return apply_strategy(series_rows(candles, ticks), lambda s: signal_rows(s, spec))


# ---------------------------------------------------------------- jobs

def history_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL candle closes of the five days up to the decision time."""
    (candles,) = _tables(spark, folder, "candles")
    return B.history_closes(candles, AS_OF, DAYS)


def history_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Closed five-minute history bars per instrument."""
    (candles,) = _tables(spark, folder, "candles")
    return history_bar_rows(candles)


def bar_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Last history bar per instrument and whether it is recent enough."""
    (candles,) = _tables(spark, folder, "candles")
    return B.freshness(history_bar_rows(candles), BY, AS_OF, EVERY)


def tick_mid_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Mid price of every quote."""
    (ticks,) = _tables(spark, folder, "ticks")
    return B.prepare_ticks(ticks)


def live_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Closed, gap-filled five-minute live bars per instrument."""
    (ticks,) = _tables(spark, folder, "ticks")
    return live_bar_rows(ticks)


def bar_series(spark: SparkSession, folder: str) -> DataFrame:
    """History bars followed by later live bars per instrument."""
    candles, ticks = _tables(spark, folder, "candles", "ticks")
    return series_rows(candles, ticks).select("instrument", "bar_end", "close", "is_filled",
                                              "source")


def ema_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """EMA 5, 10 and 20 of the bar closes."""
    spec = IndicatorSpec(ema_lengths=(5, 10, 20), rsi_length=None, macd=None)
    candles, ticks = _tables(spark, folder, "candles", "ticks")
    series = series_rows(candles, ticks).select("instrument", "bar_end", "close")
    return with_indicators(series, BY, spec=spec)


def rsi_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Fourteen-bar RSI of the bar closes."""
    spec = IndicatorSpec(ema_lengths=(), rsi_length=14, macd=None)
    candles, ticks = _tables(spark, folder, "candles", "ticks")
    series = series_rows(candles, ticks).select("instrument", "bar_end", "close")
    return with_indicators(series, BY, spec=spec)


def macd_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """MACD line, histogram and signal line of the bar closes."""
    spec = IndicatorSpec(ema_lengths=(), rsi_length=None, macd=(12, 26, 9))
    candles, ticks = _tables(spark, folder, "candles", "ticks")
    series = series_rows(candles, ticks).select("instrument", "bar_end", "close")
    return with_indicators(series, BY, spec=spec)


def strategy_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Trend, momentum and confirmed signals per bar."""
    spec = IndicatorSpec(ema_lengths=(5, 10, 20), rsi_length=14, macd=None)
    return _signals(spark, folder, spec).select(
        "instrument", "bar_end", "close", "EMA_5", "EMA_10", "EMA_20", "RSI_14",
        *SIGNAL_COLUMNS)


def second_confirmation(spark: SparkSession, folder: str) -> DataFrame:
    """MACD side of its signal line and agreement with the first confirmation."""
    return second_confirm_rows(_signals(spark, folder)).select(
        "instrument", "bar_end", "FIRST_CONFIRM", "MACD_LINE", "MACD_SIGNAL_LINE",
        "MACD_CROSS", "SEC_CONFIRM")


def decision_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Live bars closed by a real tick in the next bucket."""
    spec = IndicatorSpec(ema_lengths=(5, 10, 20), rsi_length=14, macd=None)
    return decision_rows(_signals(spark, folder, spec)).select(
        "instrument", "bar_end", "close", "is_filled", "FIRST_CONFIRM")


def position_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders moving each instrument's position, ending with a close-out."""
    spec = IndicatorSpec(ema_lengths=(5, 10, 20), rsi_length=14, macd=None)
    orders = orders_from(decision_rows(_signals(spark, folder, spec)))
    return S.with_close_out(orders, BY, UNITS)


def position_orders_second_confirm(spark: SparkSession, folder: str) -> DataFrame:
    """The same order rules trading the second confirmation."""
    orders = orders_from(decision_rows(second_confirm_rows(_signals(spark, folder))),
                         "SEC_CONFIRM")
    return S.with_close_out(orders, BY, UNITS)


def order_close_out(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One neutralising order per instrument left holding a position, appended
    to the orders table at ``target``."""
    spec = IndicatorSpec(ema_lengths=(5, 10, 20), rsi_length=14, macd=None)
    orders = orders_from(decision_rows(_signals(spark, folder, spec)))
    return end_trading(spark, orders, target or run_dir(spark, "orders"))


def current_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Latest closed bar and the target position per instrument."""
    spec = IndicatorSpec(ema_lengths=(5, 10, 20), rsi_length=14, macd=None)
    rows = _signals(spark, folder, spec).select(
        "instrument", "bar_end", "close", "source", F.col("FIRST_CONFIRM").alias("target_position"))
    return B.latest(rows, BY, "bar_end")


def bar_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Filled bars and the longest silent stretch per instrument."""
    (ticks,) = _tables(spark, folder, "ticks")
    return B.gap_runs(live_bar_rows(ticks), BY)


def late_tick_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks arriving after their bar closed, per instrument."""
    (ticks,) = _tables(spark, folder, "ticks")
    flagged = B.flag_late_ticks(ticks.select("tick_id", "instrument", "ts", "received_at"),
                                "instrument", EVERY).where(~F.col("is_copy"))
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1e6)
    out = flagged.groupBy(*BY).agg(
        F.count(F.lit(1)).alias("ticks"), F.count_if("is_late").alias("late_ticks"),
        F.max(F.when(F.col("is_late"), delay)).alias("max_delay_seconds"))
    return out.select("instrument", "ticks", "late_ticks",
                      (F.col("late_ticks") / F.col("ticks")).alias("late_share"),
                      "max_delay_seconds")


def trade_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each fill with its P&L and the running total per instrument."""
    (fills,) = _tables(spark, folder, "fills")
    return pnl.trade_report(fills)


def cumulative_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Total realised P&L per instrument."""
    (fills,) = _tables(spark, folder, "fills")
    return pnl.cumulative_pnl(fills)


def order_fill_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Strategy orders matched to broker fills.

    A fill answers the order of the bar whose end is the start of the fill's
    five-minute bucket (fills come just after a bar end) on the same
    instrument.  An order may be filled in parts, so the fills of a bar are
    added up first.  ``status`` is ``'matched'`` when action and units agree,
    ``'mismatched'`` when they do not (or the parts name different actions),
    ``'order_without_fill'`` or ``'fill_without_order'`` otherwise.
    Close-out orders carry no bar and so never match.
    """
    spec = IndicatorSpec(ema_lengths=(5, 10, 20), rsi_length=14, macd=None)
    orders = S.with_close_out(orders_from(decision_rows(_signals(spark, folder, spec))), BY, UNITS)
    (fills,) = _tables(spark, folder, "fills")
    f = fill_totals(fills)
    o = orders.select("instrument", "bar_end", F.col("action").alias("order_action"),
                      F.col("units").alias("order_units"), F.lit(True).alias("_order"))
    both = o.join(f, ["instrument", "bar_end"], "full_outer")
    status = (F.when(F.col("_order").isNull(), F.lit("fill_without_order"))
              .when(F.col("fills").isNull(), F.lit("order_without_fill"))
              .when((F.col("order_action") == F.col("fill_action"))
                    & (F.col("order_units") == F.col("fill_units")), F.lit("matched"))
              .otherwise(F.lit("mismatched")))
    return both.select("instrument", "bar_end", "order_action", "order_units", "fills",
                       "fill_time", "fill_action", "fill_units", status.alias("status"))


def daily_realised_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Per instrument and UTC day of the fill: fills, readable P&L values,
    their total, and the numbers of winning and losing fills."""
    (fills,) = _tables(spark, folder, "fills")
    pl = read_money("pl")
    return (fills.groupBy("instrument", F.to_date("time").alias("day"))
            .agg(F.count(F.lit(1)).alias("fills"), F.count(pl).alias("pl_values"),
                 F.sum(pl).alias("total_pl"),
                 F.count_if(pl > 0).alias("winning_fills"),
                 F.count_if(pl < 0).alias("losing_fills"))
            .orderBy("instrument", "day"))
