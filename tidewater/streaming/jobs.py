"""Structured Streaming jobs: quotes to bars, signals and orders; fills to
P&L.

Each job reads an unbounded file source with a declared schema, keeps its
state per instrument beside the checkpoint, and makes every output row appear
exactly once, also across restarts from the same checkpoint.  The functions run the query
until the source is drained (``availableNow``), then return the sink read
back as a batch DataFrame.  Pass the same ``checkpoint`` and ``sink`` again
to resume after new files arrive or after a failure.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tidewater.functions import interval_micros, read_money
from tidewater.operators import signals as S
from tidewater.operators.bars import prepare_ticks
from tidewater.operators.indicators import IndicatorSpec
from tidewater.operators.pnl import cumulative_pnl
from tidewater.plans import trading
from tidewater.plans.trading import Strategy
from tidewater.session import run_dir, ship_package
from tidewater.sources import FILLS, TICKS, load, read_stream
from tidewater.sources.files import Files
from tidewater.streaming import engine

SIGNAL_SPEC = IndicatorSpec(ema_lengths=(5, 10, 20), rsi_length=14, macd=None)
BAR_SCHEMA = T.StructType([
    T.StructField("instrument", T.StringType()), T.StructField("bar_end", T.TimestampType()),
    T.StructField("close", T.DoubleType()), T.StructField("is_filled", T.BooleanType()),
])
SIGNAL_SCHEMA = T.StructType(BAR_SCHEMA.fields + [
    T.StructField(n, T.DoubleType()) for n in SIGNAL_SPEC.columns()] + [
    T.StructField(n, T.IntegerType()) for n in trading.SIGNAL_COLUMNS])
ORDER_SCHEMA = T.StructType([
    T.StructField("instrument", T.StringType()), T.StructField("bar_end", T.TimestampType()),
    T.StructField("action", T.StringType()), T.StructField("units", T.LongType()),
    T.StructField("position", T.IntegerType()),
])
STRATEGY_ORDER_SCHEMA = T.StructType([T.StructField("strategy", T.StringType()), *ORDER_SCHEMA.fields])
#: About how many quotes of a micro-batch one task sorts.
TASK_QUOTES = 500_000
#: Strategies of one session that differ in bars, averages, signal or order size.
STRATEGIES = (
    Strategy("basic"),
    Strategy("confirmed", spec=trading.SPEC, target="SEC_CONFIRM"),
    Strategy("slow", every=dt.timedelta(minutes=15), spec=IndicatorSpec((10, 20, 50), 14, None), units=20_000),
    Strategy("macd", every=dt.timedelta(minutes=15), spec=trading.SPEC, target="MACD_CROSS"),
)


def table_glob(folder: str, name: str) -> str:
    """A file stream watches a folder or a glob; this glob matches exactly
    the one file ``<name>.parquet`` of a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def _locations(spark, job, checkpoint, sink):
    base = run_dir(spark, job)
    return checkpoint or f"{base}/checkpoint", sink or f"{base}/sink"


def _start(spark: SparkSession, writer, state_partitions: int | None = None):
    """Start a streaming query whose state has ``state_partitions`` partitions
    (default: the cluster's default parallelism).  Spark fixes that number
    from ``spark.sql.shuffle.partitions`` when a checkpoint is first started
    and keeps it for the checkpoint's life; the session's own setting is
    restored once the query has taken its copy of the configuration."""
    key = "spark.sql.shuffle.partitions"
    wanted = state_partitions or spark.sparkContext.defaultParallelism
    before = spark.conf.get(key)
    spark.conf.set(key, str(wanted))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def _run(df: DataFrame, checkpoint: str, sink: str, fmt: str = "parquet") -> None:
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink)
              .trigger(availableNow=True))
    _start(df.sparkSession, writer).awaitTermination()


def _read_sink(spark, sink, schema):
    """Rows committed to a file sink; empty when the stream has written none."""
    if not Files(spark).exists(sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink)


# ---------------------------------------------------------------- quotes in micro-batches

class BatchTables:
    """Tables of which each micro-batch writes one part, below ``path``.

    A batch that runs again after a failure writes its part anew and the newest
    finished one counts, so every row is there once."""

    def __init__(self, spark: SparkSession, path: str, schema):
        self.spark, self.path, self.schema, self.files = spark, path, schema, Files(spark)

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        return self.read(self.files.write_attempt(rows, f"{self.path}/{batch}"))

    def read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def part(self, batch: int) -> DataFrame | None:
        path = self.files.complete(f"{self.path}/{batch}")
        return self.read(path) if path else None

    def whole(self) -> DataFrame:
        parts = (self.files.complete(f"{self.path}/{n}") for n in self.files.children_numbers(self.path))
        return self.read(*filter(None, parts))


def stored_states(spark: SparkSession, candles: DataFrame | None, strategies: Sequence[Strategy], checkpoint: str) -> DataFrame:
    """The states in which the history leaves every instrument, written once
    next to the checkpoint, so that a restart begins from the same ones.  A
    table whose write was cut short is written again."""
    path, files = f"{checkpoint.rstrip('/')}-seeds", Files(spark)
    if candles is None:
        return spark.createDataFrame([], engine.SERIES)
    stored = files.complete(path)
    if not stored:
        states = [engine.history_states(trading.history_bar_rows(candles, every=s.every), s) for s in strategies]
        stored = files.write_attempt(reduce(DataFrame.unionByName, states), path)
    return spark.read.schema(engine.SERIES).parquet(stored)


def run_quotes(spark: SparkSession, source: str, emit: str, sink: str, checkpoint: str, strategies: Sequence[Strategy],
               candles: DataFrame | None = None, max_files_per_trigger: int | None = None, delay: dt.timedelta = engine.NONE,
               wait: dt.timedelta = engine.NONE) -> DataFrame:
    """Read quotes until the source is drained and return all that was emitted.

    ``emit`` is ``'bars'`` (of the first strategy's length), ``'signals'`` (of
    the first strategy) or ``'orders'`` (of all).  ``delay`` is how long after a
    bar's end its quotes are still accepted.  With ``wait``, quotes are held back
    for so long and put in the order of ``received_at``, for files that come in
    the wrong order; the last ones stay for the next run, and
    :func:`misplaced_quotes` lists those that came too late even so.  Each batch reads the tables that
    its predecessor left and writes its own, so a batch can be repeated."""
    schema = {"bars": BAR_SCHEMA, "signals": SIGNAL_SCHEMA, "orders": STRATEGY_ORDER_SCHEMA}[emit]
    out = BatchTables(spark, sink, schema)
    open_bars = BatchTables(spark, f"{checkpoint}-bars", engine.OPEN_BARS)
    states = BatchTables(spark, f"{checkpoint}-states", engine.SERIES)
    arrivals = BatchTables(spark, f"{checkpoint}-arrivals", engine.ARRIVALS)
    seeds = stored_states(spark, candles, strategies, checkpoint) if emit != "bars" else None
    lengths = sorted({s.every for s in (strategies if emit == "orders" else strategies[:1])})
    passed = ["strategy", "instrument", "bar_end", "is_decision", "target", "held", "state"]

    def process(batch: DataFrame, number: int) -> None:
        # Spark fixes the partitions of a stream at its start, however much a micro-batch brings.
        quotes, conf = batch.count(), batch.sparkSession.conf
        conf.set("spark.sql.shuffle.partitions", max(spark.sparkContext.defaultParallelism, quotes // TASK_QUOTES + 1))
        # Adaptive execution would merge partitions by their packed size, which is far below what sorting takes.
        conf.set("spark.sql.adaptive.coalescePartitions.enabled", quotes <= TASK_QUOTES)
        before = open_bars.part(number - 1) or open_bars.read()
        if wait:
            batch = arrivals.write(engine.order_arrivals(batch, arrivals.part(number - 1) or arrivals.read(), wait), number).where("released")
        ticks = prepare_ticks(batch.select(TICKS.names))
        bars = open_bars.write(engine.advance_bars(ticks, before, lengths, delay), number)
        if emit == "bars":
            out.write(engine.emitted_bars(bars, lengths[0]).drop("is_decision"), number)
            return
        old = states.part(number - 1) or seeds
        series = [engine.extend_series(engine.emitted_bars(bars, s.every), old, s) for s in (strategies if emit == "orders" else strategies[:1])]
        found = series[0] if emit == "signals" else reduce(DataFrame.unionByName, (x.select(passed) for x in series))
        found = spark.read.parquet(out.files.write_attempt(found, f"{checkpoint}-series/{number}"))
        out.write(found.select(SIGNAL_SCHEMA.names) if emit == "signals" else engine.new_orders(found, strategies), number)
        states.write(engine.next_states(found, old), number)

    ticks = read_stream(spark, source, TICKS, max_files_per_trigger=max_files_per_trigger)
    _start(spark, ticks.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True)).awaitTermination()
    return out.whole()


def misplaced_quotes(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Quotes whose file came more than the job's ``wait`` after quotes that
    were received later.  They were still used, in the batch that read them."""
    return BatchTables(spark, f"{checkpoint}-arrivals", engine.ARRIVALS).whole().where("misplaced").select(TICKS.names)


# ---------------------------------------------------------------- quote jobs

def run_stream_bars(spark: SparkSession, source: str, checkpoint: str | None = None,
                    sink: str | None = None, max_files_per_trigger: int | None = None,
                    delay: dt.timedelta = engine.NONE, every: dt.timedelta = trading.EVERY,
                    wait: dt.timedelta = engine.NONE) -> DataFrame:
    """Closed, gap-filled bars from a quote stream, each emitted once; ticks
    arriving more than ``delay`` after their bar closed are dropped."""
    checkpoint, sink = _locations(spark, "stream_bars", checkpoint, sink)
    return run_quotes(spark, source, "bars", sink, checkpoint, [Strategy(every=every)], None, max_files_per_trigger, delay, wait)


def run_stream_signals(spark: SparkSession, source: str, candles: DataFrame,
                       checkpoint: str | None = None, sink: str | None = None,
                       max_files_per_trigger: int | None = None, delay: dt.timedelta = engine.NONE,
                       wait: dt.timedelta = engine.NONE) -> DataFrame:
    """Indicators and signals at every streamed bar, warm-started from history."""
    checkpoint, sink = _locations(spark, "stream_signals", checkpoint, sink)
    return run_quotes(spark, source, "signals", sink, checkpoint, [Strategy(spec=SIGNAL_SPEC, signals=trading.add_signals)], candles,
                      max_files_per_trigger, delay, wait)


def run_stream_orders(spark: SparkSession, source: str, candles: DataFrame,
                      checkpoint: str | None = None, sink: str | None = None,
                      max_files_per_trigger: int | None = None, strategies: Sequence[Strategy] = (Strategy(),),
                      delay: dt.timedelta = engine.NONE, wait: dt.timedelta = engine.NONE) -> DataFrame:
    """Orders appended whenever a strategy's signal moves its position."""
    checkpoint, sink = _locations(spark, "stream_orders", checkpoint, sink)
    return run_quotes(spark, source, "orders", sink, checkpoint, strategies, candles, max_files_per_trigger, delay, wait)


def run_trading_session(spark: SparkSession, source: str, candles: DataFrame,
                        location: str | None = None, max_files_per_trigger: int | None = None,
                        strategies: Sequence[Strategy] = (Strategy(),), delay: dt.timedelta = engine.NONE,
                        wait: dt.timedelta = engine.NONE) -> DataFrame:
    """Whole trading job: history bars and their freshness report, warm
    start, streamed orders with a checkpoint, and after the stream stops the
    close-out orders of each strategy.  The orders table is
    ``<location>/orders``: what the stream appended, and the close-out part,
    which is keyed by the last batch so that reruns never repeat it."""
    location = location or run_dir(spark, "trading_session")
    files = Files(spark)
    for every in sorted({s.every for s in strategies}):
        fresh = trading.B.freshness(trading.history_bar_rows(candles, every=every), trading.BY, trading.AS_OF, every)
        files.write_attempt(fresh, f"{location}/freshness/{interval_micros(every) // 1_000_000}")
    streamed = run_stream_orders(spark, source, candles, f"{location}/checkpoint", f"{location}/orders/stream", max_files_per_trigger,
                                 strategies, delay, wait)
    closing = [S.close_out(streamed.where(F.col("strategy") == s.name), ["strategy", *trading.BY], s.units) for s in strategies]
    closing = reduce(DataFrame.unionByName, closing).select(
        "strategy", "instrument", F.lit(None).cast("timestamp").alias("bar_end"), "action", "units", F.lit(0).alias("position"))
    done = files.children_numbers(f"{location}/checkpoint/commits")
    target = f"{location}/orders/close_out/{done[-1] if done else -1}"
    if not files.complete(target):
        files.write_attempt(closing, target)
    return read_orders(spark, location)


def read_orders(spark: SparkSession, location: str) -> DataFrame:
    """The session's orders table: every streamed order, then the close-out
    written when the stream last stopped."""
    streamed = BatchTables(spark, f"{location}/orders/stream", STRATEGY_ORDER_SCHEMA).whole()
    files = Files(spark)
    ends = files.children_numbers(f"{location}/orders/close_out")
    closed = files.complete(f"{location}/orders/close_out/{ends[-1]}") if ends else None
    if not closed:
        return streamed
    return streamed.unionByName(spark.read.schema(STRATEGY_ORDER_SCHEMA).parquet(closed))


# ---------------------------------------------------------------- fill jobs

def _report_fn(key, batches, state):
    before = state.get[0] if state.exists else None
    pdf = pd.concat(list(batches), ignore_index=True).sort_values(["time", "fill_id"], kind="stable")
    pl = pdf["_pl"].astype("float64")
    started = pl.notna().cummax() | (before is not None)
    pdf["pl"], pdf["cum_pl"] = pl, (pl.fillna(0.0).cumsum() + (before or 0.0)).where(started)
    state.update((float(pdf["cum_pl"].iloc[-1]) if started.iloc[-1] else None,))
    yield pdf[REPORT_SCHEMA.names]


REPORT_SCHEMA = T.StructType([
    T.StructField("fill_id", T.LongType()), T.StructField("instrument", T.StringType()),
    T.StructField("time", T.TimestampType()), T.StructField("action", T.StringType()),
    T.StructField("units", T.LongType()), T.StructField("price", T.DoubleType()),
    T.StructField("pl", T.DoubleType()), T.StructField("cum_pl", T.DoubleType()),
])


def run_stream_trade_report(spark: SparkSession, source: str, checkpoint: str | None = None,
                            sink: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """One report row per fill as it arrives, with the running P&L; the
    running total is the only state per instrument."""
    checkpoint, sink = _locations(spark, "stream_trade_report", checkpoint, sink)
    ship_package(spark)
    fills = read_stream(spark, source, FILLS, max_files_per_trigger=max_files_per_trigger)
    rows = fills.withColumn("_pl", read_money("pl")).groupBy(
        "instrument").applyInPandasWithState(_report_fn, REPORT_SCHEMA, "cum double", "append",
                                              GroupStateTimeout.NoTimeout)
    _run(rows, checkpoint, sink)
    return _read_sink(spark, sink, REPORT_SCHEMA)


PNL_SCHEMA = T.StructType([
    T.StructField("instrument", T.StringType()), T.StructField("fills", T.LongType()),
    T.StructField("pl_values", T.LongType()), T.StructField("total_pl", T.DoubleType()),
    T.StructField("last_fill_time", T.TimestampType()),
])


def run_stream_pnl(spark: SparkSession, source: str, checkpoint: str | None = None,
                   target: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Cumulative P&L per instrument kept current as fills stream in.

    A streaming aggregation holds one row per instrument in the state store;
    each micro-batch publishes the complete, updated totals as
    ``<target>/<batch id>``.  A replayed batch publishes the same totals once
    more, so no fill counts twice; readers take the latest finished batch."""
    checkpoint, target = _locations(spark, "stream_pnl", checkpoint, target)
    fills = read_stream(spark, source, FILLS, max_files_per_trigger=max_files_per_trigger)
    totals = cumulative_pnl(fills)

    def publish(batch: DataFrame, batch_id: int) -> None:
        Files(spark).write_attempt(batch, f"{target}/{batch_id}")

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    _start(spark, writer).awaitTermination()
    return read_pnl(spark, target)


def read_pnl(spark: SparkSession, target: str) -> DataFrame:
    """The latest published P&L totals."""
    files = Files(spark)
    done = (files.complete(f"{target}/{n}") for n in reversed(files.children_numbers(target)))
    latest = next(filter(None, done), None)
    if not latest:
        return spark.createDataFrame([], PNL_SCHEMA)
    return spark.read.schema(PNL_SCHEMA).parquet(latest)


# ---------------------------------------------------------------- jobs over a folder of tables

def stream_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed bars from the folder's quotes."""
    return run_stream_bars(spark, table_glob(folder, "ticks"))


def stream_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed signals, warm-started from the folder's candles."""
    return run_stream_signals(spark, table_glob(folder, "ticks"), load(spark, folder, "candles"))


def stream_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed orders, warm-started from the folder's candles."""
    return run_stream_orders(spark, table_glob(folder, "ticks"), load(spark, folder, "candles")).drop("strategy")


def trading_session(spark: SparkSession, folder: str) -> DataFrame:
    """The whole trading session over the folder's candles and quotes."""
    return run_trading_session(spark, table_glob(folder, "ticks"), load(spark, folder, "candles")).drop("strategy")


def multi_strategy_session(spark: SparkSession, folder: str) -> DataFrame:
    """One trading session in which four strategies trade the same quotes."""
    return run_trading_session(spark, table_glob(folder, "ticks"), load(spark, folder, "candles"), strategies=STRATEGIES)


def stream_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed P&L totals over the folder's fills."""
    return run_stream_pnl(spark, table_glob(folder, "fills"))


def stream_trade_report(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed trade report over the folder's fills."""
    return run_stream_trade_report(spark, table_glob(folder, "fills"))
