"""Streamed results equal batch results, across micro-batches and restarts (the hand-built quotes are made up)."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from tidewater.operators import bars as B
from tidewater.operators.pnl import cumulative_pnl, trade_report
from tidewater.plans import trading
from tidewater.sources import TICKS, load
from tidewater.streaming import engine, jobs

UTC = dt.timezone.utc


def _write_chunks(table: pa.Table, folder, names):
    os.makedirs(folder, exist_ok=True)
    bounds = [round(i * table.num_rows / len(names)) for i in range(len(names) + 1)]
    for name, lo, hi in zip(names, bounds, bounds[1:]):
        pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, name))
    _deliver_in_order(folder)


def _deliver_in_order(folder):
    """Give the files increasing modification times, by which Spark takes them."""
    for k, name in enumerate(sorted(os.listdir(folder))):
        os.utime(os.path.join(folder, name), (1_700_000_000 + k, 1_700_000_000 + k))


def _arrival_sorted(path):
    t = pq.read_table(path)
    return t.sort_by([("received_at", "ascending"), ("tick_id", "ascending")])


def _batch_bars(ticks):
    ontime = B.flag_late_ticks(ticks).where(~F.col("is_late")).drop("is_late", "is_copy")
    return trading.live_bar_rows(ontime)


def test_stream_bars_equal_batch_across_batches_and_restart(spark, odd_dir, tmp_path):
    table = _arrival_sorted(os.path.join(odd_dir, "ticks.parquet"))
    src, ck, sink = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    names = [f"part-{i:03d}.parquet" for i in range(6)]
    full = table
    _write_chunks(full.slice(0, full.num_rows // 2), src, names[:3])
    jobs.run_stream_bars(spark, src, ck, sink, max_files_per_trigger=1)
    _write_chunks(full.slice(full.num_rows // 2), src, names[3:])
    got = jobs.run_stream_bars(spark, src, ck, sink, max_files_per_trigger=1)
    want = _batch_bars(load(spark, odd_dir, "ticks"))
    assert_same(spark_rows(got), spark_rows(want), "stream_bars")
    again = jobs.run_stream_bars(spark, src, ck, sink, max_files_per_trigger=1)
    assert again.count() == got.count()


def test_large_micro_batches_are_spread_over_more_tasks(spark, odd_dir, monkeypatch):
    parts, advance = [], engine.advance_bars

    def watch(ticks, *rest):
        parts.append(int(ticks.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        return advance(ticks, *rest)

    monkeypatch.setattr(engine, "advance_bars", watch)
    ticks = load(spark, odd_dir, "ticks")
    monkeypatch.setattr(jobs, "TASK_QUOTES", ticks.count() // 20)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert_same(spark_rows(jobs.stream_bars(spark, odd_dir)), spark_rows(_batch_bars(ticks)), "stream_bars")
    assert parts and parts[0] > 20 and spark.conf.get("spark.sql.shuffle.partitions") == before


@pytest.mark.parametrize("run", [jobs.run_stream_orders, jobs.run_stream_signals, jobs.run_trading_session])
def test_no_task_sorts_many_more_quotes_than_its_share(run, spark, odd_dir, tmp_path, monkeypatch):
    largest, running = [], engine.blocked_running

    def watch(*args, **options):
        out = running(*args, **options)
        tasks = out.groupBy(F.spark_partition_id()).agg(F.count("*").alias("quotes"), F.max("_earlier")).collect()
        largest.append(max(t.quotes for t in tasks))
        return out

    monkeypatch.setattr(engine, "blocked_running", watch)
    table = _arrival_sorted(os.path.join(odd_dir, "ticks.parquet"))
    share = table.num_rows // 40
    monkeypatch.setattr(jobs, "TASK_QUOTES", share)
    _write_chunks(table, str(tmp_path), [f"part-{i}.parquet" for i in range(4)])
    run(spark, str(tmp_path), load(spark, odd_dir, "candles"))
    assert largest and max(largest) < 3 * share


def test_late_tick_in_next_batch_changes_nothing(spark, tmp_path):
    def at(h, m, s=0):
        return dt.datetime(2024, 1, 2, h, m, s, tzinfo=UTC)

    mids = [((9, 0, 10), 1.10), ((9, 4, 59), 1.12), ((9, 5, 0), 1.13), ((9, 6, 0), 1.14),
            ((9, 21, 0), 1.11), ((9, 26, 0), 1.15)]
    rows = [(i + 1, "EUR_USD", at(*t), m - 0.0001, m + 0.0001, at(*t)) for i, (t, m) in enumerate(mids)]
    late = (99, "EUR_USD", at(9, 3), 5.0, 5.0, at(9, 6, 30))
    src = str(tmp_path / "in")
    os.makedirs(src)
    schema = pa.schema([("tick_id", pa.int64()), ("instrument", pa.string()),
                        ("ts", pa.timestamp("us", tz="UTC")), ("bid", pa.float64()),
                        ("ask", pa.float64()), ("received_at", pa.timestamp("us", tz="UTC"))])
    for name, part in (("a", rows[:4]), ("b", [late] + rows[4:])):
        cols = list(zip(*part))
        pq.write_table(pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)],
                                schema=schema), f"{src}/{name}.parquet")
        os.utime(f"{src}/{name}.parquet", (1_700_000_000 + ord(name),) * 2)  # files are read by time
    got = jobs.run_stream_bars(spark, src, str(tmp_path / "ck"), str(tmp_path / "out"),
                               max_files_per_trigger=1).orderBy("bar_end").collect()
    assert [(r.bar_end.strftime("%H:%M"), round(r.close, 6), r.is_filled) for r in got] == [
        ("09:05", 1.12, False), ("09:10", 1.14, False), ("09:15", 1.14, True),
        ("09:20", 1.14, True), ("09:25", 1.11, False)]


def test_stream_orders_restart_emits_each_order_once(spark, odd_dir, tmp_path):
    table = _arrival_sorted(os.path.join(odd_dir, "ticks.parquet"))
    src, ck, sink = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    names = [f"part-{i:03d}.parquet" for i in range(4)]
    candles = load(spark, odd_dir, "candles")
    _write_chunks(table.slice(0, table.num_rows // 2), src, names[:2])
    jobs.run_stream_orders(spark, src, candles, ck, sink, max_files_per_trigger=1)
    _write_chunks(table.slice(table.num_rows // 2), src, names[2:])
    got = jobs.run_stream_orders(spark, src, candles, ck, sink, max_files_per_trigger=1)
    one_shot = jobs.run_stream_orders(spark, os.path.join(odd_dir, "ticks.parque[t]"), candles)
    assert_same(spark_rows(got), spark_rows(one_shot), "stream_orders")
    assert got.groupBy("instrument", "bar_end").count().where("count > 1").count() == 0


def test_stream_pnl_and_report_equal_batch_after_restart(spark, odd_dir, tmp_path):
    table = pq.read_table(os.path.join(odd_dir, "fills.parquet")).sort_by(
        [("time", "ascending"), ("fill_id", "ascending")])
    src = str(tmp_path / "in")
    _write_chunks(table.slice(0, 80), src, ["a.parquet"])
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    rck, rout = str(tmp_path / "rck"), str(tmp_path / "rout")
    jobs.run_stream_pnl(spark, src, ck, out)
    jobs.run_stream_trade_report(spark, src, rck, rout)
    _write_chunks(table.slice(80), src, ["b.parquet"])
    totals = jobs.run_stream_pnl(spark, src, ck, out)
    report = jobs.run_stream_trade_report(spark, src, rck, rout)
    fills = load(spark, odd_dir, "fills")
    assert_same(spark_rows(totals), spark_rows(cumulative_pnl(fills)), "stream_pnl")
    assert_same(spark_rows(report), spark_rows(trade_report(fills)), "stream_trade_report")


def test_trading_session_flattens_every_instrument(spark, odd_dir, tmp_path):
    orders = jobs.run_trading_session(spark, os.path.join(odd_dir, "ticks.parque[t]"),
                                      load(spark, odd_dir, "candles"), str(tmp_path / "s"))
    sums = orders.groupBy("instrument").agg(F.sum("units").alias("u")).collect()
    assert sums and all(r.u == 0 for r in sums)
    assert spark.read.parquet(str(tmp_path / "s" / "freshness" / "300" / "0")).count() > 0


def test_session_rerun_adds_no_second_close_out(spark, odd_dir, tmp_path):
    src = os.path.join(odd_dir, "ticks.parque[t]")
    candles = load(spark, odd_dir, "candles")
    first = jobs.run_trading_session(spark, src, candles, str(tmp_path / "s"))
    again = jobs.run_trading_session(spark, src, candles, str(tmp_path / "s"))
    assert again.count() == first.count()
    assert again.where(F.col("bar_end").isNull()).count() == first.where(
        F.col("bar_end").isNull()).count()


def test_empty_stream_gives_empty_results(spark, tmp_path):
    src = str(tmp_path / "in")
    os.makedirs(src)
    out = jobs.run_stream_bars(spark, src, str(tmp_path / "ck"), str(tmp_path / "out"))
    assert out.count() == 0 and out.columns == ["instrument", "bar_end", "close", "is_filled"]


def test_stream_signals_restart_equals_one_shot(spark, odd_dir, tmp_path):
    table = _arrival_sorted(os.path.join(odd_dir, "ticks.parquet"))
    src, ck, sink = str(tmp_path / "in"), str(tmp_path / "ck"), str(tmp_path / "out")
    names = [f"part-{i:03d}.parquet" for i in range(3)]
    candles = load(spark, odd_dir, "candles")
    _write_chunks(table.slice(0, table.num_rows // 3), src, names[:1])
    jobs.run_stream_signals(spark, src, candles, ck, sink)
    _write_chunks(table.slice(table.num_rows // 3), src, names[1:])
    got = jobs.run_stream_signals(spark, src, candles, ck, sink, max_files_per_trigger=1)
    one_shot = jobs.run_stream_signals(spark, os.path.join(odd_dir, "ticks.parque[t]"), candles)
    assert_same(spark_rows(got), spark_rows(one_shot), "stream_signals")
    assert got.groupBy("instrument", "bar_end").count().where("count > 1").count() == 0


def test_resumed_session_equals_one_session(spark, odd_dir, tmp_path):
    table = _arrival_sorted(os.path.join(odd_dir, "ticks.parquet"))
    src = str(tmp_path / "in")
    candles = load(spark, odd_dir, "candles")
    _write_chunks(table.slice(0, table.num_rows // 2), src, ["part-000.parquet"])
    jobs.run_trading_session(spark, src, candles, str(tmp_path / "s"))
    _write_chunks(table.slice(table.num_rows // 2), src, ["part-001.parquet"])
    resumed = jobs.run_trading_session(spark, src, candles, str(tmp_path / "s"))
    once = jobs.run_trading_session(spark, os.path.join(odd_dir, "ticks.parque[t]"), candles,
                                    str(tmp_path / "once"))
    assert_same(spark_rows(resumed), spark_rows(once), "trading_session")


def test_interrupted_writes_are_made_again(spark, odd_dir, tmp_path):
    source, candles = os.path.join(odd_dir, "tick[s].parquet"), load(spark, odd_dir, "candles")
    clean = spark_rows(jobs.run_trading_session(spark, source, candles, str(tmp_path / "clean")))
    stopped = tmp_path / "stopped"
    os.makedirs(stopped / "checkpoint-seeds" / "0")  # left by a write that was cut short
    first = spark_rows(jobs.run_trading_session(spark, source, candles, str(stopped)))
    assert_same(first, clean, "seeds")
    closed = stopped / "orders" / "close_out"
    for marker in closed.glob("*/*/_SUCCESS"):
        marker.unlink()
    assert_same(spark_rows(jobs.run_trading_session(spark, source, candles, str(stopped))), clean, "close-out")


def test_replayed_pnl_batch_counts_no_fill_twice(spark, odd_dir, tmp_path):
    source, ck, out = os.path.join(odd_dir, "fill[s].parquet"), tmp_path / "ck", tmp_path / "out"
    first = spark_rows(jobs.run_stream_pnl(spark, source, str(ck), str(out)))
    for name in os.listdir(ck / "commits"):  # stopped between publishing and committing
        os.remove(ck / "commits" / name)
    assert_same(spark_rows(jobs.run_stream_pnl(spark, source, str(ck), str(out))), first, "stream_pnl")


def test_strategies_of_one_session_do_not_affect_each_other(spark, odd_dir, tmp_path):
    table = _arrival_sorted(os.path.join(odd_dir, "ticks.parquet"))
    src, candles = str(tmp_path / "in"), load(spark, odd_dir, "candles")
    _write_chunks(table.slice(0, table.num_rows // 2), src, ["part-000.parquet"])
    jobs.run_trading_session(spark, src, candles, str(tmp_path / "s"), strategies=jobs.STRATEGIES)
    _write_chunks(table.slice(table.num_rows // 2), src, ["part-001.parquet"])
    together = jobs.run_trading_session(spark, src, candles, str(tmp_path / "s"), strategies=jobs.STRATEGIES)
    units = together.groupBy("strategy", "instrument").agg(F.sum("units").alias("u")).collect()
    assert len({r.strategy for r in units}) == 4 and all(r.u == 0 for r in units)
    for strategy in jobs.STRATEGIES[2:3]:
        alone = jobs.run_trading_session(spark, os.path.join(odd_dir, "ticks.parque[t]"), candles, strategies=[strategy])
        assert_same(spark_rows(alone), spark_rows(together.where(F.col("strategy") == strategy.name)), strategy.name)


def test_second_confirmation_trades_in_the_stream_as_in_batch(spark, odd_dir):
    ticks = load(spark, odd_dir, "ticks")
    late = B.flag_late_ticks(ticks).where("is_late").select("instrument").distinct()
    got = jobs.run_stream_orders(spark, os.path.join(odd_dir, "ticks.parque[t]"), load(spark, odd_dir, "candles"),
                                 strategies=[trading.Strategy(spec=trading.SPEC, target="SEC_CONFIRM")])
    want = trading.position_orders_second_confirm(spark, odd_dir).where("bar_end is not null")
    clean = [df.join(late, "instrument", "left_anti") for df in (got.drop("strategy"), want)]
    assert_same(*(spark_rows(df) for df in clean), "second confirmation")


def test_files_in_the_wrong_order_give_the_same_bars(spark, odd_dir, tmp_path):
    table = _arrival_sorted(os.path.join(odd_dir, "ticks.parquet"))
    src, ck = str(tmp_path / "in"), str(tmp_path / "ck")
    _write_chunks(table, src, [f"part-{k}.parquet" for k in (0, 1, 2, 3)])
    received = [pq.read_table(f"{src}/part-{k}.parquet")["received_at"].to_pylist() for k in (0, 1, 2, 3)]
    newest = max(filter(None, received[3]))
    wait = max(filter(None, received[2])) - min(filter(None, received[1])) + dt.timedelta(seconds=1)
    for turn, k in enumerate((0, 2, 1, 3)):  # the third file comes before the second
        os.utime(f"{src}/part-{k}.parquet", (1_700_000_000 + turn,) * 2)
    got = jobs.run_stream_bars(spark, src, ck, str(tmp_path / "out"), max_files_per_trigger=1, wait=wait)
    released = load(spark, odd_dir, "ticks").where(F.col("received_at").isNull() | (F.col("received_at") <= F.lit(newest - wait)))
    assert_same(spark_rows(got), spark_rows(_batch_bars(released)), "bars")
    assert jobs.misplaced_quotes(spark, ck).count() == 0


def test_quotes_that_come_too_late_to_be_ordered_are_reported(spark):
    at = lambda minute: dt.datetime(2024, 1, 2, 9, minute, tzinfo=UTC)
    quotes = lambda *minutes: spark.createDataFrame([(m, "EUR_USD", at(m), 1.0, 1.0, at(m)) for m in minutes], TICKS)
    before = spark.createDataFrame([], engine.ARRIVALS)
    seen = []
    for batch in ((1, 9), (8, 3), (20,)):
        rows = engine.order_arrivals(quotes(*batch), before, dt.timedelta(minutes=5)).collect()
        before = spark.createDataFrame(rows, engine.ARRIVALS)
        seen.append(sorted((r.tick_id, r.released, r.misplaced) for r in rows))
    assert seen == [[(1, True, False), (9, False, False)], [(3, True, True), (8, False, False), (9, False, False)],
                    [(8, True, False), (9, True, False), (20, False, False)]]
