"""Bars, indicators, signals, orders and P&L on hand-built series (quotes and fills are made up)."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators import bars as B
from tidewater.operators import pnl
from tidewater.operators import signals as S
from tests.recurrences import indicator_values
from tidewater.operators.indicators import IndicatorSpec, with_indicators
from tidewater.plans import trading
from tidewater.sources import CANDLES, FILLS, TICKS

UTC = dt.timezone.utc


def at(h, m, s=0):
    return dt.datetime(2024, 1, 2, h, m, s, tzinfo=UTC)


TICK_MIDS = [((9, 0, 10), 1.10), ((9, 4, 59), 1.12), ((9, 5, 0), 1.13), ((9, 6, 0), 1.14),
             ((9, 21, 0), 1.11), ((9, 26, 0), 1.15)]


def ticks_df(spark, extra=()):
    rows = [(i + 1, "EUR_USD", at(*t), m - 0.0001, m + 0.0001, at(*t))
            for i, (t, m) in enumerate(TICK_MIDS)]
    return spark.createDataFrame(rows + list(extra), TICKS)


def test_live_bars_fill_gaps_and_drop_open_bar(spark):
    bars = trading.live_bar_rows(ticks_df(spark), decision="is_decision").orderBy("bar_end").collect()
    got = [(r.bar_end.strftime("%H:%M"), round(r.close, 6), r.is_filled, r.is_decision) for r in bars]
    assert got == [("09:05", 1.12, False, True), ("09:10", 1.14, False, False),
                   ("09:15", 1.14, True, False), ("09:20", 1.14, True, True),
                   ("09:25", 1.11, False, True)]


def test_history_drops_empty_buckets(spark):
    rows = [("EUR_USD", at(*t), m, m, m, m, 1, True) for t, m in TICK_MIDS]
    candles = spark.createDataFrame(rows, CANDLES)
    hist = trading.history_bar_rows(candles, as_of=at(9, 30), days=1).orderBy("bar_end").collect()
    assert [r.bar_end.strftime("%H:%M") for r in hist] == ["09:05", "09:10", "09:25"]
    fresh = B.freshness(spark.createDataFrame(hist), ["instrument"], at(9, 29)).collect()[0]
    assert fresh.is_fresh is True
    stale = B.freshness(spark.createDataFrame(hist), ["instrument"], at(9, 30)).collect()[0]
    assert stale.is_fresh is False


def test_ties_on_ts_go_to_the_higher_tick_id(spark):
    extra = [(10, "EUR_USD", at(9, 4, 59), 1.3, 1.3, at(9, 4, 59))]
    bars = trading.live_bar_rows(ticks_df(spark, extra)).orderBy("bar_end").collect()
    assert round(bars[0].close, 6) == 1.3


def test_late_tick_flag(spark):
    late = [(7, "EUR_USD", at(9, 3), 1.0, 1.0, at(9, 6, 30))]
    flagged = {r.tick_id: r.is_late for r in B.flag_late_ticks(
        ticks_df(spark, late).where(F.col("tick_id") != 6)).collect()}
    assert flagged[7] is True and not any(v for k, v in flagged.items() if k != 7)


def test_splice_history_wins_overlap(spark):
    hist = spark.createDataFrame([("A", at(9, 5), 1.0), ("A", at(9, 10), 2.0)],
                                 "instrument string, bar_end timestamp, close double")
    live = spark.createDataFrame([("A", at(9, 10), 9.0, False), ("A", at(9, 15), 3.0, False),
                                  ("B", at(9, 15), 4.0, True)],
                                 "instrument string, bar_end timestamp, close double, is_filled boolean")
    out = B.splice_history(hist.withColumn("is_filled", F.lit(False)), live, ["instrument"])
    got = sorted((r.instrument, r.bar_end.strftime("%H:%M"), r.close, r.source) for r in out.collect())
    assert got == [("A", "09:05", 1.0, "history"), ("A", "09:10", 2.0, "history"),
                   ("A", "09:15", 3.0, "live"), ("B", "09:15", 4.0, "live")]


def test_gap_runs(spark):
    flags = [False, True, True, False, True, False, True, True, True]
    df = spark.createDataFrame([("A", at(9, 5 * i), 1.0, f) for i, f in enumerate(flags)],
                               "instrument string, bar_end timestamp, close double, is_filled boolean")
    r = B.gap_runs(df, ["instrument"]).collect()[0]
    assert (r.live_bars, r.filled_bars, r.longest_gap_bars) == (9, 6, 3)


def test_indicator_examples():
    spec = IndicatorSpec(ema_lengths=(3,), rsi_length=3, macd=None)
    got = indicator_values([10, 11, 12, 11, 13, 13], spec)
    assert [g[0] for g in got] == [None, None, 11, 11, 12, 12.5]
    assert [None if g[1] is None else round(g[1], 6) for g in got] == [
        None, None, None, 52.631579, 80.434783, 80.434783]
    macd = indicator_values(list(range(1, 41)), IndicatorSpec((), None, (12, 26, 9)))
    assert all(v[0] is None for v in macd[:25]) and macd[25][0] == pytest.approx(7)
    assert macd[32][2] is None and macd[33][2] == pytest.approx(7) and macd[33][1] == pytest.approx(0)


def _naive_ema(xs, n):
    out, e = [], None
    for i, x in enumerate(xs, 1):
        if i == n:
            e = sum(xs[:n]) / n
        elif i > n:
            e = e + (x - e) * (2.0 / (n + 1))
        out.append(e if i >= n else None)
    return out


@settings(max_examples=50, deadline=None)
@given(st.lists(st.floats(min_value=0.5, max_value=2.0), min_size=1, max_size=80))
def test_indicators_match_direct_formulas_and_bounds(xs):
    vals = indicator_values(xs, IndicatorSpec((5,), 14, None))
    naive = _naive_ema(xs, 5)
    for v, e in zip(vals, naive):
        assert (v[0] is None) == (e is None)
        if e is not None:
            assert v[0] == pytest.approx(e, rel=1e-12)
        assert v[1] is None or 0.0 <= v[1] <= 100.0


def _series(spark, closes, instrument="A"):
    return spark.createDataFrame(
        [(instrument, at(0, 0) + dt.timedelta(minutes=5 * i), float(c)) for i, c in enumerate(closes)],
        "instrument string, bar_end timestamp, close double")


def test_first_confirm_example(spark):
    sig = trading.signal_rows(_series(spark, range(1, 41)).withColumn("source", F.lit("live")))
    got = [r.FIRST_CONFIRM for r in sig.orderBy("bar_end").collect()]
    assert got == [-1] * 14 + [0] * 5 + [1] * 21
    flat = trading.signal_rows(_series(spark, [1.0] * 40).withColumn("source", F.lit("live")))
    rows = flat.collect()
    assert all(r.RSI_14 is None for r in rows) and all(r.FIRST_CONFIRM == -1 for r in rows)


def test_grouped_pass_ignores_input_order(spark):
    closes = [random.Random(3).uniform(1, 2) for _ in range(60)]
    df = _series(spark, closes).unionByName(_series(spark, closes[::-1], "B"))
    shuffled = df.repartition(7).orderBy(F.rand(5))
    a = {(r.instrument, r.bar_end): r.EMA_5 for r in with_indicators(df, ["instrument"]).collect()}
    b = {(r.instrument, r.bar_end): r.EMA_5 for r in with_indicators(shuffled, ["instrument"]).collect()}
    assert a == b


def test_nine_transitions_and_close_out(spark):
    targets = [0, 1, 1, -1, -1, 0, -1, 1, 0, 1]
    df = spark.createDataFrame([("A", at(9, 5 * i), t) for i, t in enumerate(targets)],
                               "instrument string, bar_end timestamp, FIRST_CONFIRM int")
    orders = S.position_changes(df, ["instrument"], "bar_end", "FIRST_CONFIRM", 10_000)
    got = [r.units // 10_000 for r in orders.orderBy("bar_end").collect()]
    assert got == [1, -2, 1, -1, 2, -1, 1]
    full = S.with_close_out(orders, ["instrument"], 10_000).collect()
    closing = [r for r in full if r.bar_end is None]
    assert [(r.units, r.position, r.action) for r in closing] == [(-10_000, 0, "GOING NEUTRAL")]
    assert sum(r.units for r in full) == 0
    labels = [r.action for r in orders.orderBy("bar_end").collect()]
    assert labels[:2] == ["GOING LONG", "GOING SHORT"]


def test_trade_report_running_total(spark):
    rows = [(i + 1, "A", at(9, i), "GOING LONG", 10_000, 1.1, pl)
            for i, pl in enumerate(["0.0", "12.5", "-4.25", None, "bad", " 1 "])]
    fills = spark.createDataFrame(rows, FILLS)
    got = [(r.pl, r.cum_pl) for r in pnl.trade_report(fills).orderBy("fill_id").collect()]
    assert got == [(0.0, 0.0), (12.5, 12.5), (-4.25, 8.25), (None, 8.25), (None, 8.25), (1.0, 9.25)]
    tot = pnl.cumulative_pnl(fills).collect()[0]
    assert (tot.fills, tot.pl_values, tot.total_pl) == (6, 4, 9.25)


def test_series_plan_stays_in_built_in_functions(spark, sf001):
    plan = trading.strategy_signals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "InPandas" not in plan and "InArrow" not in plan and "PythonUDF" not in plan


def test_align_and_wrappers(spark):
    from tidewater.operators.indicators import ema, macd, rsi

    bars = _series(spark, range(1, 41))
    joined = B.align(ema(bars, ["instrument"], (3,)), macd(bars, ["instrument"]).drop("close"),
                     ["instrument"])
    assert joined.count() == 40 and {"EMA_3", "MACD_LINE"} <= set(joined.columns)
    assert rsi(bars, ["instrument"], 3).where("RSI_3 IS NOT NULL").count() == 37


def test_strategy_is_replaceable(spark):
    bars = _series(spark, range(1, 11)).withColumn("source", F.lit("live"))
    out = trading.apply_strategy(bars, lambda df: df.withColumn("FIRST_CONFIRM", F.lit(1)))
    assert {r.FIRST_CONFIRM for r in out.collect()} == {1}


def test_text_functions(spark):
    from tidewater.functions import parse_time, text_length

    df = spark.createDataFrame([("ab  ", "2024-01-02T09:00:10.123456789Z"), (" a", "junk")],
                               "s string, t string")
    got = df.select(text_length("s").alias("n"), parse_time("t").alias("ts")).collect()
    assert [r.n for r in got] == [2, 2]
    assert got[0].ts == dt.datetime(2024, 1, 2, 9, 0, 10, 123456) and got[1].ts is None


def test_jobs_do_not_depend_on_the_session_time_zone(spark, sf001):
    from tests.compare import spark_rows

    want = spark_rows(trading.live_bars(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = spark_rows(trading.live_bars(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want


def test_blocked_sums_equal_the_recurrences_also_when_continued(spark):
    import random

    rng, rows, series = random.Random(2), [], {}
    for name, bars in (("long", 1500), ("short", 3), ("block", 256), ("over", 257), (None, 700), ("flat", 600), ("some", 30)):
        x, series[name] = 100.0, []
        for i in range(bars):
            x += 0 if name == "flat" else rng.choice([0, 0, rng.gauss(0, 0.1)])
            series[name].append(x)
            rows.append((name, i, x))
    df = spark.createDataFrame(rows, "name string, bar_end long, close double").repartition(4)
    for spec in (IndicatorSpec(), IndicatorSpec((1, 2, 50, 300), 1, (5, 35, 5)), IndicatorSpec((5,), None, None)):
        first = with_indicators(df.where("bar_end < 290"), ["name"], spec=spec, state="state")
        ends = first.groupBy(F.col("name").alias("_series")).agg(F.max_by("state", "bar_end").alias("start"))
        rest = df.where("bar_end >= 290").join(ends, F.expr("name <=> _series"), "left").drop("_series")
        rest = with_indicators(rest, ["name"], spec=spec, start="start").drop("start")
        for found in (with_indicators(df, ["name"], spec=spec), first.drop("state").unionByName(rest)):
            got = {(r.name, r.bar_end): list(r)[3:] for r in found.collect()}
            assert len(got) == len(rows)
            for name, closes in series.items():
                for i, want in enumerate(indicator_values(closes, spec)):
                    assert got[name, i] == [None if w is None else pytest.approx(w, rel=1e-9, abs=1e-9) for w in want]
