"""Backtests, profit by position and the price index against plain Python."""

import datetime as dt
import math
import re

import numpy as np
import pandas as pd
import pytest

from tidewater.functions import read_money
from tidewater.plans import accounts, housing, trading


@pytest.fixture(scope="module")
def orders(spark, sf001):
    rows = trading.position_orders(spark, sf001).toPandas()
    return rows.sort_values(["instrument", "bar_end"], na_position="last")


@pytest.fixture(scope="module")
def backtest(spark, sf001):
    return accounts.strategy_backtest(spark, sf001).toPandas().sort_values(["instrument", "opened_at"])


def test_backtest_executes_every_order_at_a_quote(orders, backtest, sf001):
    ticks = pd.read_parquet(f"{sf001}/ticks.parquet").dropna(subset=["bid", "ask"]).sort_values(["ts", "tick_id"])
    ticks["ts"] = ticks["ts"].dt.tz_localize(None)
    want = []
    for instrument, own in orders.groupby("instrument"):
        quotes = ticks[ticks["instrument"] == instrument]
        deals, total = [], 0.0
        for order in own.itertuples():
            quote = quotes.iloc[-1] if pd.isna(order.bar_end) else quotes[quotes["ts"] >= order.bar_end].iloc[0]
            deals.append((order, quote["ask"] if order.units > 0 else quote["bid"]))
        for (order, entry), (_, leave) in zip(deals, deals[1:]):
            if order.position:
                total += order.position * 10_000 * (leave - entry)
                want.append((instrument, order.bar_end, entry, leave, round(total, 2)))
        assert own["units"].sum() == 0 and deals[-1][0].position == 0
    got = [(r.instrument, r.opened_at, r.entry_price, r.exit_price, round(r.cum_pl, 2)) for r in backtest.itertuples()]
    assert len(want) > 50 and got == want


def test_sweep_summarises_the_backtest(spark, sf001, backtest):
    sweep = accounts.strategy_parameter_sweep(spark, sf001).toPandas()
    assert len(sweep) == 9 * sweep["instrument"].nunique()
    base = sweep[(sweep["bar_minutes"] == 5) & (sweep["ema_long"] == 20)].set_index("instrument")
    for instrument, own in backtest.groupby("instrument"):
        row, path = base.loc[instrument], own["cum_pl"]
        fall = (path.cummax().clip(lower=0) - path).max()
        assert (row.trades, row.winning_trades) == (len(own), (own["pl"] > 0).sum())
        assert row.total_pl == pytest.approx(path.iloc[-1]) and row.max_drawdown == pytest.approx(fall)


def test_sweep_reads_the_quotes_once(spark, sf001):
    plan = accounts.strategy_parameter_sweep(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "FileScan" in plan and not re.search(r"FileScan parquet \[[^]]*\bbid#", plan)


def test_longer_bars_equal_bars_of_the_quotes(spark):
    at = lambda minute: dt.datetime(2025, 3, 10, 9, minute)
    ticks = spark.createDataFrame(
        [(3, "A", at(7), 1.0, 2.0), (2, "A", at(7), 3.0, 4.0), (1, "A", at(1), None, 2.0), (4, "A", at(59), 5.0, 6.0), (5, "A", at(59), 7.0, None),
         (6, "B", None, 1.0, 2.0), (7, "B", at(15), 1.0, 2.0), (8, None, at(14), 1.0, 2.0), (9, None, at(14), float("nan"), 2.0)],
        "tick_id long, instrument string, ts timestamp, bid double, ask double")
    five = accounts.quotes_per_bar(ticks, dt.timedelta(minutes=5))
    for n in (5, 15, 60):
        every = dt.timedelta(minutes=n)
        got, want = (sorted(map(str, df.collect())) for df in (accounts.longer_bars(five, every), accounts.quotes_per_bar(ticks, every)))
        assert got == want


def test_profit_belongs_to_the_position_before_the_fill(spark, sf001, orders):
    fills = pd.read_parquet(f"{sf001}/fills.parquet")
    want = {}
    for fill in fills.itertuples():
        start = fill.time.tz_localize(None).floor("5min")
        held = orders[(orders["instrument"] == fill.instrument) & (orders["bar_end"] < start)]["position"]
        name = {1: "long", -1: "short"}.get(held.iloc[-1] if len(held) else 0, "flat")
        count, total = want.get((fill.instrument, name), (0, 0.0))
        want[fill.instrument, name] = count + 1, total + float(fill.pl or 0)
    got = {(r.instrument, r.position): (r.fills, pytest.approx(r.total_pl or 0.0))
           for r in accounts.position_pnl_attribution(spark, sf001).collect()}
    assert got == want


def test_price_index_is_the_least_squares_solution(spark, sf001):
    sales = housing.clean(spark.read.parquet(f"{sf001}/housing.parquet")).select(
        "parcel_id", "SaleDateConverted", "unique_id", "sale_price").toPandas()
    sales = sales[sales["sale_price"] > 0].sort_values(["parcel_id", "SaleDateConverted", "unique_id"])
    sales["quarter"] = pd.to_datetime(sales["SaleDateConverted"]).dt.to_period("Q")
    before = sales.groupby("parcel_id")[["quarter", "sale_price"]].shift()
    pairs = sales.assign(before=before["quarter"], ratio=np.log(sales["sale_price"] / before["sale_price"])).dropna(subset=["before"])
    quarters = sorted({*pairs["quarter"], *pairs["before"]})
    design = np.zeros((len(pairs), len(quarters)))
    for k, (a, b) in enumerate(zip(pairs["before"], pairs["quarter"])):
        design[k, quarters.index(b)] += 1
        design[k, quarters.index(a)] -= 1
    level = np.linalg.lstsq(design[:, 1:], pairs["ratio"].to_numpy(float), rcond=None)[0]
    got = {r.quarter: r for r in housing.house_price_index(spark, sf001).collect()}
    assert sorted(got) == [q.start_time.date() for q in quarters]
    assert sum(r.repeat_sales for r in got.values()) == len(pairs)
    for quarter, value in zip(quarters, [0.0, *level]):
        index = got[quarter.start_time.date()].price_index
        assert index is None or index == pytest.approx(100 * math.exp(value), rel=1e-6)


def test_price_index_of_quarters_without_a_link():
    q = [dt.date(2020, m, 1) for m in (1, 4, 7, 10)]
    pairs = pd.DataFrame({"before": [q[0], q[2], q[3]], "quarter": [q[1], q[3], q[3]], "pairs": [2, 1, 4], "growth": [2 * math.log(1.5), 0.3, 9.0]})
    got = housing._price_levels(pairs)
    assert got["repeat_sales"].tolist() == [0, 2, 0, 5]
    assert got["price_index"][:2].tolist() == pytest.approx([100, 150]) and got["price_index"][2:].isna().all()


def test_long_amounts_are_read_whole(spark):
    texts = ["0.123456789012345", "123456789012345678901234567890", " -4.5 ", "1,5", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "pl string").select(read_money("pl")).collect()
    assert [r[0] for r in rows] == [0.123456789012345, 123456789012345678901234567890.0, -4.5, None, None, None]


def test_fills_in_parts_are_added_up(spark):
    at = lambda minute: dt.datetime(2025, 3, 10, 9, minute, 1)
    fills = spark.createDataFrame(
        [("A", at(5), "GOING LONG", 4_000), ("A", at(6), "GOING LONG", 6_000), ("A", at(10), "GOING LONG", 1), ("A", at(11), "GOING SHORT", 1)],
        "instrument string, time timestamp, action string, units long")
    got = [(r.bar_end.minute, r.fills, r.fill_action, r.fill_units) for r in trading.fill_totals(fills).orderBy("bar_end").collect()]
    assert got == [(5, 2, "GOING LONG", 10_000), (10, 2, None, 2)]
