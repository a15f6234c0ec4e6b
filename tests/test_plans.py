"""Plan checks over every batch job: no cross products, Python only where a
recurrence needs it, and windows always partitioned."""

import re

import pytest

from tidewater.plans import housing, panel
from tidewater.plans.catalog import JOBS

STREAMING = {"stream_bars", "stream_signals", "stream_orders", "stream_pnl",
             "stream_trade_report", "trading_session"}
WRITES = {"housing_cleaning", "coverage_report", "vaccination_coverage_snapshot",
          "panel_cleaning", "stored_panel_coverage"}
PANDAS_ALLOWED = {"ema_indicators", "rsi_indicator", "macd_indicator", "strategy_signals",
                  "second_confirmation", "decision_bars", "position_orders",
                  "position_orders_second_confirm", "order_close_out", "current_signal",
                  "order_fill_reconciliation", "strategy_backtest", "strategy_parameter_sweep",
                  "position_pnl_attribution", "house_price_index"}
BATCH = sorted(set(JOBS) - STREAMING - WRITES)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first argument is an ordering or the frame, i.e.
    that have no partition columns."""
    bad = []
    for spec in re.findall(r"windowspecdefinition\(([^,()]*(?:\([^()]*\))?[^,]*)", plan):
        first = spec.strip()
        if first.startswith("specifiedwindowframe") or " ASC NULLS" in first \
                or " DESC NULLS" in first:
            bad.append(first)
    return bad


def test_detector_finds_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(_plan(df))
    ok = spark.range(5).withColumn("r", F.row_number().over(
        Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert not unpartitioned_windows(_plan(ok))


@pytest.mark.parametrize("name", BATCH)
def test_plan_shape(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PANDAS_ALLOWED:
        assert "Python" not in plan and "Pandas" not in plan
    assert not unpartitioned_windows(plan), name


def test_cleaning_and_panel_chains_are_jvm_only(spark, sf001):
    from tidewater.sources import load

    for df in (housing.clean(load(spark, sf001, "housing")),
               panel.coverage_rows(load(spark, sf001, "deaths"), load(spark, sf001, "vaccinations"))):
        plan = _plan(df)
        assert "Python" not in plan and "Pandas" not in plan and "CartesianProduct" not in plan
