"""Profit and loss over broker fills."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import bucket_start_micros, read_money
from tidewater.operators.scan import blocked_running


def trade_report(fills: DataFrame, by: Sequence[str] = ("instrument",),
                 order: Sequence[str] = ("time", "fill_id"),
                 block: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """One row per fill with its parsed P&L and the running total per series.

    The running sum is a blocked scan over ``block``-long spans of fill time,
    so a busy series is summed by many tasks.
    """
    parsed = fills.withColumn("_pl", read_money("pl"))
    running = blocked_running(parsed, list(by), list(order),
                              bucket_start_micros(order[0], block), "_pl", "_cum")
    return running.select(
        "fill_id", *by, "time", "action", "units", "price",
        F.col("_pl").alias("pl"), F.col("_cum").alias("cum_pl"))


def cumulative_pnl(fills: DataFrame, by: Sequence[str] = ("instrument",)) -> DataFrame:
    """Per series: fills, readable P&L values, their total and the last fill time."""
    pl = read_money("pl")
    return fills.groupBy(*by).agg(
        F.count(F.lit(1)).alias("fills"), F.count(pl).alias("pl_values"),
        F.sum(pl).alias("total_pl"), F.max("time").alias("last_fill_time"))


__all__ = ["cumulative_pnl", "trade_report"]
