"""Trading signals, confirmation and position changes as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions._cols import as_col

ACTIONS = {1: "GOING LONG", 0: "GOING NEUTRAL", -1: "GOING SHORT"}


def trend_signal(short, mid, long) -> Column:
    """+1 when the short average is above both others, else -1 (NULL or a tie
    gives -1)."""
    s = as_col(short)
    return F.when((s > as_col(mid)) & (s > as_col(long)), F.lit(1)).otherwise(F.lit(-1))


def threshold_signal(c, level: float = 50.0) -> Column:
    """+1 when ``c > level``, else -1 (NULL gives -1)."""
    return F.when(as_col(c) > F.lit(level), F.lit(1)).otherwise(F.lit(-1))


def macd_side(line, signal) -> Column:
    """+1 while the MACD line is above its signal line, else -1 (a level
    test, not a crossing event)."""
    return F.when(as_col(line) > as_col(signal), F.lit(1)).otherwise(F.lit(-1))


def confirm(a, b) -> Column:
    """The shared value when two signals agree, else 0."""
    return F.when(as_col(a) == as_col(b), as_col(a)).otherwise(F.lit(0))


def action_label(target) -> Column:
    t = as_col(target)
    out = None
    for value, label in ACTIONS.items():
        out = (F.when(t == value, F.lit(label)) if out is None
               else out.when(t == value, F.lit(label)))
    return out


def position_changes(df: DataFrame, by: Sequence[str], time: str, signal: str,
                     units: int = 10_000) -> DataFrame:
    """Turn target positions into orders.

    Per series the position starts at 0; when the target differs from the
    previous one, an order of ``(target - previous) * units`` is emitted and
    the position becomes the target.  Columns: ``*by, time, action, units,
    position``.
    """
    prev = F.lag(signal, 1, 0).over(Window.partitionBy(*by).orderBy(time))
    moves = df.select(*by, time, F.col(signal).alias("position"), prev.alias("_prev"))
    return (moves.where(F.col("position") != F.col("_prev"))
            .select(*by, time, action_label("position").alias("action"),
                    ((F.col("position") - F.col("_prev")).cast("bigint") * F.lit(units))
                    .alias("units"),
                    F.col("position").cast("int").alias("position")))


def final_positions(orders: DataFrame, by: Sequence[str], time: str = "bar_end") -> DataFrame:
    """Per series, the position after its last order."""
    return orders.groupBy(*by).agg(F.max_by("position", F.col(time)).alias("position"))


def close_out(orders: DataFrame, by: Sequence[str], units: int = 10_000,
              time: str = "bar_end") -> DataFrame:
    """One neutralising order per series still holding a position."""
    final = final_positions(orders, by, time).where(F.col("position") != 0)
    return final.select(*by, F.lit(ACTIONS[0]).alias("action"),
                        (-F.col("position").cast("bigint") * F.lit(units)).alias("units"),
                        F.col("position").cast("int").alias("closed_position"))


def with_close_out(orders: DataFrame, by: Sequence[str], units: int = 10_000,
                   time: str = "bar_end") -> DataFrame:
    """Orders followed by their close-out rows (time NULL, position 0).

    One window marks each series' last order; that row expands into itself
    and, when it leaves a position open, the neutralising order.  The
    orders are computed once, with no union of two copies of the plan.
    """
    marked = orders.withColumn(
        "_last", F.lead(time).over(Window.partitionBy(*by).orderBy(time)).isNull())
    last = F.col("_last")
    order_row = F.struct(F.col(time).alias(time), F.col("action").alias("action"),
                         F.col("units").alias("units"), F.col("position").alias("position"))
    closing = F.struct(F.lit(None).cast("timestamp").alias(time),
                       F.lit(ACTIONS[0]).alias("action"),
                       (-F.col("position").cast("bigint") * F.lit(units)).alias("units"),
                       F.lit(0).alias("position"))
    rows = F.array(order_row, F.when(last & (F.col("position") != 0), closing))
    expanded = marked.select(*by, F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("_o"))
    return expanded.select(*by, *[F.col(f"_o.{c}").alias(c)
                                  for c in (time, "action", "units", "position")])


__all__ = ["ACTIONS", "action_label", "close_out", "confirm", "final_positions", "macd_side",
           "position_changes", "threshold_signal", "trend_signal", "with_close_out"]
