"""Recursive price indicators: EMA, RSI (Wilder) and MACD.

The indicators are linear recurrences over a series in time order.  The batch
path (:func:`with_indicators`) computes them as blocked running sums in
built-in functions; the streaming path goes on from the state that the last
micro-batch left.

Definitions (bars numbered from 1):

* EMA(n): NULL before bar n; the mean of the first n closes at bar n; then
  ``e += (x - e) * alpha`` with ``alpha = 2 / (n + 1)``.
* RSI(n): with ``d`` the change in close and ``k = 1 - 1/n``, keep
  ``G = max(d, 0) + k G`` and ``L = max(-d, 0) + k L`` from bar 2, both from
  0; RSI is ``100 G / (G + L)`` from bar n + 1, NULL when ``G + L = 0``.
* MACD(fast, slow, signal): line = EMA(fast) - EMA(slow); the signal line is
  EMA(signal) over the line's non-NULL values; histogram = line - signal.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class IndicatorSpec:
    """Which indicators to compute and their column names."""

    ema_lengths: Sequence[int] = (5, 10, 20)
    rsi_length: int | None = 14
    macd: tuple[int, int, int] | None = (12, 26, 9)

    def columns(self) -> list[str]:
        cols = [f"EMA_{n}" for n in self.ema_lengths]
        if self.rsi_length:
            cols.append(f"RSI_{self.rsi_length}")
        if self.macd:
            cols += ["MACD_LINE", "MACD_HISTOGRAM", "MACD_SIGNAL_LINE"]
        return cols


BARS_IN_BLOCK = 256


@dataclass
class DecayedSum:
    """A running sum whose earlier terms shrink by ``decay`` a step:
    ``s(t) = sum of term(i) * decay ** (place(t) - place(i))`` over bars up to
    t.  ``place`` gives a bar's place from its number; it never falls."""

    name: str
    decay: float
    term: Column
    place: Callable[[Column], Column]


def decayed_sums(bars: DataFrame, by: Sequence[str], sums: Sequence[DecayedSum], number: str = "_number") -> DataFrame:
    """Add running decayed sums over each series, whose bars are numbered from
    1 in ``number``.  If a column ``_start`` holds the state (:data:`STATE`) that
    an earlier part of the series left, the sums go on from there.

    Steps of a linear recurrence combine in any grouping.  So plain running
    sums are taken within blocks of bars, where the powers stay in range, and
    one total of each block is carried on to the next blocks, as far as it still
    counts in double precision.
    """
    size, block = BARS_IN_BLOCK, F.floor((F.col(number) - 1) / BARS_IN_BLOCK)
    bars = bars.withColumn("_block", block)
    upto = Window.partitionBy(*by, "_block").orderBy(number).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = {}
    for s in sums:
        start = s.place(F.col("_block") * size + 1)
        grown = F.sum(s.term * F.pow(F.lit(s.decay), start - s.place(F.col(number)))).over(upto)
        local[s.name] = grown * F.pow(F.lit(s.decay), s.place(F.col(number)) - start) if s.decay else s.term
    bars = bars.withColumns(local)

    slowest = max(s.decay for s in sums)
    reach = 1 if not slowest else 1 + math.ceil(46 / (size * -math.log(slowest)))  # exp(-46) is below any rounding
    before = Window.partitionBy(*by).orderBy("_block").rangeBetween(-reach, -1)
    totals = F.when(F.col(number) % size == 0, F.struct("_block", *(s.name for s in sums)))  # at the last bar of a block
    bars = bars.withColumn("_past", F.collect_list(totals).over(before))

    def whole_sum(s: DecayedSum) -> Column:
        """The block's own sum and what is left of the blocks before."""
        here = s.place(F.col(number))
        faded = F.transform("_past", lambda x: x[s.name] * F.pow(F.lit(s.decay), here - s.place((x["_block"] + 1) * size)))
        return F.col(s.name) + F.aggregate(faded, F.lit(0.0), lambda sofar, x: sofar + x)

    whole = {s.name: whole_sum(s) for s in sums if s.decay}
    if "_start" in bars.columns:
        age = lambda s: s.place(F.col(number)) - s.place(F.col("_start.number"))
        whole = {s.name: whole[s.name] + F.coalesce(F.col("_start.sums")[s.name] * F.pow(F.lit(s.decay), age(s)), F.lit(0.0))
                 for s in sums if s.decay}
    return bars.withColumns(whole).drop("_block", "_past")


def _average(name: str, length: int, value: Column, skipped: int = 0) -> DecayedSum:
    """An EMA as a decayed sum: the first ``length`` values count alike, at the
    place of the last of them.  ``skipped`` bars come before the first value."""
    weight = 2.0 / (length + 1)
    first = F.col("_number") <= length + skipped
    term = F.when(F.col("_number") <= skipped, 0.0).when(first, value / length).otherwise(value * weight)
    return DecayedSum(name, 1.0 - weight, term, lambda n: F.greatest(n - skipped, F.lit(length)).cast("double"))


#: What a series needs to go on: its number of bars, first and last value, and
#: its decayed sums.
STATE = "struct<number: bigint, first: double, last: double, sums: map<string, double>>"


def with_indicators(bars: DataFrame, by: Sequence[str], order: str = "bar_end", value: str = "close",
                    spec: IndicatorSpec | None = None, start: str | None = None, state: str | None = None) -> DataFrame:
    """Add indicator columns to every bar; all input columns pass through.

    EMA, RSI and MACD are built from :func:`decayed_sums`, so they stay in
    built-in functions and a long series needs no loop over its bars.  Values
    enter as differences from the series' first one: a series that doesn't
    move then has equal averages.

    A series can be continued: ``state`` names a new column with the state after
    each bar, and ``start`` a column with the state before the first one, equal
    in all rows of a series (NULL: none).
    """
    spec = spec or IndicatorSpec()
    series = Window.partitionBy(*by).orderBy(order)
    begun = F.col(start) if start else F.lit(None).cast(STATE)
    out = bars.withColumns({"_number": F.row_number().over(series) + F.coalesce(begun["number"], F.lit(0)),
                            "_first": F.coalesce(begun["first"], F.first(value).over(series)),
                            "_step": F.col(value) - F.coalesce(F.lag(value).over(series), begun["last"])})
    if start:
        out = out.withColumn("_start", begun)
    moved = F.col(value) - F.col("_first")
    fast, slow, smooth = spec.macd or (0, 0, 0)
    lengths = sorted({*spec.ema_lengths, *(spec.macd or ())[:2]})
    sums = [_average(f"_ema_{n}", n, moved) for n in lengths]
    if spec.rsi_length:
        keep, place = 1.0 - 1.0 / spec.rsi_length, lambda n: n.cast("double")
        sums += [DecayedSum("_gain", keep, F.coalesce(F.greatest(F.col("_step"), F.lit(0.0)), F.lit(0.0)), place),
                 DecayedSum("_loss", keep, F.coalesce(F.greatest(-F.col("_step"), F.lit(0.0)), F.lit(0.0)), place)]
    out = decayed_sums(out, by, sums)
    found = {f"EMA_{n}": F.when(F.col("_number") >= n, F.col("_first") + F.col(f"_ema_{n}")) for n in spec.ema_lengths}
    if spec.rsi_length:
        ready = F.col("_number") > spec.rsi_length
        found[f"RSI_{spec.rsi_length}"] = F.when(ready, F.try_divide(100.0 * F.col("_gain"), F.col("_gain") + F.col("_loss")))
    if spec.macd:
        begin = max(fast, slow) - 1
        out = out.withColumn("_line", F.col(f"_ema_{fast}") - F.col(f"_ema_{slow}"))
        sums.append(_average("_smooth", smooth, F.col("_line"), begin))
        out = decayed_sums(out, by, sums[-1:])
        line = F.when(F.col("_number") > begin, F.col("_line"))
        signal = F.when(F.col("_number") >= begin + smooth, F.col("_smooth"))
        found |= {"MACD_LINE": line, "MACD_HISTOGRAM": line - signal, "MACD_SIGNAL_LINE": signal}
    extra = []
    if state:
        kept = F.create_map(*(x for s in sums for x in (F.lit(s.name), F.col(s.name))))
        extra = [F.struct(F.col("_number").alias("number"), F.col("_first").alias("first"), F.col(value).alias("last"), kept.alias("sums"))
                 .cast(STATE).alias(state)]
    return out.select(*bars.columns, *(found[n].alias(n) for n in spec.columns()), *extra)


def ema(bars: DataFrame, by: Sequence[str], lengths: Sequence[int] = (5, 10, 20),
        order: str = "bar_end", value: str = "close") -> DataFrame:
    """Add ``EMA_<n>`` for each length."""
    return with_indicators(bars, by, order, value, IndicatorSpec(tuple(lengths), None, None))


def rsi(bars: DataFrame, by: Sequence[str], length: int = 14, order: str = "bar_end",
        value: str = "close") -> DataFrame:
    """Add ``RSI_<length>``."""
    return with_indicators(bars, by, order, value, IndicatorSpec((), length, None))


def macd(bars: DataFrame, by: Sequence[str], fast: int = 12, slow: int = 26, signal: int = 9,
         order: str = "bar_end", value: str = "close") -> DataFrame:
    """Add ``MACD_LINE``, ``MACD_HISTOGRAM`` and ``MACD_SIGNAL_LINE``."""
    return with_indicators(bars, by, order, value, IndicatorSpec((), None, (fast, slow, signal)))


__all__ = ["DecayedSum", "IndicatorSpec", "decayed_sums", "ema", "macd", "rsi", "with_indicators"]
