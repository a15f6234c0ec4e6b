"""Running aggregates that stay parallel when one key holds most rows.

A running sum, count or maximum over ``Window.partitionBy(by).orderBy(order)``
sends every row of a key to one task.  ``blocked_running`` cuts each key's
rows into blocks by a column that grows with the order (a time bucket, an id
range), computes the running value inside each ``(key, block)`` with a
window, reduces each block to one total with a combining aggregate, carries
the totals of all earlier blocks in with a window over those block rows, and
joins the carry back.  Work per task is bounded by the block size, and the
carry table has one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions._cols import as_col

_AGGS = {"sum": F.sum, "max": F.max}


def _combine(op: str, carry: Column, local: Column) -> Column:
    if op == "max":
        return F.greatest(carry, local)
    return F.when(carry.isNull() & local.isNull(), F.lit(None)).otherwise(
        F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0)))


def blocked_running(df: DataFrame, by: Sequence[str], order: Sequence[str], block: Column,
                    value, name: str, op: str = "sum", inclusive: bool = True,
                    repeat_flag: str | None = None) -> DataFrame:
    """Add ``name``: the running ``op`` (``'sum'`` or ``'max'``) of ``value``
    over rows of the same ``by`` key up to this row in ``order`` (this row
    included unless ``inclusive`` is false).  NULL values are skipped and the
    result is NULL until the first value.  ``block`` must not decrease along
    ``order`` within a key, and ``order`` must not tie, except for exact
    repeats of a row (which then see each other as earlier rows).  With
    ``repeat_flag``, that column is added: true on a row whose ``order``
    values equal the previous row's, i.e. on the second and later copies."""
    agg = _AGGS[op]
    # Keys are wrapped in structs so that NULL keys group and join as equal.
    keys = [f"_key{i}" for i in range(len(by))]
    t = df.withColumns({"_blk": block, "_val": as_col(value),
                        **{k: F.struct(F.col(c)) for k, c in zip(keys, by)}})
    by = keys
    frame = Window.partitionBy(*by, "_blk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    t = t.withColumn("_local", agg("_val").over(frame))
    if repeat_flag:
        w = Window.partitionBy(*by, "_blk").orderBy(*order)
        same = [F.lag(c).over(w).eqNullSafe(F.col(c)) for c in order]
        first = F.lag(F.lit(1)).over(w).isNull()
        cond = same[0]
        for c in same[1:]:
            cond = cond & c
        t = t.withColumn(repeat_flag, ~first & cond)
    totals = t.groupBy(*by, "_blk").agg(agg("_val").alias("_total"))
    carry = totals.withColumn("_carry", agg("_total").over(
        Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)))
    t = t.join(carry.select(*by, "_blk", "_carry"), [*by, "_blk"], "left")
    return t.withColumn(name, _combine(op, F.col("_carry"), F.col("_local"))).drop(
        "_blk", "_val", "_local", "_carry", *keys).select(
            *df.columns, name, *([repeat_flag] if repeat_flag else []))


def blocked_row_number(df: DataFrame, by: Sequence[str], order: str, block: Column,
                       name: str = "row_num") -> DataFrame:
    """``row_number()`` over ``by`` in ascending ``order`` (NULL keys group
    together), computed block-wise so that a huge group is numbered by many
    tasks.  ``order`` must be unique within a key."""
    out = blocked_running(df, by, [order], block, F.lit(1), "_rn", "sum")
    return out.withColumn(name, F.col("_rn").cast("int")).drop("_rn")


__all__ = ["blocked_row_number", "blocked_running"]
