"""Panel analytics over entity-by-date tables: joins, peaks, totals and
running totals.

Every operator is a lazy ``DataFrame -> DataFrame`` step that Catalyst can
prune, push down and fuse.  Aggregations combine map-side before shuffling;
running totals are computed over one pre-aggregated row per key and day, so
a busy entity never forces all of its raw rows through one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import is_readable_count, percent
from tidewater.functions._cols import as_col


def countries(df: DataFrame, continent: str = "continent") -> DataFrame:
    """Rows of real countries: aggregate rows carry no continent."""
    return df.where(F.col(continent).isNotNull())


def join_panels(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner equi-join on exactly equal keys; repeated keys multiply.

    No broadcast is forced: the planner broadcasts a side only when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive
    execution re-checks this at run time) and shuffles both sides otherwise.
    """
    return left.join(right, list(on), "inner")


def running_total(df: DataFrame, by: Sequence[str], order: str, value, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over rows of the same ``by`` key whose
    ``order`` is at or before this row's; rows with equal ``order`` share one
    total, and the total is NULL until the first non-NULL value.

    The values are first summed per key and ``order`` (a combining
    aggregate), the running sum is taken over those daily rows, and the
    result is joined back.  The sort per key is thus bounded by the number
    of distinct ``order`` values, not by the number of raw rows.
    """
    keys = [*by, order]
    value = as_col(value)
    daily = df.groupBy(*keys).agg(F.sum(value).alias(name))
    w = (Window.partitionBy(*by).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = daily.withColumn(name, F.sum(name).over(w))
    return df.join(running, keys, "left")


def running_total_of_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                          by: Sequence[str], order: str, value, name: str) -> DataFrame:
    """Inner equi-join of ``left`` and ``right`` on ``keys``, with the running
    total of ``value`` (a column of ``right``) over the joined rows, as
    :func:`running_total` would add it.

    The daily totals are taken from the two sides before the join: over
    the joined rows of one key, the sum of ``value`` is the sum over the
    right rows times the number of left rows.  Both sides are reduced with
    combining aggregates, so the big join runs once, for the output rows.
    """
    keys = list(keys)
    value = as_col(value)
    left_n = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_left_rows"))
    right_sum = right.groupBy(*keys).agg(F.sum(value).alias("_right_sum"))
    daily = left_n.join(right_sum, keys, "inner").select(
        *keys, (F.col("_right_sum") * F.col("_left_rows")).alias(name))
    w = (Window.partitionBy(*by).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = daily.withColumn(name, F.sum(name).over(w))
    return join_panels(left, right, keys).join(running, keys, "left")


def peak_by(df: DataFrame, by: Sequence[str], value, name: str) -> DataFrame:
    """Largest ``value`` per key (NULLs ignored; NULL when none)."""
    return df.groupBy(*by).agg(F.max(as_col(value)).alias(name))


def peak_rate_by(df: DataFrame, by: Sequence[str], count, count_name: str,
                 num, den, rate_name: str) -> DataFrame:
    """Per key: the largest ``count`` and the largest ``num / den * 100``."""
    return df.groupBy(*by).agg(
        F.max(as_col(count)).alias(count_name),
        F.max(percent(num, den)).alias(rate_name),
    )


def totals(df: DataFrame, num, den, num_name: str, den_name: str, rate_name: str,
           by: Sequence[str] = ()) -> DataFrame:
    """Sums of ``num`` and ``den`` and the percentage of the sums.

    With no key the result is always exactly one row, even for empty input.
    """
    sums = [F.sum(as_col(num)).alias(num_name), F.sum(as_col(den)).alias(den_name)]
    grouped = df.groupBy(*by).agg(*sums) if by else df.agg(*sums)
    return grouped.withColumn(rate_name, percent(num_name, den_name))


def max_by_row(df: DataFrame, by: Sequence[str], pick: Sequence[str],
               order: Sequence[Column], aggs: Sequence[Column] = ()) -> DataFrame:
    """Per key, the ``pick`` columns of the row that sorts first by ``order``
    (a list of ascending sort keys), plus any extra aggregates."""
    chosen = F.min_by(F.struct(*[F.col(c) for c in pick]), F.struct(*order)).alias("_row")
    out = df.groupBy(*by).agg(chosen, *aggs)
    return out.select(*by, *[F.col(f"_row.{c}").alias(c) for c in pick],
                      *[c for c in out.columns if c not in (*by, "_row")])


def unmatched_rows(right: DataFrame, left: DataFrame, on: Sequence[str],
                   entity: str, keep_left) -> DataFrame:
    """Rows of ``right`` that find no row of ``left`` passing ``keep_left``.

    Adds ``reason``: ``'aggregate'`` when ``left`` holds the exact key but
    only on rows failing ``keep_left``, ``'unknown_location'`` when ``left``
    never mentions the ``entity`` value, otherwise ``'no_report_that_day'``.
    The left side is reduced to distinct keys first, so the joins never
    multiply ``right``.
    """
    on = list(on)
    keys = left.groupBy(*on).agg(F.max(as_col(keep_left).cast("int")).alias("_kept"))
    entities = left.select(entity).distinct().withColumn("_known", F.lit(True))
    tagged = right.join(keys, on, "left").where(F.coalesce(F.col("_kept"), F.lit(0)) == 0)
    tagged = tagged.join(entities, [entity], "left")
    reason = (F.when(F.col("_kept") == 0, F.lit("aggregate"))
              .when(F.col("_known").isNull(), F.lit("unknown_location"))
              .otherwise(F.lit("no_report_that_day")))
    return tagged.select(*[F.col(c) for c in right.columns], reason.alias("reason"))


def repeated_keys(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Keys occurring on more than one row, with their row count and the number
    of different full rows among them (NULLs equal)."""
    keys = list(keys)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    out = per_row.groupBy(*keys).agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
    return out.where(F.col("row_count") > 1).select(
        F.lit(table_name).alias("table_name"), *keys, "row_count", "distinct_rows")


def text_count_audit(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Per text-count column: NULL, readable and unreadable values, and the
    smallest unreadable value.  One pass over the table for all columns."""
    aggs = []
    for c in columns:
        bad = F.col(c).isNotNull() & ~is_readable_count(c)
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(is_readable_count(c)).alias(f"{c}__ok"),
            F.count_if(bad).alias(f"{c}__bad"),
            F.min(F.when(bad, F.col(c))).alias(f"{c}__example"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col(f"{c}__null").alias("null_values"),
                 F.col(f"{c}__ok").alias("readable_values"),
                 F.col(f"{c}__bad").alias("unreadable_values"),
                 F.col(f"{c}__example").alias("example"))
        for c in columns
    ])
    return wide.select(F.inline(rows)).select(
        F.lit(table_name).alias("table_name"), "column_name", "null_values",
        "readable_values", "unreadable_values", "example")


__all__ = [
    "countries", "join_panels", "max_by_row", "peak_by", "peak_rate_by",
    "repeated_keys", "running_total", "running_total_of_join", "text_count_audit", "totals",
    "unmatched_rows",
]
