"""Record cleaning: date normalisation, filling gaps from related rows,
field splitting, recoding and deterministic de-duplication.

Nothing here mutates a table.  Each step returns a new lazy DataFrame that
keeps every column it does not change (unknown columns pass through), and a
cleaning job ends in a single write.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import (
    after_first,
    before_first,
    calendar_day,
    day_start,
    name_parts,
    part_from_right,
    recode,
)
from tidewater.operators.scan import blocked_row_number

YES_NO = {"Y": "Yes", "N": "No"}


def update_column(df: DataFrame, name: str, expr: Column, where: Column | None = None) -> DataFrame:
    """Overwrite ``name`` with ``expr`` (only where ``where`` holds), keeping
    the column's type and position."""
    old_type = df.schema[name].dataType
    value = expr if where is None else F.when(where, expr).otherwise(F.col(name))
    return df.withColumn(name, value.cast(old_type))


def standardize_dates(df: DataFrame, name: str, converted: str | None = None) -> DataFrame:
    """Drop the time of day from ``name`` in place; optionally add the day as
    a plain date column ``converted``.  No time-zone shift is applied."""
    out = update_column(df, name, day_start(name))
    return out.withColumn(converted, calendar_day(name)) if converted else out


def missing(df: DataFrame, name: str) -> DataFrame:
    """Rows where ``name`` is NULL (empty or blank strings are not NULL)."""
    return df.where(F.col(name).isNull())


def peer_candidates(df: DataFrame, by: str, id_col: str, name: str,
                    proposed: str = "proposed_address") -> DataFrame:
    """Pair each row lacking ``name`` with every other row of the same ``by``
    key, showing the value that would fill it.

    This is an equi-join on ``by``: rows with a NULL key never pair.  Its
    output is, by definition, one row per pair, so a key with ``a`` rows to
    fill and ``b`` rows in all gives ``a * b`` rows.
    """
    a = df.where(F.col(name).isNull() & F.col(by).isNotNull()).select(
        F.col(id_col).alias(f"a_{id_col}"), F.col(by).alias(f"a_{by}"),
        F.col(name).alias(f"a_{name}"))
    b = df.where(F.col(by).isNotNull()).select(
        F.col(id_col).alias(f"b_{id_col}"), F.col(by).alias(f"b_{by}"),
        F.col(name).alias(f"b_{name}"))
    pairs = a.join(b, (F.col(f"a_{by}") == F.col(f"b_{by}"))
                   & (F.col(f"a_{id_col}") != F.col(f"b_{id_col}")), "inner")
    return pairs.withColumn(proposed, F.coalesce(F.col(f"a_{name}"), F.col(f"b_{name}")))


def fill_from_peers(df: DataFrame, by: str, name: str, within: Sequence[str] = ()) -> DataFrame:
    """Fill NULL ``name`` from the smallest non-NULL value among the other rows
    of the same ``by`` key; the row count never changes.  ``within`` names
    columns without NULLs that keep rows apart: each combination of their
    values is filled as a table of its own.

    Donor values are reduced to one row per key with a combining aggregate,
    and only the rows that need a value are joined to them.  Every other row
    passes straight through without being shuffled.
    """
    needs = F.col(name).isNull() & F.col(by).isNotNull()
    donors = (df.where(F.col(by).isNotNull() & F.col(name).isNotNull())
              .groupBy(by, *within).agg(F.min(name).alias("_donor")))
    filled = (df.where(needs).join(donors, [by, *within], "left")
              .withColumn(name, F.coalesce(F.col(name), F.col("_donor")))
              .select(*df.columns))
    kept = df.where(F.col(name).isNotNull() | F.col(by).isNull())
    return kept.unionByName(filled)


def split_first(df: DataFrame, name: str, into: Sequence[str], sep: str = ",",
                trim: bool = False) -> DataFrame:
    """Add the text before and after the first ``sep`` as columns ``into``.

    Without ``sep`` the first part is NULL and the second is the whole text.
    Spaces are kept unless ``trim`` is set.
    """
    first, rest = before_first(name, sep), after_first(name, sep)
    if trim:
        first, rest = F.trim(first), F.trim(rest)
    return df.withColumns({into[0]: first, into[1]: rest})


def split_from_right(df: DataFrame, name: str, into: Sequence[str], sep: str = ",",
                     split_on_dots: bool = True) -> DataFrame:
    """Add parts of ``name`` counted from the right: ``into[-1]`` is the last
    part, ``into[-2]`` the one before, and so on.

    ``sep`` becomes a dot and the text is cut at every dot, so dots already
    present also cut.  Missing or empty parts are NULL, and more than four
    parts make every part NULL.
    """
    parts = name_parts(name, sep, split_on_dots)
    n = len(into)
    return df.withColumns({col: part_from_right(parts, n - i) for i, col in enumerate(into)})


def recode_column(df: DataFrame, name: str, mapping: Mapping[str, str] = YES_NO) -> DataFrame:
    """Replace values whose ``upper(rtrim(value))`` is a key of ``mapping``."""
    return df.withColumn(name, recode(name, mapping))


def value_counts(df: DataFrame, name: str, count_name: str | None = None) -> DataFrame:
    """Each distinct value with its number of non-NULL occurrences (the NULL
    group shows 0), fewest first."""
    count_name = count_name or f"count_{name}"
    return (df.groupBy(name).agg(F.count(name).alias(count_name))
            .orderBy(F.col(count_name), F.col(name)))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: NULL count, row count and NULL share, in one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_count"))
        for i, c in enumerate(df.columns)])
    out = wide.select(F.inline(rows), F.col("__rows").alias("row_count"))
    return out.withColumn("null_share", F.try_divide(F.col("null_count").cast("double"),
                                                     F.col("row_count").cast("double")))


ID_BLOCK = 1 << 20


def number_duplicates(df: DataFrame, keys: Sequence[str], order: str,
                      name: str = "row_num", block: int | None = ID_BLOCK) -> DataFrame:
    """Number the rows of each group of equal ``keys`` (NULL equals NULL)
    1, 2, ... in ascending ``order`` (a unique id).

    With ``block`` the numbering is a blocked scan over id ranges of that
    width, so a group holding a large share of all rows is numbered by many
    tasks; ``block=None`` uses one plain window per group.
    """
    if block is None:
        w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
        return df.withColumn(name, F.row_number().over(w))
    blk = F.col(order) - F.pmod(F.col(order), F.lit(block))
    return blocked_row_number(df, keys, order, blk, name)


def deduplicate(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep one row per group of equal ``keys``: the one first in ``order``.

    A window ranked by ``order`` makes the survivor deterministic, unlike
    ``dropDuplicates``; the planner turns the ``= 1`` filter into a per-group
    limit that runs before the shuffle.
    """
    numbered = number_duplicates(df, keys, order, "_row_num", block=None)
    return numbered.where(F.col("_row_num") == 1).drop("_row_num")


def duplicate_groups(df: DataFrame, keys: Sequence[str], id_col: str,
                     kept: str = "kept_unique_id", removed: str = "removed_unique_ids") -> DataFrame:
    """One row per group of equal ``keys`` (NULL equals NULL) with more than
    one row: its size, the surviving (smallest) id and the other ids in
    ascending order.  ``id_col`` must be unique.

    One aggregate shuffles each row's keys and id once; the id list of a
    group is, by definition, part of the result.
    """
    keys = list(keys)
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"), F.min(id_col).alias(kept),
        F.sort_array(F.collect_list(id_col)).alias("_ids"))
    return (grouped.where(F.col("copies") > 1)
            .withColumn(removed, F.slice("_ids", 2, F.size("_ids") - 1))
            .select(*keys, "copies", kept, removed))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns, raising on a name the DataFrame does not have."""
    have = {c.lower() for c in df.columns}
    unknown = [n for n in names if n.lower() not in have]
    if unknown:
        raise ValueError(f"cannot drop unknown columns: {unknown}")
    return df.drop(*names)


__all__ = [
    "YES_NO", "deduplicate", "drop_columns", "duplicate_groups", "fill_from_peers",
    "missing", "null_profile", "number_duplicates", "peer_candidates", "recode_column",
    "split_first", "split_from_right", "standardize_dates", "update_column", "value_counts",
]
