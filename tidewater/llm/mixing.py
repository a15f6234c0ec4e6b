"""Mixing of sources to target weights by dependent rounding."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import stage
from tidewater.llm.words import mix
from tidewater.session import ship_package

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has a row per source (``source``, ``source_size``).  Sources in
    code-point order, null last, take the ``weights`` in turn and divide
    ``share`` times all words by them; no source gives more than ``most`` times
    its size, and what it can't give is divided among the others.  The work is
    on one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    # From the source that runs out first: what is left for it and those after it, by unit of weight.
    full = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * most
    total = F.sum("source_size").over(Window.partitionBy()) * share
    unit = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    found = weighted.withColumn("unit", unit).withColumn("full", limit <= F.col("unit") * F.col("weight"))
    unit = F.first(F.when(~F.col("full"), F.col("unit")), ignorenulls=True).over(
        full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return found.select("source", "source_size", F.when(F.col("full"), limit)
                        .otherwise(unit * F.col("weight")).cast("double").alias("target"))


def _pivotal(part: pd.DataFrame) -> pd.DataFrame:
    """Round the chances ``p`` of one block, but for at most one row.

    Two rows at a time, a random amount of words moves from one to the other
    until one of them is taken or left.  The expected words of both stay equal
    to their chances, and the sum of all words doesn't change.  In the only
    block of a source the last row is drawn by its chance, and what that adds
    or lacks is made up by other rows, the largest that fit first.
    """
    part = part.sort_values(["mass", "mark"], ascending=[False, True], kind="stable", ignore_index=True)
    p, mass = part["p"].to_numpy().copy(), part["mass"].to_numpy().astype(float)
    marks = part["mark"].to_numpy().astype(np.int64).view(np.uint64)
    chance = (mix(marks ^ mix(np.roll(marks, 1))) >> np.uint64(11)) / 2.0**53
    held, rounded = -1, np.flatnonzero((p > 0) & (p < 1))
    for i in rounded:
        if held < 0:
            held = i
            continue
        up = min((1 - p[held]) * mass[held], p[i] * mass[i])  # words that can move to the held row
        down = min(p[held] * mass[held], (1 - p[i]) * mass[i])
        moved = up if chance[i] * (up + down) < down else -down
        first, second = p[held] + moved / mass[held], p[i] - moved / mass[i]
        p[held], p[i] = (0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x for x in (first, second))
        held = held if 0 < p[held] < 1 else i if 0 < p[i] < 1 else -1
    if held >= 0 and part["blocks"][0] == 1:
        taken = float(chance[held] < p[held])
        extra, p[held] = (taken - p[held]) * mass[held], taken
        for i in rounded:
            change = mass[i] if p[i] == 0 else -mass[i]
            if i != held and abs(extra + change) < abs(extra):
                extra, p[i] = extra + change, 1 - p[i]
    return part.assign(p=p)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                most: float = 2.0, block_rows: int = 50_000) -> DataFrame:
    """Say how often each document is taken, so that sources meet target weights.

    The size of a document is its number of words.  Each source gets a target
    (:func:`source_targets`), and each of its documents target / source size
    copies: the whole part for certain, the rest as a chance.  The chances are
    rounded in pairs, first in blocks of about ``block_rows`` documents of a
    source, then the one open row of each block against those of other blocks,
    level by level, until a source has one row left.  So the words taken from a
    source come as near to its target as its documents' sizes allow.

    Returns the columns of ``docs`` with ``size``, ``source_size``, ``target``
    (of the source) and ``copies``, which replace columns of these names.  Rows
    equal in id, source and size are rounded together.  A null text has no
    words; documents without words get the whole part only.  Reruns agree.
    """
    spark = docs.sparkSession
    ship_package(spark)
    new = ["size", "source_size", "target", "copies"]
    docs = docs.drop(*new).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    unit_key = ["doc_id", "source", "size"]
    units = stage(docs.groupBy(*unit_key).agg(F.count(F.lit(1)).alias("rows")), "mix_units")
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                                        F.count(F.lit(1)).alias("units"))
    targets = source_targets(sizes, weights, share, most)
    targets = stage(targets.join(sizes.select(F.col("source").alias("_s"), "units"), F.col("source").eqNullSafe(F.col("_s")))
                    .drop("_s"), "mix_targets")
    per_source = targets.withColumnRenamed("source", "_s")
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rows = (units.join(per_source, units["source"].eqNullSafe(per_source["_s"])).drop("_s")
            .withColumn("whole", F.floor(ratio)).withColumn("p", F.when(F.col("size") > 0, ratio - F.floor(ratio)).otherwise(0.0))
            .withColumn("mass", F.col("size") * F.col("rows")).withColumn("mark", F.xxhash64(*unit_key))
            .withColumn("blocks", F.ceil(F.col("units") / block_rows)))
    done = None
    while True:
        rows = rows.withColumn("block", F.pmod(F.xxhash64("mark"), F.col("blocks")))
        level = stage(rows.groupBy("source", "block").applyInPandas(_pivotal, rows.schema), "mix_level")
        is_open = (F.col("p") > 0) & (F.col("p") < 1)
        settled = level.where(~is_open)
        done = settled if done is None else done.unionByName(settled)
        rows = level.where(is_open).withColumn("blocks", F.ceil(F.col("blocks") / 1000))
        if rows.isEmpty():
            break
    copies = done.select(*[F.col(c).alias(f"_{c}") for c in unit_key], "source_size", "target",
                         (F.col("whole") + F.col("p")).cast("long").alias("copies"))
    same = [docs[c].eqNullSafe(copies[f"_{c}"]) for c in unit_key]
    return docs.join(copies, same[0] & same[1] & same[2]).drop(*[f"_{c}" for c in unit_key])
