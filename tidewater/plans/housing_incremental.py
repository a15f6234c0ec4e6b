"""Incremental cleaning: keep the cleaned sales table current as batches of
raw sales arrive, at a cost that follows the batch.

Filling and de-duplication only ever compare sales of the same parcel, so a
batch can only change cleaned rows of its own parcels.  The store below
``location`` therefore grows by what a batch brings and changes:

* ``versions/<n>/raw`` - the raw rows that were new, sorted by ``slot``, a
  hash of the parcel;
* ``versions/<n>/changes`` - the cleaned rows that they added, changed or
  removed: the table's log;
* ``manifest/<seq>.json`` - the commit of one merge: its batches, its version
  folder, and the range of slots in each raw file.  This is the index by which
  the next merge finds the files that can hold its parcels.

The cleaned table is the last state of each row in the log.  :func:`compact`
writes it and the raw rows out anew, so that later reads and merges meet few
files.  Nothing is overwritten or deleted: a merge that failed before its
manifest file was written left no trace in the table and is simply run again,
and a batch whose id is in the manifest is skipped.  One writer at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.cleaning import deduplicate
from tidewater.plans.housing import ADDRESS, DATE, ID, PARCEL, clean
from tidewater.session import run_dir
from tidewater.sources import load
from tidewater.sources.files import Files

SLOTS = 1 << 16
BATCH, SEQ = "batch", "batch_seq"


def _entries(spark: SparkSession, location: str) -> list[dict]:
    """The committed merges and compactions, in order."""
    files = Files(spark)
    names = [n for n in files.children(f"{location}/manifest") if n.endswith(".json")]
    return [json.loads(files.read_text(f"{location}/manifest/{n}")) for n in names]


def _current(entries: list[dict]) -> list[dict]:
    """The entries that make up the table: from the last compaction on."""
    last = max((k for k, e in enumerate(entries) if e["compacted"]), default=0)
    return entries[last:]


def files_with(entries: list[dict], slots: set[int]) -> list[str]:
    """The raw files whose range of slots holds one of ``slots``."""
    return [f"{e['version']}/raw/{name}" for e in entries for name, low, high in e["raw"]
            if any(low <= s <= high for s in slots)]


def _write_raw(rows: DataFrame, version: str) -> list[list]:
    """Write raw rows in order of their slots; the range of each file."""
    path = f"{version}/raw"
    rows.repartitionByRange("slot").sortWithinPartitions("slot").write.parquet(path)
    found = rows.sparkSession.read.schema(rows.schema).parquet(path).groupBy(F.col("_metadata.file_name").alias("name")).agg(
        F.min("slot").alias("low"), F.max("slot").alias("high"))
    return sorted([r.name, r.low, r.high] for r in found.collect())


def _commit(spark: SparkSession, location: str, number: int, entry: dict) -> None:
    Files(spark).write_text(f"{location}/manifest/{number:010d}.json", json.dumps(entry))


def linked_moments(new: DataFrame, known: DataFrame) -> DataFrame:
    """When to compare the sales of linked parcels, where one sale can change how
    another is cleaned: a sale lacks its address, or two may be copies.

    One row per linked parcel of ``new`` (``_parcel``) and batch that brought it
    sales (``_moment``, -1 for the time before).  Only the few columns that tell
    this are shuffled.  The result starts from ``new``, so that the planner
    expects it to be no larger than the batch."""
    moments = new.select(F.col(PARCEL).alias("_parcel"), F.explode(F.array(F.lit(-1).cast("long"), SEQ)).alias("_moment"))
    of_parcel = F.col(PARCEL).eqNullSafe(F.col("_parcel"))
    keys = [PARCEL, "sale_price", "legal_reference"]
    lacks = (F.col(ADDRESS).isNull() & F.col(PARCEL).isNotNull()).alias("lacks")
    sales = known.select(*keys, lacks).join(moments.select("_parcel").distinct(), of_parcel, "left_semi")
    linked = (sales.unionByName(new.select(*keys, lacks)).groupBy(*keys)
              .agg(F.count("*").alias("sales"), F.bool_or("lacks").alias("lacks")).where("sales > 1 OR lacks"))
    return moments.join(linked, of_parcel, "left_semi").distinct()


def row_changes(new: DataFrame, known: DataFrame) -> DataFrame:
    """What each batch does to the cleaned table.

    ``new`` holds raw rows with the number of their batch (``batch_seq``),
    ``known`` the earlier raw rows, at least those of the same parcels.  Most
    sales have no influence on another one: they are cleaned once and inserted.
    A linked parcel is cleaned as it stood after each batch that brought it
    sales, all states in one pass; then each row's states are compared in turn.

    Returns a row for each batch and sale that it added, changed or removed:
    ``batch_seq``, ``change`` (``insert``, ``update``, ``delete``) and the
    cleaned columns, for a delete the last ones.
    """
    new = new.where(F.col(SEQ).isNotNull())
    moments = linked_moments(new, known).withColumn("_next", F.lead("_moment").over(Window.partitionBy("_parcel").orderBy("_moment")))
    of_parcel = F.col(PARCEL).eqNullSafe(F.col("_parcel"))
    placed = new.join(moments, of_parcel & (F.col(SEQ) <= F.col("_moment")), "left")
    single = clean(placed.where("_moment IS NULL").drop(*moments.columns), [SEQ]).where(F.col(ID).isNotNull())
    states = known.join(moments, of_parcel).drop("_parcel").unionByName(placed.where("_moment IS NOT NULL").drop("_parcel", SEQ))
    cleaned = clean(states, ["_moment"]).where(F.col(ID).isNotNull())
    names = [c for c in cleaned.columns if c not in ("_moment", "_next", "slot")]
    cleaned = cleaned.select("_moment", "_next", ID, F.struct(*names).alias("_row"))
    turn = Window.partitionBy(ID).orderBy("_moment")
    # A row that isn't there at its parcel's next moment was removed then.
    before = F.when(F.lag("_next").over(turn) == F.col("_moment"), F.lag("_row").over(turn))
    removed = ~F.lead("_moment").over(turn).eqNullSafe(F.col("_next"))
    steps = cleaned.withColumns({"_before": before, "_removed": removed})
    change = F.when((F.col("_moment") >= 0) & ~F.col("_row").eqNullSafe(F.col("_before")),
                    F.when(F.col("_before").isNull(), "insert").otherwise("update"))
    events = F.array(F.struct(F.col("_moment").alias(SEQ), change.alias("change")),
                     F.struct(F.col("_next").alias(SEQ), F.when(F.col("_removed"), "delete").alias("change")))
    compared = steps.select("_row", F.inline(events)).where("change IS NOT NULL").select(SEQ, "change", "_row.*")
    return compared.unionByName(single.select(SEQ, F.lit("insert").alias("change"), *names))


def merge_batches(spark: SparkSession, rows: DataFrame, location: str) -> None:
    """Merge whole raw rows, each with the id of its ``batch``, into the store.

    Batches take effect in ascending order of their ids (text), as if each had
    been merged by itself, but in one pass.  Batches merged before are skipped,
    and so are sales received before."""
    entries = _entries(spark, location)
    merged = {b for e in entries for b in e["batches"]}
    rows = rows.withColumn("slot", F.pmod(F.xxhash64(PARCEL), F.lit(SLOTS)).cast("int"))
    if merged:
        rows = rows.where(~F.col(BATCH).isin(*merged))
    seen = rows.agg(F.sort_array(F.collect_set(BATCH)).alias("batches"), F.collect_set("slot").alias("slots")).first()
    if not seen.batches:
        return
    numbers = F.create_map(*(F.lit(x) for k, b in enumerate(seen.batches) for x in (b, len(merged) + k)))
    rows = deduplicate(rows.withColumn(SEQ, numbers[F.col(BATCH)].cast("long")).drop(BATCH), [ID], SEQ)
    version = f"{location}/versions/{uuid.uuid4().hex}"
    paths = files_with(_current(entries), set(seen.slots))
    stored = rows.drop(SEQ).schema
    known = spark.read.schema(stored).parquet(*paths) if paths else spark.createDataFrame([], stored)
    if paths:
        rows = rows.join(known.select(ID), [ID], "left_anti").select(rows.columns)
    raw = _write_raw(rows, version)
    if raw:
        new = spark.read.schema(rows.schema).parquet(f"{version}/raw")
        row_changes(new, known).write.parquet(f"{version}/changes")
    _commit(spark, location, len(entries), {"batches": seen.batches, "version": version, "raw": raw, "compacted": False})


def merge_batch(spark: SparkSession, batch: DataFrame, location: str, batch_id: str) -> None:
    """Merge one batch of whole raw rows into the store at ``location``."""
    if batch_id in committed_batches(spark, location):
        return
    if batch.isEmpty():
        entries = _entries(spark, location)
        _commit(spark, location, len(entries), {"batches": [batch_id], "version": "", "raw": [], "compacted": False})
        return
    merge_batches(spark, batch.withColumn(BATCH, F.lit(batch_id)), location)


def _log(spark: SparkSession, entries: list[dict]) -> DataFrame:
    return spark.read.parquet(*(f"{e['version']}/changes" for e in entries if e["raw"]))


def read_cleaned(spark: SparkSession, location: str) -> DataFrame:
    """The cleaned table as the merged batches left it: the last state of each
    row that wasn't removed."""
    log = _log(spark, _current(_entries(spark, location)))
    names = [c for c in log.columns if c not in (SEQ, "change")]
    last = log.groupBy(ID).agg(F.max_by(F.struct("change", *names), SEQ).alias("_last"))
    return last.where("_last.change <> 'delete'").select(*(f"_last.{c}" for c in names))


def read_changes(spark: SparkSession, location: str) -> DataFrame:
    """Every row that a batch added, changed or removed: ``batch``, ``change``
    and the cleaned columns."""
    entries = [e for e in _entries(spark, location) if not e["compacted"]]
    ids = F.array(*(F.lit(b) for e in entries for b in e["batches"]))
    log = _log(spark, entries)
    return log.select(F.get(ids, F.col(SEQ).cast("int")).alias(BATCH), *(c for c in log.columns if c != SEQ))


def compact(spark: SparkSession, location: str) -> None:
    """Write the raw rows and the cleaned table out anew, in order."""
    entries = _entries(spark, location)
    current = [e for e in _current(entries) if e["raw"]]
    if not current:
        return
    version = f"{location}/versions/{uuid.uuid4().hex}"
    raw = _write_raw(spark.read.parquet(*(f"{e['version']}/raw" for e in current)).drop(SEQ), version)
    table = read_cleaned(spark, location)
    table.select(F.lit(-1).cast("long").alias(SEQ), F.lit("insert").alias("change"), "*").write.parquet(f"{version}/changes")
    _commit(spark, location, len(entries), {"batches": [], "version": version, "raw": raw, "compacted": True})


def committed_batches(spark: SparkSession, location: str) -> list[str]:
    """Ids of the batches merged into the store, in the order they took effect."""
    return [b for e in _entries(spark, location) for b in e["batches"]]


def housing_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the cleaned table that each month's new sales added, changed or removed."""
    location = run_dir(spark, "housing_change_feed")
    month = F.date_format(F.trunc(DATE, "month"), "yyyy-MM-dd")
    merge_batches(spark, load(spark, folder, "housing").withColumn(BATCH, month), location)
    changes = read_changes(spark, location)
    return changes.select(F.to_date(BATCH).alias("month"), *(c for c in changes.columns if c != BATCH))
