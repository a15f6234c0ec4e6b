"""Removal of lines that an earlier document already holds."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.staging import free_name, schema_with, stage
from tidewater.session import run_dir, ship_package

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """The 128-bit hash of a line without outer white space and letter case;
    None for a line of fewer than ``least_chars`` characters."""
    line = line.strip().translate(_LOWER)
    if len(line) < least_chars or len(line.decode()) < least_chars:
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


class LineRuns:
    """Line hashes seen so far, with the first document that holds each.

    The hashes lie in sorted runs: tables bucketed and sorted by hash, so that
    a new batch is merged against each run without moving the run.  A run holds
    only hashes that no older run has.  When ``fanout`` runs share a level,
    they are compacted into one run of the next level, so the number of runs
    stays logarithmic in the number of batches.
    """

    def __init__(self, spark, buckets: int, fanout: int = 4):
        self.spark, self.buckets, self.fanout = spark, buckets, fanout
        self.levels: list[list[str]] = [[]]
        self.tables: list[str] = []

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.write.bucketBy(self.buckets, "key").sortBy("key").format("parquet")
         .option("path", run_dir(self.spark, "line_runs")).saveAsTable(name))
        self.tables.append(name)
        return name

    def add(self, batch: DataFrame) -> None:
        """Add the lines (``key``, ``doc_id``) of one batch.  Its documents
        must come after those of all earlier batches."""
        fresh = batch.groupBy("key").agg(F.min("doc_id").alias("owner"))
        for run in self.runs():
            fresh = fresh.join(self.spark.table(run).select("key").hint("merge"), "key", "left_anti")
        self.levels[0].append(self._write(fresh))
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(self._union(runs)))
                runs.clear()

    def runs(self) -> list[str]:
        return [run for runs in self.levels for run in runs]

    def _union(self, runs: list[str]) -> DataFrame:
        rows = self.spark.table(runs[0])
        for run in runs[1:]:
            rows = rows.unionByName(self.spark.table(run))
        return rows

    def owners(self) -> DataFrame:
        """Every hash once, with its first document."""
        return self._union(self.runs())

    def forget(self) -> None:
        """Take the runs out of the catalog; their files stay in the work folder."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _position(docs: DataFrame) -> F.Column:
    """A number that never falls as ``doc_id`` rises: a numeric id itself, else
    the first six bytes of its text."""
    if isinstance(docs.schema["doc_id"].dataType, T.NumericType):
        return F.col("doc_id").cast("double")
    start = F.hex(F.substring(F.encode(F.col("doc_id").cast("string"), "UTF-8"), 1, 6))
    return F.conv(F.rpad(start, 12, "0"), 16, 10).cast("double")


def drop_repeated_lines(docs: DataFrame, least_chars: int = 10, batches: int = 3,
                        fanout: int = 2) -> DataFrame:
    """Keep each line of ``text`` only in the first document that holds it.

    Documents are taken in ``batches`` of ascending ``doc_id``; each batch is
    merged against the runs of line hashes that the earlier ones left.  A line
    of at least ``least_chars`` characters, compared without outer white space
    and letter case, stays in the smallest ``doc_id`` that holds it (all its
    occurrences there) and goes from every other document.

    Returns the columns of ``docs`` with the shortened ``text`` and the new
    columns ``n_lines`` (before removal) and ``n_dropped``, which replace
    columns of these names.  Ids are numbers or texts; texts compare by bytes.  A null or empty text is one empty line and gives
    an empty text.  Rows that share an id are one document; rows without an id
    are one document that comes last.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("n_lines", "n_dropped")
    names = docs.columns
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def keys(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_in:
            ids, found = [], []
            for row, text in enumerate(batch.column("text")):
                text = (text.as_buffer() or b"") if text.is_valid else b""
                own = {line_key(line, least_chars) for line in bytes(text).split(b"\n")} - {None}
                ids += [row] * len(own)
                found += own
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(ids, pa.int64())), pa.array(found, pa.binary())],
                ["doc_id", "key"])

    edges = docs.select(_position(docs).alias("at")).approxQuantile("at", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    number = sum((F.coalesce(_position(docs) > edge, F.lit(True)).cast("int") for edge in sorted(set(edges))), F.lit(0))
    lines = stage(docs.select("doc_id", "text").mapInArrow(keys, f"doc_id {id_type}, key binary")
                  .withColumn("batch", number), "line_keys")
    runs = LineRuns(spark, int(spark.conf.get("spark.sql.shuffle.partitions")), fanout)
    for batch in range(len(set(edges)) + 1):
        runs.add(lines.where(F.col("batch") == batch))
    later = F.col("owner").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("owner")))
    id_name, keys_name = free_name(docs, "_id"), free_name(docs, "_keys")
    dropped = stage(lines.join(runs.owners(), "key").where(later)
                    .groupBy(F.col("doc_id").alias(id_name)).agg(F.collect_set("key").alias(keys_name)), "dropped_lines")
    runs.forget()

    def shorten(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_in:
            texts, before, gone = [], [], []
            for text, drop in zip(batch.column("text"), batch.column(keys_name), strict=True):
                lines = (bytes(text.as_buffer() or b"") if text.is_valid else b"").split(b"\n")
                drop = set(drop.as_py() or ())
                kept = [x for x in lines if line_key(x, least_chars) not in drop] if drop else lines
                texts.append(b"\n".join(kept).decode())
                before.append(len(lines))
                gone.append(len(lines) - len(kept))
            columns = [pa.array(texts, pa.string()) if name == "text" else batch.column(name)
                       for name in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(before, pa.int64()), pa.array(gone, pa.int64())],
                [*names, "n_lines", "n_dropped"])

    schema = schema_with(docs, n_lines="long", n_dropped="long")
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped[id_name]), "left").drop(id_name).mapInArrow(shorten, schema)
