"""A positional index of documents, and searches for benchmark passages in it."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stage
from tidewater.llm.words import ALPHANUMERIC, hash_words, pieces
from tidewater.session import ship_package


def build_index(docs: DataFrame) -> DataFrame:
    """Index every word of every document by its positions.

    Each row is a segment: some documents with their words laid end to end.
    ``terms`` are the hashes of its distinct words in order, ``postings`` the
    positions of each word in order, ``ends`` where each word's postings end,
    ``bounds`` where each document ends, ``doc_ids`` the documents.  Words are
    runs of digits, letters and characters beyond ASCII; A-Z equal a-z.  A null
    text has no words.  The index is written to the shared work folder.
    """
    ship_package(docs.sparkSession)
    ids = docs.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                words = hash_words(batch.column("text"), ALPHANUMERIC)
                order = np.argsort(words.hashes, kind="stable")
                terms, first = np.unique(words.hashes[order], return_index=True)
                parts = [terms, order.astype(np.uint32), np.append(first[1:], len(order))[:len(first)].astype(np.uint32),
                         words.bounds[1:].astype(np.int64)]
                doc_ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id"))
                yield pa.RecordBatch.from_arrays([doc_ids, *(pa.array([x.tobytes()], pa.binary()) for x in parts)],
                                                 ["doc_ids", "terms", "postings", "ends", "bounds"])

    return stage(docs.select("doc_id", "text").mapInArrow(
        index, f"doc_ids array<{ids}>, terms binary, postings binary, ends binary, bounds binary")
        .withColumn("segment", F.monotonically_increasing_id()), "phrase_index")


class Segment:
    """One row of the index, opened for searches."""

    def __init__(self, row: dict):
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.postings = np.frombuffer(row["postings"], np.uint32)
        self.ends = np.frombuffer(row["ends"], np.uint32)
        self.bounds = np.frombuffer(row["bounds"], np.int64)

    def positions(self, term: int) -> np.ndarray:
        at = int(np.searchsorted(self.terms, term))
        if at == len(self.terms) or self.terms[at] != term:
            return self.postings[:0]
        return self.postings[self.ends[at - 1] if at else 0:self.ends[at]]

    def phrase(self, terms: np.ndarray, near: int = 0) -> np.ndarray:
        """Where the words of a phrase begin, all in one document.

        The rarest word gives the candidates; the lists of the others, from the
        next rarest on, are shifted by their offset in the phrase and
        intersected with them.  With ``near``, each word may also stand up to
        that many places before or after its own.
        """
        lists = sorted(((self.positions(t), k) for k, t in enumerate(terms)), key=lambda x: len(x[0]))
        found = lists[0][0].astype(np.int64) - lists[0][1]
        for places, offset in lists[1:]:
            if not len(found):
                break
            at = np.searchsorted(places, found + offset - near)
            there = at < len(places)
            found, at = found[there], at[there]
            found = found[places[at].astype(np.int64) <= found + offset + near]
        document = np.searchsorted(self.bounds, found, "right")
        inside = (found >= 0) & (found + len(terms) <= np.append(self.bounds, 0)[document])
        return np.sort(found[inside])


def benchmark_windows(items: DataFrame, size: int) -> DataFrame:
    """Each distinct run of ``size`` words of the items (``item_id``, ``text``)
    as word hashes, with the items that hold it; an item of fewer words is one
    run."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hash_words(batch.column("text"), ALPHANUMERIC)
            rows, runs = [], []
            for row in range(batch.num_rows):
                own = words.hashes[words.bounds[row]:words.bounds[row + 1]].view(np.int64)
                for at in range(max(1, len(own) - size + 1) if len(own) else 0):
                    rows.append(row)
                    runs.append(own[at:at + size])
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(rows, pa.int64())).cast(pa.string()), pa.array(runs, pa.list_(pa.int64()))],
                ["item_id", "terms"])

    found = items.select("item_id", "text").mapInArrow(windows, "item_id string, terms array<bigint>")
    return found.groupBy("terms").agg(F.sort_array(F.collect_set("item_id")).alias("items"))


def find_passages(index: DataFrame, items: DataFrame, size: int = 10, near: int = 0,
                  block_windows: int = 100_000) -> DataFrame:
    """Find runs of ``size`` benchmark words in the indexed documents.

    Every segment of the index is searched for every run (see
    :meth:`Segment.phrase`).  The runs travel to the segments in blocks of
    about ``block_windows``, so a large benchmark takes more passes, not more
    memory.  ``near`` also finds runs whose words are up to so many places off.

    Returns a row per indexed document: ``doc_id``, ``n_words``, ``n_hit`` (its
    words inside any found run) and ``items`` (sorted ids of the items whose
    runs were found, as strings).  Items without an id mark words only.
    """
    ids = index.schema["doc_ids"].dataType.elementType.simpleString()
    runs = stage(benchmark_windows(items, size).withColumn("mark", F.xxhash64("terms")), "benchmark_runs")
    blocks = max(1, -(-runs.count() // block_windows))

    def search(block: list[tuple[np.ndarray, list[str]]]):
        every, places = np.unique(np.concatenate([t for t, _ in block] or [np.zeros(0, np.uint64)]), return_inverse=True)
        starts = np.cumsum([0, *(len(t) for t, _ in block)])[:-1]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    segment = Segment(row)
                    spans, names = defaultdict(list), defaultdict(set)
                    here = np.isin(every, segment.terms)[places]
                    for k in np.flatnonzero(np.logical_and.reduceat(here, starts)) if block else ():
                        terms, items_of = block[k]  # all its words occur in the segment
                        for at in segment.phrase(terms, near).tolist():
                            doc = int(np.searchsorted(segment.bounds, at, "right"))
                            spans[doc].append((at, at + len(terms)))
                            names[doc].update(items_of)
                    docs = sorted(spans)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["segment"]] * len(docs), pa.int64()), pa.array(docs, pa.int64()),
                         pa.array([sorted({p for a, b in spans[d] for p in range(a, b)}) for d in docs], pa.list_(pa.int64())),
                         pa.array([sorted(names[d]) for d in docs], pa.list_(pa.string()))],
                        ["segment", "place", "hit", "items"])
        return run

    found = None
    for block in range(blocks):
        part = runs.where(F.pmod("mark", F.lit(blocks)) == block).select("terms", "items").collect()
        part = [(np.array(r.terms, np.int64).view(np.uint64), list(r["items"])) for r in part]
        hits = index.mapInArrow(search(part), "segment bigint, place bigint, hit array<bigint>, items array<string>")
        found = hits if found is None else found.unionByName(hits)
    if blocks > 1:
        found = found.groupBy("segment", "place").agg(
            F.array_distinct(F.flatten(F.collect_list("hit"))).alias("hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                bounds = np.frombuffer(batch.column("bounds")[row].as_py(), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(bounds), batch.column("segment")[row].as_py())), pa.array(np.arange(len(bounds))),
                     batch.column("doc_ids")[row].values, pa.array(np.diff(bounds, prepend=0))],
                    ["segment", "place", "doc_id", "n_words"])

    docs = index.select("segment", "bounds", "doc_ids").mapInArrow(
        sizes, f"segment bigint, place bigint, doc_id {ids}, n_words bigint")
    return docs.join(found, ["segment", "place"], "left").select(
        "doc_id", "n_words", F.coalesce(F.size("hit"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
