"""Exact near-duplicate groups by Jaccard similarity of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.graph import components
from tidewater.llm.staging import stage
from tidewater.llm.words import hash_windows, hash_words, mix, pieces
from tidewater.session import ship_package


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer than
    ``size`` words has its whole word sequence as its one shingle."""
    words = hash_words(texts)
    runs = hash_windows(words.hashes, size)
    sets = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        sets.append(np.unique(runs[a:b - size + 1]) if b - a >= size
                    else hash_windows(words.hashes[a:b], b - a)[:b - a])
    return sets


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit number for each set: equal sets have equal numbers."""
    return np.array([mix(mix(s).sum(dtype=np.uint64)[None] + np.uint64(len(s)))[0] for s in sets], np.uint64).view(np.int64)


class Region:
    """Some sets, joined in memory by their distances to pivots."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        self.values, places = np.unique(np.concatenate(sets), return_inverse=True)
        self.places = np.split(places, np.cumsum(self.sizes)[:-1])
        self.group = np.arange(len(sets))

    def shared(self, one: int, others: np.ndarray) -> np.ndarray:
        """How many shingles a set has in common with others."""
        own = np.zeros(len(self.values), bool)
        own[self.places[one]] = True
        starts = np.cumsum(self.sizes[others]) - self.sizes[others]
        return np.add.reduceat(own[np.concatenate([self.places[k] for k in others])], starts, dtype=np.int64)

    def link(self, members: np.ndarray) -> None:
        """Merge the groups of all members that are similar enough.

        Pivots divide the members into regions by the nearest pivot.  A member
        that is at most twice the largest distance of a link farther from
        another pivot than from its own is also put into that pivot's region:
        by the triangle inequality each link then lies within some region.
        Regions are joined the same way until they are small or stop shrinking.
        """
        if len(members) > 32:
            pivots = members[:: max(1, len(members) // 8)]
            union = lambda p, both: self.sizes[p] + self.sizes[members] - both
            both = [self.shared(p, members) for p in pivots]
            away = np.array([1 - b / union(p, b) for p, b in zip(pivots, both, strict=True)])
            near = away <= away.min(axis=0) + 2 * (1 - self.percent / 100) + 1e-9
            if near.sum(axis=1).max() <= 0.8 * len(members):
                for region in near:
                    self.link(members[region])
                return
        for k, one in enumerate(members[:-1]):
            others = members[k + 1:]
            others = others[self.group[others] != self.group[one]]
            if len(others):
                both = self.shared(one, others)
                union = self.sizes[one] + self.sizes[others] - both
                for other in others[100 * both >= self.percent * union]:
                    self.group[self.group == self.group[other]] = self.group[one]


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, block: int = 1000,
                    part_shingles: int = 10_000_000) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` / 100, directly or through other documents.  No link is missed.

    Jaccard distance is a metric, so a join by pivots and triangle inequality
    (:class:`Region`) is exact.  But unrelated documents are all at distance 1,
    where no pivot tells them apart.  So regions begin with what documents
    share:

    1. Equal sets become one.
    2. A set can only have a link if at least ``percent`` of its shingles occur
       in other sets.  All shingles are dealt out by hash, as packed arrays of
       about ``part_shingles`` in all, to count that.  Most documents end here.
    3. Linked sets share one of their rarest shingles (as many as a link may
       lack, and one more).  Sets that such shingles connect form a region.
    4. Each region is joined by pivots; regions of more than ``block`` sets in
       pairs of blocks, so that no task holds more than two blocks.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest
    ``doc_id`` of the group) for each row of ``docs``.  Words are separated by
    white space, A-Z equal a-z.  A null text, or one without words, has no
    shingles and is alone.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text")
    ids = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                sets = shingle_sets(batch.column("text"), size)
                counts = np.array([len(s) for s in sets], np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(set_ids(sets), mask=counts == 0), pa.array(counts)],
                                                 ["doc_id", "set_id", "n_shingles"])

    members = stage(docs.mapInArrow(measure, f"doc_id {ids}, set_id bigint, n_shingles bigint"), "shingle_counts")
    shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")), -(-shingles // part_shingles))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                sets = shingle_sets(batch.column("text"), size)
                owners = set_ids(sets)
                values = np.concatenate(sets)
                own = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
                part = ((values >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                order = np.argsort(part.astype(np.uint16 if parts < 65536 else np.uint32), kind="stable")
                values, own, part = values[order].astype(np.uint32), own[order], part[order]
                edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else []
                rows = []
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    first = np.flatnonzero(np.diff(own[a:b], prepend=-1))
                    counts = np.diff(first, append=b - a).astype(np.uint32)
                    rows.append((int(part[a]), int(owners.sum()), owners[own[a:b][first]].tobytes(), counts.tobytes(), values[a:b].tobytes()))
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                types = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                                 ["part", "piece", "sets", "counts", "values"])

    def compare(table: pa.Table) -> pa.Table:
        """For each piece, how many shingles of its sets other sets have."""
        read = lambda name, kind: [np.frombuffer(x.as_py(), kind) for x in table.column(name)]
        sets, counts = read("sets", np.int64), read("counts", np.uint32)
        values = np.concatenate(read("values", np.uint32))
        owner = np.repeat(np.concatenate(sets), np.concatenate(counts))
        order = np.argsort(values)
        first = np.flatnonzero(np.diff(values[order].astype(np.int64), prepend=-1))
        ranked = owner[order]
        several = np.minimum.reduceat(ranked, first) != np.maximum.reduceat(ranked, first)
        common = np.zeros(len(values), np.int64)
        common[order] = np.repeat(several, np.diff(first, append=len(values)))
        flat = np.concatenate(counts).astype(np.int64)
        common = np.split(np.add.reduceat(common, np.cumsum(flat) - flat), np.cumsum([len(s) for s in sets])[:-1])
        return pa.table({"piece": table.column("piece"), "sets": pa.array([s[c > 0].tobytes() for s, c in zip(sets, common, strict=True)], pa.binary()),
                         "common": pa.array([c[c > 0].astype(np.uint32).tobytes() for c in common], pa.binary())})

    def total(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.concatenate([np.frombuffer(x.as_py(), kind) for x in table.column(name)])
        sets, where = np.unique(read("sets", np.int64), return_inverse=True)
        return pa.table({"set_id": sets, "common": np.bincount(where, read("common", np.uint32), len(sets)).astype(np.int64)})

    common = (docs.mapInArrow(deal, "part int, piece bigint, sets binary, counts binary, values binary")
              .groupBy("part").applyInArrow(compare, "piece bigint, sets binary, common binary")
              .groupBy("piece").applyInArrow(total, "set_id bigint, common bigint")
              .groupBy("set_id").agg(F.max("common").alias("common")))
    kinds = members.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    live = stage(kinds.join(common, "set_id").where(100 * F.col("common") >= percent * F.col("n")).select("doc_id", "set_id"), "shared_sets")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in pieces(whole, "text"):
                sets = shingle_sets(batch.column("text"), size)
                yield pa.RecordBatch.from_arrays([pa.array(set_ids(sets)), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                                 ["set_id", "shingles"])

    chosen = docs.join(live.select(F.col("doc_id").alias("_id")), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    sets = (chosen.mapInArrow(gather, "set_id bigint, shingles array<bigint>").join(live.select("set_id"), "set_id", "left_semi")
            .groupBy("set_id").agg(F.first("shingles").alias("shingles")))
    sets = stage(sets, "shared_sets")

    # The rarest shingles of each set: as many as a link may lack, and one more.
    single = sets.select("set_id", F.explode("shingles").alias("shingle"))
    rarity = single.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses"), F.min("set_id").alias("least"))
    ranked = single.join(rarity, "shingle").groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("uses", "shingle", "least"))).alias("all"))
    lacking = F.size("all") - F.ceil(F.size("all") * percent / 100) + 1
    rarest = ranked.select("set_id", F.explode(F.slice("all", 1, lacking.cast("int"))).alias("x")).where("x.uses > 1").select("set_id", "x.shingle")
    rarest = stage(rarest, "rare_shingles")
    meet = rarest.join(rarest.groupBy("shingle").agg(F.min("set_id").alias("b")), "shingle")
    regions = components(meet.select(F.col("set_id").alias("a"), "b"))

    sizes = regions.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j")))
    placed = (sets.join(regions.withColumnRenamed("node", "set_id"), "set_id").join(sizes, "root")
              .select("root", "set_id", "shingles", F.explode(pairs).alias("pair")).select("root", "pair.i", "pair.j", "set_id", "shingles"))

    def join(table: pa.Table) -> pa.Table:
        names = table.column("set_id").to_numpy()
        region = Region([x.values.to_numpy().view(np.uint64) for x in table.column("shingles")], percent)
        region.link(np.arange(len(names)))
        least = names[region.group]
        return pa.table({"a": names[least != names], "b": least[least != names]})

    links = placed.groupBy("root", "i", "j").applyInArrow(join, "a bigint, b bigint")
    groups = components(links)
    marked = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    marked = stage(marked, "near_groups")
    least = marked.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return marked.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
