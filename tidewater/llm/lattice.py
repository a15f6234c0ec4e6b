"""Near-duplicate vectors by lattice hashing."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.graph import components
from tidewater.llm.staging import stage
from tidewater.llm.words import mix
from tidewater.session import ship_package


def _neighbour_steps() -> np.ndarray:
    """The 240 steps from a point of the E8 lattice to its nearest others."""
    whole = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    half = [np.array(s) for s in itertools.product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0]
    return np.array(whole + half)


STEPS = _neighbour_steps()


def _even_point(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number point with an even sum: round all coordinates,
    and if the sum is odd, round the most doubtful one the other way."""
    near = np.rint(x)
    error = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(error[odd]).argmax(axis=1)
    near[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
    return near


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row of eight coordinates.  E8 is
    the even points and the same points moved by one half in every direction."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def cell_keys(unit: np.ndarray, tables: int, probes: int, scale: float, seed: int) -> np.ndarray:
    """The cells of unit vectors, as an array of vectors by tables by cells.

    Each table projects the vectors to eight random directions.  A vector's
    cells are the lattice point nearest to its projection and the ``probes``
    neighbours of that point that are nearest to it."""
    random = np.random.default_rng([seed, unit.shape[1]])
    keys = np.empty((len(unit), tables, 1 + probes), np.uint64)
    for table in range(tables):
        placed = unit @ random.normal(size=(unit.shape[1], 8)) * scale + random.random(8)
        point = nearest_point(placed)
        order = np.argsort(-(placed - point) @ STEPS.T, axis=1, kind="stable")[:, :probes]
        points = np.concatenate([point[:, None], point[:, None] + STEPS[order]], axis=1)
        hashed = np.full(points.shape[:2], (unit.shape[1] << 16) + table, np.uint64)
        for k in range(8):
            hashed = mix(hashed * np.uint64(0x9E3779B97F4A7C15) + np.rint(2 * points[..., k]).astype(np.int64).view(np.uint64))
        keys[:, table] = hashed
    return keys.view(np.int64)


def usable_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and values of the vectors that have a direction, those of
    one length at a time: not null, not zero, all components finite."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) + 0.0  # -0.0 becomes 0.0
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        found = values[starts[rows][:, None] + np.arange(length)]
        good = np.isfinite(found).all(axis=1) & (found != 0).any(axis=1)
        yield rows[good], found[good]


def unit_vectors(values: np.ndarray) -> np.ndarray:
    values = values / np.abs(values).max(axis=1, keepdims=True)  # squares then neither overflow nor vanish
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def first_links(unit: np.ndarray, keys: np.ndarray, cell: int, least: float, own: np.ndarray, across: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of one cell with a cosine of at least ``least`` that share no
    cell with a smaller key; so each pair counts in one cell only.  With
    ``across``, only pairs between different blocks (``own``) count."""
    step = max(1, (1 << 20) // len(unit))
    for at in range(0, len(unit), step):
        one, two = np.nonzero(unit[at:at + step] @ unit[at:].T >= least)
        one, two = one + at, two + at
        keep = (one < two) & ((own[one] != own[two]) | (not across))
        one, two = one[keep], two[keep]
        earlier = np.zeros(len(one), bool)
        for table in range(keys.shape[1]):
            a, b = keys[one, table], keys[two, table]
            for k in range(a.shape[1]):
                earlier |= (a[:, k] < cell) & (a[:, k, None] == b).any(axis=1)
        yield one[~earlier], two[~earlier]


def near_vectors(vectors: DataFrame, percent: int = 95, tables: int = 4, probes: int = 4, scale: float = 1.15,
                 block: int = 8192, seed: int = 1) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) whose cosine is at least
    ``percent`` / 100, and group them.

    1. Equal vectors become one, with their number.
    2. Each vector enters cells of ``tables`` lattices (:func:`cell_keys`).
       Vectors meet in their own and in neighbouring cells.
    3. Cosines in double precision decide within each cell.  A cell of more
       than ``block`` vectors is compared in pairs of blocks, so a task holds
       two blocks at most.  Only counts and a spanning forest leave a cell.

    With the given parameters a pair at a cosine of 0.95 shares a cell with a
    chance of about 0.97, a closer pair more often; more ``tables`` raise it.
    A larger ``scale`` makes cells smaller, for very large tables.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable by links) and ``kept``
    (whether that is its own) for each row.  A vector that is null, empty, zero
    or has null or infinite components links with nothing, nor do vectors of
    different lengths.  Rows without an id take part; a group without any id
    has a null ``component_id`` and isn't kept.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.select("vec_id", "embedding")
    ids = vectors.schema["vec_id"].dataType.simpleString()
    least = percent / 100

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, stored = [None] * batch.num_rows, [None] * batch.num_rows
            for rows, values in usable_vectors(batch.column("embedding")):
                for row, value in zip(rows.tolist(), values, strict=True):
                    stored[row] = value.tobytes()
                    digests[row] = hashlib.blake2b(stored[row], digest_size=16).digest()
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(digests, pa.binary()), pa.array(stored, pa.binary())],
                                             ["vec_id", "node", "vector"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys: list = [None] * batch.num_rows
            raw = batch.column("vector").to_pylist()
            sizes = np.array([len(x) for x in raw])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                values = np.frombuffer(b"".join(raw[r] for r in rows), np.float64).reshape(len(rows), -1)
                for row, own in zip(rows, cell_keys(unit_vectors(values), tables, probes, scale, seed), strict=True):
                    keys[row] = own.ravel()
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("node", "vector", "copies", "least")),
                                              pa.array(keys, pa.list_(pa.int64()))], ["node", "vector", "copies", "least", "keys"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by cell and pair of blocks."""
        held: list[pa.RecordBatch] = []

        def settle(table: pa.Table, whole: bool) -> tuple[pa.RecordBatch | None, pa.Table]:
            spot = np.stack([table.column(c).to_numpy() for c in ("cell", "i", "j")])
            edges = np.flatnonzero(np.append(True, (spot[:, 1:] != spot[:, :-1]).any(axis=0)))
            ends = np.append(edges[1:], table.num_rows)
            last = table.num_rows if whole else edges[-1]
            nodes, copies, own = (table.column(c).to_numpy() for c in ("node", "copies", "own"))
            out: list[list] = [[], [], []]
            for a, b in zip(edges[ends - edges > 1].tolist(), ends[ends - edges > 1].tolist(), strict=True):
                if b > last:
                    break
                part = table.slice(a, b - a)
                unit = unit_vectors(np.frombuffer(b"".join(part.column("vector").to_pylist()), np.float64).reshape(b - a, -1))
                keys = part.column("keys").combine_chunks().flatten().to_numpy().reshape(b - a, tables, 1 + probes)
                links, label = np.zeros(b - a, np.int64), np.arange(b - a)
                for one, two in first_links(unit, keys, spot[0, a], least, own[a:b], spot[1, a] != spot[2, a]):
                    links += np.bincount(one, copies[a:b][two], b - a).astype(np.int64) + np.bincount(two, copies[a:b][one], b - a).astype(np.int64)
                    while len(one):  # the smallest label spreads along the links
                        low = np.minimum(label[one], label[two])
                        np.minimum.at(label, label[one], low)
                        np.minimum.at(label, label[two], low)
                        label = label[label]
                        differ = label[one] != label[two]
                        one, two = one[differ], two[differ]
                while (label[label] != label).any():
                    label = label[label]
                some = np.flatnonzero(links)
                for column, new in zip(out, (nodes[a:b][some], links[some], nodes[a:b][label[some]]), strict=True):
                    column.extend(new)
            found = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, (pa.binary(), pa.int64(), pa.binary()), strict=True)],
                                               ["node", "links", "other"])
            return found, table.slice(last)

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            ends = [[x.column(c)[at].as_py() for c in ("cell", "i", "j")] for x, at in ((held[0], 0), (batch, -1))]
            if ends[0] != ends[1]:
                found, rest = settle(pa.Table.from_batches(held), False)
                held = rest.combine_chunks().to_batches()
                yield found
        if held:
            yield settle(pa.Table.from_batches(held), True)[0]

    rows = stage(vectors.mapInArrow(read, f"vec_id {ids}, node binary, vector binary"), "vectors")
    distinct = rows.where("node is not null").groupBy("node").agg(
        F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"))
    placed = stage(distinct.mapInArrow(place, f"node binary, vector binary, copies bigint, least {ids}, keys array<bigint>"), "lattice_cells")
    sizes = placed.select(F.explode("keys").alias("cell")).groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    entries = placed.select("*", F.explode("keys").alias("cell")).join(sizes.where("blocks > 1"), "cell", "left")
    blocks = F.coalesce("blocks", F.lit(1))
    entries = entries.withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    spots = F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.struct(F.least(k, "own").alias("i"), F.greatest(k, "own").alias("j")))
    entries = entries.withColumn("spot", F.explode(spots)).select("cell", "spot.i", "spot.j", "own", "node", "copies", "vector", "keys")
    links = stage(entries.repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j")
                  .mapInArrow(compare, "node binary, links bigint, other binary"), "vector_links")

    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    known = stage(placed.select("node", "copies", "least").join(counts, "node", "left").join(groups, "node", "left").select(
        "node", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root")), "vector_groups")
    smallest = known.groupBy("root").agg(F.min("least").alias("smallest"))
    known = known.join(smallest, "root").select("node", "n_links", "smallest")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("smallest"))
    return rows.select("vec_id", "node").join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
