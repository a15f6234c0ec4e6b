"""A hashed maximum-entropy language model, trained and applied on all documents."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidewater.llm.staging import stage
from tidewater.llm.words import hash_words, mix, pieces
from tidewater.session import ship_package

END = np.uint64(1)  # stands for the end of a text
_BLOCK = 1 << 14  # tokens that are scored at a time
_STEP = 1 << 12  # tokens of a gradient step
_WORD_RATE = 0.4  # share of a Newton step, as the contexts of a token overlap
_WORD_DAMP = 20.0  # keeps the steps of rare contexts small
_WORD_MOVE = 2.0  # the longest step


@dataclass
class Tokens:
    """The words of some texts, each text closed by an end token."""

    hashes: np.ndarray
    classes: np.ndarray
    bounds: np.ndarray


def read_tokens(texts: pa.Array, classes: int) -> Tokens:
    """Tokens with their classes: 0 for the end, and for a word a hash of its
    last two bytes, which tell word endings and languages apart."""
    words = hash_words(texts)
    last = words.data[words.ends - 1].astype(np.uint64)
    before = np.where(words.ends - words.starts > 1, words.data[words.ends - 2], 0).astype(np.uint64)
    kind = 1 + mix(last << np.uint64(8) | before) % np.uint64(classes - 1)
    return Tokens(np.insert(words.hashes, words.bounds[1:], END), np.insert(kind.astype(np.uint8), words.bounds[1:], 0),
                  words.bounds + np.arange(len(words.bounds)))


def contexts(tokens: Tokens) -> np.ndarray:
    """For each token four hashes of what precedes it: the last word, the last
    two words, and the words two and three places back alone (skips).  Places
    before the text count as one word."""
    place = np.arange(len(tokens.hashes)) - np.repeat(tokens.bounds[:-1], np.diff(tokens.bounds))
    back = [np.where(place >= k, np.roll(tokens.hashes, k), np.uint64(0)) for k in (1, 2, 3)]
    seen = [back[0], mix(back[0]) + back[1], back[1], back[2]]
    return np.stack([mix(x + np.uint64(k + 1)) for k, x in enumerate(seen)])


def features(seen: np.ndarray, rows: int) -> np.ndarray:
    """The class weight rows of tokens with these contexts; the first is constant."""
    return np.concatenate([np.zeros((1, seen.shape[1]), np.int64), (1 + seen % np.uint64(rows - 1)).astype(np.int64)])


def leaves(hashes: np.ndarray, classes: np.ndarray, splits: int) -> np.ndarray:
    """The leaf of each word: its class, halved ``splits`` times by the bits of its hash."""
    return classes.astype(np.int64) << splits | (hashes >> np.uint64(64 - splits)).astype(np.int64)


@dataclass
class WordModel:
    """How a class is halved, over and over, until few words are left.

    ``counted`` has the log odds of the upper half at each node by the word
    counts, and ``learned`` what each context adds to them, in hashed rows.  Each
    kind of context has its own part of ``learned``, small enough for a
    processor's cache."""

    counted: np.ndarray
    learned: np.ndarray
    splits: int

    def paths(self, leaf: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """On the way to each leaf: the log odds of the upper halves, whether the
        way goes there, and for each context the rows of its part of ``learned``."""
        level, leaf = np.arange(self.splits, dtype=np.int32)[:, None], leaf.astype(np.int32)
        inner = leaf & ((1 << self.splits) - 1)
        node = leaf >> self.splits << self.splits | 1 << level | inner >> (self.splits - level)
        mark = node.view(np.uint32) * np.uint32(0x9E3779B1)
        odds, used = self.counted[node], []
        for own, learned in zip((seen >> np.uint64(32)).astype(np.uint32), self.learned.reshape(len(seen), -1), strict=True):
            rows = own ^ mark
            rows *= np.uint32(0x85EBCA6B)
            rows >>= np.uint32(33 - len(learned).bit_length())
            used.append(rows.astype(np.int64))
            odds += learned[used[-1]]
        return odds, inner >> (self.splits - 1 - level) & 1, used

    def log_chances(self, leaf: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """The natural logarithm of each leaf's chance within its class."""
        odds, upper, _ = self.paths(leaf, seen)
        odds *= (1 - 2 * upper).astype(np.float32)
        return -np.log(1 + np.exp(odds, out=odds)).sum(axis=0, dtype=np.float64)

    def add_slopes(self, leaf: np.ndarray, seen: np.ndarray, sums: np.ndarray) -> None:
        """Add to ``sums`` the derivatives of the log chances by ``learned`` and,
        if it has a second row, the negated second derivatives."""
        odds, upper, used = self.paths(leaf, seen)
        chance = 1 / (1 + np.exp(-odds))
        for total, slope in zip(sums, (upper.astype(np.float32) - chance, chance * (1 - chance)), strict=False):
            for part, rows in zip(total.reshape(len(used), -1), used, strict=True):
                np.add.at(part, rows.ravel(), slope.ravel())

    def step(self, slopes: np.ndarray, bends: np.ndarray) -> WordModel:
        """The model after a damped Newton step."""
        move = np.clip(_WORD_RATE * slopes / (bends + _WORD_DAMP), -_WORD_MOVE, _WORD_MOVE)
        return WordModel(self.counted, self.learned + move.astype(np.float32), self.splits)


def count_odds(counts: np.ndarray, splits: int) -> np.ndarray:
    """The log odds of the upper half at each node, from the tokens of each leaf.

    In each class, leaves without tokens count as much as held-out texts will
    find there, by the leaves that have a single one (Good-Turing)."""
    odds = np.zeros((len(counts) >> splits, 1 << splits), np.float32)
    level = counts.reshape(len(odds), -1)
    once, never = (np.maximum((level == n).sum(axis=1, keepdims=True), 1) for n in (1, 0))
    level = level + np.minimum(once / never, 0.5)
    for k in reversed(range(splits)):
        odds[:, 1 << k:2 << k] = np.log(level[:, 1::2] / level[:, ::2])
        level = level[:, ::2] + level[:, 1::2]
    return odds.ravel()


def details_key(piece: int) -> int:
    """The group of the document details of a piece, by a hash of its whole row
    id: negative, so that it is no part of the words, and spread over all tasks."""
    return -1 - int(mix(np.array([piece], np.uint64))[0] >> np.uint64(34))


def class_chances(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The softmax over classes for the tokens with these feature rows."""
    total = weights.take(rows[0], axis=0)
    for own in rows[1:]:
        total += weights.take(own, axis=0)
    np.exp(np.clip(total, -80, 80, out=total), out=total)  # stays within single precision
    total /= (total @ np.ones(total.shape[1], total.dtype))[:, None]
    return total


def learn(weights: np.ndarray, tokens: Tokens, seen: np.ndarray, rate: float) -> None:
    """One pass of gradient steps over the tokens, changing ``weights``.

    A row's step is the mean of its tokens' gradients, damped while it has few.
    Fresh weights begin with the shares of the classes."""
    rows = features(seen, len(weights))
    if not weights.any():
        weights[0] = np.log(np.bincount(tokens.classes, minlength=weights.shape[1]) + 1.0)
    # Two neighbouring weights are changed at once, as the halves of a complex number.
    pair = np.float32 if weights.shape[1] % 2 else np.complex64
    cells = weights.reshape(-1).view(pair)
    column = np.arange(len(cells) // len(weights))
    for at in range(0, len(tokens.hashes), _STEP):
        part = rows[:, at:at + _STEP]
        error = class_chances(weights, part)
        error[np.arange(len(error)), tokens.classes[at:at + _STEP]] -= 1
        weights[0] -= rate * error.sum(axis=0) / (len(error) + 10)
        for own in part[1:]:
            size = (rate / (np.bincount(own)[own] + 10)).astype(np.float32)
            np.subtract.at(cells, (own[:, None] * len(column) + column).ravel(), (error * size[:, None]).ravel().view(pair))


def add_up(docs: DataFrame, work: Callable[[Iterator[pa.Array]], tuple[int, np.ndarray]], strips: int = 16) -> tuple[int, np.ndarray | None]:
    """Sum over all tasks what ``work`` returns for the texts of a task: a number
    of tokens and an array.  Executors add up the arrays, in strips."""
    names, schema = ["strip", "seen", "sums"], "strip int, seen bigint, sums binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, sums = work(batch.column("text") for whole in batches for batch in pieces(whole, "text"))
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array(range(strips), pa.int32()), pa.array([seen] * strips, pa.int64()), pa.array(
                [x.astype(np.float32).tobytes() for x in np.array_split(sums, strips)], pa.binary())], names)

    def add(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in groups:
            for row in batch.to_pylist():
                own = sums.setdefault(row["strip"], [0, 0])
                own[0] += row["seen"]
                own[1] = own[1] + np.frombuffer(row["sums"], np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x[0] for x in sums.values()], pa.int64()),
                                          pa.array([x[1].astype(np.float32).tobytes() for x in sums.values()], pa.binary())], names)

    found = sorted(docs.select("text").mapInArrow(run, schema).repartition(strips, "strip").mapInArrow(add, schema).collect())
    return (found[0].seen, np.concatenate([np.frombuffer(r.sums, np.float32) for r in found])) if found else (0, None)


def train(docs: DataFrame, rows: int, classes: int, rounds: int, rate: float, splits: int, word_rows: int) -> tuple[np.ndarray, WordModel, int]:
    """Fit the class weights and the word model on all of ``docs`` (``mark``,
    ``text``), and count their tokens.

    Each round takes another part of the documents.  For the classes, every task
    starts from the common weights and learns from its share; the mean of the
    changes, weighted by tokens, updates the common weights.  For the words
    within a class, the slopes of all tasks add up to one Newton step.
    """
    def count(texts: Iterator[pa.Array]) -> tuple[int, np.ndarray]:
        sums = np.zeros(classes << splits, np.int64)
        for text in texts:
            tokens = read_tokens(text, classes)
            sums += np.bincount(leaves(tokens.hashes, tokens.classes, splits), minlength=len(sums))
        return int(sums.sum()), sums

    n_tokens, counts = add_up(docs, count)
    weights = np.zeros((rows, classes), np.float32)
    words = WordModel(count_odds(np.zeros(classes << splits) if counts is None else counts, splits), np.zeros(word_rows, np.float32), splits)

    def work(texts: Iterator[pa.Array]) -> tuple[int, np.ndarray]:
        own, slopes, n = weights.copy(), np.zeros((2 if bends is None else 1, word_rows), np.float32), 0
        for text in texts:
            tokens = read_tokens(text, classes)
            seen, leaf = contexts(tokens), leaves(tokens.hashes, tokens.classes, splits)
            learn(own, tokens, seen, rate)
            for at in range(0, len(leaf), _BLOCK):
                words.add_slopes(leaf[at:at + _BLOCK], seen[:, at:at + _BLOCK], slopes)
            n += len(leaf)
        return n, np.append((own - weights) * np.float32(n), slopes)

    bends = None  # the rounds are alike, so the second derivatives of the first one serve all
    for turn in range(rounds):
        seen, sums = add_up(docs.where(F.pmod("mark", F.lit(rounds)) == turn), work)
        if seen:
            weights, slopes = weights + sums[:weights.size].reshape(weights.shape) / np.float32(seen), sums[weights.size:].reshape(-1, word_rows)
            bends = slopes[1] if bends is None else bends
            words = words.step(slopes[0], bends)
    return weights, words, n_tokens


def score_documents(docs: DataFrame, rows: int = 1 << 13, classes: int = 32, rounds: int = 3, rate: float = 1.0,
                    part_tokens: int = 3_000_000, splits: int = 12, word_rows: int = 1 << 19) -> DataFrame:
    """Score whole texts by a language model learned from four fifths of them.

    A document is held out when crc32 of its id as text leaves 1 modulo 5.  The
    chance of a token is that of its class after the preceding words times that
    of the token within its class after the same words.  Both are maximum-entropy
    models with hashed n-gram and skip features (see :func:`contexts`).  As no
    task can hold the vocabulary, a class is halved ``splits`` times
    (:class:`WordModel`, with ``word_rows`` weights, a power of two); the few words
    that then still share a leaf are told apart by their counts in all training
    documents.  For these, the words are dealt out by leaf in packed arrays of
    about ``part_tokens``, counted, and the logarithms sent back to their documents.

    Returns per document ``doc_id``, ``held_out``, ``n_tokens`` (words and one
    end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (log10 chance by smoothed word counts alone) and ``score``
    (log10 chance by the model).  A null text is empty, and only has its end; a
    null id counts as an empty one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ids = docs.schema["doc_id"].dataType.simpleString()
    crc = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    docs = docs.select("doc_id", (crc % 5 == 1).alias("held_out"), F.floor(crc / 5).alias("mark"), "text",
                       F.monotonically_increasing_id().alias("row"))
    weights, words, trained = train(docs.where(~F.col("held_out")), rows, classes, rounds, rate, splits, word_rows)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), trained * 5 // 4 // part_tokens + 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each piece of text: the words of each part, and a row with what is known of its documents."""
        for whole in batches:
            for batch in pieces(whole, "text"):
                tokens = read_tokens(batch.column("text"), classes)
                seen, leaf = contexts(tokens), leaves(tokens.hashes, tokens.classes, splits)
                chance = np.empty(len(leaf))
                for at in range(0, len(leaf), _BLOCK):
                    own = slice(at, at + _BLOCK)
                    shares = class_chances(weights, features(seen[:, own], rows))
                    chance[own] = np.log(shares[np.arange(len(shares)), tokens.classes[own]]) + words.log_chances(leaf[own], seen[:, own])
                logs = np.add.reduceat(chance / np.log(10), tokens.bounds[:-1])
                trains = ~batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
                found, uses = [], []
                for a, b in zip(tokens.bounds[:-1], tokens.bounds[1:], strict=True):
                    _, first, times = np.unique(tokens.hashes[a:b], return_index=True, return_counts=True)
                    found.append(a + first)
                    uses.append(times)
                own = np.repeat(np.arange(len(found), dtype=np.uint32), [len(x) for x in found])
                found, uses = np.concatenate(found), np.concatenate(uses).astype(np.uint32)
                part = ((mix(leaf[found].astype(np.uint64)) >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                order = np.argsort(part.astype(np.uint16 if parts <= 1 << 16 else np.uint32), kind="stable")
                found, uses, own, part = found[order], uses[order], own[order], part[order]
                piece = batch.column("row")[0].as_py()
                edges = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1, append=-1))
                out = []
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    first = np.flatnonzero(np.diff(own[a:b].astype(np.int64), prepend=-1))
                    who = own[a:b][first]
                    out.append((int(part[a]), piece, who.tobytes(), np.diff(first, append=b - a).astype(np.uint32).tobytes(),
                                trains[who].tobytes(), tokens.hashes[found[a:b]].tobytes(), uses[a:b].tobytes(), tokens.classes[found[a:b]].tobytes(), None))
                info = [{"doc_id": i, "held_out": not t, "leaf_score": s, "n_tokens": n} for i, t, s, n in
                        zip(batch.column("doc_id").to_pylist(), trains.tolist(), logs.tolist(), np.diff(tokens.bounds).tolist(), strict=True)]
                out.append((details_key(piece), piece, *[None] * 6, info))
                yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in out], dealt)

    names = ["part", "piece", "docs", "counts", "trains", "hashes", "uses", "classes", "info"]
    info_type = pa.list_(pa.struct([("doc_id", to_arrow_type(docs.schema["doc_id"].dataType)), ("held_out", pa.bool_()),
                                    ("leaf_score", pa.float64()), ("n_tokens", pa.int64())]))
    dealt = pa.schema([("part", pa.int32()), ("piece", pa.int64()), *((n, pa.binary()) for n in names[2:-1]), ("info", info_type)])
    info = f"array<struct<doc_id:{ids},held_out:boolean,leaf_score:double,n_tokens:bigint>>"
    counted = pa.schema([("piece", pa.int64()), ("docs", pa.binary()), ("logs", pa.binary()), ("rests", pa.binary()), ("known", pa.binary()),
                         ("info", info_type), ("totals", pa.list_(pa.int64()))])

    def count(table: pa.Table) -> pa.Table:
        """Count the words of a part and give each piece the logarithms for its documents."""
        if table.column("info")[0].is_valid:
            return pa.Table.from_pylist([{"piece": r["piece"], "info": r["info"]} for r in table.select(["piece", "info"]).to_pylist()], counted)
        read = lambda name, kind: [np.frombuffer(x.as_py(), kind) for x in table.column(name)]
        each = read("docs", np.uint32)
        hashes, uses = np.concatenate(read("hashes", np.uint64)), np.concatenate(read("uses", np.uint32)).astype(np.int64)
        sizes = np.concatenate(read("counts", np.uint32)).astype(np.int64)
        trains = np.repeat(np.concatenate(read("trains", bool)), sizes)
        order = np.argsort(hashes)
        ranked = hashes[order]
        first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        times = np.add.reduceat((uses * trains)[order], first)
        totals = [int(times.sum()), int((times > 0).sum())]
        # A part has all words of its leaves.
        _, leaf = np.unique(leaves(ranked[first], np.concatenate(read("classes", np.uint8))[order[first]], splits), return_inverse=True)
        norms = np.log10(np.bincount(leaf, times) + 0.5 * (np.bincount(leaf, times > 0) + 1))[leaf]
        own, norm = np.empty(len(hashes), np.int64), np.empty(len(hashes))
        own[order], norm[order] = (np.repeat(x, np.diff(first, append=len(hashes))) for x in (times, norms))
        starts, cuts = np.cumsum(sizes) - sizes, np.cumsum([len(x) for x in each])[:-1]
        logs, rests, known = (np.split(np.add.reduceat(uses * x, starts), cuts) for x in (np.log10(own + 0.5), np.log10(own + 0.5) - norm, own > 0))
        rows_out = [{"piece": p.as_py(), "docs": d.tobytes(), "logs": s.tobytes(), "rests": x.tobytes(), "known": k.tobytes()}
                    for p, d, s, x, k in zip(table.column("piece"), each, logs, rests, known, strict=True)]
        return pa.Table.from_pylist([*rows_out, {"piece": -1 - int(ranked[0] >> np.uint64(2)), "totals": totals}], counted)

    scored = pa.schema([*info_type.value_type, ("logs", pa.float64()), ("rests", pa.float64()), ("known", pa.int64()), ("totals", pa.list_(pa.int64()))])

    def gather(table: pa.Table) -> pa.Table:
        """Add up the logarithms of each document of a piece."""
        rows_in = table.to_pylist()
        documents = [x for r in rows_in for x in r["info"] or ()]
        logs, rests, known = np.zeros(len(documents)), np.zeros(len(documents)), np.zeros(len(documents), np.int64)
        for r in rows_in:
            if r["docs"] is not None:
                who = np.frombuffer(r["docs"], np.uint32)
                logs[who] += np.frombuffer(r["logs"], np.float64)
                rests[who] += np.frombuffer(r["rests"], np.float64)
                known[who] += np.frombuffer(r["known"], np.int64)
        out = [x | {"logs": a, "rests": b, "known": c} for x, a, b, c in zip(documents, logs.tolist(), rests.tolist(), known.tolist(), strict=True)]
        return pa.Table.from_pylist([*out, *({"totals": r["totals"]} for r in rows_in if r["totals"])], scored)

    found = stage(docs.select("doc_id", "held_out", "text", "row")
                  .mapInArrow(deal, f"part int, piece bigint, docs binary, counts binary, trains binary, hashes binary, uses binary, classes binary, info {info}")
                  .groupBy("part").applyInArrow(count, f"piece bigint, docs binary, logs binary, rests binary, known binary, info {info}, totals array<bigint>")
                  .groupBy("piece").applyInArrow(gather, f"doc_id {ids}, held_out boolean, leaf_score double, n_tokens bigint, "
                                                         "logs double, rests double, known bigint, totals array<bigint>"), "language_scores")
    used, kinds = (x or 0 for x in found.where("totals is not null").agg(F.sum(F.col("totals")[0]), F.sum(F.col("totals")[1])).first())
    base = math.log10(used + 0.5 * (kinds + 1))
    return found.where("totals is null").select(
        "doc_id", "held_out", "n_tokens", F.col("known").alias("n_known"), F.lit(used).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * base).alias("base_score"), (F.col("leaf_score") + F.col("rests")).alias("score"))
