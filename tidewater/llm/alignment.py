"""Tokens of two tokenizers aligned by the bytes they stand for."""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stage
from tidewater.llm.words import hash_spans, pieces, text_bytes
from tidewater.session import ship_package

_BUCKETS = 256
_BYTE = np.arange(256)
#: Last bytes of white space characters beyond ASCII.
_SPACE_END = ((_BYTE >= 0x80) & (_BYTE <= 0x8A)) | np.isin(_BYTE, (0x9F, 0xA0, 0xA8, 0xA9, 0xAF))
_ASCII_SPACE = ((_BYTE >= 9) & (_BYTE <= 13)) | ((_BYTE >= 28) & (_BYTE <= 32))


def byte_level_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable
    ones stand for themselves, all others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes: the group of each member, and its place."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - np.repeat(np.cumsum(counts) - counts, counts)


class Aligner:
    """Encodes pieces of text by two tokenizers and links their tokens.

    A text is cut before each space that follows a character other than white
    space.  No token of either vocabulary goes over such a place, so equal
    pieces have equal tokens anywhere and each is encoded once.  What is known
    of a piece: its token, group and link counts (``facts``), its groups as
    text (``groups``), and its linked id pairs with their numbers (``pairs``).
    """

    def __init__(self, byte_level: str, sentence_piece: str, most: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        import sentencepiece
        from tokenizers import Tokenizer

        self.one = Tokenizer.from_file(byte_level)
        self.one.encode_special_tokens = True
        self.one.no_truncation()
        self.one.no_padding()
        self.two = sentencepiece.SentencePieceProcessor(model_file=sentence_piece)
        self.before = len(self.two.encode("a"))
        alphabet = byte_level_alphabet()
        vocabulary = sorted(self.one.get_vocab().items(), key=lambda x: x[1])
        one = [bytes(alphabet.get(c, 0) for c in token) for token, _ in vocabulary]
        names = [self.two.id_to_piece(k) for k in range(self.two.get_piece_size())]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError(f"{sentence_piece} has tokens that go over the end of a word")
        two = [bytes([int(x[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", x) else x.replace("▁", " ").encode() for x in names]
        self.bytes = one, two
        self.lengths = tuple(np.array([len(x) for x in side], np.int64) for side in (one, two))
        shown = [f"{k}{end}".encode() for side, ends in ((one, ",|"), (two, ",;")) for end in ends for k in range(len(side))]
        self.shown = np.array(shown, object)
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.known: dict[int, int] = {}
        self.facts: list[tuple[int, int, int, int]] = []
        self.groups: list[bytes] = []
        self.pairs: list[bytes] = []

    def _ids(self, text: bytes) -> tuple[list[int], list[int]]:
        """Tokens of a text that begins with a space.  The second tokenizer puts
        a space before what it gets, so it gets a word before it."""
        text = text.decode()
        return self.one.encode(text, add_special_tokens=False).ids, self.two.encode("a" + text)[self.before:]

    def learn(self, hashes: list[int], texts: list[bytes]) -> None:
        """Encode new pieces, many at a time where they can stand in a row."""
        row, size = [], 0
        for item in zip(hashes, texts, strict=True):
            if item[1][-1:].isspace() or len(item[1]) > 1000 or b"\xe2\x96\x81" in item[1]:
                self._learn([item])
                continue
            row.append(item)
            size += len(item[1])
            if size > 1 << 16:
                self._learn(row)
                row, size = [], 0
        if row:
            self._learn(row)

    def _learn(self, row: list[tuple[int, bytes]]) -> None:
        text = b"".join(x for _, x in row)
        ids = self._ids(text)
        if any(b"".join(map(side.__getitem__, own)) != text for side, own in zip(self.bytes, ids, strict=True)):
            if len(row) > 1:
                for item in row:
                    self._learn([item])
                return
            facts, groups, pairs = [(-1, 0, 0, 0)], [b""], [b""]
        else:
            facts, groups, pairs = self._align(np.array([len(x) for _, x in row]), *(np.array(x, np.int64) for x in ids))
        self.known.update(zip((h for h, _ in row), range(len(self.facts), len(self.facts) + len(row)), strict=True))
        self.facts += facts
        self.groups += groups
        self.pairs += pairs

    def _align(self, sizes: np.ndarray, one: np.ndarray, two: np.ndarray):
        ends = np.cumsum(self.lengths[0][one]), np.cumsum(self.lengths[1][two])
        shared = np.intersect1d(*ends)  # byte offsets where groups end
        group = [np.searchsorted(shared, end) for end in ends]
        count = [np.bincount(g, minlength=len(shared)) for g in group]
        piece = np.searchsorted(np.cumsum(sizes), shared)  # the piece of each group

        last = [np.append(np.diff(g), 1) > 0 for g in group]
        base = 2 * len(self.lengths[0])
        code = np.concatenate([one + last[0] * len(self.lengths[0]), base + two + last[1] * len(self.lengths[1])])
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        shown = self.shown[code[order]].tolist()
        tokens = [np.bincount(piece[g], minlength=len(sizes)) for g in group]
        stops = np.append(0, np.cumsum(tokens[0] + tokens[1])).tolist()
        groups = [b"".join(shown[a:b]) for a, b in zip(stops[:-1], stops[1:], strict=True)]

        # Linked ids: the distinct ids of each group, and how often each pair of them meets.
        sides = []
        for g, ids in zip(group, (one, two), strict=True):
            key, uses = np.unique((g << 20) + ids, return_counts=True)
            sides.append((key >> 20, key & 0xFFFFF, uses, np.bincount(key >> 20, minlength=len(shared))))
        (where, left, times, _), (_, right, other, width) = sides
        at, place = _spread(width[where])
        to = (np.cumsum(width) - width)[where][at] + place
        found = np.stack([(piece[where[at]] << 40) + (left[at] << 20) + right[to], times[at] * other[to]])
        found = found[:, np.argsort(found[0], kind="stable")]
        edges = np.searchsorted(found[0] >> 40, np.arange(len(sizes) + 1)).tolist()
        found[0] &= (1 << 40) - 1
        pairs = [found[:, a:b].T.tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        links = np.bincount(piece, count[0] * count[1], len(sizes)).astype(np.int64)
        facts = list(zip(*(x.tolist() for x in (*tokens, np.bincount(piece, minlength=len(sizes)), links)), strict=True))
        return facts, groups, pairs

    def places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each piece among those known."""
        hashes, first, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        hashes = hashes.tolist()
        if len(self.known) > self.most:
            self.clear()
        new = [k for k, h in enumerate(hashes) if h not in self.known]
        raw = data.tobytes()
        spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
        self.learn([hashes[k] for k in new], [raw[a:b] for a, b in spans])
        return np.fromiter(map(self.known.__getitem__, hashes), np.int64, len(hashes))[which]


@lru_cache(maxsize=1)
def load_aligner(byte_level: str, sentence_piece: str, most: int = 150_000) -> Aligner:
    return Aligner(byte_level, sentence_piece, most)


def cut_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, each after a space, and the start, end and text
    number of their pieces.  Null and empty texts have none."""
    raw, offsets = text_bytes(column)
    begins = offsets[:-1] + np.arange(len(column))
    data = np.zeros(len(raw) + len(column) + 8, np.uint8)
    written = np.ones(len(raw) + len(column), bool)
    written[begins] = False
    data[:-8][written] = raw
    data[begins] = 32
    before = np.concatenate([np.zeros(3, np.uint8), data[:-8]])
    one, two, three = before[2:-1], before[1:-2], before[:-3]
    space = _ASCII_SPACE[one] | (_SPACE_END[one] & ((two == 0xC2) | ((three >= 0xE1) & (three <= 0xE3))))
    cut = (data[:-8] == 32) & ~space
    cut[begins] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(cut)) if len(starts) else starts
    owner = np.searchsorted(begins, starts, "right") - 1
    some = np.diff(offsets)[owner] > 0
    return data, starts[some], ends[some], owner[some]


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of each pair over runs sorted by pair."""
    pairs, counts, last = [], [], None
    for pair, count in heapq.merge(*(zip(p.tolist(), c.tolist(), strict=True) for p, c in runs)):
        if pair == last:
            counts[-1] += count
        else:
            pairs.append(pair)
            counts.append(count)
            last = pair
    return np.array(pairs, np.int64), np.array(counts, np.int64)


def _pack(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(np.diff(c, prepend=0).astype(np.int64).tobytes() for c in columns), 1)


def _unpack(data: bytes, columns: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.int64).reshape(columns, -1), axis=1)


def align_tokens(docs: DataFrame, byte_level: str, sentence_piece: str, fan_in: int = 256) -> DataFrame:
    """Align the tokens of two tokenizers in every ``text`` and weigh their
    links by how many documents have them.

    ``byte_level`` is a byte-level ``.json`` file of tokenizers, and
    ``sentence_piece`` a ``.model`` file of sentencepiece that puts a space
    before a text; every executor has both.  Both encode a space and the text,
    without special tokens.  Byte offsets where tokens of both end cut the text
    into groups.  Each token of a group is linked with each one of the other
    side.

    The number of documents that link a pair of ids is counted outside memory:

    1. Each piece of the corpus leaves a run, compressed with zstd: its pairs,
       sorted by the first tokenizer's id within buckets of such ids, with the
       documents that have them.
    2. A heap merges the runs of a bucket, at most ``fan_in`` at a time, and
       adds up the documents of each pair.  A run names a pair once, so a pair
       that all documents have is no more work than others.
    3. All pairs of an id lie together, which gives its highest count.  The
       counts go back to the runs, and from there to the documents.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links whose count is the highest of their first id),
    ``count_sum`` (the counts of all links) and ``groups_sha256`` (of the groups
    as ``a1,a2|b1;a3|b2``) for each row.  A text that is null, empty or not
    given back by the tokens has zeros and an empty ``groups_sha256``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ids = docs.schema["doc_id"].dataType.simpleString()
    longs = ["n_a", "n_b", "n_groups", "n_links"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task = load_aligner(byte_level, sentence_piece), TaskContext.get().partitionId() << 32
        for number, batch in enumerate(part for whole in batches for part in pieces(whole, "text", 1 << 22)):
            data, starts, ends, owner = cut_texts(batch.column("text"))
            place = aligner.places(data, starts, ends)
            kinds, which = np.unique(place, return_inverse=True)
            facts = np.array([aligner.facts[k] for k in kinds.tolist()], np.int64).reshape(-1, 4)
            bad = np.bincount(owner, facts[which, 0] < 0, batch.num_rows) > 0
            sound = ~bad[owner]
            place, which, owner = place[sound], which[sound], owner[sound]
            totals = [np.bincount(owner, facts[which, k], batch.num_rows).astype(np.int64) for k in range(4)]
            edges = np.searchsorted(owner, np.arange(batch.num_rows + 1)).tolist()
            place = place.tolist()
            digests = [hashlib.sha256(b"".join(map(aligner.groups.__getitem__, place[a:b]))[:-1]).hexdigest() if b > a else ""
                       for a, b in zip(edges[:-1], edges[1:], strict=True)]

            own = [aligner.pairs[k] for k in kinds.tolist()]
            width = np.array([len(x) // 16 for x in own], np.int64)
            linked = np.frombuffer(b"".join(own), np.int64).reshape(-1, 2)
            sort = (linked[:, 0] >> 20) % _BUCKETS << 40 | linked[:, 0]
            pairs, kind = np.unique(sort, return_inverse=True)
            met, uses = np.unique(owner * len(kinds) + which, return_counts=True)  # each kind of piece once a document
            at, to = _spread(width[met % max(1, len(kinds))])
            to += (np.cumsum(width) - width)[(met % max(1, len(kinds)))[at]]
            key = kind[to] * batch.num_rows + (met // max(1, len(kinds)))[at]
            order = np.argsort(key, kind="stable")
            key = key[order]
            first = np.flatnonzero(np.diff(key, prepend=-1))
            times = np.add.reduceat((uses[at] * linked[to, 1])[order], first) if len(first) else first
            pair, doc = key[first] // batch.num_rows, key[first] % batch.num_rows
            # Pairs whose documents all failed are gone.
            held, seen = np.unique(pair, return_counts=True)
            pairs = pairs[held]
            bounds = np.searchsorted(pairs >> 40, np.arange(_BUCKETS + 1)).tolist()
            heads = [{"bucket": k, "run": _pack(pairs[a:b], seen[a:b])} for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a]
            columns = [[task + number], [batch.column("doc_id").to_pylist()], *([x] for x in totals), [digests], [heads],
                       [_pack(seen)], [_pack(doc, times)]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    names = ["piece", "doc_id", *longs, "groups_sha256", "heads", "seen", "uses"]
    id_type = pa.schema(docs.select("doc_id").limit(0).toArrow().schema).field("doc_id").type
    types = [pa.int64(), pa.list_(id_type), *([pa.list_(pa.int64())] * 4), pa.list_(pa.string()),
             pa.list_(pa.struct([("bucket", pa.int32()), ("run", pa.binary())])), pa.binary(), pa.binary()]
    schema = (f"piece bigint, doc_id array<{ids}>, {', '.join(f'{c} array<bigint>' for c in longs)}, groups_sha256 array<string>, "
              "heads array<struct<bucket int, run binary>>, seen binary, uses binary")
    # A row holds a whole piece, and writing and reading take a row group into memory.
    runs = stage(docs.select("doc_id", "text").mapInArrow(encode, schema), "token_runs", row_group_mb=16)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        pairs, counts = merge_runs([tuple(_unpack(x, 2)) for x in table.column("run").to_pylist()])
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()), "part": pa.array([key[1].as_py()], pa.int32()), "run": [_pack(pairs, counts)]})

    heads = runs.select("piece", F.inline("heads"))
    groups = parts = max(1, -(-runs.count() // fan_in))
    heads = heads.withColumn("part", F.pmod(F.xxhash64("piece"), F.lit(parts)).cast("int"))
    counted = heads.select("bucket", "part", "run")
    while True:
        counted = stage(counted.groupBy("bucket", "part").applyInArrow(merge, "bucket int, part int, run binary"), "pair_counts")
        if groups == 1:
            break
        groups = -(-groups // fan_in)
        counted = counted.withColumn("part", F.pmod(F.col("part"), F.lit(groups)).cast("int"))

    def answer(key: tuple, own: pa.Table, totals: pa.Table) -> pa.Table:
        """The total counts of each run's pairs; negative ones are the highest
        of their first id."""
        pairs, counts = _unpack(totals.column("run")[0].as_py(), 2)
        edges = np.flatnonzero(np.diff(pairs >> 20, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(counts, edges), np.diff(edges, append=len(pairs)))
        counts = np.where(counts == highest, -counts, counts)
        found = [counts[np.searchsorted(pairs, _unpack(x, 2)[0])].tobytes() for x in own.column("run").to_pylist()]
        return pa.table({"piece": own.column("piece"), "bucket": own.column("bucket"), "counts": pa.array(found, pa.binary())})

    spread = counted.select("bucket", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "run")
    answers = (heads.groupBy("bucket", "part").cogroup(spread.groupBy("bucket", "part"))
               .applyInArrow(answer, "piece bigint, bucket int, counts binary")
               .groupBy("piece").agg(F.sort_array(F.collect_list(F.struct("bucket", "counts"))).alias("counts")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cell = lambda name: batch.column(name)[row]
                rows = cell("doc_id").values
                counts = np.frombuffer(b"".join(x["counts"] for x in cell("counts").as_py() or ()), np.int64)
                counts = np.repeat(counts, _unpack(cell("seen").as_py(), 1)[0])
                doc, times = _unpack(cell("uses").as_py(), 2)
                best, total = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
                np.add.at(best, doc, times * (counts < 0))
                np.add.at(total, doc, times * np.abs(counts))
                yield pa.RecordBatch.from_arrays([rows, *(cell(c).values for c in longs), pa.array(best), pa.array(total), cell("groups_sha256").values],
                                                 ["doc_id", *longs, "n_best", "count_sum", "groups_sha256"])

    details = runs.drop("heads").join(answers, "piece", "left")
    return details.mapInArrow(finish, f"doc_id {ids}, {', '.join(f'{c} bigint' for c in [*longs, 'n_best', 'count_sum'])}, groups_sha256 string")
