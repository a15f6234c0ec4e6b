"""Groups of spelling variants among all words of a corpus."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stage
from tidewater.llm.words import LOWER, hash_spans, mix, pieces, text_bytes
from tidewater.session import ship_package


def _byte_steps() -> np.ndarray:
    """What one more zero byte does to the low byte of a CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_STEP = _byte_steps()


def checksums(prefixes: np.ndarray, lengths: np.ndarray, tails: np.ndarray) -> np.ndarray:
    """CRC-32 of prefix + tail from the checksums of both and the tail's
    length in bytes."""
    out = prefixes.copy()
    rows, done = np.argsort(lengths, kind="stable"), 0
    ends = np.searchsorted(lengths[rows], np.arange(lengths.max(initial=0)), "right")
    for done in ends.tolist():  # all longer tails move the prefix one byte further
        rest = rows[done:]
        out[rest] = _STEP[out[rest] & 0xFF] ^ (out[rest] >> 8)
    return out ^ tails


def letter_runs(column: pa.Array, least_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF: the bytes of
    all texts with A-Z lower-cased, and the start, end and text number of each
    run of at least ``least_bytes`` bytes."""
    raw, offsets = text_bytes(column)
    data = np.zeros(len(raw) + 8, np.uint8)
    data[:len(raw)] = LOWER[raw]
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = (data[:len(raw)] >= 97) & (data[:len(raw)] <= 122)
    accented = np.flatnonzero(raw == 0xC3)  # the first byte of U+00C0 to U+00FF and of no other character
    inside[accented] = inside[accented + 1] = True
    change = np.diff(inside, prepend=False)
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(raw))]
    joined = np.unique(inner[inside[inner] & inside[inner - 1]])  # a run ends with its text
    starts = np.sort(np.concatenate([np.flatnonzero(change & inside), joined]))
    ends = np.sort(np.concatenate([np.flatnonzero(change & ~inside), joined]))
    long = ends - starts >= least_bytes
    starts, ends = starts[long], ends[long]
    return data, starts, ends, np.searchsorted(offsets, starts, "right") - 1


def count_words(docs: DataFrame, least_chars: int = 7, least_uses: int = 2, slip: int | None = None) -> DataFrame:
    """The words of ``text`` with at least ``least_chars`` characters and
    ``least_uses`` occurrences: ``word`` and ``n``.

    A word is a maximal run of A-Z, a-z and U+00C0 to U+00FF, A-Z lower-cased.
    With ``slip``, each word of a document loses one character if ``slip``
    divides the CRC-32 h of ``<doc_id>:<word>``: the one at h modulo its
    length.  So known misspellings come into a clean corpus, always the same.
    A null id counts as an empty one.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in pieces(whole, "text", 1 << 24)):
            data, starts, ends, owner = letter_runs(batch.column("text"), least_chars)
            hashes = hash_spans(data, starts, ends)
            _, first, which, uses = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            raw = data.tobytes()
            found = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
            uses, changed = uses.astype(np.int64), Counter()
            if slip:
                ids = [f"{'' if x is None else x}:".encode() for x in batch.column("doc_id").to_pylist()]
                heads = np.array([zlib.crc32(x) for x in ids], np.uint32)
                tails = np.array([zlib.crc32(x) for x in found], np.uint32)
                _, once, times = np.unique(mix(hashes ^ mix(owner.astype(np.uint64))), return_index=True, return_counts=True)
                sums = checksums(heads[owner[once]], (ends - starts)[once], tails[which[once]])
                for at in np.flatnonzero(sums % slip == 0).tolist():
                    kind = which[once[at]]
                    word, n = found[kind].decode(), int(times[at])
                    gone = int(sums[at]) % len(word)
                    uses[kind] -= n
                    changed[word[:gone] + word[gone + 1:]] += n
            words = [x.decode() for x in found] + list(changed)
            counts = np.concatenate([uses, np.fromiter(changed.values(), np.int64, len(changed))])
            keep = np.flatnonzero((counts > 0) & np.array([len(x) >= least_chars for x in words], bool))
            yield pa.RecordBatch.from_arrays([pa.array([words[k] for k in keep], pa.string()), pa.array(counts[keep])], ["word", "n"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_uses)


def _without_quarter(word: Column, length: Column) -> Column:
    """For a partner of ``length`` characters: what is left of ``word`` beside
    each quarter of the partner, as hashes.

    The partner is cut into two chunks and each of them into two again.  An
    edit leaves one of the two chunks whole, and one part of the other.  What
    lies before the edit keeps its distance from the start, what lies after it
    that from the end: positions move by one at most."""
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    return F.array(*(F.xxhash64(length.cast("int"), F.lit(k), F.left(word, cuts[k].cast("int")), F.right(word, (length - cuts[k + 1]).cast("int")))
                     for k in range(4)))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words (``word``, ``n``) that differ by one inserted,
    deleted or replaced character: ``a``, ``n_a``, ``b``, ``n_b``, each pair
    once.

    An asymmetric join: the longer word of a pair gives its chunks, the
    shorter one its parts at the matching positions, which lie within one of
    the chunk's.  Words that meet are then compared.  Words need at least four
    characters.

    Both sides are sorted and merged: each word gives many keys, so Spark's size
    estimate, that of the words' compressed files, would have a large vocabulary
    pass through the driver."""
    size = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(_without_quarter(F.col("word"), size)).alias("key"))
    both = F.concat(_without_quarter(F.col("word"), size), _without_quarter(F.col("word"), size + 1))
    grams = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.explode(both).alias("key"))
    longer = (F.length("a") > F.length("b")) | (F.col("a") < F.col("b"))
    pairs = chunks.hint("merge").join(grams.hint("merge"), "key").where(longer & (F.levenshtein("a", "b", 1) == 1))
    return pairs.select("a", "n_a", "b", "n_b").distinct()  # an edit in a row of equal letters has several places


def group_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """Find the usual form of each word in ``words`` (``word``, ``n``).

    A word's form is its most frequent near word (:func:`near_words`; ties: the
    smallest in code-point order) if that occurs at least ``factor`` times as
    often, else null.  Its root is the last word that the forms lead to.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (the number of near
    words) and ``form_n`` (the form's ``n``).
    """
    words = stage(words, "words")
    pairs = stage(near_words(words), "near_words")
    sides = pairs.select("a", "b", "n_b").union(pairs.select("b", "a", "n_a"))
    best = sides.groupBy(F.col("a").alias("word")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("word"))).alias("best"))
    linked = words.join(best.hint("merge"), "word", "left")
    usual = -F.col("best.n") >= factor * F.col("n")
    linked = stage(linked.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                 F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")), "word_forms")
    # Each round doubles the steps that a root lies ahead; forms get more frequent, so there is no circle.
    roots = linked.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage(roots.join(ahead.hint("merge"), "root", "left"), "word_roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            break
    return linked.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
