"""Document quality by word statistics and lines that a host repeats."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.lines import line_key
from tidewater.llm.staging import stage
from tidewater.llm.words import hash_windows, hash_words, pieces
from tidewater.session import ship_package

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated(windows: np.ndarray, size: int) -> int:
    """Words that lie in a window found twice or more."""
    _, where, times = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.zeros(len(windows) + size, np.int64)
    hit = np.flatnonzero(times[where] > 1)
    edges[hit] += 1
    edges[hit + size] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in pieces(whole, "text"):
            words = hash_words(batch.column("text"), lower=False)
            three = hash_windows(words.hashes, 3)
            letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            chars = np.concatenate([[0], np.cumsum(letters[words.ends] - letters[words.starts])])
            rows, lines, sizes = [], [], []
            for row, text in enumerate(batch.column("text")):
                text = bytes(text.as_buffer() or b"") if text.is_valid else b""
                a, b = words.bounds[row:row + 2]
                seen, again, own, whole_text = set(), 0, {}, hashlib.blake2b(digest_size=8)
                for line in text.split(b"\n"):
                    if n := len(found := line.split()):
                        whole_text.update(b" ".join(found).lower() + b" ")
                        again += line in seen
                        seen.add(line)
                        key = line_key(line, 0)
                        own[key] = own.get(key, 0) + n
                symbols = int(np.count_nonzero(_SYMBOLS[np.frombuffer(text, np.uint8)]))
                rows.append((b - a, chars[b] - chars[a], symbols, again,
                             _repeated(three[a:b - 2], 3) if b - a > 2 else 0,
                             int.from_bytes(whole_text.digest(), "little", signed=True)))
                lines.append(list(own))
                sizes.append(list(own.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("host"),
                 *(pa.array(np.array(c, np.int64)) for c in (zip(*rows, strict=True))),
                 pa.array(lines, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))],
                ["doc_id", "host", *MEASURES, "text_key", "lines", "line_words"])


def rate_documents(docs: DataFrame, host: str = "source", least_words: int = 50, most_repeated: int = 50,
                   least_line_docs: int = 10, most_line_share: float = 0.05, least_left: float = 0.3) -> DataFrame:
    """Measure each document and decide whether it is worth keeping.

    A document fails at once with fewer than ``least_words`` words, or with
    more than ``most_repeated`` percent of them in three-word windows that it
    repeats.  Of the others, those are rejected that consist of their host's
    boilerplate: a line counts as that when more than ``least_line_docs``
    documents and more than ``most_line_share`` of all documents of the host
    hold it (without outer white space and letter case), and a document is
    rejected when less than ``least_left`` of its words remain without such
    lines.  Copies, which hold the same words in the same order apart from
    letter case, count as one document here, so that much copied documents
    aren't taken for boilerplate; duplicate removal deals with those.

    Returns ``doc_id``, the host column, the counts ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``,
    ``words_left`` and the booleans ``base_failed`` and ``kept``, one row for
    each row of ``docs``.  A null text has no words; a null host is a host.
    """
    ship_package(docs.sparkSession)
    ids, hosts = docs.schema["doc_id"].dataType.simpleString(), docs.schema[host].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in [*MEASURES, "text_key"])
    rated = stage(docs.select("doc_id", F.col(host).alias("host"), "text").mapInArrow(
        _measure, f"doc_id {ids}, host {hosts}, {counts}, lines array<binary>, line_words array<bigint>")
        .withColumn("row", F.monotonically_increasing_id()), "document_measures")
    sizes = rated.groupBy("host").agg(F.count_distinct("text_key").alias("host_docs"))
    lines = rated.select("row", "host", "text_key", F.explode(F.arrays_zip("lines", "line_words")).alias("line"))
    lines = lines.select("row", "host", "text_key", "line.lines", "line.line_words")
    frequent = (lines.groupBy("host", "lines").agg(F.count_distinct("text_key").alias("docs"))
                .where(F.col("docs") > least_line_docs))
    frequent = (frequent.join(sizes.withColumnRenamed("host", "_h"), F.col("host").eqNullSafe(F.col("_h")))
                .where(F.col("docs") > F.col("host_docs") * most_line_share)
                .select(F.col("host").alias("_h"), F.col("lines").alias("_l")))
    removed = (lines.join(frequent, F.col("host").eqNullSafe(F.col("_h")) & (F.col("lines") == F.col("_l")))
               .groupBy("row").agg(F.sum("line_words").alias("removed")))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return (rated.join(removed, "row", "left").withColumn("words_left", left).withColumn("base_failed", failed)
            .select("doc_id", F.col("host").alias(host), *MEASURES, "words_left", "base_failed",
                    (~F.col("base_failed") & (F.col("words_left") >= least_left * F.col("n_words"))).alias("kept")))
