"""Token counts of whole texts."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.staging import schema_with
from tidewater.llm.words import hash_words, pieces, text_bytes
from tidewater.session import ship_package

@lru_cache(maxsize=4)
def load_counter(path: str):
    """A function from texts to their numbers of tokens, for a ``.json`` file
    of tokenizers or a ``.model`` file of sentencepiece."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    return lambda texts: [len(x) for x in model.encode_batch_fast(texts, add_special_tokens=False)]


def count_by_words(texts: pa.Array, encode, known: dict[int, int], batch_bytes: int) -> np.ndarray:
    """Token counts of texts whose words are encoded alone, each distinct word
    once.  ``known`` holds the counts of words met before."""
    words = hash_words(texts, lower=False)
    distinct, first, where = np.unique(words.hashes, return_index=True, return_inverse=True)
    counts = np.array([known.get(h, -1) for h in distinct.tolist()], np.int64)
    new = np.flatnonzero(counts < 0)
    spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
    data = words.data.tobytes()
    found, waiting, size = [], [], 0
    for a, b in spans:
        waiting.append(data[a:b].decode())
        size += b - a
        if size >= batch_bytes:
            found += encode(waiting)
            waiting, size = [], 0
    counts[new] = found + (encode(waiting) if waiting else [])
    if len(known) > 1_000_000:  # room for the words that are common now
        known.clear()
    known.update(zip(distinct[new].tolist(), counts[new].tolist(), strict=True))
    return np.diff(np.append(0, np.cumsum(counts[where]))[words.bounds])


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, batch_bytes: int = 1 << 18) -> DataFrame:
    """Count the bytes and tokens of ``text``.

    ``tokenizer`` is the path of a vocabulary file that every executor has.  No
    begin, end or other special tokens are added, and texts aren't truncated.
    Texts are encoded in batches of about ``batch_bytes`` and only their lengths
    are kept.  A tokenizer that drops white space never joins two words, so its
    texts are cut at every white space, and a word that occurs again isn't
    encoded again; other tokenizers encode each text whole.

    Returns the columns of ``docs`` but for ``text``, with ``n_bytes``,
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens), which replace
    columns of these names.  A null text counts as empty: 0 bytes, 0 tokens.
    """
    ship_package(docs.sparkSession)
    keep = [c for c in docs.columns if c not in ("text", "n_bytes", "n_tokens", "over_limit")]
    docs = docs.select(*keep, "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_counter(tokenizer)
        splits = encode(["a b"])[0] == sum(encode(["a", "b"])) and encode(["a  b"])[0] == encode(["a b"])[0]
        known: dict[int, int] = {}
        for batch in (part for whole in batches for part in pieces(whole, "text")):
            _, bounds = text_bytes(batch.column("text"))
            if splits:
                tokens = count_by_words(batch.column("text"), encode, known, batch_bytes)
            else:
                texts = [text or "" for text in batch.column("text").to_pylist()]
                cuts = np.flatnonzero(np.diff(bounds[:-1] // batch_bytes, prepend=-1, append=-1))
                tokens = np.concatenate([encode(texts[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(np.diff(bounds)), pa.array(tokens), pa.array(tokens > limit)],
                [*keep, "n_bytes", "n_tokens", "over_limit"])

    schema = schema_with(docs.select(*keep), n_bytes="long", n_tokens="long", over_limit="boolean")
    return docs.mapInArrow(count, schema)
