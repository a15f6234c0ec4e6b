"""Words and word hashes of whole Arrow batches of text.

The text operators look at every word of every document.  These helpers find
and hash the words of a batch with array operations on its UTF-8 bytes, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes that belong to a word: everything but white space.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Bytes that belong to a word: digits, letters and all beyond ASCII.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)

_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    values = (values ^ (values >> _HALF)) * _MIX
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


@dataclass
class Words:
    """The words of some texts, in order.

    ``hashes[i]`` is the 64-bit hash of word i, ``starts`` and ``ends`` its
    byte range in ``data``; text t owns the words ``bounds[t]:bounds[t + 1]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; a null
    counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def hash_words(column: pa.Array, alphabet: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """Find and hash the words of a string column; ``lower`` makes A-Z equal
    to a-z and leaves all other letters as they are."""
    raw, offsets = text_bytes(column)
    data = np.zeros(len(raw) + 8, np.uint8)  # room to read eight bytes at the last word
    data[:len(raw)] = LOWER[raw] if lower else raw
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = alphabet[raw]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    full = np.flatnonzero(offsets[1:] > offsets[:-1])  # a word never crosses from text to text
    first[offsets[full]] = inside[1:-1][offsets[full]]
    last[offsets[full + 1] - 1] = inside[1:-1][offsets[full + 1] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(hash_spans(data, starts, ends), np.searchsorted(starts, offsets), starts, ends, data)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each byte range of ``data``, which must go on for eight
    bytes after the last one."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    left = ends - starts
    hashes = left.astype(np.uint64) * _ODD
    at, rows = starts, None
    while len(at):
        part = eight[at] & _KEEP[np.minimum(left, 8)]
        if rows is None:
            hashes = mix(hashes ^ part)
        else:
            hashes[rows] = mix(hashes[rows] ^ part)
        more = np.flatnonzero(left > 8)
        rows = more if rows is None else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return hashes


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = mix(out + hashes[k:k + count] + _ODD)
    return out


def pieces(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of at most ``most_bytes`` of text (a longer
    text is a slice of its own), to bound the memory that one step takes."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
