"""Words of whole texts as numpy arrays.

Texts stay in their Arrow buffers. A word is a maximal run of bytes that are
not in a set of separators; every such set here is ASCII, so runs of bytes
and runs of characters agree in UTF-8. A word's 64-bit hash mixes its bytes
eight at a time, for all words at once; a long word is digested by itself.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 1 << 20

# Bytes that end a word: white space and the control bytes 9 to 13.
SPACES = [0x20, *range(0x09, 0x0E)]
# Everything in ASCII but digits and letters.
SYMBOLS = [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]

# Words of more bytes than this are rare, and digested one by one.
LONG_WORD = 64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_SMALL = np.arange(256, dtype=np.uint8)
_SMALL[ord("A"):ord("Z") + 1] += 32


def small_letters(data: np.ndarray) -> np.ndarray:
    """The same bytes with A-Z as a-z."""
    return _SMALL[data]


def text_parts(batch: pa.RecordBatch, column: str = "text",
               limit: int = PART_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Split a batch into parts of about ``limit`` text bytes (one row at least).

    Yields the rows, their text bytes end to end, and each text's offsets.
    A null text has no bytes.
    """
    texts = batch.column(column)
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    buffers = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at), data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def separator_table(separators: list[int]) -> np.ndarray:
    """Lookup table: True for the bytes that belong to words."""
    table = np.ones(256, bool)
    table[separators] = False
    return table


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte of every word; no word spans two texts."""
    inside = table[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, exact: bool = False) -> np.ndarray:
    """A 64-bit hash of each span of bytes; A-Z count as a-z unless ``exact``."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data if exact else small_letters(data)
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    size = ends - starts
    out = mix(size.astype(np.uint64))
    left = np.flatnonzero((size > 0) & (size <= LONG_WORD))
    at = 0
    while len(left):
        rest = size[left] - at
        block = eight[starts[left] + at] << (8 * np.maximum(8 - rest, 0)).astype(np.uint64)
        out[left] = mix(out[left] * np.uint64(0x9E3779B97F4A7C15) + block)
        left, at = left[rest > 8], at + 8
    for k in np.flatnonzero(size > LONG_WORD).tolist():
        out[k] = int.from_bytes(hashlib.blake2b(padded[starts[k]:ends[k]], digest_size=8).digest(), "little")
    return out


def release_memory() -> None:
    """Give memory that numpy and Arrow keep for later back to the system; Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def rows_of(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Position, among all words, of each text's first word, and the number of words."""
    return np.searchsorted(starts, offsets)


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as Spark longs."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
