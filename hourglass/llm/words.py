"""Vectorized words and word shingles of a whole column of texts.

A word is a run of bytes other than the space and the bytes 0x09 to 0x0D, with
A-Z lower-cased.  Words are represented by 64-bit hashes computed for all texts
of an Arrow array at once, so that no Python code runs per word.  Two different
words or shingles share a hash with a chance of about 1 in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a longer single text is handled on its own.
CHUNK_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    space = np.zeros(256, dtype=bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    byte = np.arange(256, dtype=np.uint64)
    byte[65:91] += np.uint64(32)
    return space, mix(byte + np.uint64(1))


SPACE, BYTE_VALUE = _byte_tables()
_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        steps = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
        for s in steps:
            s[0] = 1
            np.multiply.accumulate(s, out=s)
        if size > 8 * CHUNK_BYTES:
            return steps
        _powers = steps
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the n + 1 offsets between them; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    body = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, dtype=np.uint8)
    return body, at - at[0]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pieces of a text column of about `size` bytes: first row, bytes, offsets."""
    body, offsets = text_bytes(texts)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, body[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(body: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the n + 1 offsets of each text's words among them.

    `gaps` marks the byte values that stand between words.
    """
    filled = ~gaps[body]
    start = filled.copy()
    start[1:] &= ~filled[:-1]
    edges = offsets[:-1][offsets[:-1] < len(body)]
    start[edges] = filled[edges]
    starts = np.flatnonzero(start)
    stop = filled.copy()
    stop[:-1] &= ~filled[1:] | start[1:]
    ends = np.flatnonzero(stop) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(body: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's lower-cased bytes."""
    up, down = powers(len(body) + 1)
    sums = np.zeros(len(body) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUE[body] * up[: len(body)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` words; element i covers words i to i + size - 1."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out *= _BASE
        out += words[k : k + n]
    return mix(out)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of each text.

    A text of fewer than `size` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    for first, body, offsets in chunks(texts):
        starts, ends, at = word_spans(body, offsets)
        words = word_hashes(body, starts, ends)
        shingles = shingle_hashes(words, size)
        for row in range(len(offsets) - 1):
            a, b = at[row], at[row + 1]
            if b - a >= size:
                yield first + row, np.unique(shingles[a : b - size + 1])
            elif b > a:
                yield first + row, shingle_hashes(words[a:b], int(b - a))
            else:
                yield first + row, np.zeros(0, dtype=np.uint64)
