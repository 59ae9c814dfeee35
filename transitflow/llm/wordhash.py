"""Vectorised word splitting and hashing of UTF-8 text inside a task.

Words are runs of bytes other than space and tab to carriage return, so a whole Arrow batch is
split and hashed with a few numpy passes instead of one Python object per word. Hashes have
64 bits; equal words always get equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _scramble(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values, so that any of them can pick a bucket."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


_BYTES = _scramble(np.arange(1, 257, dtype=np.uint64))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, kept between calls."""
    global _powers
    if len(_powers[0]) < size:
        tables = []
        for base in (_BASE, _INVERSE):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            tables.append(np.multiply.accumulate(factors))
        _powers = (tables[0], tables[1])
    return _powers


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def hash_words(data: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word in an array of bytes.

    lower turns A-Z into a-z first. The work goes piece by piece, cut between words, so its
    memory does not follow the length of a text.
    """
    if lower:
        data = _LOWER[data]
    starts, ends = word_bounds(data)
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _PIECE, "right")))
        at, to = int(starts[first]), int(ends[last - 1])
        power, inverse = _power_tables(max(_PIECE, to - at))
        sums = np.zeros(to - at + 1, np.uint64)
        np.cumsum(_BYTES[data[at:to]] * power[: to - at], out=sums[1:])
        begin = starts[first:last] - at
        hashes[first:last] = (sums[ends[first:last] - at] - sums[begin]) * inverse[begin]
        first = last
    return _scramble(hashes), starts, ends


def combine(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of size consecutive values; order counts."""
    count = max(0, len(hashes) - size + 1)
    out = np.full(count, size, np.uint64)
    factor = _BASE
    for k in range(size):
        out += hashes[k : k + count] * np.uint64(factor)
        factor = factor * 0xD1342543DE82EF95 % (1 << 64) | 1
    return _scramble(out)


def text_slices(texts: pa.Array, most: int = 4 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into slices of about `most` bytes of whole texts.

    Yields the first row of a slice, its bytes, and the offsets of its texts in these bytes.
    Texts are parted by a line feed, so no word reaches into the next text. Nulls are empty.
    """
    rows: list[bytes] = []
    first = size = 0
    for k, text in enumerate(texts):
        rows.append((text.as_py() or "").encode("utf-8", "surrogatepass"))
        size += len(rows[-1])
        if size >= most:
            yield first, *_joined(rows)
            rows, first, size = [], k + 1, 0
    if rows:
        yield first, *_joined(rows)


def _joined(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.zeros(len(rows) + 1, np.int64)
    np.cumsum([len(x) + 1 for x in rows], out=offsets[1:])
    return np.frombuffer(b"\n".join([*rows, b""]), np.uint8), offsets
