"""64-bit hashes of words and of runs of words, for whole Arrow columns at once.

Deterministic across processes and machines.  A word's hash is a polynomial in
its bytes modulo 2**64, taken from running sums over the column's text, so no
word is ever turned into a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from marketlens.llm.texts import WHITE_SPACE

_SPACE = np.isin(np.arange(256), np.frombuffer(WHITE_SPACE, np.uint8))
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, np.uint64)
_BASE, _STEP = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole 64-bit word."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, as far as asked for."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            size = max(n, 1 << 18) + 1
            cls.up, cls.down = (np.multiply.accumulate(np.concatenate(
                [np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))
                for base in (_BASE, pow(_BASE, -1, 2**64)))
        return cls.up[:n], cls.down[:n]


def hash_words(column: pa.Array, slice_bytes: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word hashes, bounds) for consecutive rows of about ``slice_bytes``.

    ``bounds`` has one more entry than the slice has rows: row ``first + i`` has
    the words ``bounds[i]`` to ``bounds[i + 1]``.  NULL is an empty text.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1)
        edges = offsets[first:last + 1] - offsets[first]
        text = data[offsets[first]:offsets[last]]
        inner = ~_SPACE[text]
        border = np.zeros(len(text) + 1, bool)
        border[edges] = True
        starts = np.flatnonzero(inner & (border[:-1] | ~np.concatenate([[False], inner[:-1]])))
        ends = np.flatnonzero(inner & (border[1:] | ~np.concatenate([inner[1:], [False]]))) + 1
        up, down = _Powers.upto(len(text))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[text] * up)])
        yield first, mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, edges)
        first = last


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, by first word; runs may cross texts."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for at in range(1, length):
        out *= _STEP
        out += words[at:at + n]
    return mix(out)


def text_runs(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs inside one text each: their hashes, first words and rows within the slice."""
    runs = hash_runs(words, length)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(runs)]
    inside = np.arange(len(runs)) + length <= bounds[1:][row]
    at = np.flatnonzero(inside)
    return runs[at], at, row[at]
