"""Words, word runs and their hashes for whole Arrow text columns, in numpy.

A word is a maximal run of characters other than space, tab, newline, vertical
tab, form feed and carriage return. All six are single bytes in UTF-8 that never
occur inside another character, so words are found on the bytes of the column
and no Python string is made. A null text counts as an empty one.

Hashes are 64 bits wide. Memory per call is about 40 bytes for each byte of
text; ``slices`` keeps calls to a few megabytes, or to one text if that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Every ASCII character but letters and digits; words cut at these carry no punctuation.
IS_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
AS_IS = np.arange(1, 257, dtype=np.uint64)
#: Byte values with A-Z folded to a-z.
LOWER = AS_IS[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]

_BASE = 0x9E3779B97F4A7C15
_RUN = np.uint64(0xD6E8FEB86659FD93)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut ``batch`` into row ranges of at most ``limit`` bytes of text, or one row."""
    for start, count in _ranges(batch.column(column), limit):
        yield batch.slice(start, count)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """As ``slices``, for a column on its own."""
    for start, count in _ranges(texts, limit):
        yield texts.slice(start, count)


def _ranges(texts: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    offsets = text_bytes(texts)[1]
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end - row
        row = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, and where each text starts in them (one more entry at the end)."""
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    content = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return content, at - at[0]


class Words:
    """The words of some texts: byte ranges ``start`` to ``end``, text ``i`` owning words ``first[i]`` to ``first[i + 1]``."""

    def __init__(self, texts: pa.Array, breaks: np.ndarray = IS_SPACE):
        self.data, self.offsets = text_bytes(texts)
        inside = ~breaks[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= ~inside[:-1]
        after[:-1] |= ~inside[1:]
        self.start = np.flatnonzero(inside & before)
        self.end = np.flatnonzero(inside & after) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.counts = np.diff(self.first)

    def hashes(self, values: np.ndarray = AS_IS) -> np.ndarray:
        """One hash for each word; ``values`` gives each byte its value (``LOWER`` ignores case)."""
        return span_hashes(self.data, self.start, self.end, values)

    def text_of(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def runs(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` successive words of one text, and the word each begins with."""
        begins = np.flatnonzero(np.arange(len(hashes)) + size <= np.repeat(self.first[1:], self.counts))
        return run_hashes(hashes, size)[begins], begins


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = AS_IS) -> np.ndarray:
    """Hash the byte ranges ``start`` to ``end``: differences of one running polynomial, shifted to a common origin."""
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * power[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every ``size`` successive entries; entry ``i`` covers ``i`` to ``i + size``."""
    count = max(0, len(hashes) - size + 1)
    out = hashes[:count].copy()
    for j in range(1, size):
        out *= _RUN
        out += hashes[j : j + count]
    return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, kept for the next call."""
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers
