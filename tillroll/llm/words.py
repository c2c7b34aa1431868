"""Vectorised word splitting and hashing over Arrow text columns.

Words are found on the UTF-8 bytes of a whole column slice at once, so no
Python string is made per word. Separators are ASCII bytes, which never occur
inside a multi-byte character, so cutting bytes cuts characters correctly.
Each word gets a 64-bit hash of its bytes; equal words have equal hashes in
every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; bounds a task's memory whatever the batch size.
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Every ASCII byte but digits and letters.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

AS_IS = np.arange(256, dtype=np.uint8)
LOWER_ASCII = np.where((AS_IS >= 65) & (AS_IS <= 90), AS_IS + 32, AS_IS).astype(np.uint8)


class Words(NamedTuple):
    """Words of a column slice: hashes, byte spans in ``data``, and each row's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row_words: np.ndarray
    data: np.ndarray

    def rows(self) -> Iterator[tuple[int, int]]:
        """(first, last + 1) word index of every row."""
        bounds = self.row_words.tolist()
        return zip(bounds[:-1], bounds[1:], strict=True)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return table(_BASE), table(_BASE_INVERSE)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into (first row, rows) parts of about ``max_bytes``; NULL becomes ''.

    A text longer than ``max_bytes`` forms a part of its own and stays whole.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first, done = 0, 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield first, texts.slice(first, last - first)
        first, done = last, int(ends[last - 1])


def split_words(texts: pa.Array, separator: np.ndarray, fold: np.ndarray = AS_IS) -> Words:
    """Words of a slice from :func:`slices`; ``fold`` maps bytes before they are hashed."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    n = len(data)

    inside = ~separator[data]
    row_start = np.zeros(n + 1, bool)
    row_start[offsets] = True
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | row_start[1:n]
    finishes[:-1] &= ~inside[1:] | row_start[1:n]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1

    size = max(SLICE_BYTES, 1 << max(0, n - 1).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[fold[data]] * powers[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words (shorter input gives none)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * np.uint64(_BASE) + hashes[i : i + n]
    return mix(out)
