"""Vectorised character shingles over Arrow text columns.

Texts are read as code points, a column slice at a time, and every run of four
characters gets a hash, from which those of longer shingles are made. Scripts from
Thai on put more into a character, and most of them no spaces between words, so a
shingle that starts with one of their letters has four characters.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .words import mix

_BASE = 0x9E3779B97F4A7C15
_QUARTER = np.uint64(pow(_BASE, 4, 1 << 64))
_NUMBER, _LETTER, _DENSE = 1, 2, 3
_FIRST_DENSE = 0x0E00

_DENSE_LENGTH = 4
# Long words, such as hashes, start anew every 12 characters.
_WORD_LENGTH = 12
_LENGTH = 8

# Bytes of text handled at once. Arrays of this size stay in the processor's cache.
SLICE_BYTES = 1 << 18

# A row number and a hash share 64 bits. Rows with a shingle have 12 bytes or more, so a slice has fewer of them than fit.
_ROW_BITS = 18


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Kind and random value of every code point."""
    kind = {"L": _LETTER, "N": _NUMBER}
    kinds = np.zeros(0x110000, np.uint8)
    # The planes from 4 on hold no letters.
    kinds[:0x40000] = [kind.get(unicodedata.category(chr(c))[0], 0) for c in range(0x40000)]
    kinds[_FIRST_DENSE:] = np.where(kinds[_FIRST_DENSE:] == _LETTER, _DENSE, 0)
    return kinds, mix(np.arange(1, 0x110001, dtype=np.uint64) * np.uint64(_BASE))


class Characters(NamedTuple):
    """Kinds of all characters of a column slice, hashes of the four from each on, and each row's first place."""

    kinds: np.ndarray
    fours: np.ndarray
    bounds: np.ndarray


def read(texts: pa.Array) -> Characters:
    """Characters of a slice from :func:`words.slices`."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    text = raw[int(offsets[0]) : int(offsets[-1])].to_pybytes().decode() if raw else ""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds, values = _tables()
    fours = values[codes]
    for step in (1, 2):
        fours[:-step] = fours[:-step] * np.uint64(pow(_BASE, step, 1 << 64)) + fours[step:]
    bounds = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])
    return Characters(kinds[codes], fours, bounds)


def has_letter(found: Characters) -> np.ndarray:
    letters = np.concatenate([[0], np.cumsum(found.kinds >= _LETTER)])
    return letters[found.bounds[1:]] > letters[found.bounds[:-1]]


def _shingles(found: Characters, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the shingles at ``starts`` that end inside their row."""
    row = np.searchsorted(found.bounds, starts, side="right") - 1
    inside = starts + length <= found.bounds[row + 1]
    starts, row = starts[inside], row[inside]
    hashes = found.fours[starts]
    for at in range(4, length, 4):
        hashes = hashes * _QUARTER + found.fours[starts + at]
    return row, mix(hashes + np.uint64(length))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the shingles at every place of each row; none for a row shorter than a shingle."""
    found = read(texts)
    dense = found.kinds == _DENSE
    parts = [_shingles(found, np.flatnonzero(~dense), _LENGTH), _shingles(found, np.flatnonzero(dense), _DENSE_LENGTH)]
    row, hashes = (np.concatenate(x) for x in zip(*parts, strict=True))
    if len(parts[1][0]):
        order = np.argsort(row, kind="stable")
        row, hashes = row[order], hashes[order]
    ends = np.searchsorted(row, np.arange(len(texts) + 1)).tolist()
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        yield np.unique(hashes[a:b])


def _word_starts(found: Characters) -> np.ndarray:
    inside = (found.kinds == _LETTER) | (found.kinds == _NUMBER)
    new_row = np.zeros(len(inside) + 1, bool)
    new_row[found.bounds] = True
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | new_row[1:-1]
    finishes[:-1] &= ~inside[1:] | new_row[1:-1]
    starts = np.flatnonzero(begins)
    pieces = (np.flatnonzero(finishes) - starts) // _WORD_LENGTH + 1
    before = np.cumsum(pieces) - pieces
    return np.repeat(starts - _WORD_LENGTH * before, pieces) + _WORD_LENGTH * np.arange(pieces.sum())


def lowest_at_words(found: Characters, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` lowest distinct hashes of the shingles at each row's word starts, and how many there are."""
    parts = [_shingles(found, _word_starts(found), _WORD_LENGTH), _shingles(found, np.flatnonzero(found.kinds == _DENSE), _DENSE_LENGTH)]
    row, hashes = (np.concatenate(x) for x in zip(*parts, strict=True))
    n_rows = len(found.bounds) - 1
    filled = np.zeros(n_rows, bool)
    filled[row] = True
    keys = ((np.cumsum(filled) - 1)[row].astype(np.uint64) << np.uint64(64 - _ROW_BITS)) | (hashes >> np.uint64(_ROW_BITS))
    keys.sort()
    keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
    row = np.flatnonzero(filled)[(keys >> np.uint64(64 - _ROW_BITS)).astype(np.int64)]
    first = np.searchsorted(row, np.arange(n_rows + 1))
    rank = np.arange(len(row)) - first[row]
    low = rank < count
    lowest = np.zeros((n_rows, count), np.uint64)
    lowest[row[low], rank[low]] = keys[low] & np.uint64((1 << (64 - _ROW_BITS)) - 1)
    return lowest, np.minimum(np.diff(first), count)
