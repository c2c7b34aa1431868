"""Terms of whole text columns as Arrow strings, cut on bytes without a Python string for each.

A term is a run of bytes of a given kind. The kinds here never end inside a
multi-byte character, so cutting bytes cuts characters correctly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from .words import AS_IS

LETTERS = np.array([chr(b).isalpha() for b in range(128)] + [False] * 128)
_LETTERS_OR_NOT_ASCII = LETTERS | (AS_IS >= 128)


class Runs(NamedTuple):
    """Terms of a column slice, the row of each, and their byte spans in ``data``."""

    terms: pa.Array
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def letters_or_not_ascii(data: np.ndarray) -> np.ndarray:
    """Letters A to Z and every character beyond ASCII."""
    return _LETTERS_OR_NOT_ASCII[data]


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Letters A to Z and the characters U+00C0 to U+00FF, whose first byte is always C3."""
    first = data == 0xC3
    inside = LETTERS[data] | first
    inside[1:] |= first[:-1]
    return inside


def runs(texts: pa.Array, inside, fold: np.ndarray = AS_IS, begins_anew=None) -> Runs:
    """Maximal runs of ``inside`` bytes in a slice from :func:`.words.slices`; ``fold`` maps their bytes.

    Where ``begins_anew`` is given, a run also ends before the bytes it marks.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    held = inside(data)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    if begins_anew:
        edge[:-1] |= begins_anew(data)
    begins, finishes = held.copy(), held.copy()
    begins[1:] &= ~held[:-1] | edge[1:-1]
    finishes[:-1] &= ~held[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Runs(strings(fold[data[held]], ends - starts), np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))), starts, ends, data, offsets)


def strings(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Strings of the given sizes that lie one after another in ``data``."""
    ends = np.r_[0, np.cumsum(sizes)].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def count_by(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """(distinct keys in order, how often each occurs, the sum of each of ``values`` there)."""
    if not len(keys):
        return keys, np.empty(0, np.int64), *values
    order = np.argsort(keys, kind="stable") if values else None
    ordered = np.sort(keys) if order is None else keys[order]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    return ordered[first], np.diff(np.r_[first, len(keys)]), *(np.add.reduceat(v[order], first) for v in values)
