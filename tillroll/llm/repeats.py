"""Removal of long word passages that occurred before, found by recompression.

Every document's word sequence is recompressed in rounds: neighbouring symbols
fuse into a new one when a hash puts the first on the left and the second on
the right side. The new name is a hash of the two, so all tasks name equal
pairs alike without talking to each other, and equal passages get equal
symbols away from their ends. After three rounds the symbol over a word depends
on nothing further than seven words from it. The symbols over the six middle
words of a 20-word window are therefore the same in all equal windows. Each window
takes the one with the lowest hash, so equal windows take equal symbols, and
neighbouring windows mostly take the same one.

One row for all neighbouring windows with one symbol, keyed by the words that every
window around it has, is all that is shuffled. Windows are then compared where keys meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialise
from .words import WHITE_SPACE, mix, runs_of, slices, split_words

WINDOW = 20
_ROUNDS = 3
# Words from the edge of a window whose symbols may depend on words outside it.
_EDGE = 2**_ROUNDS - 1
_INNER = WINDOW - 2 * _EDGE
# Bits for the windows of one row: as many as have an inner word in one symbol.
_BITS = 16


def recompress(words: np.ndarray, rows: np.ndarray, rounds: int = _ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and their first word after ``rounds`` pair rounds; pairs never cross ``rows``."""
    symbols, first = words, np.arange(len(words))
    for level in range(rounds):
        left = (mix(symbols + np.uint64(level)) & np.uint64(1)).astype(bool)
        pair = left[:-1] & ~left[1:] & (rows[first[:-1]] == rows[first[1:]])
        named = symbols.copy()
        named[:-1][pair] = mix(symbols[:-1][pair] * np.uint64(2 * level + 3) + mix(symbols[1:][pair]))
        stays = np.r_[True, ~pair][: len(symbols)]
        symbols, first = named[stays], first[stays]
    return symbols, first


def _keyed_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for row, part in slices(batch.column(1)):
            found = split_words(part, WHITE_SPACE)
            n = len(found.hashes)
            if n < WINDOW:
                continue
            rows = np.repeat(np.arange(len(part)), np.diff(found.row_words))
            symbols, first = recompress(found.hashes, rows)
            end = np.r_[first[1:], n]
            chosen = _chosen(symbols, np.repeat(np.arange(len(first)), end - first))
            # Runs of windows that fit in one document and chose the same symbol.
            start = np.flatnonzero(rows[: n - WINDOW + 1] == rows[WINDOW - 1 :])
            if not len(start):
                continue
            new = np.r_[True, (np.diff(start) > 1) | (np.diff(chosen[start]) != 0)]
            low, high = start[new], start[np.r_[new[1:], True]] + 1
            symbol, begin = chosen[low], found.row_words[rows[low]]
            # The words that every window with an inner word in the symbol has.
            shared = _span_hashes(found.hashes, end[symbol] - 1 - _EDGE, first[symbol] + 1 + _EDGE)
            windows = (runs_of(found.hashes, WINDOW) >> np.uint64(32)).astype(np.uint32)
            counts = high - low
            at = np.repeat(low - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
            tails = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(),
                len(low),
                [None, pa.py_buffer(np.r_[0, np.cumsum(counts * 4)].astype(np.int64)), pa.py_buffer(windows[at])],
            ).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(shared.view(np.int64)), pa.array(ids[row + rows[low]]), pa.array((low - begin).astype(np.int32)), tails],
                ["shared", "doc_id", "start", "windows"],
            )


def _chosen(symbols: np.ndarray, over: np.ndarray) -> np.ndarray:
    """For every window, the symbol with the lowest hash over its inner words; the first of equal ones.

    ``over`` holds each word's symbol. The lowest bits of a hash make room for the word's place.
    """
    n = len(over) - WINDOW + 1
    place = np.uint64(7)
    order = (mix(symbols) & ~place)[over]
    lowest = order[_EDGE : _EDGE + n]
    for i in range(1, _INNER):
        lowest = np.minimum(lowest, order[_EDGE + i : _EDGE + i + n] | np.uint64(i))
    return over[np.arange(n) + _EDGE + (lowest & place).astype(np.int64)]


def _span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of word spans of 8 to 15 words."""
    out = np.zeros(len(starts), np.uint64)
    for i in range(2 * _EDGE + 1):
        at = starts + i
        inside = at < ends
        out = np.where(inside, mix(out + words[np.minimum(at, len(words) - 1)]), out)
    return out


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (shared, doc_id, start): bit i marks the i-th window if it occurred before."""
    last, known = None, np.empty(0, np.uint64)  # windows seen so far under the key that may go on
    held: pa.RecordBatch | None = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        if not len(rows):
            continue
        # The last row waits for the next batch, which tells whether its key goes on.
        held, rows = rows.slice(len(rows) - 1), rows.slice(0, len(rows) - 1)
        marks, last, known = _marks(rows, held.column(0)[0].as_py(), last, known)
        yield marks
    if held is not None:
        yield _marks(held, None, last, known)[0]


def _marks(
    rows: pa.RecordBatch, following: int | None, last: int | None, known: np.ndarray
) -> tuple[pa.RecordBatch, int | None, np.ndarray]:
    names = ["doc_id", "mark"]
    if not len(rows):
        return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 2, names), last, known
    key = rows.column(0).to_numpy()
    same = key[1:] == key[:-1]
    meets = np.r_[key[0] == last, same] | np.r_[same, key[-1] == following]
    earlier, last = known, key[-1]
    known = known if key[0] == last and len(known) else np.empty(0, np.uint64)
    rows = rows.filter(pa.array(meets))
    key, tails = rows.column(0).to_numpy(), rows.column(3)
    if not len(rows):
        return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 2, names), last, known
    counts = pc.binary_length(tails).to_numpy() // 4
    begin = np.r_[0, np.cumsum(counts)[:-1]]
    row = np.repeat(np.arange(len(rows)), counts)
    window = np.frombuffer(b"".join(tails.to_pylist()), np.uint32).astype(np.uint64)
    window = mix(key.view(np.uint64)[row] + mix(window + np.uint64(1)))
    _, firsts = np.unique(window, return_index=True)
    repeated = np.ones(len(window), bool)
    repeated[firsts] = np.isin(window[firsts], earlier)
    bits = np.add.reduceat(repeated.astype(np.int64) << (np.arange(len(row)) - begin[row]), begin)
    marks = pa.array(rows.column(2).to_numpy().astype(np.int64) * 2**_BITS + bits)
    hits = pa.array(bits > 0)
    out = pa.RecordBatch.from_arrays([rows.column(1).filter(hits), marks.filter(hits)], names)
    return out, last, np.union1d(known, window[key[row] == last])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, sizes, removed = [], [], []
        for text, marks in zip(batch.column("text").cast(pa.binary()), batch.column("marks"), strict=True):
            words = (text.as_py() or b"").split()
            sizes.append(len(words))
            removed.append(0)
            if marks.is_valid:
                mark = marks.values.to_numpy()
                starts = np.concatenate([(mark >> _BITS)[(mark >> i) & 1 == 1] + i for i in range(_BITS)])
                edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + WINDOW, minlength=len(words) + 1)
                keep = np.cumsum(edges)[:-1] == 0
                removed[-1] = len(words) - int(keep.sum())
                words = compress(words, keep.tolist())
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
            ["doc_id", "text", "n_words", "n_removed"],
        )


def without_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, n_removed): each text without passages seen before.

    Words are separated by ASCII white space. Every word inside a 20-word window
    is removed if the same 20 words also start earlier: in a document with a
    smaller doc_id, or further up in the same one. Windows are judged on the
    input. The words that stay are joined by single spaces. NULL and blank texts
    have no words and give an empty text; doc_id must be unique. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    keyed = texts.mapInArrow(_keyed_windows, "shared long, doc_id long, start int, windows binary")
    ordered = keyed.repartition("shared").sortWithinPartitions("shared", "doc_id", "start")
    marks = materialise(ordered.mapInArrow(_repeated, "doc_id long, mark long"), "repeated_windows")
    marked = marks.groupBy("doc_id").agg(F.collect_list("mark").alias("marks"))
    joined = texts.join(marked, "doc_id", "left").select("doc_id", "text", "marks")
    return joined.mapInArrow(_kept, "doc_id long, text string, n_words long, n_removed long")
