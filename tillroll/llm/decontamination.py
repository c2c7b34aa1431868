"""Finds passages of benchmark items in training documents with a positional inverted index.

The documents are indexed where they lie: every task keeps, for its own slice,
the positions of the terms that the benchmark uses. A benchmark window starts
from the postings of its rarest term in that slice, or of one more term for each word
that may differ; shifted by the term's place in the window they are candidate starts,
which the other terms thin out from rare to common. No posting leaves its task, so nothing is shuffled but hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import LOWER_ASCII, NOT_ALPHANUMERIC, slices, split_words

WINDOW = 10
# Text of benchmark items that one pass over the documents looks for.
BLOCK_BYTES = 32 << 20

_HITS = "n_words long, hit_words array<int>, item_ids array<long>"
_FOUND = pa.struct({"n_words": pa.int64(), "hit_words": pa.list_(pa.int32()), "item_ids": pa.list_(pa.int64())})


class Phrases(NamedTuple):
    """Windows of benchmark items as rows of term numbers; unused places hold -1."""

    terms: np.ndarray
    windows: np.ndarray
    items: list[int | None]


def phrases(items: pa.Table, window: int) -> Phrases:
    """The distinct windows of every item, an item of fewer words being one window."""
    texts, ids, hashes, owners = items.column(1).combine_chunks(), items.column(0).to_pylist(), [], []
    for first, part in slices(texts):
        found = split_words(part, NOT_ALPHANUMERIC, LOWER_ASCII)
        for row, (a, b) in enumerate(found.rows()):
            if a == b:
                continue
            size = min(window, b - a)
            cut = np.lib.stride_tricks.sliding_window_view(found.hashes[a:b], size)
            hashes.append(np.pad(cut, ((0, 0), (0, window - size))))
            owners += [ids[first + row]] * len(cut)
    table = np.concatenate(hashes) if hashes else np.empty((0, window), np.uint64)
    terms = np.unique(table[table > 0])
    return Phrases(terms, np.where(table > 0, np.searchsorted(terms, table), -1), owners)


def _starts(index: np.ndarray, terms: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, window) wherever a window's term, one for each window, stands in ``index``."""
    wanted = np.zeros(index.max(initial=-1) + terms.max(initial=-1) + 3, bool)
    wanted[terms] = True
    positions = np.flatnonzero(wanted[index] & (index >= 0))
    positions = positions[np.argsort(index[positions], kind="stable")]
    ends = np.searchsorted(index[positions], terms, side="right")
    lengths = ends - np.searchsorted(index[positions], terms, side="left")
    window = np.repeat(np.arange(len(terms)), lengths)
    nth = np.arange(len(window)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return positions[(ends - lengths)[window] + nth] - places[window], window


def find(index: np.ndarray, rows: np.ndarray, sought: Phrases, changed_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, window) of every window found in ``index``, the term number at each position."""
    counts = np.bincount(index[index >= 0], minlength=len(sought.terms))
    rarity = np.where(sought.windows >= 0, counts[sought.windows], np.iinfo(np.int64).max)
    order = np.argsort(rarity, axis=1, kind="stable")
    sizes = (sought.windows >= 0).sum(1)
    # Of changed_words + 1 terms at least one is unchanged.
    seeds = order[:, : changed_words + 1].T
    found = [_starts(index, sought.windows[np.arange(len(order)), places], places) for places in seeds]
    start, window = (np.concatenate(x) for x in zip(*found, strict=True))
    if len(seeds) > 1:
        start, window = np.unique(np.stack([start, window]), axis=1)

    stop = start + sizes[window] - 1
    inside = (start >= 0) & (stop < len(index))
    inside[inside] = rows[start[inside]] == rows[stop[inside]]
    start, window = start[inside], window[inside]
    missed = np.zeros(len(start), np.int8)
    for nth in range(sought.windows.shape[1]):
        place = order[window, nth]
        term = sought.windows[window, place]
        missed = missed + ((term >= 0) & (index[np.minimum(start + place, len(index) - 1)] != term))
        keep = missed <= changed_words
        start, window, missed = start[keep], window[keep], missed[keep]
    return start, window


def _search(shared, changed_words: int):
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sought: Phrases = shared.value
        for column in texts:
            yield pa.array([hits for _, part in slices(column) for hits in _hits(part, sought, changed_words)], _FOUND)

    return run


def _hits(part: pa.Array, sought: Phrases, changed_words: int) -> list[dict]:
    found = split_words(part, NOT_ALPHANUMERIC, LOWER_ASCII)
    counts = np.diff(found.row_words)
    out = [{"n_words": n, "hit_words": [], "item_ids": []} for n in counts.tolist()]
    if len(sought.terms) and len(found.hashes):
        at = np.minimum(np.searchsorted(sought.terms, found.hashes), len(sought.terms) - 1)
        index = np.where(sought.terms[at] == found.hashes, at, -1)
        rows = np.repeat(np.arange(len(part)), counts)
        start, window = find(index, rows, sought, changed_words)
        sizes = (sought.windows >= 0).sum(1)
        for row in np.unique(rows[start]).tolist():
            own = rows[start] == row
            begin, size = start[own] - found.row_words[row], sizes[window[own]]
            words = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
            out[row]["hit_words"] = np.unique(words).tolist()
            out[row]["item_ids"] = sorted({sought.items[w] for w in window[own]} - {None})
    return out


def with_benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, changed_words: int = 0, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """All columns of ``documents`` plus n_words, hit_words and item_ids.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
    lower case. ``hit_words`` holds the places of words inside an occurrence of a
    benchmark window of ``window`` words, and ``item_ids`` the items those windows
    come from; an item with fewer words is one window. With ``changed_words``
    above 0 a window also counts when up to so many of its words are replaced by
    others; inserted and missing words are not looked for. Both arrays are empty for clean, blank and NULL texts.
    An item without an id still marks words. Existing columns of these names are replaced.

    The benchmark is looked for in blocks of about ``block_bytes`` of text, each on
    its own, so what a task holds at once doesn't grow with it.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(phrases(part.toArrow(), window))
        found.append(F.arrow_udf(_search(shared, changed_words), _HITS)(F.col("text").cast("string")))
    names = [f"_hits_{i}" for i in range(blocks)]
    merged = lambda field: reduce(F.array_union, (F.col(n)[field] for n in names))
    return (
        documents.withColumns(dict(zip(names, found, strict=True)))
        .withColumns({"n_words": F.col(names[0])["n_words"], "hit_words": merged("hit_words"), "item_ids": merged("item_ids")})
        .drop(*names)
    )
