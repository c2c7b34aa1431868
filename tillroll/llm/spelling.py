"""Groups of words that differ by one letter, with the likely spelling of each.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. They are found by composing automata: the minimal acceptor of the
words, a transducer that makes exactly one edit, and the acceptor again. A pair
of states advances over the same letters, takes its edit where the two words
part, and once both sides reach the same state all endings behind it are pairs.

The composition is dealt out by its initial states. Of two near words the first
or the last half is equal, so each word is read once forwards and once backwards,
in groups that share that half. Each group is a subtree below the start, and the
edit lies behind it. No task needs the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialise
from .lexicon import compile_words
from .terms import latin_letters, runs
from .words import LOWER_ASCII, slices

# Words times letters that one automaton is compiled from; bounds a task's memory.
TABLE_CELLS = 1 << 24
_TEXT_BYTES = 1 << 23
_HEAD = 4
_NEAR = "word string, n long, n_near long, form string, form_n long"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, part in slices(batch.column(0), _TEXT_BYTES):
            counts = pc.value_counts(runs(part, latin_letters, LOWER_ASCII).terms.cast(pa.string()))
            yield pa.RecordBatch.from_arrays(counts.flatten(), ["word", "n"])


def _expand(begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index of the range, member) for every member of many integer ranges."""
    which = np.repeat(np.arange(len(begins)), sizes)
    return which, np.arange(len(which)) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)


def near_pairs(words: list[bytes], fixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of listed words that are one edit apart, at or behind letter ``fixed`` of the word.

    ``words`` are sorted and distinct, one byte a letter. Words with the same
    first ``fixed`` letters have the same value there. A pair may occur twice.
    """
    a = compile_words(words)
    edges, targets, skipped, final = (a[k] for k in ("edges", "targets", "skipped", "final"))
    first_edge = np.searchsorted(edges, np.arange(len(final) + 1) * 256)
    degree, source = np.diff(first_edge), edges // 256
    endings = final.astype(np.int64)
    while True:  # words behind each state, from the last letters to the first
        longer = final + np.bincount(source, endings[targets], len(final)).astype(np.int64)
        if np.array_equal(longer, endings):
            break
        endings = longer

    found: list[tuple[np.ndarray, np.ndarray]] = []
    state, word, depth = np.atleast_1d(a["root"]), np.zeros(1, np.int64), 0
    while len(state):
        at, arc = _expand(first_edge[state], degree[state])
        free = fixed[word[at]] <= depth
        # One side reads a letter more, or both read different letters of this state.
        insert, own = at[free], arc[free]
        one, other = _expand(own + 1, first_edge[state[insert] + 1] - own - 1)
        left = np.r_[state[insert], targets[own[one]]]
        right = np.r_[targets[own], targets[other]]
        base = word[insert]
        i, j = np.r_[base, base[one] + skipped[own[one]]], np.r_[base + skipped[own], base[one] + skipped[other]]
        while len(left):
            same = left == right
            which, step = _expand(np.zeros(same.sum(), np.int64), endings[left[same]])
            found.append((i[same][which] + step, j[same][which] + step))
            left, right, i, j = left[~same], right[~same], i[~same], j[~same]
            both = final[left] & final[right]
            found.append((i[both], j[both]))
            pair, arc_left = _expand(first_edge[left], degree[left])
            key = right[pair] * 256 + edges[arc_left] % 256
            arc_right = np.minimum(np.searchsorted(edges, key), len(edges) - 1)
            met = edges[arc_right] == key
            pair, arc_left, arc_right = pair[met], arc_left[met], arc_right[met]
            left, right = targets[arc_left], targets[arc_right]
            i, j = i[pair] + skipped[arc_left], j[pair] + skipped[arc_right]
        state, word, depth = targets[arc], word[at] + skipped[arc], depth + 1
    return tuple(np.concatenate([np.empty(0, np.int64), *(f[k] for f in found)]) for k in (0, 1))


def _best_near(block: pa.Table) -> pa.RecordBatch:
    """For each word of some whole groups: how many are near it there, and the most frequent of them."""
    backwards, shorter = (block.column(i).to_numpy() for i in (0, 1))
    n, words = block.column(3).to_numpy(), block.column(4).combine_chunks()
    texts = [t.encode("latin-1") for t in block.column(2).to_pylist()]
    heads = [bytes((1 + b, 1 + m // 65025, 1 + m // 255 % 255, 1 + m % 255)) for b, m in zip(backwards.tolist(), shorter.tolist(), strict=True)]
    half = shorter // 2
    i, j = near_pairs([h + t for h, t in zip(heads, texts, strict=True)], _HEAD + np.where(backwards, shorter - half, half))
    i, j = np.divmod(np.unique(np.minimum(i, j) * len(n) + np.maximum(i, j)), len(n))

    size = np.array([len(t) for t in texts], np.int64)
    # Pairs of two longer words belong to the next group; with an equal first half, to the forward one.
    keep = np.minimum(size[i], size[j]) == shorter[i]
    data, first = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(size) - size
    alike, checked = np.ones(len(i), bool), np.flatnonzero(backwards[i] & keep)
    for k in range(int(half[i[checked]].max(initial=0))):
        checked = checked[(half[i[checked]] > k) & alike[checked]]
        x, y = i[checked], j[checked]
        alike[checked] = data[first[x] + size[x] - 1 - k] == data[first[y] + size[y] - 1 - k]
    keep &= ~(backwards[i].astype(bool) & alike)
    i, j = i[keep], j[keep]

    one, other = np.r_[i, j], np.r_[j, i]
    place = np.empty(len(n), np.int64)
    place[pc.sort_indices(words).to_numpy()] = np.arange(len(n))
    order = np.lexsort((place[other], -n[other], one))
    one, other = one[order], other[order]
    begin = np.flatnonzero(np.r_[True, one[1:] != one[:-1]][: len(one)])
    best, own = other[begin], one[begin]
    columns = [words.take(pa.array(own)), pa.array(n[own]), pa.array(np.diff(np.r_[begin, len(one)])), words.take(pa.array(best)), pa.array(n[best])]
    return pa.RecordBatch.from_arrays(columns, ["word", "n", "n_near", "form", "form_n"])


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compose whole groups of a sorted partition, as many at once as ``TABLE_CELLS`` allows."""

    def blocks(table: pa.Table) -> Iterator[pa.Table]:
        group = table.column(5).to_numpy()
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][: len(group)])
        widths = np.maximum.reduceat(table.column(1).to_numpy(), starts) + 1 + _HEAD
        begin, widest = 0, 0
        for start, end, width in zip(starts.tolist(), [*starts[1:].tolist(), len(group)], widths.tolist(), strict=True):
            if start > begin and (end - begin) * max(widest, width) > TABLE_CELLS:
                yield table.slice(begin, start - begin)
                begin, widest = start, 0
            widest = max(widest, width)
        yield table.slice(begin)

    held, cells = [], 0
    for batch in batches:
        held.append(batch)
        cells += len(batch) * (pc.max(batch.column(1)).as_py() + 1 + _HEAD) if len(batch) else 0
        if cells > TABLE_CELLS:
            *whole, last = blocks(pa.Table.from_batches(held))
            yield from map(_best_near, whole)
            held, cells = last.to_batches(), 0
    if sum(map(len, held)):
        yield from map(_best_near, blocks(pa.Table.from_batches(held)))


def near_words(vocabulary: DataFrame, min_length: int = 6) -> DataFrame:
    """(word, n, n_near, form, form_n): for each (word, n), its near words and the most frequent of them."""
    longest = F.length("word")
    shorter = F.explode(F.filter(F.array(longest, longest - 1), lambda m: m >= min_length)).alias("shorter")
    sides = vocabulary.select("word", "n", shorter).withColumn("backwards", F.explode(F.array(F.lit(0), F.lit(1))))
    text = F.when(F.col("backwards") == 1, F.reverse("word")).otherwise(F.col("word"))
    half = F.floor(F.col("shorter") / 2).cast("int")
    shared = F.when(F.col("backwards") == 1, F.col("shorter") - half).otherwise(half)
    entries = sides.select("backwards", "shorter", text.alias("text"), "n", "word", shared.alias("shared"))
    group = F.xxhash64("backwards", "shorter", F.left("text", F.col("shared")))
    entries = entries.select("backwards", "shorter", "text", "n", "word", group.alias("group"))
    dealt = entries.repartition("group").sortWithinPartitions("backwards", "shorter", "text")
    nearest = dealt.mapInArrow(_compose, _NEAR)
    alone = vocabulary.select("word", "n", F.lit(0).cast("long"), F.lit(None).cast("string"), F.lit(None).cast("long"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("n"), "form"))).alias("best")
    every = nearest.union(alone).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best)
    return every.select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): follow (word, form) to the last form, twice as far in every round."""
    links = materialise(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling_roots")
    while links.where("moved").limit(1).count():
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        followed = links.join(ahead, "root", "left")
        links = followed.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        links = materialise(links, "spelling_roots")
    return links.select("word", "root")


def spelling_groups(documents: DataFrame, min_length: int = 6, min_count: int = 5, min_ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for the words of all texts.

    Words are runs of the letters A to Z and U+00C0 to U+00FF, A to Z in lower
    case; those of ``min_length`` letters and ``min_count`` occurrences take
    part. ``form`` is the most frequent near word (of equal ones the first in
    code-point order) if it occurs at least ``min_ratio`` times as often as the
    word, else NULL; ``root`` is where the forms lead, the word itself without
    one. NULL and empty texts have no words, repeated rows count as often as
    they occur, and an empty table gives no rows. Only ``text`` is read.
    """
    texts = documents.select(F.col("text").cast("string"))
    counts = texts.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary = materialise(counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "vocabulary")
    near = near_words(vocabulary, min_length)
    frequent = F.col("form_n") >= min_ratio * F.col("n")
    near = near.withColumns({c: F.when(frequent, F.col(c)) for c in ("form", "form_n")})
    near = materialise(near, "near_words")
    roots = _roots(near.where(F.col("form").isNotNull()))
    out = near.join(roots, "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
