"""Exact Jaccard self-join on word n-gram sets, and the groups its links form.

A document's distinct n-grams, in the global order of their hashes, are a path
of a prefix tree. The path is cut at fixed hash values into segments. Two sets
that link differ in few n-grams, so they share at least one whole segment;
each segment is a tree node held once per set that runs through it, keyed by
its contents. Sizes bound how many n-grams a linked pair can differ in, which
fixes the number of segments (one more than the differences), so no link is
lost. Only sets that meet in a node are compared, and a comparison stops as
soon as the n-grams that remain can't reach the needed overlap. Each set is first
compared with the first one of its node, the hub. Sets around a hub that are still
in different groups are then compared block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import components
from ..sources.sinks import discard, materialise
from .words import LOWER_ASCII, WHITE_SPACE, mix, runs_of, slices, split_words

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# N-grams of one block of sets, and of one part of the table that counts overlaps.
_BLOCK_GRAMS = 1 << 16
_COLUMNS = 1 << 12

# Least buckets of the short description by which most pairs are ruled out.
_BITS = 4096


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of every row; a shorter text is one n-gram."""
    for _, part in slices(texts):
        found = split_words(part, WHITE_SPACE, LOWER_ASCII)
        for a, b in found.rows():
            yield np.unique(runs_of(found.hashes[a:b], max(1, min(words, b - a))))


@lru_cache(maxsize=8)
def _size_classes(percent: int) -> list[int]:
    """Smallest size of each class; linked sets are in the same class or in neighbours."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return bounds


def tree_nodes(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the tree nodes on the path of one ordered set.

    A set uses the segment counts of its own size class and of the next one, so
    it meets the sets of both neighbouring classes. Few segments are empty; a
    set with more empty ones than are spared also adds its shortest prefix that
    must overlap a linked set's prefix, which keeps the join exact.
    """
    n, bounds, keys, sparse = len(grams), _size_classes(percent), [], False
    own = int(np.searchsorted(bounds, n, side="right")) - 1
    scrambled = mix(grams)
    for level in (own, own + 1):
        differing = (bounds[level] - 1) * (100 - percent) // percent
        if not differing:
            continue
        spare = 1 + differing // 50
        count = differing + 1 + spare
        segment = ((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(segment, prepend=np.uint64(count)))
        sparse |= count - len(first) > spare
        place = segment[first] * np.uint64(2 * level + 1) + np.uint64(level << 40)
        keys.append(mix(np.add.reduceat(scrambled, first) + mix(place)))
    if sparse:
        keys.append(mix(~grams[: n + 1 - -(-n * percent // 100)]))
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def overlaps(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """True if the Jaccard similarity of two ordered sets is at least ``percent``."""
    if len(a) > len(b):
        a, b = b, a
    need = -(-percent * (len(a) + len(b)) // (100 + percent))
    if need > len(a):
        return False
    missed, step = 0, max(32, len(a) // 8)
    for i in range(0, len(a), step):
        part = a[i : i + step]
        at = np.minimum(np.searchsorted(b, part), len(b) - 1)
        missed += int(np.count_nonzero(b[at] != part))
        if len(a) - missed < need:
            return False
    return True


def _class(grams: np.ndarray) -> int:
    """A number that sets share exactly if they are equal."""
    return int.from_bytes(hashlib.blake2b(grams, digest_size=8).digest(), "little", signed=True)


def _classes(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for _, part in slices(batch.column(1)):
                found = [(len(grams), _class(grams) if len(grams) else None) for grams in shingle_sets(part, words)]
                columns = [pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), *columns], ["doc_id", "n_shingles", "class"])
                first += len(part)

    return run


def _paths(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, part in slices(batch.column(0)):
                classes, keys = [], []
                for grams in shingle_sets(part, words):
                    code = _class(grams)
                    if len(grams) and code not in seen:  # copies within a task send their path once
                        seen.add(code)
                        keys.append(tree_nodes(grams, percent))
                        classes.append(np.full(len(keys[-1]), code))
                if keys:
                    nodes = np.concatenate(keys).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.concatenate(classes))], ["node", "class"])

    return run


def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (node, class): link each class to the first one of its node."""
    last_node = last_class = hub = None
    for batch in batches:
        if not len(batch):
            continue
        node, member = (batch.column(i).to_numpy() for i in (0, 1))
        new = np.r_[True, node[1:] != node[:-1]]
        start = np.maximum.accumulate(np.where(new, np.arange(len(node)), 0))
        hubs = member[start]
        repeated = np.r_[False, (member[1:] == member[:-1]) & ~new[1:]]
        if last_node is not None and node[0] == last_node:
            hubs[start == 0] = hub
            repeated[0] = member[0] == last_class
        last_node, last_class, hub = node[-1], member[-1], hubs[-1]
        keep = (member != hubs) & ~repeated
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (member, hubs)], ["a", "b"])


def _parities(grams: np.ndarray) -> bytes:
    """One bit for each bucket: whether an odd number of n-grams falls into it.

    The buckets are a power of two and no fewer than the n-grams, since the parities
    of sets that overfill them look alike whatever the sets hold.
    """
    buckets = max(_BITS, 1 << (len(grams) - 1).bit_length())
    return np.packbits(np.bincount(grams.view(np.int64) & (buckets - 1), minlength=buckets) & 1).tobytes()


def _folded(bits: pa.Array, size: int) -> np.ndarray:
    """The parities of each row as they are with only ``size`` bytes of buckets, which no row has fewer of."""
    held, lengths = bits.to_pylist(), pc.binary_length(bits).to_numpy(zero_copy_only=False)
    folded = np.empty((len(held), size // 8), np.uint64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        whole = np.frombuffer(b"".join([held[row] for row in rows]), np.uint64)
        folded[rows] = np.bitwise_xor.reduce(whole.reshape(len(rows), -1, size // 8), axis=1)
    return folded


def _near(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """False where parities or sizes show that two sets differ in more n-grams than linked sets do."""
    differing = np.maximum(np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64), np.abs(n_a - n_b))
    return differing * (100 + percent) <= (n_a + n_b) * (100 - percent)


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for _, part in slices(batch.column(1)):
                grams = list(shingle_sets(part, words))
                columns = [[len(g) for g in grams], [_parities(g) for g in grams], [g.tobytes() for g in grams]]
                arrays = map(pa.array, columns, (pa.int64(), pa.binary(), pa.binary()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), *arrays], ["class", "n", "bits", "grams"])
                first += len(part)

    return run


def _may_link(percent: int):
    """Drop pairs whose parities or sizes rule out a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [pc.binary_length(batch.column(c)).to_numpy(zero_copy_only=False) for c in ("bits_a", "bits_b")]
            sizes = np.minimum(*lengths)
            keep = np.zeros(len(batch), bool)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                pairs = batch.take(pa.array(rows))
                bits = (_folded(pairs.column(c), int(size)) for c in ("bits_a", "bits_b"))
                keep[rows] = _near(*bits, *(pairs.column(c).to_numpy() for c in ("n_a", "n_b")), percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _linked(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("grams_a"), batch.column("grams_b"), strict=True)
            read = (tuple(np.frombuffer(x.as_buffer(), np.uint64) for x in pair) for pair in pairs)
            keep = pa.array([overlaps(a, b, percent) for a, b in read], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    return run


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of classes whose whole sets link, compared exactly."""
    of = lambda side, *columns: sets.select(F.col("class").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns))
    close = pairs.join(of("a", "n", "bits"), "a").join(of("b", "n", "bits"), "b").mapInArrow(_may_link(percent), "a long, b long")
    return close.join(of("a", "grams"), "a").join(of("b", "grams"), "b").mapInArrow(_linked(percent), "a long, b long")


def spanning_links(sets: list[np.ndarray], percent: float) -> np.ndarray:
    """Pairs of positions that connect the sets as far as their similarities do; fewer pairs than sets."""
    sizes = np.array([len(x) for x in sets])
    grams, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    # Only n-grams of several sets can overlap; they are numbered anew, without gaps.
    shared = uses[column] > 1
    row, column = row[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    width = max(1, min(_COLUMNS, columns))
    for low in range(0, columns, width):
        i, j = np.searchsorted(column, [low, low + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[row[i:j], column[i:j] - low] = 1
        overlap += holds @ holds.T
    linked = overlap * (100 + percent) >= percent * (sizes[:, None] + sizes)
    edges, todo = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        reached = [root] if todo[root] else []
        todo[root] = False
        for at in reached:
            found = np.flatnonzero(linked[at] & todo)
            todo[found] = False
            reached.extend(found.tolist())
            edges.extend((at, to) for to in found.tolist())
    return np.array(edges, np.int64).reshape(-1, 2)


def _links_within(percent: int):
    """Links that connect the sets of one block pair as far as their similarities do."""

    def run(rows: pa.Table) -> pa.Table:
        ends = spanning_links([np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("grams")], percent)
        classes = rows.column("class").to_numpy()
        return pa.table({"a": classes[ends[:, 0]], "b": classes[ends[:, 1]]})

    return run


def _with_partners(percent: int):
    """Members of a block pair that may link with one of another group, by their parities and sizes."""

    def run(rows: pa.Table) -> pa.Table:
        held = rows.column("bits").combine_chunks()
        lengths = pc.binary_length(held).to_numpy(zero_copy_only=False)
        n, component = rows.column("n").to_numpy(), rows.column("component").to_numpy()
        keep = np.zeros(len(rows), bool)
        for length in np.unique(lengths):
            # Each member meets those with as many buckets or more.
            longer = np.flatnonzero(lengths >= length)
            bits = _folded(held.take(pa.array(longer)), int(length))
            for at in np.flatnonzero(lengths[longer] == length):
                row = longer[at]
                others = np.flatnonzero(component[longer] != component[row])
                near = longer[others[_near(bits[others], bits[at], n[longer[others]], n[row], percent)]]
                keep[near] = True
                keep[row] |= len(near) > 0
        return rows.select(["b", "class"]).filter(pa.array(keep))

    return run


def _dealt(members: DataFrame, size: Column) -> DataFrame:
    """Deal the classes around each hub ``b`` into blocks, and give every two blocks (i, j) a copy.

    A block holds about ``_BLOCK_GRAMS`` values, ``size`` for each member. So the
    memory of a task that compares two blocks has a bound, and a large star is shared out.
    """
    blocks = members.groupBy("b").agg(F.ceil(F.sum(size) / _BLOCK_GRAMS).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"), F.col("other")
    copies = members.join(blocks, "b").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return copies.where("blocks = 1 or own <> other").select(
        *members.columns, F.least("own", other).alias("i"), F.greatest("own", other).alias("j")
    )


def _links_around(stars: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links, written already, between classes that met the same hub ``b`` and are still in different groups.

    Parities tell which members can have such a link; only their whole sets are
    moved and compared. Tasks emit members and links, never all pairs.
    """
    members = stars.withColumnRenamed("a", "class")
    grouped = members.join(groups.withColumnRenamed("node", "class"), "class", "left").select(
        "b", "class", F.coalesce("component", "class").alias("component")
    )
    mixed = grouped.groupBy("b").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("b")
    sizes = sets.select("class", (F.octet_length("bits") / 8).alias("size"))
    around = materialise(grouped.join(mixed, "b").join(sizes, "class"), "ngram_stars")
    described = _dealt(around, F.col("size")).join(sets.select("class", "n", "bits"), "class")
    likely = described.groupBy("b", "i", "j").applyInArrow(_with_partners(percent), "b long, class long").distinct()
    likely = materialise(likely.join(sets.select("class", "n"), "class"), "ngram_likely")
    discard(around)
    whole = _dealt(likely, F.col("n")).join(sets.select("class", "grams"), "class")
    links = materialise(whole.groupBy("b", "i", "j").applyInArrow(_links_within(percent), "a long, b long"), "ngram_links")
    discard(likely)
    return links


def ngram_groups(documents: DataFrame, words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Two documents link when the Jaccard similarity of their distinct
    ``words``-word shingles is at least ``min_percent`` per cent. Words are
    separated by ASCII white space, with A-Z in lower case. ``component_id`` is the
    smallest doc_id reachable by links. A text with fewer words is one shingle;
    a NULL or blank text has none and links with nothing. Columns other than
    ``doc_id`` and ``text`` are ignored; repeated rows give repeated results.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    classed = materialise(texts.mapInArrow(_classes(words), "doc_id long, n_shingles long, class long"), "ngram_classes", free_shuffles=False)
    classes = classed.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    # Paths can be larger than the texts, so they go straight into the shuffle and are never written to a table.
    nodes = texts.select("text").mapInArrow(_paths(words, min_percent), "node long, class long").repartition("node")
    met = nodes.sortWithinPartitions("node", "class").mapInArrow(meetings, "a long, b long")
    tried = materialise(met.distinct(), "ngram_meetings")
    asked = tried.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes, "class")
    wanted = texts.join(asked, "doc_id").dropDuplicates(["class"]).select("class", "text")
    sets = materialise(wanted.mapInArrow(_sets(words), "class long, n long, bits binary, grams binary"), "ngram_sets")
    groups = components(_compared(tried, sets, min_percent), "a", "b")
    more = _links_around(tried, groups, sets, min_percent)
    discard(tried, sets)
    groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more), "a", "b")

    placed = classed.join(groups.withColumnRenamed("node", "class"), "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class", "doc_id").alias("group"), F.col("class").isNull().alias("alone")
    )
    smallest = placed.groupBy("group", "alone").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, ["group", "alone"]).select("doc_id", "n_shingles", "component_id")
