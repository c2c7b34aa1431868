"""Removal of lines that repeat elsewhere, also with small differences.

A line is described by its character shingles: the characters that follow each
place of it, whatever they are. The lowest hashes of the shingles at the starts of
words are its MinHash signature; lines that share two of them meet. All lines that
met the same one, the hub, are dealt into blocks together with it, and inside a block
whole shingle sets are compared. Lines of a large group that are then still apart are
compared across its blocks. Lines travel as text, and their shingles are cut where
they are compared. Linked lines form components, and of each component the first
line stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import characters
from .components import components
from .ngram_join import meetings, spanning_links
from .words import mix, slices
from ..sources.sinks import discard, materialise

MIN_SIMILARITY = 0.8

_SIGNATURE = 4
_PAIRS = [(i, j) for j in range(_SIGNATURE) for i in range(j)]
# Characters in a block of lines that are compared at once, and the least that a line counts for.
_BLOCK_CHARACTERS = 1 << 16
_LEAST_CHARACTERS = 100


def _contents(lines: pa.Array) -> np.ndarray:
    """A number for each line that lines share exactly if they are equal."""
    offsets = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset : lines.offset + len(lines) + 1].tolist()
    data = memoryview(lines.buffers()[2] or b"")
    digests = [hashlib.blake2b(data[a:b], digest_size=8).digest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return np.frombuffer(b"".join(digests), np.int64)


def _split(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """(text, place in it, line without outer white space) of all lines, in slices."""
    for first, part in slices(texts, characters.SLICE_BYTES):
        split = pc.split_pattern(part, "\n")
        text = pc.list_parent_indices(split).to_numpy()
        place = np.arange(len(text)) - np.searchsorted(text, text)
        for at, lines in slices(pc.utf8_trim(split.flatten(), " \t\r\f\v"), characters.SLICE_BYTES):
            yield first + text[at : at + len(lines)], place[at : at + len(lines)], lines


def _bands(found: characters.Characters) -> pa.Array:
    """A key for every two of a line's lowest hashes; a line with few of them also has a key for each."""
    lowest, count = characters.lowest_at_words(found, _SIGNATURE)
    pairs = [mix(lowest[:, i] * np.uint64(3) + mix(lowest[:, j])) for i, j in _PAIRS]
    keys = np.column_stack([*pairs, lowest]).view(np.int64)
    held = np.column_stack([*(count > j for _, j in _PAIRS), *((count > i) & (count < _SIGNATURE) for i in range(_SIGNATURE))])
    ends = np.concatenate([[0], np.cumsum(held.sum(axis=1))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[held]))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place, content and bands of every line with a letter.

    Other lines are layout (brackets, separators, numbers) and are left alone.
    """
    for batch in batches:
        for text, place, lines in _split(batch.column("text")):
            found = characters.read(lines)
            rows = pa.table({
                "doc_id": batch.column("doc_id").take(pa.array(text)), "place": pa.array(place, pa.int32()),
                "content": _contents(lines), "bands": _bands(found),
            })
            yield from rows.filter(pa.array(characters.has_letter(found))).to_batches()


def _wanted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(content, line) of the wanted contents of each text."""
    for batch in batches:
        wanted = batch.column("wanted")
        asked = wanted.flatten().to_numpy()
        for _, _, lines in _split(batch.column("text")):
            content = _contents(lines)
            found = np.flatnonzero(np.isin(content, asked))
            found = found[np.unique(content[found], return_index=True)[1]]
            yield pa.RecordBatch.from_arrays([pa.array(content[found]), lines.take(pa.array(found)).cast(pa.string())], ["content", "line"])


def _links(percent: float):
    """Rows sorted by block: links that connect the lines of each block as far as their similarities do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, contents, sets = None, [], []

        def linked() -> np.ndarray:
            return np.array(contents, np.int64)[spanning_links(sets, percent)] if len(sets) > 1 else np.empty((0, 2), np.int64)

        for batch in batches:
            links = [np.empty((0, 2), np.int64)]
            keys, members = (batch.column(c).to_pylist() for c in ("block", "content"))
            for first, part in slices(batch.column("line"), characters.SLICE_BYTES):
                for at, grams in enumerate(characters.shingle_sets(part), first):
                    if keys[at] != block:
                        links.append(linked())
                        block, contents, sets = keys[at], [], []
                    if len(grams):
                        contents.append(members[at])
                        sets.append(grams)
            ends = np.concatenate(links)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])
        ends = linked()
        yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return run


def _compared(blocks: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Links between the lines (content) of each block."""
    rows = blocks.join(texts.select("content", "line"), "content").repartition("block").sortWithinPartitions("block")
    return rows.select("block", "content", "line").mapInArrow(_links(round(100 * min_similarity, 6)), "a long, b long")


def _part(n: str | Column) -> Column:
    return F.pmod(F.xxhash64("content"), n).cast("int")


def _links_across(stars: DataFrame, groups: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Links between lines around one hub that lie in different blocks and are still in different groups.

    The lines are dealt anew, and every two blocks (i, j) meet. Lines in the hub's
    group have blocks of their own, which don't meet each other; a few strays beside
    a large group make few copies.
    """
    group = groups.withColumnRenamed("node", "content")
    hubs = group.select(F.col("content").alias("b"), F.col("component").alias("hub"))
    grouped = stars.join(group, "content", "left").join(hubs, "b", "left").select(
        "b", "content", "size", (F.coalesce("component", "content") != F.coalesce("hub", "b")).alias("stray")
    )
    filled = lambda stray: F.ceil(F.sum(F.when(F.col("stray") == stray, F.col("size")).otherwise(0)) / _BLOCK_CHARACTERS).cast("int")
    counts = grouped.groupBy("b").agg(filled(False).alias("settled"), filled(True).alias("strays")).where("strays > 0")
    own = F.when(F.col("stray"), F.col("settled") + _part(F.col("strays"))).otherwise(_part(F.col("settled")))
    others = F.sequence(F.when(F.col("stray"), F.lit(0)).otherwise(F.col("settled")), F.col("settled") + F.col("strays") - 1)
    copies = grouped.join(counts, "b").withColumn("own", own).withColumn("other", F.explode(others))
    block = F.xxhash64("b", F.least("own", "other"), F.greatest("own", "other"))
    return _compared(copies.select("content", block.alias("block")), texts, min_similarity)


def _groups(texts: DataFrame, met: DataFrame, min_similarity: float) -> DataFrame:
    """(node, component) of the contents that are alike; ``met`` holds each content ``a`` with its hubs ``b``."""
    size = F.greatest(F.length("line"), F.lit(_LEAST_CHARACTERS)).alias("size")
    members = met.select("b", F.col("a").alias("content")).join(texts.select("content", size), "content")
    counts = members.groupBy("b").agg(F.ceil(F.sum("size") / _BLOCK_CHARACTERS).cast("int").alias("parts"))
    stars = materialise(members.join(counts, "b"), "line_stars", free_shuffles=False)
    hubs = counts.select(F.col("b").alias("content"), "b", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    dealt = stars.select("content", "b", _part(F.col("parts")).alias("part")).union(hubs)
    groups = components(_compared(dealt.select("content", F.xxhash64("b", "part").alias("block")), texts, min_similarity), "a", "b")
    more = materialise(_links_across(stars.where("parts > 1"), groups, texts, min_similarity), "line_links")
    discard(stars)
    if more.isEmpty():
        return groups
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more), "a", "b")


def repeated_lines(documents: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(doc_id, place) of every line that repeats an earlier one, exactly or nearly."""
    folded = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    lines = materialise(folded.mapInArrow(_signed, "doc_id long, place int, content long, bands array<long>"), "line_signatures", free_shuffles=False)
    bands = lines.select(F.explode("bands").alias("band"), "content").repartition("band").sortWithinPartitions("band", "content")
    met = materialise(bands.mapInArrow(meetings, "a long, b long").distinct(), "line_meetings")

    # The text of a content is read once, in the first document that has it.
    asked = met.select(F.explode(F.array("a", "b")).alias("content")).distinct()
    firsts = lines.groupBy("content").agg(F.min("doc_id").alias("doc_id")).join(asked, "content")
    wanted = folded.join(firsts.groupBy("doc_id").agg(F.collect_list("content").alias("wanted")), "doc_id")
    found = wanted.select("text", "wanted").mapInArrow(_wanted_lines, "content long, line string")
    texts = materialise(found.dropDuplicates(["content"]), "line_texts")
    groups = _groups(texts, met, min_similarity).withColumnRenamed("node", "content")
    discard(met, texts)

    placed = lines.join(groups, "content", "left").select("doc_id", "place", F.coalesce("component", "content").alias("group"))
    nth = F.rank().over(Window.partitionBy("group").orderBy("doc_id", "place"))
    repeated = materialise(placed.withColumn("nth", nth).where("nth > 1").select("doc_id", "place"), "repeated_lines")
    discard(lines)
    return repeated


def without_repeated_lines(documents: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """All columns of ``documents`` with repeated lines taken out of ``text``, plus n_lines and n_removed.

    Lines with letters that are equal, or whose shingle sets are alike by ``min_similarity``
    or more, directly or through others, form a group. Its first line stays: that of the
    smallest doc_id, the highest up. Case and outer white space don't count. NULL
    and empty texts stay as they are, and n_lines is then 0. doc_id must be unique.
    """
    gone = repeated_lines(documents, min_similarity).groupBy("doc_id").agg(F.collect_set("place").alias("_gone"))
    joined = documents.join(gone.withColumnRenamed("doc_id", "_doc_id"), F.col("doc_id") == F.col("_doc_id"), "left")
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("_gone", i)), "\n")
    return joined.select(
        *(F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(c) for c in documents.columns),
        F.when(F.coalesce(F.length("text"), F.lit(0)) == 0, 0).otherwise(F.size(lines)).alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).alias("n_removed"),
    )
