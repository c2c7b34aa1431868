"""How far the wording of each source lies from that of its language's other sources.

Terms are counted once over all texts and held term by term (the index: each
term with the sources that use it). A source's distance to all its peers is then
one sparse row product: the source scatters each of its terms through the index
into an accumulator with a cell for each peer, so no pair of postings becomes a
row of its own. A term that a source never uses still has a small share there.
These baselines are added for each source as a whole, and what the scattered
terms replace is taken off again, so the sums are exact over all kept terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import materialise
from .terms import count_by, letters_or_not_ascii, runs
from .words import LOWER_ASCII, slices

# Postings that a task scatters at once; bounds its memory.
POSTINGS_AT_ONCE = 1 << 20
_TEXT_BYTES = 1 << 23
_SHARE_OF = 1_000_000_000
_FOUND = "lang string, one long, other long, value long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term) with its occurrences and documents, for each slice of text."""
    for batch in batches:
        for first, part in slices(batch.column(2), _TEXT_BYTES):
            found = runs(part, letters_or_not_ascii, LOWER_ASCII)
            coded = found.terms.dictionary_encode()
            lang, source = (batch.column(i).slice(first, len(part)).dictionary_encode() for i in (0, 1))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            n = max(1, len(coded.dictionary))
            in_row, times = count_by(found.rows * n + coded.indices.to_numpy())
            keys, docs, times = count_by(group[in_row // n] * n + in_row % n, times)
            names = (keys // n // max(1, len(source.dictionary)), keys // n % max(1, len(source.dictionary)), keys % n)
            columns = [c.dictionary.take(pa.array(k)).cast(pa.string()) for c, k in zip((lang, source, coded), names, strict=True)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(times), pa.array(docs)], ["lang", "source", "term", "n", "docs"])


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Whole part of (p - q)² / (p + q)."""
    return (p - q) ** 2 // (p + q)


def _scatter(lang: np.ndarray, ends: np.ndarray, peer: np.ndarray, share: np.ndarray, least: np.ndarray) -> Iterator[tuple]:
    """(lang, group, its later peers, correction for each), for one block of the index."""
    last = np.repeat(ends[1:], np.diff(ends))
    row = np.repeat(lang, np.diff(ends)) * (int(peer.max(initial=0)) + 1) + peer
    order = np.argsort(row, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(row[order])) + 1):
        later = last[own] - own - 1
        mine = np.repeat(own, later)
        if not len(mine):
            continue
        theirs = mine + 1 + np.arange(len(mine)) - np.repeat(np.cumsum(later) - later, later)
        both = distance(share[mine], share[theirs]) + distance(least[mine], least[theirs])
        alone = distance(share[mine], least[theirs]) + distance(least[mine], share[theirs])
        accumulator = np.zeros(int(peer[theirs].max()) + 1, np.int64)
        np.add.at(accumulator, peer[theirs], both - alone)
        peers = np.flatnonzero(accumulator)
        yield lang[np.searchsorted(ends, own[0], side="right") - 1], peer[own[0]], peers, accumulator[peers]


def _scatter_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Row products over a task's part of the index, some blocks of terms at a time."""

    def products(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(held).combine_chunks()
        names, postings = block.column(0).combine_chunks().dictionary_encode(), block.column(1).combine_chunks()
        ends = postings.offsets.to_numpy().astype(np.int64)
        fields = (postings.flatten().field(i).to_numpy() for i in range(3))
        for lang, one, peers, value in _scatter(names.indices.to_numpy().astype(np.int64), ends - ends[0], *fields):
            name = pa.array([names.dictionary[int(lang)].as_py()] * len(peers), pa.string())
            yield pa.RecordBatch.from_arrays([name, pa.array(np.full(len(peers), one)), pa.array(peers), pa.array(value)], ["lang", "one", "other", "value"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column(1).flatten())
        if size >= POSTINGS_AT_ONCE:
            yield from products(held)
            held, size = [], 0
    if held:
        yield from products(held)


def _baselines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group and peer: the sum as if the peer used none of the group's terms."""
    for batch in batches:
        lang, place, own, kept_terms, shares, peers = batch.columns
        for i in range(len(batch)):
            least, at, mine = peers[i].values.to_numpy(), place[i].as_py(), np.int64(own[i].as_py())
            value = np.where(np.arange(len(least)) > at, kept_terms[i].as_py() * distance(mine, least), 0)
            if shares[i].is_valid:
                for share, terms in zip(*(shares[i].values.field(k).to_numpy() for k in (0, 1)), strict=True):
                    value += terms * (distance(share, least) - distance(mine, least))
            others = np.delete(np.arange(len(least)), at)
            ends = (np.minimum(others, at), np.maximum(others, at))
            name = pa.array([lang[i].as_py()] * len(others), pa.string())
            yield pa.RecordBatch.from_arrays([name, *map(pa.array, ends), pa.array(value[others])], ["lang", "one", "other", "value"])


def _share(n: Column | str, total: Column | str, kept_terms: Column | str) -> Column:
    """Smoothed share of a term in parts of a thousand million, in exact arithmetic."""
    n, total, kept_terms = (F.col(c) if isinstance(c, str) else c for c in (n, total, kept_terms))
    scaled = (n + 2).cast("decimal(20,0)") * F.lit(_SHARE_OF)
    # One kept term at least: without any, the share is never used.
    return F.call_function("div", scaled, F.greatest(total + 2 * kept_terms, F.lit(1)).cast("decimal(20,0)")) + 1


def divergence(documents: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    A term is a run of letters or characters beyond ASCII, A to Z in lower case;
    a language keeps those in at least ``min_documents`` of its documents. Part
    ``pair`` holds the distance to each other source of the language, farthest
    first, part ``term`` the ``top_terms`` terms that the source uses most above
    the language's share. NULL in text, lang or source counts as ''. Repeated
    rows count as often as they occur. A source without terms is compared by
    its baselines; a language without kept terms has distances of 0. An empty
    table gives no rows. Other columns are ignored.
    """
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counted = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    index = counted.select("lang", "source", "term", "n", F.sum("docs").over(of_term).alias("docs"), F.sum("n").over(of_term).alias("lang_n"))
    index = materialise(index.where(F.col("docs") >= min_documents).drop("docs"), "term_index")

    totals = index.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_lang = index.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("kept_terms"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(by_lang, "lang", "left")
    groups = groups.na.fill(0).select(
        "*", (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("long").alias("place"),
        _share(F.lit(0), "total", "kept_terms").alias("least"),
    )
    groups = materialise(groups, "term_groups")

    used = index.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "kept_terms"))
    posting = F.struct("place", "share", "least")
    by_term = used.groupBy("lang", "term").agg(F.array_sort(F.collect_list(posting)).alias("postings"))
    products = by_term.select("lang", "postings").mapInArrow(_scatter_terms, _FOUND)

    shares = used.groupBy("lang", "source", "share").agg(F.count("*").alias("terms"))
    shares = shares.groupBy("lang", "source").agg(F.collect_list(F.struct("share", "terms")).alias("shares"))
    peers = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "least"))).alias("peers"))
    alone = groups.join(shares, ["lang", "source"], "left").join(peers, "lang")
    alone = alone.select("lang", "place", "least", "kept_terms", "shares", F.col("peers.least").alias("peers")).mapInArrow(_baselines, _FOUND)

    sums = products.union(alone).groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    ends = F.array(F.struct(F.col("one").alias("place"), F.col("other").alias("peer")), F.struct(F.col("other").alias("place"), F.col("one").alias("peer")))
    names = groups.select("lang", "place", "source")
    pairs = (
        sums.select("lang", "value", F.inline(ends))
        .join(names, ["lang", "place"])
        .join(names.select("lang", F.col("place").alias("peer"), F.col("source").alias("item")), ["lang", "peer"])
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    )
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(best))

    usual = _share("lang_n", "lang_total", "kept_terms")
    above = used.withColumn("usual", usual).where("share > usual")
    value = F.expr("(share - usual) * (share - usual) div (share + usual)")
    terms = above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value"))
    return ranked.unionByName(terms.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms))
