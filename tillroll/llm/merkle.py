"""Document fingerprints that form a Merkle tree over sections, paragraphs and sentences.

Leaves are the hashes of short passages: the sentences of a paragraph, and also the
words of a text with few sentences. Paragraph hashes are made from leaves, section hashes
from the paragraphs up to a blank line, and the root from the sections. Equal
texts have equal roots; where roots differ, the branches that differ show the edit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts with fewer sentences than this also get one leaf for each word.
FEW_SENTENCES = 16

_AFTER_SENTENCE = r"(?<=[.!?\n])(?=[^.!?\n])"
_AFTER_WORD = r"(?<=\s)(?=\S)"


def _short(passage: Column) -> Column:
    """Eight hex digits of a passage's hash."""
    return F.right(F.lpad(F.hex(F.xxhash64(passage)), 16, "0"), F.lit(8))


def _text(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def sentences(text: Column) -> Column:
    """The passages whose hashes are the tree's leaves; joined they are the text."""
    return F.split(_text(text), _AFTER_SENTENCE)


def few_words(text: Column) -> Column:
    """The words of a text with few sentences; none for other texts."""
    return F.when(F.size(sentences(text)) < FEW_SENTENCES, F.split(_text(text), _AFTER_WORD)).otherwise(F.array().cast("array<string>"))


def tree(text: Column) -> Column:
    """Nested hashes of a text: an array of sections, each an array of paragraph hashes."""
    sections = F.split(_text(text), r"(?<=\n\n)(?=[^\n])")
    return F.transform(sections, lambda s: F.transform(F.split(s, r"(?<=\n)"), lambda p: F.sha2(p, 256)))


def fingerprint(text: Column) -> Column:
    """Root hash, sentence hashes and word hashes, with colons between; leaf hashes have eight hex digits.

    Only texts with few sentences have word hashes.
    The root is made from section hashes and those from paragraph hashes. NULL
    counts as an empty text.
    """
    sections = F.transform(tree(text), lambda paragraphs: F.sha2(F.array_join(paragraphs, ""), 256))
    root = F.sha2(F.array_join(sections, ""), 256)
    hashes = (F.array_join(F.transform(passages, _short), "") for passages in (sentences(text), few_words(text)))
    return F.concat_ws(":", root, *hashes)


def _leaf_set(leaves: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(leaves, F.lit("(.{8})")))


def likeness(a: Column, b: Column) -> Column:
    """Shared leaves of two fingerprints over all their leaves, 0 to 1; 1 for equal roots.

    Words are compared if both fingerprints have them, else sentences, which all have.
    """
    part = lambda mark, i: F.split_part(mark, F.lit(":"), F.lit(i))
    by_word = (part(a, 3) != "") & (part(b, 3) != "")
    x, y = (_leaf_set(F.when(by_word, part(mark, 3)).otherwise(part(mark, 2))) for mark in (a, b))
    shared = F.size(F.array_intersect(x, y))
    return F.when(a == b, F.lit(1.0)).otherwise(F.coalesce(F.try_divide(shared, F.size(x) + F.size(y) - shared), F.lit(0.0)))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """(section, paragraph) of every paragraph of text ``a`` that text ``b`` hasn't at that place.

    Whole sections are compared first; only those that differ are looked into.
    """
    x, y = tree(a), tree(b)
    differing = lambda paragraphs, i: F.when(
        ~paragraphs.eqNullSafe(F.get(y, i)),
        F.filter(
            F.transform(
                paragraphs,
                lambda p, j: F.when(~p.eqNullSafe(F.get(F.get(y, i), j)), F.struct(i.alias("section"), j.alias("paragraph"))),
            ),
            lambda place: place.isNotNull(),
        ),
    ).otherwise(F.array().cast("array<struct<section:int,paragraph:int>>"))
    return F.flatten(F.transform(x, differing))


def fingerprints(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) for every document; other columns are ignored."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprint(F.col("text")).alias("fingerprint"))
