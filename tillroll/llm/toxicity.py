"""Toxicity scores from a weighted lexicon, learned from labelled documents.

Texts are folded first: lookalike letters and digit substitutions become plain
letters, so that disguised spellings match. An Aho-Corasick automaton finds all
lexicon entries in one pass over a text. Entries are whole words or word
beginnings with the weight of evidence that the labels give them; phrases that
clean documents use are exceptions and take their words out. The evidence is
related to the text's length and turned into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import nsmallest
from typing import NamedTuple
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import slices

# Labelled documents of each class that a lexicon is fitted on, at most.
TRAINING_DOCUMENTS = 3000
REJECT_FROM = 0.7

# Letters that look like Latin ones, and digits and signs that stand for letters.
_LOOKALIKES = dict(zip("авеіјкмнорсѕтухοαειηκνρτυωο", "abeijkmhopcstyxoaeinkvptuwo", strict=True))
_SUBSTITUTES = dict(zip("013457@$", "oieastas", strict=True))
_FOLD = {c: " " for c in range(128) if not chr(c).isalnum()}
_FOLD |= {ord(k): v for k, v in (_LOOKALIKES | _SUBSTITUTES).items()}
_FOLD |= {0xFF41 + i: chr(97 + i) for i in range(26)}

_PREFIXES = range(4, 9)
_MIN_EVIDENCE = 18.0  # log-likelihood ratio; far above what chance gives any of a million words
_ENTRIES = 5000


class Lexicon(NamedTuple):
    """Entries and exception phrases, each with spaces where a word must start or end."""

    weights: dict[str, float]
    exceptions: list[str]
    coefficients: list[float]


def fold(text: str) -> str:
    """Lower case, plain letters, and single separators for all ASCII signs."""
    return f" {' '.join(text.lower().translate(_FOLD).split())} "


def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in lexicon.weights.items():
        found.add_word(entry, (len(entry), weight))
    for phrase in lexicon.exceptions:
        found.add_word(phrase, (len(phrase), 0.0))
    if len(found):
        found.make_automaton()
    return found


def _evidence(automaton: ahocorasick.Automaton, folded: str) -> list[float]:
    """Features of a folded text: weight per square root of length, per word, and of any hit."""
    hits: dict[int, float] = {}
    spared: set[int] = set()
    for end, (size, weight) in automaton.iter(folded) if len(automaton) else ():
        start = end - size + 1
        if weight:
            hits[start] = max(weight, hits.get(start, 0.0))
        else:
            spared.update(i for i in range(start, end) if folded[i] == " ")
    total = sum(w for at, w in hits.items() if at not in spared)
    words = max(1, folded.count(" ") - 1)
    return [total / math.sqrt(words), min(1.0, 10 * total / words), math.log1p(total), 1.0]


def _score(coefficients: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ coefficients, -30, 30)))


def _entries(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Words and word beginnings that clearly more toxic than clean texts hold, with log odds."""
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for text, label in zip(texts, toxic, strict=True):
        words = set(text.split())
        seen[label].update({f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in _PREFIXES if len(w) >= n})
    bad, good = max(1, int(toxic.sum())), max(1, int((~toxic.astype(bool)).sum()))
    found = {}
    for entry, a in seen[1].items():
        b = seen[0][entry]
        odds = math.log((a + 0.5) / (bad + 1)) - math.log((b + 0.5) / (good + 1))
        share = (a + b) / (bad + good)
        gain = a * math.log(a / (share * bad)) + (b * math.log(b / (share * good)) if b else 0.0)
        if odds > 1 and 2 * gain > _MIN_EVIDENCE:
            found[entry] = (2 * gain, odds)
    best = sorted(found, key=lambda e: (-found[e][0], e))[:_ENTRIES]
    return {e: found[e][1] for e in best}


def _exceptions(texts: list[str], toxic: np.ndarray, weights: dict[str, float]) -> list[str]:
    """Two-word phrases around entries that several clean texts use and no toxic one does."""
    matcher = _automaton(Lexicon(weights, [], []))
    used: tuple[Counter, Counter] = (Counter(), Counter())
    for text, label in zip(texts, toxic, strict=True):
        phrases = set()
        for end, (size, _) in matcher.iter(text) if len(matcher) else ():
            start = end - size + 1
            stop = text.index(" ", start + 1)
            before, after = text.rfind(" ", 0, start), text.find(" ", stop + 1)
            phrases |= {text[before : stop + 1]} if before >= 0 else set()
            phrases |= {text[start : after + 1]} if after >= 0 else set()
        used[label].update(phrases)
    return sorted(p for p, n in used[0].items() if n >= 3 and not used[1][p])


def _without_copies(texts: list[str]) -> list[int]:
    """Rows of texts that share their three lowest-hashed words with no earlier one.

    Copies, also edited ones, would make the words of one toxic text look like evidence.
    """
    first: dict[tuple[str, ...], int] = {}
    for row, text in enumerate(texts):
        first.setdefault(tuple(nsmallest(3, set(text.split()), key=lambda w: crc32(w.encode()))), row)
    return list(first.values())


def fit(texts: list[str], toxic: np.ndarray) -> Lexicon:
    """Fit a lexicon and its calibration on a sample of texts with 0/1 labels."""
    folded = [fold(t) for t in texts]
    rows = _without_copies(folded)
    folded, toxic = [folded[i] for i in rows], toxic[rows]
    weights = _entries(folded, toxic)
    exceptions = _exceptions(folded, toxic, weights)
    matcher = _automaton(Lexicon(weights, exceptions, []))
    x = np.array([_evidence(matcher, t) for t in folded]).reshape(-1, 4)
    coefficients = np.array([0.0, 0.0, 0.0, -1.0])
    for _ in range(30):  # Newton steps of a ridge-penalised logistic regression
        p = _score(coefficients, x)
        slope = x.T @ (p - toxic) + 0.1 * coefficients
        coefficients = coefficients - np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(4), slope)
    return Lexicon(weights, exceptions, coefficients.tolist())


def learn(documents: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCUMENTS) -> Lexicon:
    """Fit a lexicon on up to ``per_class`` toxic and as many clean labelled documents.

    ``labels`` holds (doc_id, toxic); rows without a label or a matching text are
    ignored. The sample is fixed by hashes of doc_id. Without labels every text scores low.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("toxic in (0, 1)")
    order = F.xxhash64("doc_id")
    sample = [known.where(F.col("toxic") == side).orderBy(order, "doc_id").limit(per_class) for side in (0, 1)]
    picked = F.broadcast(sample[0].union(sample[1]))
    rows = documents.select(F.col("doc_id").cast("long"), "text").join(picked, "doc_id").where("text is not null")
    found = rows.select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    return fit(found["text"].to_pylist(), found["toxic"].to_numpy().astype(np.int64))


def with_toxicity(documents: DataFrame, lexicon: Lexicon, name: str = "toxicity") -> DataFrame:
    """All columns of ``documents`` plus ``name``: the probability that the whole text is toxic.

    NULL and empty texts hold no evidence and get the lowest score. An existing
    column called ``name`` is replaced.
    """

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher, coefficients = _automaton(lexicon), np.array(lexicon.coefficients)
        for column in texts:
            parts = [[_evidence(matcher, fold(t)) for t in part.to_pylist()] for _, part in slices(column)]
            yield pa.array(_score(coefficients, np.array([f for part in parts for f in part]).reshape(-1, 4)))

    return documents.withColumn(name, F.arrow_udf(score, "double")(F.col("text").cast("string")))
