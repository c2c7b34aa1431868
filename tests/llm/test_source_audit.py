"""Source distances against a plain recount, on small rows made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillroll.llm import source_audit

SCHEMA = "text string, lang string, source string, term string, n string, value string"


def _rows():
    rng = np.random.default_rng(5)
    vocabulary = ["tea", "Cup", "CUP", "straße", "été", "mug", "日本", "x", "box", "lid"]
    rows = []
    for i in range(150):
        source = "hot" if i % 3 else f"s{i % 7}"
        words = rng.choice(vocabulary[: 4 + i % 7], rng.integers(0, 9))
        rows.append((" ".join(words) + "1tea.", ("en", "de", None)[i % 3 if i % 4 else 0], source))
    rows += [(None, "en", "silent"), ("", "fr", "only"), (None, None, None), ("one two", "fr", "other"), rows[0], rows[0]]
    return rows


def _expected(rows, min_documents, top_terms):
    counts, docs, groups = defaultdict(Counter), Counter(), set()
    for text, lang, source in ((t or "", l or "", s or "") for t, l, s in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        groups.add((lang, source))
        counts[lang, source].update(terms)
        counts[lang,].update(terms)
        docs.update((lang, t) for t in set(terms))
    out = []
    for lang, source in groups:
        kept = [t for (la, t), n in docs.items() if la == lang and n >= min_documents]

        def share(key, kept=kept):
            total = sum(counts[key][t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (counts[key][t] + 2) // total for t in kept}

        p, q = share((lang, source)), share((lang,))
        far = {s: sum((p[t] - o[t]) ** 2 // (p[t] + o[t]) for t in kept) for la, s in groups if la == lang and s != source for o in [share((la, s))]}
        terms = {t: (p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept if counts[lang, source][t] and p[t] > q[t]}
        for part, values, last in (("pair", far, None), ("term", terms, top_terms)):
            ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:last]
            out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("at_once", [1, source_audit.POSTINGS_AT_ONCE])
def test_distances_equal_a_plain_recount(spark, monkeypatch, at_once):
    monkeypatch.setattr(source_audit, "POSTINGS_AT_ONCE", at_once)
    rows = _rows()
    docs = spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA).repartition(4)
    got = source_audit.divergence(docs, min_documents=4, top_terms=3)
    assert sorted(map(tuple, got.collect())) == _expected(rows, 4, 3)


def test_no_kept_terms_and_no_rows(spark):
    docs = spark.createDataFrame([("tea", "en", "a", "", "", ""), ("cup", "en", "b", "", "", "")], SCHEMA)
    got = source_audit.divergence(docs).collect()
    assert sorted((r.source, r.part, r.item, r.value, r["rank"]) for r in got) == [("a", "pair", "b", 0, 1), ("b", "pair", "a", 0, 1)]
    assert source_audit.divergence(docs.limit(0)).count() == 0
