"""Near words against a comparison of all pairs, on small rows made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import spelling


def _texts():
    """Made-up words and their misspellings, rare to frequent."""
    rng = np.random.default_rng(11)
    words = ["banana", "bananas", "ananas", "aaaaaa", "aaaaaaa", "aaabaaa", "straßen", "strassen", "étagère", "etagère", "x" * 400, "x" * 401]
    words += ["".join(rng.choice(list("aé"), 6 + rng.integers(0, 3))) for _ in range(160)]
    texts = [" ".join([w] * int(5 ** rng.integers(0, 5))) for w in words]
    texts += ["kettles " * 125, "ketles " * 25, "ketlas " * 5]
    return [*texts, None, "", "BANANA,Banana", "12 - 5", texts[0], texts[0]]


def _near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(texts):
    runs = (re.findall("[A-Za-zÀ-ÿ]+", t or "") for t in texts)
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), r) for run in runs for r in run)
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if _near(v, w)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    out = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(out, key=lambda r: r[0])


@pytest.mark.parametrize("cells", [1, spelling.TABLE_CELLS])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, cells):
    monkeypatch.setattr(spelling, "TABLE_CELLS", cells)
    texts = _texts()
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(4)
    got = sorted(map(tuple, spelling.spelling_groups(docs).collect()), key=lambda r: r[0])
    expected = _expected(texts)
    assert any(r[1] and r[2] != r[1] for r in expected)
    assert got == expected


def test_no_rows_and_no_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("too few words",)], "text string")
    assert spelling.spelling_groups(docs).count() == 0
    assert spelling.spelling_groups(docs.limit(0)).count() == 0
