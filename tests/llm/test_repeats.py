"""Removal of repeated passages against a brute-force version. The texts are made up for these tests."""

import numpy as np

from tillroll.llm import repeats


def brute_force(texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        keep = [True] * len(words)
        for j in range(len(words) - 19):
            window = tuple(words[j : j + 20])
            if window in seen:
                keep[j : j + 20] = [False] * 20
            seen.add(window)
        want[i] = (" ".join(w for w, k in zip(words, keep, strict=True) if k), len(words), keep.count(False))
    return want


def test_passages_at_any_place_and_repeated_texts(spark):
    rng = np.random.default_rng(7)
    passages = [" ".join(map(str, rng.integers(0, 30, n))) for n in (19, 20, 21, 40, 300)]
    texts = []
    for _ in range(300):
        own = [" ".join(map(str, rng.integers(0, 10_000, n))) for n in rng.integers(0, 30, 3)]
        texts.append(" ".join([own[0], passages[rng.integers(5)], own[1], passages[rng.integers(5)], own[2]]))
    texts += texts[:40] + ["a " * 90, "a b " * 60, "a b c " * 50, None, ""] * 2
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in repeats.without_repeats(rows).collect()}
    assert got == brute_force(texts)
