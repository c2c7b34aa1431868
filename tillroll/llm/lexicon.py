"""A minimal acyclic transducer over a fixed word list, kept in flat arrays.

States that accept the same endings are one state, so common endings are stored
once. Each edge carries how many listed words sort before those behind it; the
sum along a path is the word's place in the sorted list and so the key to its
outputs. Whole columns of words walk the automaton together.
"""

from __future__ import annotations

import numpy as np

from .words import mix


def compile_words(words: list[bytes]) -> dict[str, np.ndarray]:
    """The automaton of ``words``: sorted, distinct, not empty and without zero bytes."""
    lengths = np.array([len(w) for w in words], np.int64)
    depth = int(lengths.max(initial=0))
    table = np.array(words, f"S{depth + 1}").view(np.uint8).reshape(len(words), depth + 1)
    same = np.ones(len(words), bool)
    shared = np.zeros(len(words), np.int64)  # leading bytes in common with the word before
    same[:1] = False
    for i in range(depth):
        same[1:] &= table[1:, i] == table[:-1, i]
        shared += same
    shared[:1] = -1

    edges, finals = [], []
    below = codes = counts = None
    for d in range(depth, -1, -1):
        nodes = np.flatnonzero((lengths >= d) & (shared < d))
        final = lengths[nodes] == d
        total, code = final.astype(np.int64), final.astype(np.uint64)
        if below is not None and len(below):
            parent = np.searchsorted(nodes, below, side="right") - 1
            label = table[below, d].astype(np.uint64)
            before = np.cumsum(counts) - counts
            first = np.searchsorted(parent, parent, side="left")
            skipped = final[parent] + before - before[first]
            np.add.at(total, parent, counts)
            np.add.at(code, parent, mix(codes * np.uint64(257) + label))
            edges.append((parent, label, codes, skipped))
        code = mix(code)
        if edges and len(edges[-1]) == 4:
            parent, *rest = edges.pop()
            edges.append((code[parent], *rest, None))
        finals.append((code, final))
        below, codes, counts = nodes, code, total
    states, at = np.unique(np.concatenate([c for c, _ in finals]), return_index=True)
    start, label, target, skipped = (
        np.concatenate([e[i] for e in edges]) if edges else np.empty(0, np.uint64) for i in range(4)
    )
    keys, kept = np.unique(np.searchsorted(states, start) * 256 + label.astype(np.int64), return_index=True)
    return {
        "edges": keys,
        "targets": np.searchsorted(states, target[kept]),
        "skipped": skipped[kept].astype(np.int64),
        "final": np.concatenate([f for _, f in finals])[at],
        "root": np.searchsorted(states, codes),
    }


def look_up(automaton: dict[str, np.ndarray], data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted list, -1 for words that aren't listed."""
    edges = automaton["edges"]
    place = np.full(len(starts), -1, np.int64)
    if not len(edges):
        return place
    rows = np.flatnonzero(lengths > 0)
    state, number = np.repeat(automaton["root"], len(rows)), np.zeros(len(rows), np.int64)
    i = 0
    while len(rows):
        key = state * 256 + data[starts[rows] + i]
        at = np.minimum(np.searchsorted(edges, key), len(edges) - 1)
        found = edges[at] == key
        rows, at = rows[found], at[found]
        state, number = automaton["targets"][at], number[found] + automaton["skipped"][at]
        i += 1
        ends = lengths[rows] == i
        accepted = ends & automaton["final"][state]
        place[rows[accepted]] = number[accepted]
        rows, state, number = rows[~ends], state[~ends], number[~ends]
    return place
