"""Packed sequences hold every token once, without padding, next to like texts; rows are made up for the tests."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import packing

SCHEMA = "doc_id long, text string, start string, ids string"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts():
    rng = np.random.default_rng(2)
    subjects = [[f"{a}{b}" for b in ("ing", "est", "ful", "ness", "ward")] for a in ("tea", "garden", "Été", "railway")]
    texts = [" ".join(rng.choice(subjects[i % 4], rng.integers(1, 60))) for i in range(120)]
    return [*texts, None, "", " \n", "it's, <|endoftext|>. a.b,. 1.5 é. —, ΑΣ. X.\u0301", "word " * 700, texts[0], texts[0]]


@pytest.mark.parametrize("shard_tokens", [500, packing.SHARD_TOKENS])
def test_pieces_hold_every_token_once(spark, tokenizer_file, shard_tokens):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows = packing.pack(docs, tokenizer_file, 128, shard_tokens).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        documents[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(ids)))
    for i, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(documents.pop(i))
        assert [t for _, ids, _ in pieces for t in ids] == expected
        assert [start for start, _, _ in pieces] == np.cumsum([0, *(len(ids) for _, ids, _ in pieces)])[:-1].tolist()
        assert {n for _, _, n in pieces} == {len(expected)}
    assert not documents
    for pieces in sequences.values():
        offsets, sizes = zip(*sorted(pieces), strict=True)
        assert list(offsets) == np.cumsum([0, *sizes])[:-1].tolist()
        assert sum(sizes) in {1, 2, 4, 8, 16, 32, 64, 128}


def test_windows_hold_texts_on_one_subject(spark, tokenizer_file):
    texts = [f"{('tea pot kettle', 'train track signal')[i % 2]} {i}" for i in range(64)]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer_file, 64).collect()
    subjects = defaultdict(list)
    for r in rows:
        subjects[r.sequence_id].append(r.doc_id % 2)
    mixed = sum(min(sum(s), len(s) - sum(s)) for s in subjects.values())
    assert mixed <= 4


def test_no_rows(spark, tokenizer_file):
    assert packing.pack(spark.createDataFrame([], SCHEMA), tokenizer_file).count() == 0
