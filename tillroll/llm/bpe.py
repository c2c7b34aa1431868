"""Byte-pair encoding and decoding of text columns.

The corpus's frequent words are compiled, with their token ids as outputs, into
a minimal acyclic transducer (:mod:`.lexicon`). It lies in one file that Spark
ships to every executor and that all workers there map into memory. Words that
it doesn't hold are merged pair by pair, all words of a slice at once.
"""

from __future__ import annotations

import json
import posixpath
import tempfile
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .lexicon import compile_words, look_up
from .words import slices

# Words compiled into the transducer; it bounds the file that is shipped.
LEXICON_WORDS = 100_000
# A slice of text tells the corpus count of a word only if it holds it this often.
MIN_SLICE_COUNT = 3

_END = "</w>"


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def _strings(values: list[bytes]) -> dict[str, np.ndarray]:
    return {"data": np.frombuffer(b"".join(values), np.uint8), "ends": np.cumsum([0, *map(len, values)])}


def read_model(path: str) -> dict[str, np.ndarray]:
    """Merge rules and token strings of a word-end BPE tokenizer file, as flat arrays."""
    file = json.loads(Path(path).read_text(encoding="utf-8"))
    vocab, merges = file["model"]["vocab"], file["model"]["merges"]
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    ids = vocab | special
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token.encode() + b" "
    keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
    order = np.argsort(keys)
    characters = _byte_characters()
    texts = _strings(tokens)
    return {
        "pairs": keys[order],
        "ranks": order.astype(np.int64),
        "merged": np.array([vocab[a + b] for a, b in merges], np.int64),
        "inner": np.array([vocab[c] for c in characters], np.int64),
        "last": np.array([vocab[c + _END] for c in characters], np.int64),
        "token_data": texts["data"],
        "token_ends": texts["ends"],
        "special": np.frombuffer(json.dumps(special).encode(), np.uint8),
        "pattern": np.frombuffer(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].encode(), np.uint8),
    }


def merge(model: dict[str, np.ndarray], data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids, count per word) by the merge rules: lowest rank first, from the left."""
    word = np.repeat(np.arange(len(starts)), lengths)
    first = np.cumsum(lengths) - lengths
    byte = data[np.arange(len(word)) + np.repeat(starts - first, lengths)]
    token = model["inner"][byte]
    ends = (first + lengths - 1)[lengths > 0]
    token[ends] = model["last"][byte[ends]]
    done_words, done_tokens = [], []
    never = len(model["merged"])
    while len(word):
        key = token[:-1] << 32 | token[1:]
        at = np.minimum(np.searchsorted(model["pairs"], key), never - 1)
        rank = np.where((model["pairs"][at] == key) & (word[:-1] == word[1:]), model["ranks"][at], never)
        rank = np.r_[rank, never]
        begin = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        size = np.diff(np.r_[begin, len(word)])
        best = np.repeat(np.minimum.reduceat(rank, begin), size)
        finished = best == never
        done_words.append(word[finished])
        done_tokens.append(token[finished])
        pick = (rank == best) & ~finished
        # In a run of overlapping pairs every other one merges, from the left.
        place = np.arange(len(pick))
        run = place - np.maximum.accumulate(np.where(pick, -1, place))
        pick &= run % 2 == 1
        token = np.where(pick, model["merged"][np.minimum(rank, never - 1)], token)
        keep = ~finished & ~np.r_[False, pick[:-1]]
        word, token = word[keep], token[keep]
    words = np.concatenate([np.empty(0, np.int64), *done_words])
    order = np.argsort(words, kind="stable")
    return np.concatenate([np.empty(0, np.int64), *done_tokens])[order], np.bincount(words, minlength=len(starts))


def _pieces(model: dict[str, np.ndarray]):
    """A function that cuts a text into its words and special tokens."""
    special = json.loads(model["special"].tobytes())
    outside = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
    words = regex.compile(model["pattern"].tobytes().decode())

    def normal(text: str) -> str:
        # One character at a time has no final form of the letter sigma.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def cut(text: str) -> list[str]:
        if "<|" not in text:
            return words.findall(normal(text))
        out = []
        for i, part in enumerate(outside.split(text)):
            out += [part] if i % 2 else words.findall(normal(part))
        return out

    return cut, special


def _gather(values: np.ndarray, ends: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the picked runs of ``values``; also the length of each."""
    starts = ends[picked]
    sizes = ends[picked + 1] - starts
    at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    return values[at], sizes


def _dictionary(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(number of each word's distinct form, bytes, starts and lengths of the distinct forms)."""
    coded = pa.array(words, pa.large_string()).dictionary_encode()
    forms = coded.dictionary
    ends = np.frombuffer(forms.buffers()[1], np.int64)[: len(forms) + 1]
    data = np.frombuffer(forms.buffers()[2] or b"", np.uint8)
    return coded.indices.to_numpy(), data, ends[:-1], np.diff(ends)


def save(arrays: dict[str, np.ndarray], path: Path) -> None:
    """Write arrays to one file that :func:`load` maps into memory."""
    head, at = {}, 0
    for name, a in arrays.items():
        head[name] = [a.dtype.str, at, len(a)]
        at += -(-a.nbytes // 8) * 8
    text = json.dumps(head).encode()
    text += b" " * (-len(text) % 8)
    with path.open("wb") as f:
        f.write(len(text).to_bytes(8, "little") + text)
        for a in arrays.values():
            f.write(a.tobytes() + bytes(-a.nbytes % 8))


@lru_cache(maxsize=2)
def load(path: str) -> dict[str, np.ndarray]:
    raw = np.memmap(path, np.uint8, "r")
    size = int.from_bytes(raw[:8].tobytes(), "little")
    head, body = json.loads(raw[8 : 8 + size].tobytes()), raw[8 + size :]
    return {k: np.asarray(body[at : at + n * np.dtype(t).itemsize]).view(t) for k, (t, at, n) in head.items()}


def _count_words(model: dict[str, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, special = _pieces(model)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                words = [w for text in part.to_pylist() for w in cut(text) if w not in special and "\0" not in w]
                counts = pc.value_counts(pa.array(words, pa.string()))
                often = counts.filter(pc.greater_equal(counts.field("counts"), MIN_SLICE_COUNT))
                yield pa.RecordBatch.from_arrays([often.field("values"), often.field("counts")], ["word", "n"])

    return run


def compile_model(documents: DataFrame, tokenizer_file: str, lexicon_words: int = LEXICON_WORDS) -> str:
    """Compile the tokenizer and the corpus's frequent words; ship the file and return its name.

    Words are counted over all texts. At most ``lexicon_words`` of them reach the
    driver. Results don't depend on which words those are, only the speed does.
    """
    spark = documents.sparkSession
    model = read_model(tokenizer_file)
    counts = documents.select(F.col("text").cast("string")).mapInArrow(_count_words(model), "word string, n long")
    often = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(lexicon_words)
    words = sorted(w.encode() for (w,) in often.select("word").toLocalIterator())
    texts = _strings(words)
    ids, sizes = merge(model, texts["data"], texts["ends"][:-1], np.diff(texts["ends"]))
    outputs = {"word_ids": ids, "word_ends": np.r_[0, np.cumsum(sizes)]}
    return _ship(spark, model | compile_words(words) | outputs)


def _ship(spark: SparkSession, arrays: dict[str, np.ndarray]) -> str:
    with tempfile.NamedTemporaryFile(prefix="bpe-", suffix=".bin", delete=False) as f:
        path = Path(f.name)
    save(arrays, path)
    spark.sparkContext.addFile(str(path))
    return posixpath.basename(path)


def encode_texts(model: dict[str, np.ndarray], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(token ids of all texts, number of ids of each text)."""
    cut, special = _pieces(model)
    words, sizes = [], []
    for text in texts:
        found = cut(text)
        words += found
        sizes.append(len(found))
    number, data, starts, lengths = _dictionary(words)
    place = look_up(model, data, starts, lengths)
    unseen = np.flatnonzero(place < 0)
    merged, counts = merge(model, data, starts[unseen], lengths[unseen])
    place[unseen] = len(model["word_ends"]) - 1 + np.arange(len(unseen))
    ids = np.concatenate([model["word_ids"], merged])
    ends = np.concatenate([model["word_ends"], model["word_ends"][-1] + np.cumsum(counts)])
    out, per_word = _gather(ids, ends, place[number])
    if any(s in text for text in texts for s in special):
        runs = np.split(out, np.cumsum(per_word)[:-1])
        runs = [np.array([special[w]]) if w in special else run for w, run in zip(words, runs, strict=True)]
        out, per_word = np.concatenate(runs), np.array([len(r) for r in runs])
    ends = np.r_[0, np.cumsum(per_word)][np.r_[0, np.cumsum(sizes)].astype(np.int64)]
    return out, np.diff(ends)


def _column(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    return pa.Array.from_buffers(kind, len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])


def _encode(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(SparkFiles.get(name))
        for batch in batches:
            for first, part in slices(batch.column(1)):
                ids, sizes = encode_texts(model, part.to_pylist())
                packed = _column(ids.astype("<u4"), sizes * 4, pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), packed], ["doc_id", "ids"])

    return run


def _decode(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(SparkFiles.get(name))
        for batch in batches:
            packed = batch.column("ids")
            at = batch.schema.get_field_index("ids")
            for i in range(0, len(packed), 256):
                part = batch.slice(i, 256)
                rows = [np.frombuffer(x.as_buffer() or b"", "<u4") if x.is_valid else np.empty(0, "<u4") for x in part.column(at)]
                data, sizes = _gather(model["token_data"], model["token_ends"], np.concatenate(rows).astype(np.int64))
                ends = np.r_[0, np.cumsum(sizes)][np.cumsum([0, *map(len, rows)])]
                # Tokens are joined by spaces, so each text loses the one after its last token.
                keep = np.ones(len(data), bool)
                keep[ends[1:][np.diff(ends) > 0] - 1] = False
                texts = _column(data[keep], np.maximum(np.diff(ends) - 1, 0), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    return run


def encode(documents: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids) for every document; ``model`` is what :func:`compile_model` returned.

    ``ids`` are little-endian unsigned 32-bit integers in a binary column.
    Strings of special tokens in a text become those tokens. NULL and empty
    texts have no ids. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(_encode(model), "doc_id long, ids binary")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``decoded`` to (doc_id, ids): the token strings joined by single spaces."""
    return encoded.select("doc_id", "ids").mapInArrow(_decode(model), "doc_id long, ids binary, decoded string")
