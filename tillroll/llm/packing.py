"""Pack tokenized documents into windows of fixed length, next to documents with like wording.

Documents are dealt into shards by their rarest token, so that texts on one
subject come together; equal keys may be split, whatever their number. Each
shard holds a BM25 inverted index of its documents over token ids, weighted by
document frequencies of the whole corpus. A seed document queries the index, and
the best neighbours that are still unused fill its window. The last of them is
cut to fit and its rest begins the next window, so windows carry no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import materialise
from . import bpe
from .terms import LETTERS, runs
from .words import WHITE_SPACE, mix, slices

WINDOW = 2048
END_OF_DOCUMENT = 1
# Tokens of a shard; bounds its index and the texts that a task holds.
SHARD_TOKENS = 1 << 22
# The weightiest terms of a seed make its query.
QUERY_TERMS = 16
_K1, _B = 1.2, 0.75

_TEXT_BYTES = 1 << 23
# Distinct words whose tokens a worker keeps for the next slices.
_KEPT_WORDS = 1 << 19
_PACKED = "sequence_id long, offset long, doc_id long, start long, doc_tokens long, ids binary"


class _KnownWords:
    """Tokens of the words that a worker has met.

    A word here is what stands between white space, without a comma or full stop
    behind a letter: no token ever reaches over these places.
    """

    def __init__(self, model: dict[str, np.ndarray]):
        self.model = model
        self.words = pa.array([], pa.large_string())
        self.ids, self.ends = np.empty(0, np.int64), np.zeros(1, np.int64)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, their ends, the place of each word among them)."""
        place = pc.index_in(words, self.words).fill_null(-1).to_numpy().astype(np.int64)
        unseen = np.flatnonzero(place < 0)
        if not len(unseen):
            return self.ids, self.ends, place
        new = words.take(pa.array(unseen))
        ids, sizes = bpe.encode_texts(self.model, new.to_pylist())
        place[unseen] = len(self.words) + np.arange(len(unseen))
        ids, ends = np.r_[self.ids, ids], np.r_[self.ends, self.ends[-1] + np.cumsum(sizes)]
        if len(self.words) < _KEPT_WORDS:
            self.words, self.ids, self.ends = pa.concat_arrays([self.words, new]), ids, ends
        return ids, ends, place


_known: dict[str, _KnownWords] = {}


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return values[np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]


def _stops(data: np.ndarray) -> np.ndarray:
    """Commas and full stops that follow a letter from A to Z."""
    found = (data == ord(",")) | (data == ord("."))
    found[1:] &= LETTERS[data[:-1]]
    return found


def _encode(model_file: str, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in _known:
            _known.clear()
            _known[model_file] = _KnownWords(bpe.load(SparkFiles.get(model_file)))
        for batch in batches:
            for first, part in slices(batch.column(1), _TEXT_BYTES):
                found = runs(part, lambda data: ~WHITE_SPACE[data], begins_anew=_stops)
                coded = found.terms.dictionary_encode()
                ids, ends, place = _known[model_file].encode(coded.dictionary)
                place = place[coded.indices.to_numpy()]
                # The end of each document counts as one more word of it.
                last = np.searchsorted(found.rows, np.arange(len(part)), side="right")
                starts = np.insert(ends[place], last, len(ids))
                sizes = np.insert(np.diff(ends)[place], last, 1)
                tokens = _gather(np.r_[ids, END_OF_DOCUMENT].astype(kind), starts, sizes)
                lengths = np.diff(np.r_[0, np.cumsum(sizes)[last + np.arange(len(part))]])
                rarest = np.maximum.reduceat(tokens, np.cumsum(lengths) - lengths)
                packed = bpe._column(tokens, lengths * tokens.itemsize, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), packed, pa.array(mix(rarest.astype(np.uint64)).view(np.int64))], ["doc_id", "ids", "subject"]
                )

    return run


def _tokens(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """(all tokens of a binary column, number of tokens before each row)."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(kind), (ends - ends[0]) // np.dtype(kind).itemsize


def _count_documents(kind: str, vocabulary: int):
    """(token, documents that hold it); token -1 has the number of documents, -2 that of tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(vocabulary, np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for i in range(0, len(batch), 64):
                tokens, ends = _tokens(batch.column(0).slice(i, 64), kind)
                seen = np.zeros((len(ends) - 1, vocabulary), bool)
                seen[np.repeat(np.arange(len(ends) - 1), np.diff(ends)), tokens] = True
                counts += seen.sum(0)
                totals += (len(ends) - 1, len(tokens))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[held, -1, -2]), pa.array(np.r_[counts[held], totals])], ["token", "n"])

    return run


class Piece(NamedTuple):
    sequence: int
    offset: int
    document: int
    start: int
    length: int


class _Index:
    """BM25 inverted index of a shard: for each token, its documents and what it adds to their scores."""

    def __init__(self, tokens: np.ndarray, ends: np.ndarray, rarity: np.ndarray, usual_length: float):
        self.tokens, self.ends, self.rarity = tokens, ends, rarity
        n = len(ends) - 1
        keys = np.sort(tokens.astype(np.int64) * n + np.repeat(np.arange(n), np.diff(ends)))
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        times = np.diff(np.r_[first, len(keys)])
        token, self.documents = np.divmod(keys[first], n)
        damped = _K1 * (1 - _B + _B * np.diff(ends)[self.documents] / usual_length)
        self.weights = rarity[token] * times * (_K1 + 1) / (times + damped)
        self.postings = np.searchsorted(token, np.arange(len(rarity) + 1))

    def scores(self, document: int) -> np.ndarray:
        own = np.sort(self.tokens[self.ends[document] : self.ends[document + 1]])
        first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        terms = own[first]
        weight = self.rarity[terms] * np.diff(np.r_[first, len(own)])
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-weight, QUERY_TERMS)[:QUERY_TERMS]]
        found = [slice(self.postings[t], self.postings[t + 1]) for t in terms.tolist()]
        return np.bincount(
            np.concatenate([self.documents[s] for s in found]), np.concatenate([self.weights[s] for s in found]), len(self.ends) - 1
        )


def fill_windows(index: _Index, window: int) -> list[Piece]:
    """Pieces that cover every document of the shard once.

    All sequences are full but the last; what is left there is cut into
    sequences whose lengths are powers of two, which need no padding either.
    """
    lengths = np.diff(index.ends)
    unused = np.ones(len(lengths), bool)
    pieces: list[Piece] = []
    sequence = filled = following = 0

    def put(document: int, start: int) -> int:
        """Place what fits of a document; return where its rest starts."""
        nonlocal filled
        length = min(int(lengths[document]) - start, window - filled)
        pieces.append(Piece(sequence, filled, document, start, length))
        filled += length
        return start + length

    document = start = 0
    unused[:1] = False
    while True:
        start = put(document, start)
        if filled < window and unused.any():
            scores = np.where(unused, index.scores(document), 0)
            near = np.argsort(-scores, kind="stable")[: np.count_nonzero(scores)]
            fits = near
            while len(fits := fits[lengths[fits] <= window - filled]):
                unused[fits[0]] = False
                put(int(fits[0]), 0)
                fits = fits[1:]
            near = near[unused[near]]
            document, start = int(near[0]) if len(near) else -1, 0
        elif start == lengths[document]:
            document = -1
        if document < 0:
            while following < len(unused) and not unused[following]:
                following += 1
            if following == len(unused):
                break
            document, start = following, 0
        unused[document] = False
        if filled == window:
            sequence, filled = sequence + 1, 0
    return _cut_at_powers(pieces, sequence, filled)


def _cut_at_powers(pieces: list[Piece], sequence: int, filled: int) -> list[Piece]:
    """Cut the sequence at the end of ``pieces`` into ones whose lengths are powers of two."""
    last = []
    while pieces and pieces[-1].sequence == sequence:
        last.append(pieces.pop())
    room = size = 1 << max(0, filled.bit_length() - 1)
    for piece in reversed(last):
        start, end = piece.start, piece.start + piece.length
        while start < end:
            length = min(room, end - start)
            pieces.append(Piece(sequence, size - room, piece.document, start, length))
            start, room = start + length, room - length
            if not room:
                filled -= size
                sequence, room = sequence + 1, 1 << max(0, filled.bit_length() - 1)
                size = room
    return pieces


def _pack(kind: str, rarity, usual_length: float, window: int, shard_tokens: int):
    def shard(held: list[pa.RecordBatch], first: int) -> tuple[pa.RecordBatch, int]:
        table = pa.Table.from_batches(held).combine_chunks()
        tokens, ends = _tokens(table.column(1).chunk(0), kind)
        pieces = fill_windows(_Index(tokens, ends, rarity.value, usual_length), window)
        sequence, offset, document, start, length = np.array(pieces, np.int64).T
        ids = _gather(tokens, ends[document] + start, length).astype("<u4")
        columns = [pa.array(first + sequence), pa.array(offset), table.column(0).chunk(0).take(pa.array(document)), pa.array(start)]
        columns += [pa.array(np.diff(ends)[document]), bpe._column(ids, length * 4, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["sequence_id", "offset", "doc_id", "start", "doc_tokens", "ids"]), first + int(sequence[-1]) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, sequence = [], 0, TaskContext.get().partitionId() << 36
        for batch in batches:
            ends = _tokens(batch.column(1), kind)[1] if len(batch) else np.zeros(1, np.int64)
            done = 0
            while done < len(batch):
                last = max(done + 1, int(np.searchsorted(ends, ends[done] + shard_tokens - size, side="right")) - 1)
                held.append(batch.slice(done, last - done))
                size, done = size + int(ends[last] - ends[done]), last
                if size >= shard_tokens or done < len(batch):
                    packed, sequence = shard(held, sequence)
                    yield packed
                    held, size = [], 0
        if held:
            yield shard(held, sequence)[0]

    return run


def pack(documents: DataFrame, tokenizer_file: str, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """(sequence_id, offset, doc_id, start, doc_tokens, ids): pieces of documents in sequences of up to ``window`` tokens.

    Each document ends with the token ``END_OF_DOCUMENT``; NULL and empty texts
    are only that token. ``start`` counts the document's tokens before the piece,
    ``ids`` are little-endian unsigned 32-bit integers. Repeated rows are packed
    one by one. An empty table gives no rows. Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    spark = documents.sparkSession
    vocabulary = len(bpe.read_model(tokenizer_file)["token_ends"]) - 1
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"
    model = bpe.compile_model(documents, tokenizer_file, lexicon_words=0)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    encoded = materialise(texts.mapInArrow(_encode(model, kind), "doc_id long, ids binary, subject long"), "packing_tokens")

    counted = encoded.select("ids").mapInArrow(_count_documents(kind, vocabulary), "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    # One row for each token of the vocabulary at most, whatever the corpus.
    n = dict(map(tuple, counted.collect()))
    n_documents, n_tokens = n.pop(-1, 0), n.pop(-2, 0)
    holders = np.zeros(vocabulary)
    holders[list(n)] = list(n.values())
    rarity = spark.sparkContext.broadcast(np.log1p((n_documents - holders + 0.5) / (holders + 0.5)))

    shards = encoded.repartitionByRange(1 + n_tokens // shard_tokens, "subject", "doc_id").sortWithinPartitions("subject", "doc_id", "ids")
    return shards.select("doc_id", "ids").mapInArrow(_pack(kind, rarity, n_tokens / max(1, n_documents), window, shard_tokens), _PACKED)
