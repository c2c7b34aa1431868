"""Text jobs over a data folder: each reads its tables and returns a DataFrame.

Texts come back as digests next to their counts, so that results of large runs
can be compared without moving the texts.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, decontamination, fuzzy_lines, html_text, ngram_join, packing, repeats, source_audit, toxicity


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def tokenizer_file() -> str:
    """The word-end BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a third of the labels is held out for measuring."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    lexicon = toxicity.learn(documents, labels.where(~held_out))
    scored = toxicity.with_toxicity(documents.select("doc_id", "text"), lexicon, "score")
    predicted = (F.col("score") >= toxicity.REJECT_FROM).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    documents = read_table(spark, data_dir, "documents")
    model = bpe.compile_model(documents, tokenizer_file())
    decoded = bpe.decode(bpe.encode(documents, model), model)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return decoded.select(
        "doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), _digest(F.col("decoded")).alias("decoded_sha256")
    )


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are alike by 85 per cent or more."""
    return ngram_join.ngram_groups(read_table(spark, data_dir, "documents"), words=4, min_percent=85)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 20-word passages that occurred before."""
    kept = repeats.without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _digest(F.col("text")).alias("kept_sha256"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_text.extract_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of benchmark items, and of which ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.with_benchmark_hits(documents, read_table(spark, data_dir, "benchmark"))
    ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    n_hit = F.size("hit_words").cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        _digest(ids).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, exactly or nearly."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fuzzy_lines.without_repeated_lines(documents)


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's wording lies from its language's other sources, and its own terms."""
    return source_audit.divergence(read_table(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file())
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
