"""Corpus reports over a folder of tables, each ``<folder>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm import (
    bpe, exact_dedup, html_text, license_scan, lm_scoring, near_dedup, packing, quality_rules, substring_dedup, url_filter,
)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which document each document is an exact copy of."""
    return exact_dedup.duplicate_groups(_table(spark, tables, "documents"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The measures of each document and whether it passes the quality rules."""
    return quality_rules.judge(_table(spark, tables, "documents")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return url_filter.judge_urls(_table(spark, tables, "pages")).select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of each page and its number of characters."""
    return html_text.extract_text(_table(spark, tables, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def token_digests(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    decoded = bpe.encode_texts(_table(spark, tables, "documents"), ranks, decode=True)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    pieces = packing.token_pieces(_table(spark, tables, "documents"), ranks)
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the passages that occur more than once."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeats(documents).select(
        "document.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    found = near_dedup.near_duplicates(_table(spark, tables, "documents"), length=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is to models that learn from six sevenths of the documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return lm_scoring.score_texts(_table(spark, tables, "documents"), held_out)


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Which licences each document names or quotes."""
    found = license_scan.scan_licenses(_table(spark, tables, "documents").select("doc_id", "text"))
    return found.select("document.doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
