"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and writes its
result as Parquet, so that a lost executor or a failed stage costs no earlier
work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm import bpe, exact_dedup, near_dedup, packing, quality_rules, substring_dedup
from depotflow.llm.queries import tokenizer_file
from depotflow.session import materialize


def drop_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule."""
    return quality_rules.good_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the smallest id."""
    return exact_dedup.distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, keep the one with the smallest id."""
    return near_dedup.distinct_documents(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur elsewhere too; texts without any stay as they are."""
    cleaned = substring_dedup.remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("document.text"))
    replaced = {"text": text, "n_chars": F.length(text).cast("long")}
    return cleaned.select(*(replaced.get(name, F.col("document")[name]).alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document's pieces and their places in sequences of 2048 tokens."""
    return packing.pack_pieces(packing.token_pieces(docs, bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))))


STAGES = [
    ("quality_rules", drop_bad_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage in turn to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
