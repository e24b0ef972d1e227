"""Exact duplicate removal by merging runs of text digests in rounds.

Each input partition reduces its texts to a run of distinct digests, each with
its smallest id and its number of copies. The runs then meet in rounds. Every
run has a numbered slot, and a round replaces one digit of the slot with the
same digit of the digest's home slot, so that ``FAN_IN`` runs exchange their
entries and merge. After the last round each digest has reached its home slot
and one entry is left of it. A text with a billion copies never meets in one
task: every task has merged its own copies before it sends an entry on.

A digest is SHA-256 and texts merge only if their lengths agree as well.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.text import GAP
from depotflow.session import materialize

#: Runs that merge into one in a round.
FAN_IN = 8


def normalised_text(text: Column) -> Column:
    """The text with each run of white space as one space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), GAP, " ")


def _digested(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = documents.select(F.col(id_column).alias("doc_id"), normalised_text(F.col(text_column)).alias("text"))
    return text.select("doc_id", F.sha2("text", 256).alias("text_sha256"), F.length("text").alias("length"))


def merge_digests(digests: DataFrame, rounds: int | None = None) -> DataFrame:
    """One row per distinct (text_sha256, length): keep_id, the smallest doc_id, and group_size.

    A null id is larger than any other. ``rounds`` follows from the session's
    number of shuffle partitions unless it is given.
    """
    partitions = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds = rounds or max(2, math.ceil(math.log(partitions, FAN_IN)))
    slots = FAN_IN ** rounds
    home = F.pmod(F.xxhash64("text_sha256"), F.lit(slots))
    runs = digests.select(
        F.pmod(F.spark_partition_id(), F.lit(slots)).cast("long").alias("slot"), "text_sha256", "length",
        F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id").alias("least"), F.lit(1).cast("long").alias("copies"))
    for digit in range(rounds):
        place = FAN_IN ** digit
        here, there = (F.floor(slot / place) % FAN_IN for slot in (F.col("slot"), home))
        # The smallest id is a struct, which Spark aggregates by sorting: runs are sorted, exchanged and merged.
        runs = (runs.withColumn("slot", (F.col("slot") + (there - here) * place).cast("long"))
                .groupBy("slot", "text_sha256", "length")
                .agg(F.min("least").alias("least"), F.sum("copies").alias("copies")))
    return runs.select("text_sha256", "length", F.col("least.doc_id").alias("keep_id"), F.col("copies").alias("group_size"))


def duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when they agree after each run of white space became one
    space; a null text counts as empty. Of equal texts the row with the
    smallest id is kept. Rows that repeat both text and id are all reported
    and all marked kept; ``distinct_documents`` leaves one of them. Other
    columns are ignored, and an empty table gives no rows.
    """
    digests = materialize(_digested(documents, id_column, text_column), "digests")
    merged = merge_digests(digests)
    return digests.join(merged, ["text_sha256", "length"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def distinct_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without exact duplicates, all columns as they are.

    Of equal texts one row with the smallest id stays, also where a row is
    repeated whole.
    """
    digests = materialize(_digested(documents, id_column, text_column), "digests")
    keepers = merge_digests(digests).select(F.col("keep_id").alias("_keep_id"), F.col("text_sha256").alias("_keep_sha256"))
    marked = documents.select(F.struct("*").alias("document"), F.col(id_column).alias("id"),
                              F.sha2(normalised_text(F.col(text_column)), 256).alias("sha256"))
    same = F.col("id").eqNullSafe(F.col("_keep_id")) & (F.col("sha256") == F.col("_keep_sha256"))
    return marked.join(keepers, same, "left_semi").dropDuplicates(["id", "sha256"]).select("document.*")
