"""Quality rules for documents, applied as a cascade that stops at the first rejection.

The rules are measured on a sample: how long each takes and how many documents
it rejects. They are then ordered by rejections per second, so that most bad
documents leave before a costly rule sees them. The order never changes which
documents pass, only how soon the others fail.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.text import words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Documents that the rules are measured on.
SAMPLE_ROWS = 500


@dataclass(frozen=True)
class Rule:
    """A named condition over the text and its measures; documents that meet it are rejected."""

    name: str
    rejects: Column


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` and its inner functions name it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(found: Column) -> Column:
    """How many of the words stand in three-word windows that occur twice or more among them."""
    # Windows as (hash, position), sorted: equal windows become neighbours.
    windows = F.transform(F.slice(found, F.lit(1), F.greatest(F.size(found) - 2, F.lit(0))), lambda word, at: F.struct(
        F.xxhash64(word, F.get(found, at + 1), F.get(found, at + 2)).alias("hash"), at.alias("at")))

    def covered(ordered: Column) -> Column:
        same = lambda window, other: F.coalesce(window.hash == F.get(ordered, other).hash, F.lit(False))
        repeated = F.filter(ordered, lambda window, at: same(window, at - 1) | same(window, at + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(
            repeated, lambda window: F.array(window["at"], window["at"] + 1, window["at"] + 2)))))

    return _bound(F.sort_array(windows), covered)


def measured(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents' columns in a struct ``document``, with text and the measures of each text.

    n_words; word_chars, the characters in words; n_symbols; n_lines, the
    lines with a word; n_dup_lines, those equal to an earlier one; and
    n_repeat_words, the words in three-word windows that occur twice or more
    in the text. All are 0 for a null or empty text. row numbers the rows in no
    particular order.
    """
    rows = documents.select(F.struct(*(documents[f"`{name}`"] for name in documents.columns)).alias("document"),
                            F.coalesce(documents[text_column], F.lit("")).alias("text"))
    rows = rows.select("*", words(F.col("text")).alias("_words"),
                       F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    rows = rows.select("document", "text", F.size("_words").cast("long").alias("n_words"),
                       F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                       (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
                       F.size("_lines").cast("long").alias("n_lines"),
                       (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                       _bound(F.col("_words"), repeated_words).cast("long").alias("n_repeat_words"))
    # Spark moves no filter below a projection with a row number. There it would compute the measures anew for each rule.
    return rows.select(F.monotonically_increasing_id().alias("row"), "*")


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def standard_rules() -> list[Rule]:
    """Rules for running text in any language that separates words by spaces."""
    count = lambda pattern: F.regexp_count("text", F.lit(pattern))
    return [
        Rule("symbols", F.col("n_symbols") > 0.1 * F.col("n_words")),
        Rule("word_length", (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words"))),
        Rule("repeated_lines", F.col("n_dup_lines") > 0.5 * F.col("n_lines")),
        Rule("capitals", count(r"\p{Lu}") > 0.5 * count(r"\p{L}")),
        Rule("exclamations", F.length("text") - F.length(F.translate("text", "!", "")) > 0.2 * F.col("n_words")),
        Rule("no_letters", count(r"\p{L}") < 0.5 * F.col("word_chars")),
    ]


def order_rules(rows: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second on a sample of measured rows, best first."""
    sample = rows.limit(sample_rows).persist()
    try:
        total = sample.count()
        if not total:
            return rules
        worth = {}
        for rule in rules:
            start = time.perf_counter()
            rejected = sample.agg(F.count_if(rule.rejects)).first()[0]
            worth[rule.name] = rejected / total / (time.perf_counter() - start)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -worth[rule.name])


def judge(documents: DataFrame, rules: list[Rule] | None = None, text_column: str = "text") -> DataFrame:
    """``measured`` rows with base_failed, rejected_by (the first rule of the cascade that failed, else null) and kept.

    Repeated rows are judged alike. An empty table gives no rows.
    """
    rows = measured(documents, text_column)
    ordered = order_rules(rows, standard_rules() if rules is None else rules)
    cascade = F.when(base_failed(), "base")
    for rule in ordered:
        cascade = cascade.when(rule.rejects, rule.name)
    return rows.select("*", base_failed().alias("base_failed"), cascade.alias("rejected_by")).withColumn(
        "kept", F.col("rejected_by").isNull())


def good_documents(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that pass every rule, with their columns as they are."""
    return judge(documents, text_column=text_column).where("kept AND row >= 0").select("document.*")
