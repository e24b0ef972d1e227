"""The corpus pipeline on small documents. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from depotflow.llm import bpe
from depotflow.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _kept string, document string, sequence_id long"


@pytest.fixture(scope="module")
def documents() -> dict[int, str | None]:
    draw = random.Random(12)
    sentence = lambda: " ".join("".join(draw.choices("abcdeghilmnorstu", k=draw.randint(2, 9))) for _ in range(11)).capitalize() + "."
    text = lambda: "\n".join(" ".join(sentence() for _ in range(3)) for _ in range(4))
    found: dict[int, str | None] = {at: text() for at in range(12)}
    passage = " ".join(sentence() for _ in range(6))
    found |= {20: found[3], 21: found[4].replace(" ", "  "), 22: found[5].rsplit(" ", 1)[0] + " end.",  # copies
              30: f"{text()}\n{passage}", 31: f"{passage}\n{text()}", 40: "too short", 41: None, 42: "", 43: "word " * 400, 50: text() * 60}
    return found


def packed(spark, workdir, rows) -> list:
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{workdir}/documents.parquet")
    return corpus_pipeline.run(spark, workdir).collect()


def test_good_documents_are_packed_once_without_repeats(spark, workdir, documents):
    rows = [(at, text, None if at % 2 else "en", None, None, "x", "y", at) for at, text in documents.items()]
    found = packed(spark, workdir, rows)
    ranks = bpe.Vocabulary(bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))).ids
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts: dict[int, list[int]] = {}
    for row in sorted(found, key=lambda row: (row["doc_id"], row["start"])):
        texts.setdefault(row["doc_id"], []).extend(np.frombuffer(row["ids"], "<u4").tolist())
    left = {at: library.decode(ids[:-1]) for at, ids in texts.items()}
    assert set(left) == {*range(12), 30, 31, *({50} & set(left))}
    assert all(left[at] == documents[at] for at in range(12))
    assert all(len(left[at].split()) == 4 * 3 * 11 for at in (30, 31))
    places = sorted((row["sequence_id"], row["offset"], row["length"]) for row in found)
    for (sequence, offset, length), (after, start, _) in zip(places, [*places[1:], (None, 0, 0)]):
        assert offset + length <= 2048 and start == (offset + length if after == sequence else 0)


def test_no_documents(spark, workdir):
    assert packed(spark, workdir, []) == []


def test_stages_keep_the_columns(spark, documents):
    docs = spark.createDataFrame([(at, text, "en", "s", 1, "x", "y", at) for at, text in documents.items()], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert kept.filter("_kept <> 'x' OR document <> 'y' OR sequence_id <> doc_id").count() == 0
