"""The manifest's roots and proofs against a tree built by hand. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from depotflow.llm import merkle


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(fields) -> str:
    return sha(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in fields])


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each node's siblings before and after it on every level."""
    paths, member = [[] for _ in nodes], [[at] for at in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(first, min(first + 8, len(nodes))) for first in range(0, len(nodes), 8)]
        for run in runs:
            for at in run:
                beside = "".join(nodes[run[0]:at]), "".join(nodes[at + 1:run[-1] + 1])
                for origin in member[at]:
                    paths[origin].append(beside)
        member = [[origin for at in run for origin in member[at]] for run in runs]
        nodes = [sha(*nodes[run[0]:run[-1] + 1]) for run in runs]
    return nodes[0], paths


def expected(rows) -> dict:
    groups = {}
    for doc_id, lang, text in rows:
        groups.setdefault(lang, []).append((doc_id, leaf((doc_id, lang, text))))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: climb([digest for _, digest in sorted(groups[lang])]) for lang in order}
    root, upper = climb([built[lang][0] for lang in order])
    found = {}
    for lang, above in zip(order, upper):
        for (doc_id, digest), path in zip(sorted(groups[lang]), built[lang][1]):
            found.setdefault((doc_id, digest), []).append((built[lang][0], root, sha(*[a + b for a, b in path + above])))
    return found


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1}, {None: 64, "de": 65, "": 8, "é": 2, "z": 130, "en": 7},
                                   {f"l{at}": 1 + at % 3 for at in range(12)}])
def test_roots_and_proofs(spark, sizes):
    draw = random.Random(1)
    ids = draw.sample(range(10**12), sum(sizes.values()))
    rows = [(ids.pop(), lang, draw.choice([None, "", "Text", "ü" * 3, "A" * 50_000])) for lang, size in sizes.items() for _ in range(size)]
    rows += [rows[0]]  # a repeated row is a leaf of its own
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3).withColumn("path", F.lit("clash"))
    records = documents.select("doc_id", "lang", merkle.record_digest("doc_id", "lang", "text").alias("leaf"),
                               merkle.record_digest("doc_id", "lang", F.lower("text")).alias("found"))
    proved = merkle.prove(records, "lang", ["doc_id"], "leaf").select(
        "*", merkle.proof_digest().alias("proof"), merkle.folded_root("leaf").alias("folded"), merkle.folded_root("found").alias("altered"))
    got = {}
    for row in proved.collect():
        got.setdefault((row["doc_id"], row["leaf"]), []).append((row["subroot"], row["root"], row["proof"]))
        assert row["folded"] == row["root"]
        assert (row["altered"] == row["root"]) == (row["found"] == row["leaf"])
    assert {key: sorted(found) for key, found in got.items()} == {key: sorted(found) for key, found in expected(rows).items()}


def test_no_records(spark):
    records = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert merkle.prove(records, "lang", ["doc_id"], "leaf").collect() == []
