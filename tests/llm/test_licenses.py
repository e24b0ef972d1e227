"""Licence scans against a plain search. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

from depotflow.llm import license_scan
from depotflow.llm.licenses import NOTICES, PHRASES, TEXTS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def plain_search(text: str | None) -> tuple:
    found, wanted = words(text), [(label, phrase.split(), base) for base, rows in ((True, PHRASES), (False, NOTICES)) for label, phrase in rows]
    places = [(at, label, base) for label, phrase, base in wanted for at in range(len(found)) if found[at:at + len(phrase)] == phrase]
    starts = [at for at, _, base in places if base]
    return (len(found), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label, base in places if base})), {label for _, label, _ in places})


def test_phrases_and_notices_as_a_plain_search_finds_them(spark):
    draw = random.Random(4)
    pieces = ["MIT", "mit", "License", "LICENSE,", "(Apache)", "general", "Public", "gnu", "cc", "BY-NC", "bsd", "és", "İ", "\n", "_", "under the"]
    texts = [" ".join(draw.choices(pieces, k=draw.randint(0, 60))) for _ in range(150)]
    texts += [None, "", " ", "mit", "mit license " * 3000, "word " * 40_000 + "Apache-License", "mit\x00license", texts[0], texts[0]]
    rows = [(at, text, "clash", at) for at, text in enumerate(texts)] + [(None, "MIT License", None, None), (0, texts[0], "clash", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, label string, row long").repartition(5)
    got = [(row["document"]["doc_id"], row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"],
            set(filter(None, row["labels"].split(",")))) for row in license_scan.scan_licenses(documents).collect()]
    assert sorted(got, key=repr) == sorted([(row[0], *plain_search(row[1])) for row in rows], key=repr)
    assert license_scan.scan_licenses(documents.limit(0)).collect() == []


def test_licence_texts_with_changed_words(spark):
    draw, rows = random.Random(9), []
    filler = " ".join(draw.choices(["the", "of", "and", "software", "this", "to", "in", "license"], k=3000))
    for at, (label, text) in enumerate(TEXTS):
        text = text.split()
        changed = [word for place, word in enumerate(text) if place % 17 != 5]  # words left out
        changed.insert(len(changed) // 2, "really")
        rows += [(3 * at, f"{filler} {' '.join(text).upper()} {filler}", {label}, 1.0),
                 (3 * at + 1, f"{filler} {' '.join(changed)} {filler}", {label}, 0.7),
                 (3 * at + 2, f"{filler} {' '.join(text[-len(text) // 3:])} {filler}", set(), 0.0)]
    documents = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    got = {row["document"]["doc_id"]: row for row in license_scan.scan_licenses(documents).collect()}
    for doc_id, text, labels, least in rows:
        assert labels <= set(got[doc_id]["labels"].split(",")), doc_id
        assert least <= got[doc_id]["score"] <= 1
        if not labels:
            assert got[doc_id]["labels"] == ""
    spans = {(row["document"]["doc_id"], row["label"]): (row["first"], row["last"])
             for row in license_scan.license_spans(documents).where("kind = 'text'").collect()}
    size = len(TEXTS[0][1].split())
    assert spans[0, TEXTS[0][0]] == (3000, 3000 + size - 1)
