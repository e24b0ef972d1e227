"""Mined negatives against a comparison of all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from depotflow.llm import hard_negatives


def all_pairs(rows) -> list[tuple]:
    usable = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = [math.floor(256 * x) for x in vector], label
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][0], usable[b][0]))
    found = []
    for anchor in usable:
        if anchor % 10:
            continue
        ranked = sorted((-score(anchor, other), other) for other in usable if other != anchor)
        positives = [(-least, other) for least, other in ranked if usable[other][1] == usable[anchor][1]][:5]
        for best, positive in positives:
            negatives = [(-least, other) for least, other in ranked
                         if usable[other][1] != usable[anchor][1] and 30 * best <= -100 * least <= 90 * best][:10]
            found += [(anchor, positive, rank, other, best, close) for rank, (close, other) in enumerate(negatives, 1)]
    return sorted(found)


@pytest.mark.parametrize("scale", [1.0, 3e6])
def test_negatives_of_odd_rows_and_ties(spark, monkeypatch, scale):
    draw = random.Random(8)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    vector = lambda: [draw.gauss(0.1, 0.3) * (scale if draw.random() < 0.1 else 1) for _ in range(6)]
    common = vector()
    rows = [(at, common if at % 3 == 0 else vector(), draw.randint(0, 3)) for at in range(300)]  # a third are copies
    rows += [(300, None, 1), (310, [None] * 6, 1), (320, [float("nan")] * 6, 1), (330, [float("inf")] + [0.0] * 5, 1),
             (340, vector(), None), (None, vector(), 1), (350, [], 1), (360, [0.5], 2), rows[20]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumns({"id": F.lit("clash"), "rank": F.lit(0)})
    got = hard_negatives.mine(table.repartition(4), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == all_pairs(rows)
    assert hard_negatives.mine(table.limit(0), F.lit(True)).collect() == []


def test_blocks_meet_in_any_partition(spark, monkeypatch):
    draw = random.Random(5)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rows = [(at, [draw.gauss(0.1, 0.3) for _ in range(6)], draw.randint(0, 3)) for at in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # small blocks would share one partition otherwise
    try:
        assert sorted(map(tuple, hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect())) == all_pairs(rows)
    finally:
        spark.conf.set(setting, before)


@pytest.mark.parametrize("largest", [0, 1, 300, 10**6, 10**9])
def test_products_are_exact(largest):
    draw = np.random.default_rng(3)
    anchors, rows = draw.integers(-largest, largest + 1, (5, 16)), draw.integers(-largest // 2, largest + 1, (37, 16))
    exact = [[min(2**63 - 1, max(1 - 2**63, sum(int(a) * int(b) for a, b in zip(anchor, row)))) for row in rows] for anchor in anchors]
    assert hard_negatives.products(anchors, rows).tolist() == exact
