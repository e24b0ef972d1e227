"""Chunked running totals, gapless ranks and next-row lookups equal a brute-force scan."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from depotflow.functions.prefix import gapless_rank, next_in_order, rank_by_range, running_totals


def test_running_totals_across_chunks_with_a_hot_key(spark):
    rng = random.Random(7)
    # One key holds most rows, so it spans many chunks of 10 seq values.
    rows = [(("hot" if rng.random() < 0.7 else f"k{rng.randint(0, 5)}"), seq, rng.randint(-3, 9))
            for seq in rng.sample(range(1, 5000), 800)]
    df = spark.createDataFrame(rows, "key string, seq long, v long")
    got = running_totals(df, ["key"], "seq", {"total": F.col("v"), "count": F.lit(1)}, chunk=10).collect()
    want = {}
    for key in {r[0] for r in rows}:
        acc = n = 0
        for _, seq, v in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            acc += v
            n += 1
            want[(key, seq)] = (acc, n)
    assert {(r["key"], r["seq"]): (r["total"], r["count"]) for r in got} == want


def test_gapless_rank_without_keys(spark):
    seqs = random.Random(3).sample(range(0, 100000), 500)
    df = spark.createDataFrame([(s,) for s in seqs], "seq long")
    got = {r["seq"]: r["r"] for r in gapless_rank(df, "seq", "r", chunk=97).collect()}
    assert got == {s: i for i, s in enumerate(sorted(seqs), 1)}


def test_next_in_order_across_time_ranges(spark):
    rng = random.Random(11)
    base = dt.datetime(2026, 1, 1)
    rows = [(rng.choice(["u1", "u1", "u1", "u2"]), base + dt.timedelta(hours=rng.randint(0, 400)), seq)
            for seq in range(300)]
    df = spark.createDataFrame(rows, "user string, at timestamp_ntz, seq long")
    got = {r["seq"]: r["next_at"] for r in
           next_in_order(df, ["user"], "at", "seq", "at", "next_at", chunk_seconds=3600 * 7).collect()}
    want = {}
    for user in ("u1", "u2"):
        ordered = sorted((r for r in rows if r[0] == user), key=lambda r: (r[1], r[2]))
        for a, b in zip(ordered, ordered[1:] + [None]):
            want[a[2]] = b[1] if b else None
    assert got == want


def test_rank_by_range_with_any_order_a_hot_key_and_nulls(spark):
    rng = random.Random(23)
    rows = [(None if at % 9 == 0 else "hot" if rng.random() < 0.6 else f"k{rng.randint(0, 3)}",
             rng.choice([None, rng.random() * 10 ** rng.randint(-9, 300)]), at) for at in range(700)]
    df = spark.createDataFrame(rows, "key string, value double, id long").repartition(7)
    got = {r["id"]: (r["r"], r["n"]) for r in rank_by_range(df, ["value", "id"], "r", ["key"], total="n").collect()}
    want = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        want |= {r[2]: (at, len(ordered)) for at, r in enumerate(ordered, 1)}
    assert got == want
    whole = [r["id"] for r in rank_by_range(df, ["id"], "r").orderBy("r").collect()]
    assert whole == list(range(700))
    assert rank_by_range(df.limit(0), ["id"], "r").count() == 0
