"""Stock ledger, counts, expected stock, unit locations and variance against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from depotflow.operators import inventory, reference_sql
from depotflow.sources.tables import load_tables
from tests.compare import assert_same_rows, duckdb_over

QUERIES = ["stock_ledger_ingest", "stock_movement_counts", "expected_stock",
           "barcode_current_location", "stock_variance"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_inventory_matches_sql(spark, request, name, folder):
    location = request.getfixturevalue(folder)
    df = getattr(inventory, name)(spark, location)
    assert_same_rows(df, duckdb_over(location), reference_sql(name))


def test_ledger_accepts_plus_rejects_equal_input(spark, odd):
    t = load_tables(spark, odd)
    accepted = inventory.stock_ledger_ingest_from(t).count()
    rejected = inventory.stock_ledger_rejects_from(t).count()
    assert accepted + rejected == t.stock_movement.count()
    assert rejected > 0


def test_variance_snapshot_keeps_greatest_godown_and_is_idempotent(spark, odd):
    t = load_tables(spark, odd)
    first = inventory.upsert_stock_variance_from(t)
    again = inventory.upsert_stock_variance_from(t, existing=first)
    assert sorted(first.collect()) == sorted(again.collect())
    submissions = inventory.stock_variance_from(t)
    expect = submissions.groupBy("product_code").agg(F.max("godown_id").alias("g"))
    joined = first.join(expect, "product_code")
    assert joined.filter(F.col("g") != F.col("source_godown")).count() == 0
    assert first.count() == expect.count()
