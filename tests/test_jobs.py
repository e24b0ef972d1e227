"""Jobs publish complete results, re-runs replace rather than duplicate, loads check schemas."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from depotflow.operators import  reference_sql
from depotflow.plans import jobs
from depotflow.sources.tables import SchemaMismatch
from tests.compare import assert_same_rows, duckdb_over


def test_ingest_report_matches_sql(spark, odd, sf001):
    for location in (odd, sf001):
        assert_same_rows(jobs.ingest_domain_tables(spark, location), duckdb_over(location),
                         reference_sql("ingest_domain_tables"))


def test_schema_mismatch_fails_the_load(spark, odd, workdir):
    bad = os.path.join(workdir, "tables")
    os.makedirs(bad)
    for name in os.listdir(odd):
        shutil.copy(os.path.join(odd, name), bad)
    users = spark.read.parquet(os.path.join(odd, "users.parquet")).withColumn("is_active", F.lit("yes"))
    users.write.parquet(os.path.join(workdir, "users_bad"))
    os.remove(os.path.join(bad, "users.parquet"))
    part = [f for f in os.listdir(os.path.join(workdir, "users_bad")) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(workdir, "users_bad", part), os.path.join(bad, "users.parquet"))
    with pytest.raises(SchemaMismatch):
        jobs.ingest_domain_tables(spark, bad)


def test_bucketed_order_tables_join_without_shuffle(spark, sf001, workdir):
    import uuid

    from depotflow.operators import reports

    names = jobs.publish_bucketed_order_tables(spark, sf001, workdir, prefix=f"t{uuid.uuid4().hex[:8]}")
    t = jobs.catalog_tables(spark, sf001, names)
    df = reports.pending_items_summary_from(t)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(order_id" not in plan
    want = reports.pending_items_summary(spark, sf001)
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, want.collect()))


def test_stock_ledger_rerun_adds_nothing(spark, odd, workdir):
    counts = []
    for _ in range(2):
        accepted = jobs.stock_ledger_job(spark, odd, workdir).count()
        counts.append([spark.read.parquet(os.path.join(workdir, name)).count() for name in ("stock_ledger", "stock_ledger_quarantine")])
    assert counts[0] == counts[1] and counts[0][0] == accepted
