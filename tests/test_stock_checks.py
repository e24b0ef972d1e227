"""Stock checks, lead times, references and requested audit rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from depotflow.operators import audit, lead_times, reference_sql, references, stock_checks
from depotflow.sources.tables import load_tables
from tests.compare import assert_same_rows, duckdb_over

CASES = [(stock_checks, "submitted_stock_variance"), (stock_checks, "scan_sequence_breaks"),
         (stock_checks, "backlog_stock_coverage"), (lead_times, "order_lead_times")]


@pytest.mark.parametrize("module,name", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, module, name, folder):
    location = request.getfixturevalue(folder)
    assert assert_same_rows(getattr(module, name)(spark, location), duckdb_over(location), reference_sql(name))


def test_submitting_counts_again_or_in_batches_changes_nothing(spark, odd, workdir):
    t = load_tables(spark, odd)
    whole = {tuple(row) for row in stock_checks.submitted_variance_job(spark, odd, workdir).collect()}
    assert {tuple(row) for row in stock_checks.submitted_variance_job(spark, odd, workdir).collect()} == whole
    middle = t.requests.agg(F.expr("percentile(request_id, 0.5)")).first()[0]
    first = stock_checks.submitted_variance_from(t.with_frames(requests=t.requests.filter(F.col("request_id") <= middle)))
    second = stock_checks.submitted_variance_from(t.with_frames(requests=t.requests.filter(F.col("request_id") > middle)), first)
    assert {tuple(row) for row in second.collect()} == whole


def test_reference_report_counts_the_rows_it_writes(spark, odd, workdir):
    report = references.reference_integrity_job(spark, odd, f"{workdir}/dangling").collect()
    written = {(row["child_table"], row["child_column"]): row["count"] for row in
               spark.read.parquet(f"{workdir}/dangling").groupBy("child_table", "child_column").count().collect()}
    assert len(report) == len(references.REFERENCES) and written
    con = duckdb_over(odd)
    for row, (child, column, parent, key) in zip(report, references.REFERENCES):
        assert written.get((child, column), 0) == row["unknown_rows"]
        kind, key = key.split(".") if "." in key else (None, key)
        keys = f"SELECT {key} FROM {parent} WHERE {key} IS NOT NULL" + (f" AND list_name = '{kind}'" if kind else "")
        unknown = f"{column} IS NOT NULL AND {column} NOT IN ({keys})"
        want = con.execute(f"SELECT count(*), count(*) FILTER ({column} IS NULL), count(*) FILTER ({unknown}), "
                           f"count(DISTINCT {column}) FILTER ({unknown}) FROM {child}").fetchone()
        assert tuple(row)[3:] == want, (child, column)


def test_requested_audit_rows_come_once_and_in_full(spark, odd):
    t = load_tables(spark, odd)
    asked = {row[0] for row in t.requests.filter("request_type = 'log'").select("log_id").collect()}
    want = {tuple(row) for row in audit.audit_log_build(spark, odd).collect() if row["log_id"] in asked}
    got = [tuple(row) for row in audit.audit_log_detail(spark, odd).collect()]
    assert got and len(got) == len(set(got)) and set(got) == want
