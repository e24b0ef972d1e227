"""Reports and dashboards against their reference SQL, on generated and odd tables."""

from __future__ import annotations

import pytest

from depotflow.operators import reference_sql, reports
from tests.compare import assert_same_rows, duckdb_over

QUERIES = [
    "pending_items_summary", "customer_aging", "warehouse_performance",
    "dashboard_admin", "dashboard_sales_agent", "dashboard_warehouse", "dashboard_contributor",
    "master_counts",
]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, name, folder):
    location = request.getfixturevalue(folder)
    df = getattr(reports, name)(spark, location)
    assert_same_rows(df, duckdb_over(location), reference_sql(name), ordered=(name == "customer_aging"))
