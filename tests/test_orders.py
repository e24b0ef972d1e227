"""Order views against their reference SQL, on generated and odd tables."""

from __future__ import annotations

import pytest

from depotflow.operators import orders, reference_sql
from tests.compare import assert_same_rows, duckdb_over

QUERIES = [
    "orders_list_all", "orders_list_by_warehouse", "orders_list_by_agent", "order_header",
    "order_lines", "order_detail", "order_timeline_history", "order_totals_consistency",
    "order_visibility_by_viewer",
]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_order_view_matches_sql(spark, request, name, folder):
    location = request.getfixturevalue(folder)
    df = getattr(orders, name)(spark, location)
    assert_same_rows(df, duckdb_over(location), reference_sql(name), ordered=(name == "orders_list_all"))
