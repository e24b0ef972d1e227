"""Customer, catalogue and slip queries against their reference SQL."""

from __future__ import annotations

import pytest

from depotflow.operators import catalog, customers, documents, reference_sql
from tests.compare import assert_same_rows, duckdb_over

CASES = [
    (customers, "customer_list_all"), (customers, "customer_list_by_agent"),
    (customers, "customer_profile"), (customers, "customer_order_stats"),
    (customers, "customer_order_history"),
    (catalog, "product_catalog"), (catalog, "product_stock_locations"),
    (catalog, "user_godown_list"), (catalog, "user_list"),
    (documents, "order_slip_header"), (documents, "order_slip_lines"),
]


@pytest.mark.parametrize("module,name", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, module, name, folder):
    location = request.getfixturevalue(folder)
    df = getattr(module, name)(spark, location)
    assert_same_rows(df, duckdb_over(location), reference_sql(name))
