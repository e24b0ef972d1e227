"""Results that follow from other tables, row by row, compared with plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from depotflow.operators import audit, documents, lifecycle, orders
from depotflow.sources.tables import load_tables


def rows(df) -> list[str]:
    return sorted(map(repr, df.collect()))


def test_search_finds_what_all_filters_match(spark, sf001):
    log = audit.audit_log_build(spark, sf001).collect()
    user = next(r["user_mobile"] for r in log if r["user_mobile"] and "/orders" in r["endpoint"] and r["created_date"].month == 3)
    march = (dt.date(2026, 3, 1), dt.date(2026, 3, 31))
    for chosen in ("", user):
        want = {r["log_id"] for r in log if "orders" in r["endpoint"].lower() and march[0] <= r["created_date"] <= march[1]
                and (not chosen or r["user_mobile"] == chosen)}
        found = [r["log_id"] for r in audit.search_audit_log(spark, sf001, user=chosen).collect()]
        assert len(found) == len(set(found)) and set(found) == want


def test_failures_are_counted_by_what_failed(spark, odd):
    want = {}
    for r in audit.audit_log_build(spark, odd).collect():
        if r["response_status"] >= 400:
            want.setdefault((r["method"], r["endpoint"], r["response_status"], r["status_message"] or ""), []).append((r["created_at"], r["user_mobile"]))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in audit.audit_failure_digest(spark, odd).collect()}
    assert want and found == {key: (len(calls), len({user for _, user in calls} - {None}), min(at for at, _ in calls), max(at for at, _ in calls))
                              for key, calls in want.items()}


def test_shipments_are_listed_per_order_oldest_first(spark, odd):
    want = {}
    for r in sorted(lifecycle.fulfillment_records(spark, odd).collect(), key=lambda r: (r["created_at"], r["seq"])):
        want.setdefault(r["order_id"], []).append((r["seq"], r["fulfillment_type"], r["note"], r["items"]))
    found = {r["order_id"]: [(s["fulfillment_id"], s["fulfillment_type"], s["note"], s["items"]) for s in r["history"]]
             for r in lifecycle.fulfillment_history(spark, odd).collect()}
    assert want and found == want


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_managers_of_the_customers_godown_are_told_of_new_orders(spark, folder, request):
    location = request.getfixturevalue(folder)
    t = load_tables(spark, location)
    managers = {r["mobile_number"] for r in t.users.collect() if r["user_type"] == "warehouse-manager"}
    serving = {(r["godown_id"], r["mobile_number"]) for r in t.user_godowns.collect() if r["mobile_number"] in managers}
    devices = {r["mobile_number"]: r["device_token"] for r in audit.device_registry(spark, location).collect()}
    godowns = {r["customer_id"]: r["godown_id"] for r in t.customers.collect()}
    want = sorted((order["seq"], order["order_number"], mobile, devices[mobile]) for order in lifecycle.order_intake(spark, location).collect()
                  for godown, mobile in serving if godown == godowns[order["customer_id"]] and mobile in devices)
    messages = lifecycle.order_notification_outbox(spark, location).collect()
    assert sorted((r["seq"], r["order_number"], r["mobile_number"], r["device_token"]) for r in messages) == want
    assert all(r["order_number"] in r["body"] for r in messages)


def test_exported_documents_hold_the_order_detail(spark, odd, workdir):
    detail = orders.order_detail(spark, odd)
    want = {r[0]: json.loads(r[1]) for r in detail.select("order_id", F.to_json(F.struct("*"))).collect()}
    assert {r["order_id"]: json.loads(r["document"]) for r in documents.export_order_documents(spark, odd, f"{workdir}/orders").collect()} == want
    assert {row["order_id"] for row in map(json.loads, (r[0] for r in spark.read.text(f"{workdir}/orders").collect()))} == set(want)
