"""The bulk order lifecycle against the sequential model, on generated and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from depotflow.operators import lifecycle
from depotflow.sources.tables import load_tables
from tests import lifecycle_model


def rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request, spark):
    location = request.getfixturevalue(request.param)
    t = load_tables(spark, location)
    model = lifecycle_model.run(
        rows(t.order_commands), rows(t.order_headers), rows(t.order_items), rows(t.users),
        {r["customer_id"] for r in rows(t.customers)}, rows(t.products))
    return location, t, model


def test_outcomes(spark, case):
    location, t, (outcomes, *_rest) = case
    got = {r["seq"]: (r["kind"], r["order_id"], r["accepted"], r["reason"])
           for r in lifecycle.order_command_outcomes(spark, location).collect()}
    assert set(got) == set(outcomes)
    bad = [(s, got[s], outcomes[s]) for s in outcomes if got[s] != outcomes[s]]
    assert not bad, bad[:10]
    reasons = {v[3] for v in outcomes.values()}
    assert {None, "role", "state"} <= reasons


def test_intake(spark, case):
    location, t, (outcomes, *_rest) = case
    got = {r["seq"]: r for r in lifecycle.order_command_intake(spark, location).collect()}
    assert set(got) == set(outcomes)
    for seq, r in got.items():
        model_reason = outcomes[seq][3]
        if model_reason in ("kind", "missing"):
            assert r["reason"] == model_reason and not r["valid"]
        else:
            assert r["reason"] is None and r["valid"]


def test_replay_orders_and_lines(spark, case):
    location, t, (_, orders, lines, *_rest) = case
    got = {r["order_id"]: r.asDict() for r in lifecycle.order_command_replay(spark, location).collect()}
    assert set(got) == set(orders)
    for oid, o in orders.items():
        want = {c: o[c] for c in lifecycle.REPLAY_COLUMNS}
        assert got[oid] == want, oid
    got_lines = {r["order_item_id"]: r["fulfilled"] for r in lifecycle.order_items_replay(spark, location).collect()}
    assert got_lines == {line["order_item_id"]: line["fulfilled"] for line in lines}


def test_new_orders(spark, case):
    location, t, (_, _, _, new, *_rest) = case
    got = {r["seq"]: r for r in lifecycle.order_intake(spark, location).collect()}
    assert set(got) == set(new)
    for seq, n in new.items():
        g = got[seq]
        for c in ("order_id", "order_number", "customer_id", "total_items", "total_quantity",
                  "sales_agent_mobile", "created_at"):
            assert g[c] == n[c], (seq, c)
        assert g["total_amount"] == n["total_amount"]
        assert g["order_status"] == "Pending" and g["invoice_status"] == "Not Flagged"


def test_timeline_and_shipments(spark, case):
    location, t, (_, _, _, _, events, shipments) = case
    got = sorted(tuple(r) for r in lifecycle.derive_timeline_events(spark, location).collect())
    assert got == sorted(events)
    recs = {r["seq"]: r["fulfillment_type"] for r in lifecycle.fulfillment_records(spark, location).collect()}
    assert recs == shipments


def test_single_kind_appliers_agree_with_model_on_their_kind(spark, case):
    location, t, _ = case
    for kind, fn in [("decide", lifecycle.decide_orders), ("complete", lifecycle.complete_orders),
                     ("invoice", lifecycle.toggle_invoice_status), ("fulfil", lifecycle.apply_partial_fulfillment),
                     ("note", lifecycle.add_order_notes)]:
        only = t.order_commands.filter(F.col("kind") == kind)
        outcomes, orders, *_ = lifecycle_model.run(
            rows(only), rows(t.order_headers), rows(t.order_items), rows(t.users),
            {r["customer_id"] for r in rows(t.customers)}, rows(t.products))
        accepted = {s for s, v in outcomes.items() if v[2]}
        result = fn(spark, location)
        if kind in ("decide", "complete"):
            key = "decided_seq" if kind == "decide" else "completed_seq"
            assert {r[key] for r in result.collect()} == accepted
        elif kind == "note":
            assert {r["seq"] for r in result.collect()} == accepted
        else:
            touched = {outcomes[s][1] for s in accepted}
            got = {r["order_id"]: r for r in result.collect()}
            assert set(got) == touched
            for oid in touched:
                field = "invoice_status" if kind == "invoice" else "total_fulfilled"
                assert got[oid][field] == orders[oid][field], (kind, oid)


def test_price_order_lines(spark, case):
    location, t, _ = case
    prices = {r["product_code"]: r["price_per_unit"] for r in rows(t.products)}
    want = {}
    for c in rows(t.order_commands.filter((F.col("kind") == "create") & F.col("items").isNotNull())):
        if all(i["product_code"] in prices for i in c["items"]):
            for n, i in enumerate(c["items"], 1):
                want[(c["seq"], n)] = (i["product_code"], i["quantity"], prices[i["product_code"]] * i["quantity"])
    got = {(r["seq"], r["line_no"]): (r["product_code"], r["quantity"], r["total_price"])
           for r in lifecycle.price_order_lines(spark, location).collect()}
    assert got == want


def test_orders_whose_commands_span_many_seq_chunks(spark, odd):
    # Stretch seq so that every order's commands fall into different chunks of
    # the running totals; the outcome must not change.
    t = load_tables(spark, odd)
    stretched = t.order_commands.withColumn("seq", F.col("seq") * 3_000_001)
    t2 = t.with_frames(order_commands=stretched)
    model_outcomes, model_orders, *_ = lifecycle_model.run(
        rows(stretched), rows(t.order_headers), rows(t.order_items), rows(t.users),
        {r["customer_id"] for r in rows(t.customers)}, rows(t.products))
    got = {r["seq"]: (r["kind"], r["order_id"], r["accepted"], r["reason"])
           for r in lifecycle.order_command_outcomes_from(t2).collect()}
    assert got == model_outcomes
    final = {r["order_id"]: r["total_fulfilled"] for r in lifecycle.order_command_replay_from(t2).collect()}
    assert final == {oid: o["total_fulfilled"] for oid, o in model_orders.items()}
