"""Hand-worked cases on small tables built by the test, including odd rows."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from depotflow.operators import catalog, customers, documents, inventory, lifecycle, orders, reports
from depotflow.sources.tables import READABLE_TABLES, Tables

T0 = dt.datetime(2026, 5, 1, 10, 0, 0)


def frame(spark, name, rows):
    schema = READABLE_TABLES[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def tables(spark, **rows):
    return Tables.from_frames(spark, **{k: frame(spark, k, v) for k, v in rows.items()})


def order(oid, status, qty=10, cust=1, agent="A1", amount="0.00", invoice="Not Flagged", fulfilled=0, at=T0,
          processed=None, items=1):
    return dict(order_id=oid, order_number=f"SB-{oid}", customer_id=cust, order_status=status,
                invoice_status=invoice, total_items=items, total_quantity=qty, total_fulfilled=fulfilled,
                total_amount=Decimal(amount), sales_agent_mobile=agent, processed_by=processed, created_at=at)


def line(lid, oid, code, qty, done=0, price="1.00"):
    return dict(order_item_id=lid, order_id=oid, product_code=code, quantity=qty, fulfilled=done,
                price_per_unit=Decimal(price), total_price=Decimal(price) * qty)


def product(code, price="1.00", category="C1"):
    return dict(product_code=code, product_name=f"name {code}", product_category=category,
                price_per_unit=Decimal(price), sort_order=1)


USERS = [dict(mobile_number="ADM", user_name="Admin", user_type="Administrator"),
         dict(mobile_number="WM", user_name="Manager", user_type="warehouse-manager"),
         dict(mobile_number="CON", user_name="Contrib", user_type="contributor"),
         dict(mobile_number="A1", user_name="Agent One", user_type="sales-agent"),
         dict(mobile_number="A2", user_name="Agent Two", user_type="sales-agent"),
         dict(mobile_number="X", user_name="Odd", user_type="Sales-Agent")]


def test_pending_items_counts_shipped_units_on_partial_orders(spark):
    t = tables(spark, products=[product("A"), product("B")],
               order_headers=[order(1, "Pending"), order(2, "Accepted"), order(3, "Partial"), order(4, "Completed")],
               order_items=[line(1, 1, "A", 5), line(2, 2, "A", 3), line(3, 3, "A", 10, 4), line(4, 4, "B", 9, 9),
                            line(5, 9, "A", 50), line(6, 1, "GONE", 7)])
    got = [tuple(r) for r in reports.pending_items_summary_from(t).collect()]
    assert got == [("A", "name A", 5, 3, 4)]


def test_agent_performance_counts_rejected_revenue_and_keeps_idle_agents(spark):
    t = tables(spark, users=USERS, customers=[dict(customer_id=1, region_id=7)],
               order_headers=[order(1, "Rejected", amount="50.00", agent="A1")])
    got = {r["mobile_number"]: tuple(r)[2:] for r in reports.sales_agent_performance_from(t).collect()}
    assert got == {"A1": (7, 0, 1, Decimal("50.00")), "A2": (None, 0, 0, Decimal("0.00"))}


def test_aging_counts_whole_hours_and_leaves_accepted_out(spark):
    as_of = "2026-05-03 11:59:00"
    t = tables(spark, customers=[dict(customer_id=1, business_name="Shop")],
               order_headers=[order(1, "Pending", at=T0), order(2, "Accepted", at=T0 - dt.timedelta(days=9))])
    (r,) = reports.customer_aging_from(t, as_of).collect()
    assert (r["open_orders"], r["waiting_hours"], r["waiting_days"]) == (1, 49, "2d 1h")


def test_warehouse_performance_repeats_totals_per_godown(spark):
    t = tables(spark, users=USERS, godowns=[dict(godown_id="G1", godown_name="One"), dict(godown_id="G2", godown_name="Two")],
               user_godowns=[dict(mobile_number="WM", godown_id="G1"), dict(mobile_number="WM", godown_id="G2"),
                             dict(mobile_number="WM", godown_id="G1"), dict(mobile_number="WM", godown_id="G9")],
               order_timeline=[dict(timeline_id=i, order_id=i, action_type="Accepted", action_by_mobile="WM",
                                    created_at=T0) for i in (1, 2, 3)]
               + [dict(timeline_id=9, order_id=1, action_type="Partial", action_by_mobile="WM", created_at=T0)],
               order_headers=[order(1, "Completed"), order(2, "Partial"), order(3, "Accepted")])
    got = sorted((r["godown_id"] or "", r["handled_orders"], r["completed_orders"], r["completion_rate"])
                 for r in reports.warehouse_performance_from(t).collect())
    assert got == [("", 3, 1, Decimal("33.33")), ("G1", 3, 1, Decimal("33.33")), ("G2", 3, 1, Decimal("33.33"))]


def test_manager_list_does_not_repeat_orders_and_header_needs_an_agent(spark):
    t = tables(spark, users=USERS, customers=[dict(customer_id=1, godown_id="G1", business_name="S1"),
                                              dict(customer_id=2, godown_id="G1", business_name="S2")],
               user_godowns=[dict(mobile_number="WM", godown_id="G1")] * 2,
               customer_sales_agents=[dict(customer_id=1, sales_agent_mobile="A2"),
                                      dict(customer_id=1, sales_agent_mobile="A1")],
               order_headers=[order(1, "Pending", cust=1), order(2, "Pending", cust=2)])
    assert sorted(r["order_id"] for r in orders.orders_list_by_warehouse_from(t).collect()) == [1, 2]
    header = orders.order_header_from(t).collect()
    assert [(r["order_id"], r["sales_agent_name"]) for r in header] == [(1, "Agent One")]


def test_slip_truncates_rates_and_rounds_the_total_half_even(spark):
    t = tables(spark, products=[product("A", "617.75")],
               order_headers=[order(1, "Pending", qty=2, amount="1235.50"), order(2, "Pending", amount="1234.50")],
               order_items=[line(1, 1, "A", 2, price="617.75")])
    rows = {(r["order_id"], r["line_no"]): r for r in documents.order_slip_lines_from(t).collect()}
    assert (rows[(1, 1)]["rate"], rows[(1, 1)]["total"]) == ("617", "1235")
    assert rows[(1, 0)]["total"] == "1,236" and rows[(2, 0)]["total"] == "1,234"
    assert rows[(1, 0)]["rate"] == "" and rows[(1, 0)]["product"] == "TOTAL"


def command(seq, kind, actor, oid=None, status=None, items=None, cust=None, notes=None, images=None):
    return dict(seq=seq, ts=T0 + dt.timedelta(minutes=seq), actor_mobile=actor, kind=kind, order_id=oid,
                customer_id=cust, status=status, items=items, notes=notes, image_names=images)


def item(code, qty):
    return dict(product_code=code, quantity=qty)


def lifecycle_tables(spark, headers, lines, commands):
    return tables(spark, users=USERS, customers=[dict(customer_id=1, godown_id="G1")],
                  products=[product("A", "10.50"), product("B", "4.00")],
                  order_headers=headers, order_items=lines, order_commands=commands)


def outcomes(t):
    return {r["seq"]: r["reason"] for r in lifecycle.order_command_outcomes_from(t).collect()}


def test_new_order_numbers_follow_existing_orders(spark):
    existing = [order(i, "Completed") for i in range(1, 8)]
    t = lifecycle_tables(spark, existing, [], [
        command(1, "create", "A1", cust=1, items=[item("A", 2), item("B", 3)]),
        command(2, "create", "A1", cust=1, items=[item("A", 1), item("NOPE", 1)]),
        command(3, "create", "A1", cust=1, items=[item("B", 1)]),
        command(4, "create", "A1", cust=99, items=[]),
        command(5, "create", "A1", cust=1, items=[])])
    assert outcomes(t) == {1: None, 2: "product", 3: None, 4: "order", 5: None}
    new = {r["seq"]: r for r in lifecycle.order_intake_from(t).collect()}
    assert (new[1]["order_number"], new[1]["total_items"], new[1]["total_quantity"], new[1]["total_amount"]) == \
        ("SB-1008", 2, 5, Decimal("33.00"))
    assert new[3]["order_number"] == "SB-1009" and new[5]["order_number"] == "SB-1010"
    assert new[5]["total_amount"] == Decimal("0.00") and new[5]["total_items"] == 0


def test_first_decision_wins(spark):
    t = lifecycle_tables(spark, [order(1, "Pending")], [], [
        command(1, "decide", "A1", oid=1, status="Accepted"),
        command(2, "decide", "WM", oid=1, status="accepted"),
        command(3, "decide", "WM", oid=1, status="Accepted"),
        command(4, "decide", "ADM", oid=1, status="Rejected")])
    assert outcomes(t) == {1: "role", 2: "value", 3: None, 4: "state"}
    (r,) = lifecycle.order_command_replay_from(t).collect()
    assert (r["order_status"], r["processed_by"]) == ("Accepted", "WM")


def test_shipments_complete_on_the_order_total(spark):
    t = lifecycle_tables(spark, [order(1, "Accepted", qty=10)], [line(1, 1, "A", 5), line(2, 1, "B", 5)], [
        command(1, "fulfil", "WM", oid=1, items=[item("A", 3)], notes="first"),
        command(2, "fulfil", "WM", oid=1, items=[item("C", 1)]),
        command(3, "fulfil", "WM", oid=1, items=[item("A", 7)], notes=None),
        command(4, "fulfil", "WM", oid=1, items=[item("B", 1)])])
    assert outcomes(t) == {1: None, 2: "product", 3: None, 4: "state"}
    (r,) = lifecycle.order_command_replay_from(t).collect()
    assert (r["order_status"], r["total_fulfilled"], r["notes"]) == ("Completed", 10, None)
    lines = {r["order_item_id"]: r["fulfilled"] for r in lifecycle.order_items_replay_from(t).collect()}
    assert lines == {1: 10, 2: 0}
    kinds = {r["seq"]: r["fulfillment_type"] for r in lifecycle.fulfillment_records_from(t).collect()}
    assert kinds == {1: "Partial Fulfillment", 3: "Final Completion"}


def test_a_product_on_two_lines_gets_the_whole_quantity_on_each(spark):
    t = lifecycle_tables(spark, [order(1, "Partial", qty=100)], [line(1, 1, "A", 5), line(2, 1, "A", 5)], [
        command(1, "fulfil", "ADM", oid=1, items=[item("A", 2)])])
    lines = {r["order_item_id"]: r["fulfilled"] for r in lifecycle.order_items_replay_from(t).collect()}
    assert lines == {1: 2, 2: 2}
    (r,) = lifecycle.order_command_replay_from(t).collect()
    assert (r["order_status"], r["total_fulfilled"]) == ("Partial", 4)


def test_complete_marks_every_line_shipped(spark):
    t = lifecycle_tables(spark, [order(1, "Partial", qty=10, fulfilled=7)],
                         [line(1, 1, "A", 5, 7), line(2, 1, "B", 5, 0)],
                         [command(1, "complete", "WM", oid=1), command(2, "complete", "WM", oid=1)])
    assert outcomes(t) == {1: None, 2: "state"}
    lines = {r["order_item_id"]: r["fulfilled"] for r in lifecycle.order_items_replay_from(t).collect()}
    assert lines == {1: 5, 2: 5}
    (r,) = lifecycle.order_command_replay_from(t).collect()
    assert (r["order_status"], r["total_fulfilled"]) == ("Completed", 10)
    assert lifecycle.fulfillment_records_from(t).count() == 0


def test_invoice_flips_alternate_and_need_a_contributor(spark):
    t = lifecycle_tables(spark, [order(1, "Completed"), order(2, "Pending", invoice="")], [], [
        command(1, "invoice", "CON", oid=1), command(2, "invoice", "CON", oid=1), command(3, "invoice", "ADM", oid=1),
        command(4, "invoice", "CON", oid=1), command(5, "invoice", "CON", oid=2)])
    assert outcomes(t) == {1: None, 2: None, 3: "role", 4: None, 5: "state"}
    msgs = {r["seq"]: r["message"] for r in lifecycle.derive_timeline_events_from(t).collect()}
    assert msgs == {1: "Order marked as Invoiced", 2: "Order marked as Not Invoiced", 4: "Order marked as Invoiced"}


def test_notes_and_attachments(spark):
    t = lifecycle_tables(spark, [order(1, "Rejected")], [], [
        command(1, "note", "X", oid=1, notes="odd role is fine", images=["a.b.png", "noext"]),
        command(2, "note", "NOBODY", oid=1), command(3, "note", "A1", oid=5)])
    assert outcomes(t) == {1: None, 2: "role", 3: "order"}
    links = sorted((r["position"], r["extension"], r["image_url"].startswith("uploads/timeline/"))
                   for r in lifecycle.ingest_attachments_from(t).collect())
    assert links == [(1, "png", True), (2, "noext", True)]


def test_customer_lists_and_profiles(spark):
    t = tables(spark, users=USERS, godowns=[dict(godown_id="G1", godown_name="One")],
               customers=[dict(customer_id=1, godown_id="G9", is_active=True, business_name="Lonely"),
                          dict(customer_id=2, godown_id="G1", is_active=True, business_name="Busy")],
               customer_sales_agents=[dict(customer_id=2, sales_agent_mobile="A2")],
               order_headers=[order(1, "Pending", cust=2, agent="A1")])
    listed = {r["customer_id"]: r["total_orders"] for r in customers.customer_list_all_from(t).collect()}
    assert listed == {1: 0, 2: 1}
    assert [r["customer_id"] for r in customers.customer_profile_from(t).collect()] == [2]
    mine = [(r["viewer_mobile"], r["customer_id"], r["total_orders"])
            for r in customers.customer_list_by_agent_from(t).collect()]
    assert mine == [("A2", 2, 0)]


def test_outward_only_stock_is_positive_and_lookup_needs_every_key(spark):
    scans = [dict(record_id=i, godown_id="G1", product_code="A", barcode_id=f"B{i}", movement_type=m,
                  datetime_timestamp=T0 + dt.timedelta(minutes=i))
             for i, m in enumerate([" OUTWARD", "outward", "return"])]
    scans.append(dict(record_id=9, godown_id=None, product_code="A", barcode_id="B9", movement_type="inward",
                      datetime_timestamp=T0))
    units = [dict(stock_unit_id=i, barcode_id=f"B{i}", moulder_id="MLD-01", lot_code="L7", series_number=i) for i in range(4)]
    t = tables(spark, products=[product("A")], stock_movement=scans, stock_units=units)
    (r,) = inventory.expected_stock_from(t).collect()
    assert r["product_count"] == 2
    keys = spark.createDataFrame([("A", None, "G1")], "product_code string, moulder_id string, current_godown string")
    assert inventory.stock_lookup_from(t, keys).count() == 0
    keys = spark.createDataFrame([("A", "MLD-01", "G1"), ("A", "MLD-01", "G1")], keys.schema)
    found = inventory.stock_lookup_from(t, keys).orderBy("barcode_id").collect()
    assert [(r["barcode_id"], r["lot_code"], r["series_number"], r["date_of_sell"]) for r in found] == [
        ("B0", "L7", 0, T0.date()), ("B1", "L7", 1, T0.date())]


def test_lists_show_the_names_that_people_gave(spark):
    entry = lambda kind, key, name, **more: dict(list_name=kind, entry_id=key, name=name, is_active=True) | more
    t = tables(spark, products=[dict(product("A"), product_primary_unit="pcs")], master_lists=[
        entry("region", "R1", "North", region_id=1, state="Upland"), entry("region", "R2", "South", region_id=2),
        entry("category", "C9", "Pipes", sort_order=3), entry("unit", "pcs", "Pieces"), entry("unit", "PCS", "Old pieces")])
    assert [r["region_name"] for r in catalog.region_list_from(t).orderBy("region_id").collect()] == ["North - Upland", "South - None"]
    assert [tuple(r) for r in catalog.category_list_from(t).collect()] == [("C9", "Pipes", 3, True)]
    names = t.products.select(F.col("product_primary_unit").alias("unit_name"))
    assert [tuple(r) for r in catalog.unit_lookup_from(t, names).collect()] == [("pcs", "Pieces", True)]


def test_slips_are_printed_in_the_order_of_the_requests(spark, odd, workdir):
    asked = spark.read.parquet(f"{odd}/requests.parquet").filter("request_type = 'slip'").collect()
    known = {r[0] for r in spark.read.parquet(f"{odd}/order_headers.parquet").select("order_id").collect()}
    slips = documents.order_slip_batch(spark, odd)
    found = {}
    for r in slips.orderBy("batch_id", "position").collect():
        found.setdefault(r["batch_id"], []).append((r["position"], r["request_id"], r["order_id"]))
        assert r["slip_text"].startswith("Order #")
    texts = {r["order_id"] for r in documents.order_slip_header(spark, odd).collect()}
    for batch in {r["batch_id"] for r in asked}:
        wanted = sorted((r["request_id"], r["order_id"]) for r in asked if r["batch_id"] == batch and r["order_id"] in known & texts)
        assert [(at, *row) for at, row in enumerate(wanted, 1)] == found.get(batch, [])
    documents.write_slip_documents(slips, f"{workdir}/slips")
    lines = [line for path in sorted(glob.glob(f"{workdir}/slips/part-*")) for line in open(path, encoding="utf-8").read().splitlines()]
    titles = [r["slip_text"].splitlines()[0] for r in slips.orderBy("batch_id", "position").collect()]
    assert [line for line in lines if line.startswith("Order #")] == titles
    assert lines.count(documents.SLIP_END) == len(titles)


@pytest.mark.parametrize("version,expected", [("1.10", False), ("1.3", True), (" 1.3 ", True), ("1.2.1", None),
                                               ("beta", None), ("1.2", False)])
def test_version_check(spark, version, expected):
    from depotflow.operators import audit
    # Made-up captured call for the test.
    calls = [dict(seq=1, captured_at=T0, method="POST", url="/version/check", content_type="application/json",
                  body='{"version": "%s"}' % version, response_status=200, response_body="{}")]
    t = tables(spark, http_exchanges=calls)
    (r,) = audit.client_version_check_from(t).collect()
    assert r["is_update_required"] is expected


def test_order_header_is_scoped_for_sales_roles(spark):
    t = tables(spark, users=USERS, customers=[dict(customer_id=1), dict(customer_id=2)],
               customer_sales_agents=[dict(customer_id=1, sales_agent_mobile="A1"),
                                      dict(customer_id=2, sales_agent_mobile="A2")],
               order_headers=[order(1, "Pending", cust=1), order(2, "Pending", cust=2)])
    ids = lambda viewer: sorted(r["order_id"] for r in orders.order_header_from(t, viewer).collect())
    assert ids(None) == [1, 2] and ids("ADM") == [1, 2] and ids("WM") == [1, 2]
    assert ids("A1") == [1] and ids("A2") == [2]
    assert [r["order_id"] for r in orders.order_detail_from(t, "A1").collect()] == [1]


def test_stock_counts_for_one_godown_and_category(spark):
    scans = [dict(record_id=i, godown_id=g, product_code=p, barcode_id=f"B{i}", movement_type="inward",
                  datetime_timestamp=T0) for i, (g, p) in enumerate([("G1", "A"), ("G2", "A"), ("G1", "B")])]
    t = tables(spark, products=[product("A", category="C1"), product("B", category="C2")], stock_movement=scans)
    got = sorted((r["godown_id"], r["product_code"]) for r in inventory.expected_stock_from(t, "G1").collect())
    assert got == [("G1", "A"), ("G1", "B")]
    got = sorted((r["godown_id"], r["product_code"])
                 for r in inventory.stock_movement_counts_from(t, "G1", "C2").collect())
    assert got == [("G1", "B")]


def test_customer_views_are_scoped_for_non_administrators(spark):
    t = tables(spark, users=USERS, godowns=[dict(godown_id="G1", godown_name="One")],
               customers=[dict(customer_id=1, godown_id="G1"), dict(customer_id=2, godown_id="G1")],
               customer_sales_agents=[dict(customer_id=1, sales_agent_mobile="A1")],
               order_headers=[order(1, "Pending", cust=1, agent="A1", amount="5.00"),
                              order(2, "Pending", cust=1, agent="A2", amount="7.00")])
    assert [r["customer_id"] for r in customers.customer_profile_from(t, "A1").collect()] == [1]
    assert sorted(r["customer_id"] for r in customers.customer_profile_from(t, "ADM").collect()) == [1, 2]
    stats = {r["customer_id"]: (r["total_orders"], r["total_revenue"])
             for r in customers.customer_order_stats_from(t, "A1").collect()}
    assert stats[1] == (1, Decimal("5.00"))
    stats = {r["customer_id"]: r["total_orders"] for r in customers.customer_order_stats_from(t, "ADM").collect()}
    assert stats == {1: 2, 2: 0}
    assert orders.order_header_from(t, "NOBODY").count() == 0


def test_customer_history_for_an_agent_lists_every_order_but_counts_their_own(spark):
    t = tables(spark, users=USERS, godowns=[dict(godown_id="G1", godown_name="One")],
               customers=[dict(customer_id=1, godown_id="G1"), dict(customer_id=2, godown_id="G1")],
               customer_sales_agents=[dict(customer_id=1, sales_agent_mobile="A1")],
               order_headers=[order(1, "Pending", cust=1, agent="A1", amount="5.00", at=T0),
                              order(2, "Pending", cust=1, agent="A2", amount="7.00", at=T0 + dt.timedelta(hours=1))])
    (r,) = customers.customer_order_history_from(t, "A1").collect()
    assert (r["customer_id"], r["total_orders"], r["total_revenue"]) == (1, 1, Decimal("5.00"))
    assert [o["order_id"] for o in r["orders"]] == [2, 1]
    assert [o["total_amount"] for o in r["orders"]] == ["7.00", "5.00"]
    everyone = {x["customer_id"]: x["total_orders"] for x in customers.customer_order_history_from(t).collect()}
    assert everyone == {1: 2, 2: 0}
