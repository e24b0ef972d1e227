"""Intake of master data requests and publishing of the order timeline, compared with plain-Python versions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from depotflow.operators import lifecycle, orders
from depotflow.plans.master_data import create_users, master_data_intake
from depotflow.plans.timeline import order_timeline_publish
from depotflow.sources.tables import load_tables


def expected_outcomes(t) -> dict[int, tuple]:
    """request_id -> (reason, rows added), judged one request at a time."""
    roles = {user["mobile_number"]: user["user_type"] for user in t.users.collect()}
    taken, found = set(roles), {}
    for r in sorted({r["request_id"]: r for r in t.requests.collect()}.values(), key=lambda r: r["request_id"]):
        kind, role, reason, added = r["request_type"], roles.get(r["actor_mobile"]), None, 1
        if kind not in ("customer", "region", "user"):
            continue
        agents = [agent for agent in r["sales_agents"] or [] if agent is not None]
        if role is None:
            reason = "actor"
        elif kind != "customer" and role != "Administrator":
            reason = "role"
        elif kind == "customer":
            added = 1 + (len(agents) if role == "Administrator" else 1)
            reason = "agents" if added == 1 else None
        elif kind == "user":
            reason = "mobile" if r["mobile_number"] is None else "exists" if r["mobile_number"] in taken else None
            if reason is None:
                taken.add(r["mobile_number"])
        found[r["request_id"]] = (reason, 0 if reason else added)
    return found


def test_user_requests_each_get_an_outcome(spark, sf001):
    t = load_tables(spark, sf001)
    asked = {r["request_id"] for r in t.requests.filter("request_type = 'user'").collect()}
    assert {r["request_id"] for r in create_users(spark, sf001).collect()} == asked


def test_timeline_holds_stored_and_new_entries_once(spark, odd, workdir):
    first = order_timeline_publish(spark, odd, workdir).collect()
    again = order_timeline_publish(spark, odd, workdir).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    events = {r["seq"]: r for r in lifecycle.derive_timeline_events(spark, odd).collect()}
    new = {r["source_id"]: r for r in first if r["source"] == "command"}
    assert new.keys() == events.keys()
    assert all(new[seq][name] == events[seq][name] for seq in new for name in ("order_id", "action_type", "note", "created_at"))
    images = {}
    for r in sorted(lifecycle.ingest_attachments(spark, odd).collect(), key=lambda r: (r["seq"], r["position"])):
        images.setdefault(r["seq"], []).append("https://files.example.test/" + r["image_url"])
    assert {seq: r["image_urls"] for seq, r in new.items() if r["image_urls"]} == images
    stored = spark.read.parquet(f"{odd}/order_timeline.parquet").count()
    assert len(first) == stored + len(events)
    assert all(r["order_number"] for r in new.values())
    assert len({r["timeline_id"] for r in new.values()} - {r["timeline_id"] for r in first if r["source"] == "stored"}) == len(new)


def test_entries_stored_after_the_first_run_are_published_too(spark, odd, workdir):
    os.makedirs(f"{workdir}/tables")
    for name in os.listdir(odd):
        if name != "order_timeline.parquet":
            os.symlink(f"{odd}/{name}", f"{workdir}/tables/{name}")
    stored = spark.read.parquet(f"{odd}/order_timeline.parquet")
    middle = stored.approxQuantile("timeline_id", [0.5], 0)[0]
    runs = []
    for rows in (stored.filter(F.col("timeline_id") <= middle), stored):
        path = f"{workdir}/tables/order_timeline.parquet"
        if os.path.exists(path):
            os.rename(path, f"{workdir}/earlier")
        rows.write.parquet(path)
        runs.append({(r["source"], r["source_id"]): r["timeline_id"] for r in order_timeline_publish(spark, f"{workdir}/tables", f"{workdir}/out").collect()})
    assert runs[0].items() <= runs[1].items()
    assert {at for source, at in runs[1] if source == "stored"} == {r[0] for r in stored.select("timeline_id").collect()}
    assert len(set(runs[1].values())) == len(runs[1])


def test_a_sales_agent_sees_themself_as_the_agent(spark, sf001):
    t = load_tables(spark, sf001)
    booked = t.customer_sales_agents.join(t.order_headers, "customer_id", "left_semi").selectExpr(
        "sales_agent_mobile AS mobile_number")
    viewer = t.users.filter("user_type = 'sales-agent'").join(booked, "mobile_number").orderBy(F.desc("mobile_number")).first()
    shown = orders.order_header_from(t, viewer["mobile_number"]).select("sales_agent_name").distinct().collect()
    assert [r[0] for r in shown] == [viewer["user_name"]]
