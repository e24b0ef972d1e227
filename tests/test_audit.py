"""Audit log jobs against a plain-Python model of the same rules."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from depotflow.operators import audit
from depotflow.sources.tables import load_tables
from tests import audit_model


@pytest.fixture(scope="module", params=["sf001", "odd"])
def calls(request, spark):
    location = request.getfixturevalue(request.param)
    rows = {}
    for r in load_tables(spark, location).http_exchanges.collect():
        rows.setdefault(r["seq"], r.asDict())
    return location, rows


def test_request_bodies(spark, calls):
    location, rows = calls
    got = {r["seq"]: r["request_body"] for r in audit.normalize_request_bodies(spark, location).collect()}
    assert set(got) == set(rows)
    for seq, row in rows.items():
        assert json.loads(got[seq]) == json.loads(audit_model.request_body(row)), seq


def test_status_messages(spark, calls):
    location, rows = calls
    got = {r["seq"]: r["status_message"] for r in audit.extract_status_message(spark, location).collect()}
    assert set(got) == set(rows)
    bad = [(s, got[s], audit_model.status_message(r)) for s, r in rows.items()
           if got[s] != audit_model.status_message(r)]
    assert not bad, bad[:5]


def test_geo(spark, calls):
    location, rows = calls
    got = {r["seq"]: (r["latitude"], r["longitude"]) for r in audit.extract_request_geo(spark, location).collect()}
    bad = [(s, got[s], audit_model.geo(r)) for s, r in rows.items() if got[s] != audit_model.geo(r)]
    assert not bad, bad[:5]


def test_sessions(spark, calls):
    location, rows = calls
    want = audit_model.sessions(rows.values())
    got = {r["session_id"]: (r["mobile_number"], r["valid_from"], r["valid_to"], r["status"])
           for r in audit.session_state(spark, location).collect()}
    assert set(got) == set(want)
    for sid, (mobile, start, end) in want.items():
        assert got[sid] == (mobile, start, end, "valid" if end is None else "invalid"), sid
    valid = [g for g in got.values() if g[3] == "valid"]
    assert len(valid) == len({g[0] for g in valid})


def test_attribution(spark, calls):
    location, rows = calls
    sessions = audit_model.sessions(rows.values())
    users = {u["mobile_number"]: u for u in load_tables(spark, location).users.collect()}
    got = {r["seq"]: r["user_mobile"] for r in audit.attribute_requests(spark, location).collect()}
    assert set(got) == set(rows)
    for seq, row in rows.items():
        auth = row["authorization"] or ""
        want = None
        if auth.startswith("Bearer "):
            s = sessions.get(auth[len("Bearer "):])
            if s and s[1] <= row["captured_at"] and (s[2] is None or row["captured_at"] <= s[2]) \
                    and s[0] in users:
                want = s[0]
        assert got[seq] == want, seq


def test_audit_log_rows(spark, calls):
    location, rows = calls
    log = audit.audit_log_build(spark, location)
    kept = {s for s, r in rows.items()
            if not audit_model.path(r["url"]).startswith("/uploads/products/")
            and audit_model.path(r["url"]) != "/favicon.ico"}
    got = log.collect()
    assert {r["log_id"] for r in got} == kept
    assert len(got) == len(kept)
    assert log.columns == list(audit.AUDIT_COLUMNS)
    dau = audit.daily_active_users_approx_in(log).collect()
    exact = (log.filter(F.col("user_mobile").isNotNull()).groupBy("created_date", "endpoint")
             .agg(F.countDistinct("user_mobile").alias("n"))).collect()
    exact = {(r["created_date"], r["endpoint"]): r["n"] for r in exact}
    for r in dau:
        n = exact[(r["created_date"], r["endpoint"])]
        assert abs(r["users_approx"] - n) <= 0.1 * n


def test_version_check(spark, calls):
    location, rows = calls
    got = {r["seq"]: r for r in audit.client_version_check(spark, location).collect()}
    for seq, r in got.items():
        v = r["version"].strip()
        try:
            want = float(v) > 1.2 if v.replace(".", "", 1).lstrip("+-").isdigit() else None
        except ValueError:
            want = None
        assert r["is_update_required"] == want, (seq, r["version"])
        assert r["is_sync_required"] is False


GEO = {  # made-up bodies for this test
    '{"latitude": 28.6100, "longitude": 77.2090210000000001}': ("28.6100", "77.2090210000000001"),
    '{"latitude": "28.50", "longitude": null}': ("28.50", None),
    '{"home": {"latitude": 28.610, "longitude": 1}, "latitude": 28.61}': ("28.61", None),
    '{"latitude": 5.0, "note": "\\"latitude\\": 7"}': ("5.0", None),
    '{"latitude": "1 \\ud83d", "x": {"latitude": 2}}': ("1 \\ud83d", None),
    '{"home": {"latitude": 28}}': (None, None),
    "[1]": (None, None),
    '{"latitude": 1, "latitude"': (None, None),
}


def test_coordinates_are_the_bodys_own_and_keep_their_digits(spark):
    calls = spark.createDataFrame([("POST", "/x", "application/json", body, None) for body in GEO],
                                  "method string, url string, content_type string, body string, form map<string,string>")
    found = calls.select("body", *audit.geo_columns()).collect()
    assert {row["body"]: (row["latitude"], row["longitude"]) for row in found} == GEO


UNREADABLE = "Unable to parse response body"
MESSAGES = {  # made-up responses for this test
    '{"message":{"msg":"ok"}}': "ok", '{"message":{"msg":7}}': "7", '{"message":{}}': None, '{"message":{"msg":null},"detail":"no"}': None,
    '{"detail":"no"}': "no", '{"detail":{"a":[1]}}': '{"a":[1]}', '{"detail":null}': "null", '{"message":"x","detail":"no"}': "no",
    '{"message":"x"}': "{'message': 'x'}", "{}": "{}", '[1, "a"]': "[1, 'a']", '["messages", true, null]': "['messages', True, None]",
    '"fine"': "fine", '"' + "x" * 1500 + '"': "x" * 1000,
    "<html>": UNREADABLE, "": UNREADABLE, "5": UNREADABLE, "1.5": UNREADABLE, "true": UNREADABLE, "false": UNREADABLE, "null": UNREADABLE,
    "NaN": UNREADABLE, '["message"]': UNREADABLE, '[1, "detail"]': UNREADABLE, '"a message here"': UNREADABLE, '"details"': UNREADABLE,
    '{"detail":"cut \\ud83d"}': "cut \\ud83d", '{"message":{"msg":"\\ud83d\\ude00"}}': "\U0001f600", '"half \\ude00"': "half \\ude00",
    "[" * 100_000: UNREADABLE,
}


def test_each_kind_of_response_gives_its_message(spark):
    calls = spark.createDataFrame([(body,) for body in MESSAGES], "response_body string")
    found = {row[0]: row[1] for row in calls.select("response_body", audit.status_message_column()).collect()}
    assert found == MESSAGES


BODIES = {  # made-up requests for this test
    '{"a": "cut \\ud83d", "password": "x"}': {"a": "cut \ud83d", "password": "***"}, '"\\ude00"': "\ude00",
    '{"a": NaN}': '{"a": NaN}', "[Infinity]": "[Infinity]", '{"a": 1, "a": 2}': {"a": 2}, '{"password": ': '{"password": ',
    "[1e999]": "[1e999]", "[" * 100_000: "[" * 100_000, '{"a": "\\ud83d\\ude00"}': {"a": "\U0001f600"},
}


def test_damaged_bodies_are_stored(spark):
    calls = spark.createDataFrame([("application/json", body) for body in BODIES], "content_type string, body string")
    found = {row["body"]: json.loads(row["stored"]) for row in calls.select("body", audit.request_body_column().alias("stored")).collect()}
    assert found == BODIES
