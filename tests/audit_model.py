"""A plain-Python model of the audit log rules, applied one call at a time.

It follows the written rules directly (dicts, loops and the json module) so
the Spark jobs can be checked against an independent version.
"""

from __future__ import annotations

import json
from urllib.parse import parse_qsl

MASK = "***"


def _no_json(constant):
    raise ValueError(constant)


def _loads(text, **options):
    try:
        return True, json.loads(text, parse_constant=_no_json, **options)
    except (ValueError, TypeError):
        return False, None


def _mask(v):
    if isinstance(v, dict):
        return {k: (MASK if k == "password" else _mask(x)) for k, x in v.items()}
    if isinstance(v, list):
        return [_mask(x) for x in v]
    return v


def request_body(row) -> str:
    ctype = row["content_type"] or ""
    body = row["body"]
    if "application/json" in ctype:
        ok, v = _loads(body)
        return json.dumps(_mask(v) if ok else body, ensure_ascii=False)
    if "multipart/form-data" in ctype:
        return json.dumps("FILE UPLOAD")
    return json.dumps(body, ensure_ascii=False)


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def status_message(row):
    ok, v = _loads(row["response_body"])
    if not ok:
        return "Unable to parse response body"
    if isinstance(v, dict):
        if isinstance(v.get("message"), dict):
            return _text(v["message"].get("msg"))
        if "detail" in v:
            return v["detail"] if isinstance(v["detail"], str) else json.dumps(v["detail"], separators=(",", ":"), ensure_ascii=False)
        return str(v)[:1000]
    if v is None or isinstance(v, (bool, int, float)):
        return "Unable to parse response body"
    words = ("message", "detail")
    if isinstance(v, str):
        return "Unable to parse response body" if any(word in v for word in words) else v[:1000]
    return "Unable to parse response body" if any(item in words for item in v if isinstance(item, str)) else str(v)[:1000]


def geo(row):
    if row["method"] == "GET":
        query = row["url"].split("?", 1)[1] if "?" in row["url"] else ""
        params = {}
        for k, val in parse_qsl(query, keep_blank_values=True):
            params.setdefault(k, val)
        return params.get("latitude"), params.get("longitude")
    ctype = row["content_type"] or ""
    if "application/json" in ctype:
        ok, v = _loads(row["body"], parse_float=str, parse_int=str)
        if ok and isinstance(v, dict):
            return _text(v.get("latitude")), _text(v.get("longitude"))
    if "multipart/form-data" in ctype:
        form = dict(row["form"] or [])
        return form.get("latitude"), form.get("longitude")
    return None, None


def path(url: str) -> str:
    return url.split("?", 1)[0]


def sessions(rows):
    """session_id -> (mobile, valid_from, valid_to) replaying events in (captured_at, seq) order."""
    events = sorted(rows, key=lambda r: (r["captured_at"], r["seq"]))
    live = {}     # mobile -> session_id currently valid
    out = {}
    for r in events:
        p = path(r["url"])
        if p == "/login/" and r["method"] == "POST" and r["response_status"] == 200:
            ok, v = _loads(r["response_body"])
            try:
                token = v["message"]["data"]["access_token"]
                mobile = v["message"]["data"]["user_data"]["mobile_number"]
            except (TypeError, KeyError):
                continue
            if not isinstance(token, str) or not token.startswith("Bearer "):
                continue
            sid = token[len("Bearer "):]
            if mobile in live:
                old = live[mobile]
                out[old] = (out[old][0], out[old][1], r["captured_at"])
            live[mobile] = sid
            out[sid] = (mobile, r["captured_at"], None)
        elif p == "/logout/" and (r["authorization"] or "").startswith("Bearer "):
            sid = r["authorization"][len("Bearer "):]
            if sid in out and out[sid][2] is None and live.get(out[sid][0]) == sid:
                mobile, start, _ = out[sid]
                out[sid] = (mobile, start, r["captured_at"])
                del live[mobile]
    return out
