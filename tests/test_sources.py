"""Typed request files: malformed and incomplete requests are rejected, never fatal."""

from __future__ import annotations

import os

from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from depotflow.sources.requests import read_json_requests

ORDER_REQUEST = StructType([
    StructField("seq", LongType()), StructField("actor_mobile", StringType()), StructField("customer_id", LongType()),
    StructField("items", ArrayType(StructType([StructField("product_code", StringType()),
                                               StructField("quantity", LongType())]))),
])


def test_json_requests_with_bad_lines(spark, workdir):
    path = os.path.join(workdir, "requests.jsonl")
    # Made-up requests for the test, one cut off mid-line and one with a text quantity.
    with open(path, "w") as f:
        f.write('{"seq": 1, "actor_mobile": "9000000001", "customer_id": 5, "items": [{"product_code": "P1", "quantity": 2}]}\n')
        f.write('{"seq": 2, "actor_mobile": "9000000001", "customer_id": 5, "items": [{"product_code": "P1", "quan\n')
        f.write('{"seq": 3, "actor_mobile": "9000000001", "items": []}\n')
        f.write('{"seq": 4, "actor_mobile": "9000000001", "customer_id": 6, "items": [{"product_code": "P2", "quantity": "two"}]}\n')
    requests, rejects = read_json_requests(spark, path, ORDER_REQUEST, ["seq", "actor_mobile", "customer_id"])
    assert [r["seq"] for r in requests.collect()] == [1]
    reasons = sorted(r["reason"] for r in rejects.collect())
    assert reasons == ["malformed", "malformed", "missing customer_id"]
