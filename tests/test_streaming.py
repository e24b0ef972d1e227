"""Each stream equals its batch twin after several micro-batches, a repeated delivery and a restart."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq

from depotflow.operators.audit import audit_log_build
from depotflow.operators.inventory import expected_stock
from depotflow.operators.lifecycle import (
    derive_timeline_events, ingest_attachments, order_command_outcomes, order_command_replay, order_intake, order_items_replay,
)
from depotflow.sources.schemas import DOMAIN_TABLES
from depotflow.sources.tables import load_tables
from depotflow.streaming.audit_stream import audit_log_stream, read_audit_log, start_audit_log_stream
from depotflow.streaming.stock_stream import read_stock_balance, start_stock_balance_stream, stock_balance_stream
from tests.test_cases import T0, frame, order, product


def split_table(source: str, folder: str, key: str, parts: int, redeliver: bool) -> list[str]:
    """Write ``source`` as ``parts`` files in key order; the last also repeats rows of the first."""
    table = pq.read_table(source).sort_by(key)
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    if redeliver:
        import pyarrow as pa
        chunks[-1] = pa.concat_tables([chunks[-1], chunks[0].slice(0, 5)])
    os.makedirs(folder, exist_ok=True)
    files = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        files.append(path)
    return files


def stage(files: list[str], folder: str, upto: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for path in files[:upto]:
        target = os.path.join(folder, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


def same_rows(a, b) -> bool:
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def run_in_two_legs(start, files, work):
    """Run a stream over the first files, stop, add the rest, and restart from the checkpoint."""
    incoming = os.path.join(work, "incoming")
    half = len(files) // 2
    stage(files, incoming, half)
    start(incoming, os.path.join(work, "checkpoint")).awaitTermination()
    stage(files, incoming, len(files))
    start(incoming, os.path.join(work, "checkpoint")).awaitTermination()


def stored_in_parts(spark, folder: str, **rows) -> str:
    """A folder of tables that are folders of files themselves; tables not given are empty."""
    for name in DOMAIN_TABLES:
        frame(spark, name, rows.get(name, [])).repartition(2).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_audit_stream_reads_a_table_in_parts(spark, workdir):
    # Calls made up for the test.
    calls = [dict(seq=seq, captured_at=T0, method="POST", url="/orders", body="{}", response_status=200, response_body="{}") for seq in (1, 2, 3)]
    stored = stored_in_parts(spark, f"{workdir}/tables", http_exchanges=calls)
    got = audit_log_stream(spark, stored)
    assert got.count() == 3 and same_rows(got, audit_log_build(spark, stored))


def test_stock_stream_reads_a_table_in_parts(spark, workdir):
    scans = [dict(record_id=at, batch_id="B", godown_id="G", product_code="P", barcode_id=f"U{at}", movement_type="inward", datetime_timestamp=T0)
             for at in (1, 2, 3)]
    stored = stored_in_parts(spark, f"{workdir}/tables", products=[product("P")], stock_movement=scans)
    assert [r["product_count"] for r in stock_balance_stream(spark, stored).collect()] == [3]


def test_stock_stream_equals_batch(spark, odd, workdir):
    files = split_table(f"{odd}/stock_movement.parquet", f"{workdir}/split", "record_id", 4, False)
    out = f"{workdir}/out"
    run_in_two_legs(lambda inc, ck: start_stock_balance_stream(spark, inc, out, ck, files_per_batch=1),
                    files, workdir)
    assert same_rows(read_stock_balance(spark, odd, out), expected_stock(spark, odd))


def test_audit_stream_equals_batch(spark, odd, workdir):
    files = split_table(f"{odd}/http_exchanges.parquet", f"{workdir}/split", "seq", 4, True)
    sink = f"{workdir}/log"
    run_in_two_legs(lambda inc, ck: start_audit_log_stream(spark, inc, sink, ck, files_per_batch=1),
                    files, workdir)
    got = read_audit_log(spark, sink, load_tables(spark, odd).users)
    want = audit_log_build(spark, odd)
    assert got.columns == want.columns
    assert same_rows(got, want)
