"""Uploaded files are stored under their paths, whole and once. The files are made up for the test."""

from __future__ import annotations

import hashlib
import os

from depotflow.operators import attachments


def test_files_are_stored_under_their_paths_once(spark, workdir, monkeypatch):
    os.makedirs(f"{workdir}/uploads")
    contents = {"uploads/timeline/a.jpg": b"one", "uploads/timeline/b.jpg": b"one", "uploads/timeline/c.100% my?file": b"", "uploads/timeline/d.PNG": os.urandom(9_000_000)}
    rows = [(7, 9, "uploads/timeline/none.gif", None)]
    for at, (url, data) in enumerate(contents.items()):
        with open(f"{workdir}/uploads/{at}", "wb") as file:
            file.write(data)
        rows.append((1, at, url, f"{workdir}/uploads/{at}"))
    uploads = spark.createDataFrame(rows, "seq long, position int, image_url string, source string")
    expected = {url: (len(data), hashlib.sha256(data).hexdigest()) for url, data in contents.items()} | {rows[0][2]: (None, None)}
    changed = []
    for folder in (f"{workdir}/stored", f"file://{workdir}/stored/"):
        found = attachments.store_files(uploads, folder).collect()
        assert {row["image_url"]: (row["byte_count"], row["sha256"]) for row in found} == expected
        assert sorted(os.listdir(f"{workdir}/stored/uploads/timeline")) == sorted(os.path.basename(url) for url in contents)
        changed.append({url: os.stat(f"{workdir}/stored/{url}").st_mtime_ns for url in contents})
    assert changed[0] == changed[1]
