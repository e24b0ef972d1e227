"""Image files uploaded with notes, copied to the paths that the timeline links to.

Spark deals the files out to its tasks, and each task copies its own, piece by
piece, so neither the number nor the size of the files is bound by one
machine's memory. Any file system that pyarrow knows will do: a shared folder,
HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 1 << 22


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, by its scheme if it has one, and the path there. File names may hold any character."""
    return fs.FileSystem.from_uri(quote(path, safe="/:@")) if "://" in path else (fs.LocalFileSystem(), path)


def pieces(system: fs.FileSystem, path: str) -> Iterator[bytes]:
    with system.open_input_stream(path) as data:
        while piece := data.read(PIECE_BYTES):
            yield piece


def copy_file(source: str, target: str) -> None:
    """Copy one file unless it was copied before. A copy gets its name only once it is complete."""
    (system, path), (uploads, uploaded) = located(target), located(source)
    if system.get_file_info(path).type != fs.FileType.NotFound:
        return
    partial = f"{path}.{uuid.uuid4().hex}.partial"
    system.create_dir(path.rpartition("/")[0])
    with system.open_output_stream(partial) as copy:
        for piece in pieces(uploads, uploaded):
            copy.write(piece)
    system.move(partial, path)


def stored_file(target: str) -> tuple[int, str]:
    """The number of bytes of a stored file and their SHA-256, read back from the storage."""
    size, digest = 0, hashlib.sha256()
    for piece in pieces(*located(target)):
        size += len(piece)
        digest.update(piece)
    return size, digest.hexdigest()


def store_files(uploads: DataFrame, folder: str) -> DataFrame:
    """Copy each upload to its ``image_url`` under ``folder`` and say what is stored there afterwards.

    ``uploads`` has ``seq``, ``position``, ``image_url`` and ``source``, the
    path of the uploaded file; one without a source has no file. Gives seq,
    position, image_url, byte_count and sha256 of the stored file. Running it
    again copies nothing. A task that is cut off may leave a file that ends in
    '.partial', which nothing reads.
    """
    folder = folder.rstrip("/")

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for source, url in zip(batch.pop("source"), batch["image_url"]):
                if source is None:
                    found.append((None, None))
                    continue
                copy_file(source, f"{folder}/{url}")
                found.append(stored_file(f"{folder}/{url}"))
            yield batch.assign(byte_count=pd.array([size for size, _ in found], "Int64"), sha256=[digest for _, digest in found])

    # Files are few bytes of table but long work, so they are dealt out by number, not by size.
    tasks = uploads.sparkSession.sparkContext.defaultParallelism * 4
    return uploads.select("seq", "position", "image_url", "source").repartition(tasks, "image_url").mapInPandas(
        store, "seq long, position int, image_url string, byte_count long, sha256 string")
