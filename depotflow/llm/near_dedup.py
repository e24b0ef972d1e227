"""Near-duplicate detection with MinHash bands and odd sketches.

A document is its set of distinct word shingles; equal sets are one node from
the start. Each node's MinHash samples serve twice. Bands of them bring likely
duplicates into one bucket, and all of them together are folded into an odd
sketch, a bitmap in which every sample flips one bit. The number of bits in
which two sketches differ tells a high similarity precisely, so within a bucket
whole arrays of sketches are compared at once and only a spanning forest of
likely links is written.

The likely links form families. The full shingle sets of each family are then
compared, again keeping a forest of the confirmed links, and these give the
groups of near duplicates. Buckets and families beyond ``BLOCK`` nodes are dealt
out to tasks by pairs of blocks, so no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from depotflow.llm.components import connected_components
from depotflow.llm.hashing import mixed, run_hashes, text_codes, word_bounds, word_hashes
from depotflow.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS = 36
#: Samples in a band; bands of seven miss a pair at 80 % similarity once in five thousand, at 85 % once in a million.
BAND_SAMPLES = 7
SKETCH_BITS = 1024
#: How far below the limit a sketch may put a similarity that is confirmed on full sets: five standard deviations.
MARGIN = 0.13
BLOCK = 2000

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 2**63, BANDS * BAND_SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_FACTORS = _random.integers(1, 2**63, BAND_SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str, length: int) -> np.ndarray:
    """Hashes of the distinct shingles, sorted; a text with fewer words is one shingle, one without words has none."""
    codes = text_codes(text, lower=True)
    words = word_hashes(codes, *word_bounds(codes))
    return np.unique(run_hashes(words, min(length, len(words)))) if len(words) else words


def samples(items: np.ndarray) -> np.ndarray:
    """The smallest value that each hash function gives an item."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for start in range(0, len(items), 512):
        np.minimum(least, (items[start:start + 512, None] * _FACTORS).min(axis=0), out=least)
    return least


def odd_sketch(sample: np.ndarray) -> np.ndarray:
    """A bitmap of the samples; each flips the bit that its value and number pick."""
    bits = mixed(sample + np.arange(len(sample), dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)


def sketch_difference(similarity: float) -> float:
    """In how many bits the sketches of two sets with this similarity differ, as expected."""
    flips = 2 * len(_FACTORS) * (1 - similarity)
    return SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips)


def fingerprints(documents: DataFrame, length: int) -> DataFrame:
    """doc_id, text_key, node, check (together the set's hash), n_shingles, bands and sketch of each text."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                items = shingles(text, length)
                sample = samples(items)
                bands = mixed((sample.reshape(BANDS, BAND_SAMPLES) * _BAND_FACTORS).sum(axis=1)) if len(items) else items
                rows.append((int(items.sum().view(np.int64)), int(mixed(items + np.uint64(1)).sum().view(np.int64)), len(items),
                             bands.view(np.int64), odd_sketch(sample).tobytes()))
            node, check, size, bands, sketch = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(node, pa.int64()), pa.array(check, pa.int64()), pa.array(size, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
                ["doc_id", "text_key", "node", "check", "n_shingles", "bands", "sketch"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text_key", "text").mapInArrow(
        fingerprint, f"doc_id {kind}, text_key long, node long, check long, n_shingles long, bands array<long>, sketch binary")


def _grouped(rows: DataFrame, keys: list[str], size: Column, link: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """Links (a, b) that ``link`` finds within the groups of ``keys``, of ``size`` rows each.

    A group of more than ``BLOCK`` rows is cut into blocks, and every pair of
    blocks becomes a group of its own.
    """
    blocks = F.ceil(size / BLOCK).cast("int")
    rows = rows.withColumn("_blocks", blocks).withColumn("_own", F.pmod(F.xxhash64("node", F.lit(1)), F.col("_blocks")).cast("int"))
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    rows = rows.withColumn("_cell", F.xxhash64(*keys, F.least("_own", "_other"), F.greatest("_own", "_other")))
    rows = rows.drop("_blocks", "_own", "_other", *keys)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(table: pa.Table) -> pa.RecordBatch:
            links = np.array(link(table) or np.empty((0, 2)), np.int64)
            return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

        open_cell, parts = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = batch["_cell"].to_numpy()
            edges = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
            for start, end in zip(edges, edges[1:]):
                if cells[start] != open_cell and parts:
                    yield found(pa.Table.from_batches(parts))
                    parts = []
                open_cell = cells[start]
                parts.append(batch.slice(start, end - start))
        if parts:
            yield found(pa.Table.from_batches(parts))

    return rows.repartition("_cell").sortWithinPartitions("_cell").mapInArrow(linked, "a long, b long")


def spanning_forest(nodes: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever ``near`` connects. ``near`` tells which of the given rows are linked with a row."""
    links, rest = [], np.arange(len(nodes))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            row = queue.pop()
            linked = near(row, rest)
            links += [(int(nodes[row]), int(nodes[other])) for other in rest[linked]]
            queue += rest[linked].tolist()
            rest = rest[~linked]
    return links


def near_duplicates(documents: DataFrame, length: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, text_key, n_shingles, component_id and kept for every document.

    Two documents are linked if their sets share at least ``percent`` % of
    their union. component_id is the smallest doc_id that links reach, and the
    document with that id is kept. Words are lower-cased in A-Z. A null or
    blank text has an empty set and is linked with nothing. Repeated rows are
    reported each. text_key is xxhash64 of the text, null as empty.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    prints = materialize(fingerprints(texts, length), "fingerprints")
    nodes = prints.where("n_shingles > 0").groupBy("node", "check").agg(
        F.min(F.struct("doc_id", "text_key", "bands", "sketch")).alias("first")).select("node", "first.*")
    nodes = materialize(nodes, "nodes")

    limit = sketch_difference(percent / 100 - MARGIN)

    def likely(table: pa.Table) -> list[tuple[int, int]]:
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(table.num_rows, -1)
        return spanning_forest(table["node"].to_numpy(),
                               lambda row, rest: np.bitwise_count(sketches[rest] ^ sketches[row]).sum(axis=1) <= limit)

    buckets = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    members = buckets.withColumn("size", F.count("*").over(Window.partitionBy("band", "value"))).where("size > 1")
    members = members.join(nodes.select("node", "sketch"), "node")
    families = connected_components(_grouped(members, ["band", "value"], F.col("size"), likely).select("a", "b"))

    def confirmed(table: pa.Table) -> list[tuple[int, int]]:
        sets = [shingles(text, length) for text in table["text"].to_pylist()]
        sizes = np.array([len(one) for one in sets])
        known, items = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.concatenate(([0], np.cumsum(sizes)))
        marks = np.zeros(len(known), np.int64)

        def near(row: int, rest: np.ndarray) -> np.ndarray:
            marks[items[starts[row]:starts[row + 1]]] = 1
            shared = np.add.reduceat(marks[items], starts[:-1])[rest]
            marks[:] = 0
            return 100 * shared >= percent * (sizes[rest] + sizes[row] - shared)

        return spanning_forest(table["node"].to_numpy(), near)

    sizes = families.groupBy("component").agg(F.count("*").alias("size"))
    chosen = families.join(sizes, "component").join(nodes.select("node", "doc_id", "text_key"), "node")
    same = chosen.doc_id.eqNullSafe(texts.doc_id) & (chosen.text_key == texts.text_key)
    readable = texts.join(chosen, same).select("node", "component", "size", "text").dropDuplicates(["node"])
    groups = connected_components(_grouped(readable, ["component"], F.col("size"), confirmed).select("a", "b"))

    found = prints.select("doc_id", "text_key", "n_shingles", "node").join(groups, "node", "left")
    # Texts without words belong to no one; each is a component of its own.
    group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))
    found = materialize(found.select("doc_id", "text_key", "n_shingles", group.alias("group")), "groups")
    least = found.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "group", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def distinct_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, with their columns as they are, without those that nearly repeat one with a smaller id."""
    kept = near_duplicates(documents, id_column=id_column, text_column=text_column).where("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_key"))
    same = F.col(id_column).eqNullSafe(F.col("_kept_id")) & (F.xxhash64(F.coalesce(text_column, F.lit(""))) == F.col("_kept_key"))
    return documents.join(kept, same, "left_semi")
