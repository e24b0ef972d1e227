"""Removal of word sequences that occur more than once in a corpus.

Every window of 35 words is compared with all others, in two passes. The first
fills count-min sketches, one per batch of texts, and merges them; the second
looks up each window and groups only those that the sketch takes for repeated.
A sketch can overestimate a count but never underestimate it, so no repeated
window is lost.

The sketch counts a window by its anchor, the eight-word run in it with the
smallest hash. Equal windows have equal anchors, and neighbouring windows mostly
share one, which leaves about one word in fourteen to count.

A window repeated within a batch is settled there and sends one row to the
grouping, whatever the number of its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from depotflow.llm.bpe import BATCH_ROWS
from depotflow.llm.hashing import mixed, run_hashes, sliding, text_codes, word_bounds, word_hashes

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
#: The merged sketch has two rows of 2**25 cells; as one bit per cell it takes 8 MB, whatever the corpus.
ROW_BITS = 25
BLOCK_BITS = 20
_SEEDS = np.array([0x243F6A8885A308D3, 0x13198A2E03707344], np.uint64)


def _cells(anchors: np.ndarray) -> np.ndarray:
    """The sketch cells of anchors, one row of cells per row of the sketch."""
    found = mixed(anchors[None, :] ^ _SEEDS[:, None]) >> np.uint64(64 - ROW_BITS)
    return found.astype(np.int64) + (np.arange(len(_SEEDS)) << ROW_BITS)[:, None]


def _words(text: str) -> np.ndarray:
    codes = text_codes(text)
    return word_hashes(codes, *word_bounds(codes))


def window_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's anchor, and the anchors of the text once for each place where one stands."""
    runs = run_hashes(words, ANCHOR_WORDS)
    width = window - ANCHOR_WORDS + 1
    anchors = sliding(runs, width, np.minimum)
    padding = np.zeros(width - 1, np.uint64)
    return anchors, runs[sliding(np.concatenate((padding, anchors, padding)), width, np.maximum) == runs]


def repeated_cells(texts: DataFrame, window: int = WINDOW_WORDS) -> np.ndarray:
    """One bit per cell of the merged sketch: whether it counted two or more anchors. ``texts`` has text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [window_anchors(words, window)[1] for text in batch["text"].to_pylist() if len(words := _words(text)) >= window]
            if not found:
                continue
            cells, counts = np.unique(_cells(np.concatenate(found)), return_counts=True)
            blocks, first = np.unique(cells >> BLOCK_BITS, return_index=True)
            inside = (cells & ((1 << BLOCK_BITS) - 1)).astype(np.uint32)
            ends = [*first[1:], len(cells)]
            once = [inside[a:b].tobytes() for a, b in zip(first, ends)]
            again = [inside[a:b][counts[a:b] > 1].tobytes() for a, b in zip(first, ends)]
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(once, pa.binary()), pa.array(again, pa.binary())],
                                             ["block", "once", "again"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, *counted in zip(*(column.to_pylist() for column in batch.columns)):
                cells = merged.setdefault(block, np.zeros(1 << BLOCK_BITS, np.uint8))
                for part in counted:
                    at = np.frombuffer(part, np.uint32)
                    cells[at] = np.minimum(cells[at] + 1, 2)
        bits = [np.packbits(cells > 1).tobytes() for cells in merged.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(merged), pa.int64()), pa.array(bits, pa.binary())], ["block", "bits"])

    parts = texts.mapInArrow(count, "block long, once binary, again binary")
    sketch = np.zeros(len(_SEEDS) << ROW_BITS >> 3, np.uint8)
    size = 1 << BLOCK_BITS >> 3
    for block, bits in parts.repartition("block").mapInArrow(merge, "block long, bits binary").collect():
        sketch[block * size:(block + 1) * size] = np.frombuffer(bits, np.uint8)
    return sketch


def repeated_windows(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, text_key and starts: where in a text windows begin that occur elsewhere too.

    ``texts`` has doc_id, text_key (any hash of the text) and text. Texts
    without such a window have no row.
    """
    sketch = texts.sparkSession.sparkContext.broadcast(repeated_cells(texts.select("text"), window))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in enumerate(batch["text"].to_pylist()):
                words = _words(text)
                if len(words) >= window:
                    cells = _cells(window_anchors(words, window)[0])
                    counted = (sketch.value[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1
                    starts = np.flatnonzero(counted.all(axis=0))
                    if len(starts):
                        found.append((np.full(len(starts), row), starts, run_hashes(words, window)[starts],
                                      run_hashes(words, window, 1)[starts] >> np.uint64(32)))
            if not found:
                continue
            rows, starts, hashes, checks = map(np.concatenate, zip(*found))
            order = np.lexsort((checks, hashes))
            new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
            new[1:] |= np.diff(checks[order]) != 0
            first = np.flatnonzero(new)
            local = np.diff(np.append(first, len(rows)))
            # Rows stay in the order of the texts: what repeats from one to the next takes little room in a shuffle.
            settled = np.empty(len(rows), bool)
            settled[order] = np.repeat(local > 1, local)
            informers = order[first[local > 1]]
            # Settled windows leave their group for a key of their own; one row a group tells the other batches.
            own = mixed(rows.astype(np.uint64) << np.uint64(32) ^ starts.astype(np.uint64) ^ hashes)
            keys = np.concatenate((np.where(settled, own, hashes), hashes[informers])).view(np.int64)
            columns = [keys, np.concatenate((checks, checks[informers])).astype(np.int64),
                       np.concatenate((starts, np.full(len(informers), -1))), np.concatenate((settled + 1, np.full(len(informers), 2)))]
            places = pa.array(np.concatenate((rows, rows[informers])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(places), batch["text_key"].take(places), *(pa.array(column, pa.int64()) for column in columns)],
                ["doc_id", "text_key", "hash", "check", "start", "copies"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    windows = texts.select("doc_id", "text_key", "text").mapInArrow(
        candidates, f"doc_id {kind}, text_key long, hash long, check long, start long, copies long")
    total = F.sum("copies").over(Window.partitionBy("hash", "check"))
    return windows.withColumn("total", total).where("total > 1 AND start >= 0").groupBy("doc_id", "text_key").agg(
        F.collect_list(F.col("start").cast("int")).alias("starts"))


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """The documents' columns in a struct ``document``, with kept, the text without repeated windows, n_words and n_removed.

    Every word that a repeated window covers goes, at each of its places. Where
    nothing is removed, kept is still the words joined by one space. A null
    text has no words. Rows repeated whole repeat each other's windows.
    """
    texts = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    found = repeated_windows(texts, window)
    rows = documents.select(F.struct(*(documents[f"`{name}`"] for name in documents.columns)).alias("document"))
    text = F.coalesce(F.col(f"document.{text_column}"), F.lit(""))
    same = (F.col(f"document.{id_column}").eqNullSafe(F.col("doc_id"))) & (F.xxhash64(text) == F.col("text_key"))
    rows = rows.join(found, same, "left").select("document", "starts")
    text_at = documents.columns.index(text_column)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, BATCH_ROWS):
                part, kept = batch.slice(begin, BATCH_ROWS), []
                for text, starts in zip(part["document"].field(text_at).to_pylist(), part["starts"]):
                    data = (text or "").encode()
                    bounds = word_bounds(np.frombuffer(data, np.uint8))
                    covered = np.zeros(len(bounds[0]) + 1, np.int64)
                    if starts.is_valid:
                        at = np.unique(starts.values.to_numpy())
                        covered[at] += 1
                        covered[at + window] -= 1
                    stay = np.cumsum(covered)[:-1] == 0
                    words = (data[a:b] for a, b in zip(bounds[0][stay].tolist(), bounds[1][stay].tolist()))
                    kept.append((b" ".join(words).decode(), len(stay), int((~stay).sum())))
                yield pa.RecordBatch.from_arrays([part["document"], *map(pa.array, zip(*kept))],
                                                 ["document", "kept", "n_words", "n_removed"])

    return rows.mapInArrow(remove, f"document {rows.schema['document'].dataType.simpleString()}, kept string, n_words long, n_removed long")
