"""Packing of documents into training sequences by the sum-of-squares rule.

Documents become token ids and an end token; those longer than a sequence are
cut. Each piece then goes where it leaves the smallest sum of squared numbers
of open sequences per free length. The rule keeps many different free lengths
at hand, so that later pieces find one that they fill.

Spark deals the pieces out to groups of a fixed expected size, each packed on
its own. Only row numbers and lengths go there; the places found are joined to
the pieces, whose tokens no Python process holds again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.bpe import BATCH_ROWS, PATTERN, TextEncoder, Vocabulary
from depotflow.session import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Expected number of pieces that one task packs at a time.
GROUP_PIECES = 200_000

_encoders: dict[int, TextEncoder] = {}


def _encoder(ranks: bytes) -> TextEncoder:
    """The worker's encoder for a rank file, built once."""
    key = hash(ranks)
    if key not in _encoders:
        library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=Vocabulary(ranks).ids, special_tokens={})
        _encoders[key] = TextEncoder(library.encode_ordinary)
    return _encoders[key]


def token_pieces(documents: DataFrame, ranks: bytes, capacity: int = SEQUENCE_TOKENS, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """doc_id, piece, start, length and ids (little-endian unsigned 32-bit) of each document's pieces.

    ``ranks`` is the content of a byte-level BPE rank file. Every document
    ends in ``END_ID``; a null or empty text has only that. Of a document
    longer than ``capacity`` the first piece takes what the full ones leave.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    rows = documents.selectExpr(f"`{id_column}` AS doc_id", f"coalesce(`{text_column}`, '') AS text")
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for begin in range(0, batch.num_rows, BATCH_ROWS):
                part, found = batch.slice(begin, BATCH_ROWS), []
                for row, text in enumerate(part["text"].to_pylist()):
                    ids = encoder.encode(text) + end
                    total = len(ids) // 4
                    starts = [0, *range((total - 1) % capacity + 1, total, capacity)]
                    found += [(row, piece, start, stop - start, ids[4 * start:4 * stop])
                              for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], total]))]
                row, piece, start, length, ids = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def sum_of_squares_places(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for pieces of the given lengths, placed in their order.

    A new sequence is opened only where it leaves a clearly smaller sum: half a
    square is added to it. The strict rule opens some more, and fills them less.
    """
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1, np.int64)
    sequences, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for at, length in enumerate(lengths.tolist()):
        # Growth of the sum if a sequence with a free length of length + k gets the piece and keeps k free.
        growth = counts[:capacity - length + 1] - counts[length:]
        growth[0] = -counts[length] - 1  # a full sequence is open no more
        growth[counts[length:] == 0] = np.iinfo(np.int64).max
        opened = counts[capacity - length] + 1 if length < capacity else 0
        left = int(growth.argmin())
        if growth[left] < opened:
            sequence = open_by_gap[left + length].pop()
            counts[left + length] -= 1
        else:
            sequence, left, used = used, capacity - length, used + 1
        sequences[at], offsets[at] = sequence, capacity - left - length
        if left:
            open_by_gap[left].append(sequence)
            counts[left] += 1
    return sequences, offsets


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The pieces with sequence_id and offset, their place. ``pieces`` needs length, from 1 to ``capacity``."""
    numbered = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()), "token_pieces", compression="zstd")
    groups = max(1, round(numbered.count() / group_pieces))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        group = int(rows["_group"].iloc[0])
        rows = rows.sort_values(["length", "_row"], ascending=False)
        sequences, offsets = sum_of_squares_places(rows["length"].to_numpy(), capacity)
        return rows[["_row"]].assign(sequence_id=sequences + (group << 40), offset=offsets)

    lengths = numbered.select("_row", F.col("length").cast("long").alias("length"), F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group"))
    places = lengths.groupBy("_group").applyInPandas(packed, "_row long, sequence_id long, offset long")
    return numbered.join(places, "_row").drop("_row")
