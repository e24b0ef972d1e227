"""Byte-level BPE encoding by dynamic programming over prefixes.

For every prefix of a piece of text exactly one token can come last in its
encoding. That token is found from shorter prefixes: a token that ends the
prefix is the one if it may follow the last token of what stands before it.
Two tokens may stand side by side if merging their joined bytes by rank gives
just these two again. With the last token of each prefix stored, the encoding
is read off backwards, text can be appended without encoding anything anew,
and an edit is encoded again only until the stored tokens agree with the new
ones.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How text is split into pieces, which are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose encodings a worker remembers.
CACHED_WORDS = 400_000
#: Pairs of tokens of which a worker remembers whether they can stand side by side.
CACHED_NEIGHBOURS = 2_000_000
#: Pairs of a beginning and a byte of which a worker remembers what tokens end there.
CACHED_ENDINGS = 500_000
#: Stands for what comes before the first token.
START = -1
#: Rows in an Arrow batch of results.
BATCH_ROWS = 1000


class Endings(dict):
    """Finds the tokens that end at each byte of a text, which is read once from left to right.

    What has been read is summed up by its longest ending with which a token
    begins, given as 256 times a number; 0 is the empty one. Under that number
    plus the next byte stand the new number and the tokens that end there, each
    with its length, the longest first.
    """

    def __init__(self, ids: dict[bytes, int]) -> None:
        super().__init__()
        self._ids = ids
        self._beginnings = list(dict.fromkeys([b"", *(token[:length] for token in ids for length in range(1, len(token) + 1))]))
        self._numbers = {beginning: number for number, beginning in enumerate(self._beginnings)}

    def __missing__(self, key: int) -> tuple[int, list[tuple[int, int]]]:
        if len(self) >= CACHED_ENDINGS:
            self.clear()
        read = self._beginnings[key >> 8] + bytes([key & 255])
        while read not in self._numbers:
            read = read[1:]
        endings = [read[start:] for start in range(len(read))]
        self[key] = found = self._numbers[read] << 8, [(self._ids[ending], len(ending)) for ending in endings if ending in self._ids]
        return found


class Vocabulary:
    """The tokens of a rank file: one base64 token and its id per line."""

    def __init__(self, ranks: bytes) -> None:
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = [b""] * (max(self.ids.values()) + 1)
        for token, rank in self.ids.items():
            self.tokens[rank] = token
        self.longest = max(map(len, self.ids))
        self.endings = Endings(self.ids)
        self.neighbours: dict[tuple[int, int], bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """Encode a few bytes by merging the pair of lowest rank again and again."""
        ids, none, parts = self.ids, len(self.tokens), [data[at:at + 1] for at in range(len(data))]
        ranks = [ids.get(data[at:at + 2], none) for at in range(len(data) - 1)]
        while ranks and (rank := min(ranks)) < none:
            at = ranks.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            for pair in range(max(at - 1, 0), min(at + 1, len(ranks))):
                ranks[pair] = ids.get(parts[pair] + parts[pair + 1], none)
        return [self.ids[part] for part in parts]

    def may_follow(self, first: int, second: int) -> bool:
        """Whether ``second`` can come right after ``first`` in an encoding; ``first`` is ``START`` for the first token."""
        before = [] if first == START else [first]
        fits = self.merge(b"".join(self.tokens[token] for token in [*before, second])) == [*before, second]
        if len(self.neighbours) >= CACHED_NEIGHBOURS:
            self.neighbours.clear()
        self.neighbours[first, second] = fits
        return fits


class EncodedPiece:
    """A piece with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        #: How many bytes were read last, and how ``Endings`` sums them up.
        self._read = 0, 0
        self.append(data)

    def _encode_until(self, stop: int) -> None:
        """Store the last tokens of the prefixes that lack one, up to the one of ``stop`` bytes."""
        vocabulary, last = self.vocabulary, self.last
        endings, neighbours, known = vocabulary.endings, vocabulary.neighbours, len(last)
        at, read = self._read
        if at != known:
            read = 0
            for byte in self.data[max(known - vocabulary.longest, 0):known]:
                read = endings[read | byte][0]
        for end, byte in enumerate(self.data[known:stop], known + 1):
            read, tokens = endings[read | byte]
            for token, length in tokens:
                pair = last[end - length - 1] if end > length else START, token
                fits = neighbours.get(pair)
                if fits or fits is None and vocabulary.may_follow(*pair):
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a single byte")
        self._read = len(last), read

    def append(self, data: bytes) -> None:
        """Add bytes at the end; what is stored stays as it is."""
        self.data += data
        self._encode_until(len(self.data))

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put ``data`` in place of bytes ``start`` to ``end``; return how many prefixes were encoded anew.

        Once as many prefixes in a row as the longest token has bytes end in
        the same tokens as before, all later ones do.
        """
        old = self.last[end:]
        self.data = self.data[:start] + data + self.data[end:]
        del self.last[start:]
        agreed = 0
        for at in range(start + 1, len(self.data) + 1):
            self._encode_until(at)
            behind = at - start - len(data) - 1
            agreed = agreed + 1 if behind >= 0 and old[behind] == self.last[-1] else 0
            if agreed == self.vocabulary.longest:
                self.last += old[behind + 1:]
                return at - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        """The encoding."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class TextEncoder(dict):
    """Encodes texts as little-endian unsigned 32-bit ids; remembers the words that it has met.

    A word is what stands between two spaces. Pieces never reach from a word
    into the space behind it, so a word and the space before it are encoded on
    their own. Where white space stands before a space, the text is split by
    the pattern as a whole.
    """

    _joined_gap = regex.compile(r"[\s\x1c-\x1f\x85] ")

    def __init__(self, encode_whole: Callable[[str], list[int]]) -> None:
        """``encode_whole`` splits a text by the pattern and encodes it."""
        super().__init__()
        self._encode_whole = encode_whole

    def _encode_split(self, text: str) -> bytes:
        ids = self._encode_whole(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self._encode_split(f" {word}")
        if len(word) < 100:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if self._joined_gap.search(text):
            return self._encode_split(text)
        first, *others = text.split(" ")
        return self._encode_split(first) + b"".join(map(self.__getitem__, others))


class PieceEncoder(dict):
    """Encodes texts piece by piece with stored prefixes; remembers the pieces that it has met."""

    _pieces = regex.compile(PATTERN)

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> list[int]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = EncodedPiece(self.vocabulary, piece.encode()).ids()
        if len(piece) < 100:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self._pieces.findall(text))))


_encoders: dict[int, tuple[Vocabulary, TextEncoder]] = {}


def _encoder(ranks: bytes) -> tuple[Vocabulary, TextEncoder]:
    """The worker's vocabulary and encoder for a rank file, built once."""
    key = hash(ranks)
    if key not in _encoders:
        vocabulary = Vocabulary(ranks)
        _encoders[key] = vocabulary, TextEncoder(PieceEncoder(vocabulary).encode)
    return _encoders[key]


def read_ranks(path: str) -> bytes:
    """A rank file's bytes, read on the driver; a vocabulary is a few megabytes whatever the corpus."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text", decode: bool = False) -> DataFrame:
    """doc_id and ids (binary, little-endian unsigned 32-bit) of each whole text; with ``decode`` also decoded.

    decoded has the bytes that the ids stand for, as ``decode_ids`` gives them,
    without sending the ids to Python once more. A null text is empty and has no
    ids. Control strings are ordinary text. Repeated rows are encoded each;
    other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    rows = documents.selectExpr(f"`{id_column}` AS doc_id", f"coalesce(`{text_column}`, '') AS text")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, encoder = _encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                found = {"doc_id": part["doc_id"], "ids": pa.array([encoder.encode(text) for text in part["text"].to_pylist()], pa.binary())}
                if decode:
                    found["decoded"] = _decoded(vocabulary, found["ids"])
                yield pa.RecordBatch.from_pydict(found)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encoded, f"doc_id {kind}, ids binary" + ", decoded binary" * decode)


def _decoded(vocabulary: Vocabulary, encoded: pa.Array) -> pa.Array:
    """The bytes that each row's ids stand for."""
    token = vocabulary.tokens.__getitem__
    return pa.array([b"".join(map(token, memoryview(ids).cast("I"))) for ids in encoded.to_pylist()], pa.binary())


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The columns of ``encode_texts`` and decoded, the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _encoder(shared.value)[0]
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns, _decoded(vocabulary, part["ids"])], [*part.schema.names, "decoded"])

    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in encoded.schema)
    return encoded.mapInArrow(decoded, f"{fields}, decoded binary")
