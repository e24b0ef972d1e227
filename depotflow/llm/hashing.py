"""Vectorised hashes of a text's words and of runs of words.

A text becomes an array with one 64-bit hash per word, computed by numpy over
its bytes. Runs of words are hashed from these arrays. All hashes are the same
in every process.
"""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20_240_229)
_BYTES = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_STEP = np.uint64(0x9E3779B97F4A7C15)
_RUN_STEPS = tuple(int(step) | 1 for step in _random.integers(1, 2**63, 2, np.uint64))
_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[65:91] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the values over all 64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_codes(text: str, lower: bool = False) -> np.ndarray:
    """The text's UTF-8 bytes, with A-Z in lower case if asked for."""
    codes = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return _UPPER[codes] if lower else codes


def word_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends; white space is the space and bytes 9 to 13."""
    inside = np.zeros(len(codes) + 2, bool)
    inside[1:-1] = (codes != 32) & ((codes - np.uint8(9)) > 4)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each word."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    steps = np.full(int(lengths.max()), _WORD_STEP)
    steps[0] = 1
    inside = codes[place + np.repeat(starts, lengths)]
    return mixed(np.add.reduceat(_BYTES[inside] * np.multiply.accumulate(steps)[place], first))


def run_hashes(words: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """A hash for each run of ``length`` words, by where it starts; ``which`` is 0 or 1 for independent hashes."""
    count = len(words) - length + 1
    if count < 1:
        return np.empty(0, np.uint64)
    total, covered, part, size = np.zeros(count, np.uint64), 0, words, 1
    step = lambda places: np.uint64(pow(_RUN_STEPS[which], places, 2**64))
    while True:
        if length & size:
            total += part[covered:covered + count] * step(covered)
            covered += size
        if covered == length:
            return mixed(total)
        part, size = part[:-size] + part[size:] * step(size), 2 * size


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (minimum or maximum) over each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = choose(values[:-size], values[size:]), 2 * size
    return choose(values[:len(values) - (width - size)], values[width - size:])
