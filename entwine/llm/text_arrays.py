"""Words, shingles and hashes of many texts at once, as numpy arrays over Arrow string buffers.

Texts are handled in blocks of a few megabytes, so a task's memory follows the block size and the
longest single text, not the number of rows. Word hashes depend on the letters alone (A-Z count as
a-z), so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_WHITE = b" \t\n\r\x0b\x0c"
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def folded(text: Column) -> Column:
    """The text without regard to case; the German sharp s counts as ``ss``, as it does in capitals."""
    return F.replace(F.lower(text), F.lit("ß"), F.lit("ss"))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a string column as ``(first, last, bytes, bounds)``; null counts as empty.

    ``bounds`` holds each text's start within ``bytes``, and the end. A block has at least one row
    and otherwise at most ``block_bytes``.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


@lru_cache(maxsize=2)
def _letter_codes(split_punctuation: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER)) | np.uint64(1)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[list(_WHITE + (_PUNCTUATION if split_punctuation else b""))] = 0
    return codes


def feature_hashes(data: np.ndarray, bounds: np.ndarray, prefixes: tuple[int, ...]) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, starts, word_bounds)`` as :func:`word_hashes` without punctuation, with stems.

    A row holds the hash of the word and of its beginnings of so many bytes; 0 where the word is shorter.
    """
    words, starts, word_bounds = word_hashes(data, bounds, split_punctuation=True)
    codes = _letter_codes(True)[data]
    solid = np.append(codes != 0, False)
    power, inverse = _position_factors(len(data))
    sums = np.append(np.uint64(0), np.cumsum(codes * power, dtype=np.uint64))
    columns = [words]
    for n in prefixes:
        end = np.minimum(starts + n, len(data))
        whole = solid[np.minimum(starts[:, None] + np.arange(n), len(data))].all(axis=1)
        columns.append(np.where(whole, mix((sums[end] - sums[starts]) * inverse[starts] + np.uint64(n)), np.uint64(0)))
    return np.stack(columns, axis=1), starts, word_bounds


_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _position_factors(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, kept between blocks."""
    if len(_powers[0]) < n:
        size = 1 << (max(n, BLOCK_BYTES) - 1).bit_length()
        for i, factor in enumerate((_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64))):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def word_places(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes of a block are no ASCII white space, and where its words begin; none crosses into the next text."""
    solid = ~np.isin(np.arange(256), list(_WHITE))[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[heads] = solid[heads]
    return solid, np.flatnonzero(begins)


def word_hashes(data: np.ndarray, bounds: np.ndarray, split_punctuation: bool = False) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hashes, starts, word_bounds)`` of the words of a block.

    Words end at ASCII white space, and at ASCII punctuation if ``split_punctuation``. The words of
    text ``i`` are ``word_bounds[i]:word_bounds[i + 1]``.
    """
    codes = _letter_codes(split_punctuation)[data]
    solid = codes != 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[heads] = solid[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), starts, np.zeros(len(bounds), dtype=np.int64)
    power, inverse = _position_factors(len(data))
    codes *= power
    hashes = mix(np.add.reduceat(codes, starts) * inverse[starts])
    return hashes, starts, np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, word_bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, text index)`` of every run of ``size`` words; a shorter text is one shingle."""
    counts = np.diff(word_bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), runs)
    start = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + word_bounds[:-1][text]
    end = word_bounds[1:][text]
    padded = np.append(words, np.uint64(0))
    out = np.zeros(len(text), dtype=np.uint64)
    for i in range(size):
        out = out * np.uint64(_MULTIPLIER) + padded[np.where(start + i < end, start + i, len(words))]
    return mix(out), text


def runs_of(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted columns: where a new combination begins, and each row's place within its run."""
    n = len(columns[0])
    new = np.zeros(n, dtype=bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    rows = np.arange(n)
    return new, rows - np.maximum.accumulate(np.where(new, rows, 0))
