"""Finds benchmark passages in documents, up to a number of edits, by the q-gram lemma and banded alignment."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entwine.llm.text_arrays import blocks, mix, runs_of
from entwine.session import prepare

Q = 8
EDIT_SHARE = 0.1
INDEX_CHARACTERS = 4_000_000
FILTER_BITS = 22
# Q-grams in more places of the benchmark than this, such as indentation, are left out where a passage has enough others.
COMMON_PLACES = 16
ENTRIES_AT_ONCE = 1 << 20


class PassageIndex(NamedTuple):
    """Passages as characters, and their q-grams in order of the hash.

    ``needed`` says how many of the q-grams listed here a passage shares with a text that holds it.
    """

    item_ids: list[int | None]
    characters: list[np.ndarray]
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    filter: np.ndarray
    needed: np.ndarray


@lru_cache(maxsize=1)
def _lower_case() -> np.ndarray:
    """Each character of the basic plane in lower case, where that is one character; white space as a space."""
    lower = [c.lower() for c in map(chr, range(1 << 16))]
    return np.array([32 if c.isspace() else ord(c) if len(c) == 1 else i for i, c in enumerate(lower)], dtype=np.uint32)


def plain_characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The characters without regard to case or kind of white space, and where each stands in the text.

    The German sharp s counts as two, as it does in capitals.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lower = _lower_case()
    codes = np.where(codes < len(lower), lower[np.minimum(codes, len(lower) - 1)], codes)
    place = np.repeat(np.arange(len(codes)), np.where(codes == 0xDF, 2, 1))
    codes = codes[place]
    codes[codes == 0xDF] = ord("s")
    return codes, place


def _grams(characters: np.ndarray) -> np.ndarray:
    """A hash for the q-gram that begins at each character but the last ``Q - 1``."""
    n = max(len(characters) - Q + 1, 0)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(Q):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += characters[i:i + n]
    return mix(out)


def edit_budget(length: int) -> int:
    """The most edits a passage may have: a share of its length, few enough that it must keep ``Q`` q-grams or more."""
    return max(0, min(int(EDIT_SHARE * length), (length + 1 - Q) // Q - 1))


def index_passages(passages: list[tuple[int | None, str]]) -> PassageIndex:
    characters = [plain_characters(text)[0] for _, text in passages]
    grams = [_grams(c) for c in characters]
    every = np.concatenate(grams) if grams else np.zeros(0, dtype=np.uint64)
    item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    place = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, dtype=np.int64)])
    needed = np.array([len(c) + 1 - (edit_budget(len(c)) + 1) * Q for c in characters] or [0])
    # At most half of the q-grams that must agree are left out, the commonest first; so many fewer are then asked for.
    _, which, times = np.unique(every, return_inverse=True, return_counts=True)
    order = np.lexsort((-times[which], item))
    common = np.zeros(len(every), dtype=bool)
    common[order] = (times[which[order]] > COMMON_PLACES) & (runs_of(item[order])[1] < needed[item[order]] // 2)
    needed = needed - np.bincount(item[common], minlength=len(needed))
    every, item, place = every[~common], item[~common], place[~common]
    order = np.argsort(every, kind="stable")
    seen = np.zeros(1 << FILTER_BITS, dtype=bool)
    seen[every >> np.uint64(64 - FILTER_BITS)] = True
    return PassageIndex([i for i, _ in passages], characters, every[order], item[order], place[order], seen, needed)


def align(passage: np.ndarray, text: np.ndarray, first: np.ndarray, width: int, budget: int) -> list[np.ndarray]:
    """Fits the passage into the text near each diagonal of ``first``: ``(edits, start, end)`` of the best fit.

    Only the ``width`` diagonals from each first one on, and ``budget`` more on either side, are looked at.
    A cell holds the edits in its high bits and the start of its alignment in the low ones.
    """
    edit = np.int64(1) << np.int64(40)
    lane = np.arange(-budget, width + budget)
    at = first[:, None] + lane
    inside = (at >= 0) & (at <= len(text))
    best = np.where(inside, np.maximum(at, 0), edit * (len(passage) + len(text) + 1))
    padded = np.append(text, np.uint32(0xFFFFFFFF))
    for i, character in enumerate(passage):
        at = first[:, None] + lane + i
        here = padded[np.where((at >= 0) & (at < len(text)), at, len(text))]
        fit = best + edit * (here != character)
        fit[:, :-1] = np.minimum(fit[:, :-1], best[:, 1:] + edit)
        best = np.minimum.accumulate(fit - edit * np.arange(len(lane)), axis=1) + edit * np.arange(len(lane))
    which = best.argmin(axis=1)
    found = best[np.arange(len(first)), which]
    return [found >> np.int64(40), found & (edit - 1), np.minimum(first + lane[which] + len(passage), len(text))]


def find_passages(index: PassageIndex, text: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """``(text number, item, start, end, edits)`` of the passages in texts that follow each other in ``text``."""
    grams = _grams(text)
    hits = np.flatnonzero(index.filter[grams >> np.uint64(64 - FILTER_BITS)])
    low, high = (np.searchsorted(index.grams, grams[hits], side=side) for side in ("left", "right"))
    times = high - low
    hits, low, times = hits[times > 0], low[times > 0], times[times > 0]
    lengths = np.array([len(c) for c in index.characters] or [0])
    budgets = np.array([edit_budget(n) for n in lengths])
    bands = int(len(text) + 2 * lengths.max() + 2)
    keys, shared = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    # Text and benchmark may share a q-gram in many places each, so their pairs are counted in slices.
    slices = np.flatnonzero(np.diff(np.cumsum(times) // ENTRIES_AT_ONCE, prepend=-1, append=-1))
    for first, last in zip(slices[:-1], slices[1:], strict=True):
        n = times[first:last]
        entry = np.repeat(low[first:last] - np.cumsum(n) + n, n) + np.arange(n.sum())
        at = np.repeat(hits[first:last], n)
        number = np.searchsorted(bounds, at, side="right") - 1
        item = index.item[entry]
        # An alignment within the budget strays over at most budget + 1 diagonals, so it lies
        # within two neighbouring bands of that width.
        diagonal = at - bounds[number] - index.place[entry] + lengths.max()
        own, counts = np.unique((number * len(lengths) + item) * bands + diagonal // (budgets[item] + 1), return_counts=True)
        keys, which = np.unique(np.concatenate([keys, own]), return_inverse=True)
        shared = np.bincount(which, weights=np.concatenate([shared, counts]), minlength=len(keys)).astype(np.int64)
    both = shared.copy()
    both[:-1] += np.where(keys[1:] == keys[:-1] + 1, shared[1:], 0)
    which = keys // bands
    item = which % len(lengths)
    kept = both >= index.needed[item]
    regions = {}
    for number, item, band in zip(which[kept] // len(lengths), item[kept], keys[kept] % bands, strict=True):
        regions.setdefault((int(number), int(item)), []).append(int(band))
    for (number, item), found in regions.items():
        own = text[bounds[number]:bounds[number + 1]]
        step = int(budgets[item]) + 1
        first = np.array(found) * step - lengths.max()
        fits = np.stack(align(index.characters[item], own, first, 2 * step, step - 1), axis=1)
        last = -1
        for edits, start, end in sorted(fits[fits[:, 0] < step].tolist(), key=lambda f: (f[1], f[0])):
            if start >= last:
                yield number, item, start, end, edits
                last = end


def _indexes(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """Indexes over as many passages each as fit into ``INDEX_CHARACTERS``."""
    passages, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").where(F.length("text") >= Q).distinct().toLocalIterator():
        if passages and size + len(row["text"]) > INDEX_CHARACTERS:
            yield index_passages(passages)
            passages, size = [], 0
        passages.append((row["item_id"], row["text"]))
        size += len(row["text"])
    yield index_passages(passages)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per benchmark passage found in a document: ``doc_id``, ``item_id``, ``start``, ``end``, ``edits``.

    A passage is found where a document holds all of it with at most one edit in ten characters (see
    :func:`edit_budget`). Case and the kind of white space do not count. ``start`` and ``end`` are characters.

    Only ``doc_id`` and ``text``, ``item_id`` and ``text`` are read, and whole texts are searched. Null and empty texts
    hold nothing; passages of fewer than eight characters say nothing and are passed over. Repeated
    documents are reported each, repeated passages once. Without a benchmark there are no rows.

    The benchmark is broadcast in indexes of bounded size, with one pass over the documents for each.
    A passage with few edits keeps most of its q-grams, all near one diagonal; where two neighbouring bands
    of diagonals together share too few, it cannot be, and only the rest is aligned.
    """
    prepare(docs.sparkSession)

    def leaks(index: PassageIndex) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(tuple(index))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = PassageIndex(*shared.value)
            for batch in batches:
                ids, rows = batch.column(0), []
                for first, _, data, bounds in blocks(batch.column(1)):
                    characters, place = plain_characters(data.tobytes().decode())
                    begun = np.append(0, np.cumsum((data & 0xC0) != 0x80))[bounds]
                    plain = np.searchsorted(place, begun)
                    for number, item, start, end, edits in find_passages(own, characters, plain):
                        start, end = place[plain[number] + np.array([start, end - 1])] - begun[number]
                        rows.append((ids[first + number].as_py(), own.item_ids[item], start, end + 1, edits))
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], type=pa.int64()) for i in range(5)],
                                                 names=["doc_id", "item_id", "start", "end", "edits"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            search, "doc_id long, item_id long, start long, end long, edits long")

    return reduce(DataFrame.unionByName, map(leaks, _indexes(benchmark)))
