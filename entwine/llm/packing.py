"""Packs tokenised documents into training sequences by minimum bin slack."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entwine.llm.text_arrays import blocks, word_places
from entwine.session import prepare, stored

DOCUMENT_END = 1
KNOWN_WORDS = 300_000
# The larger a block, the more often its words repeat, but the more memory a Python worker keeps.
BLOCK_BYTES = 1 << 21
BATCH_TOKENS = 1 << 19


# Latin-1 letters and signs, between which the tokenizer cuts a word; words with others are left to it one by one.
_LETTER, _SIGN = "[A-Za-zª\u00b5ºÀ-ÖØ-öø-ÿ]", "[!-&(-/:-@\\[-`{-~¡-©«-±´¶-¸»¿×÷]"
_PLAIN_WORD = re.compile(f"(?:{_LETTER}|{_SIGN})+")
_PLAIN_PARTS = re.compile(f"{_LETTER}+|{_SIGN}+")
WORDS_AT_ONCE = 1000


class WordEncoder:
    """Token ids of whole texts, each distinct word of a block encoded once.

    For tokenizers that never join text across white space and drop it, so that a text's ids are
    those of its white-space separated words. Words are remembered from block to block. Beyond ``KNOWN_WORDS`` only
    those of the latest block are, which bounds memory.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.last_of_part = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last_of_part[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word. Most are encoded many in one text, which is cut again where their parts end."""
        plain = [w for w in words if _PLAIN_WORD.fullmatch(w)]
        encoded = {}
        for at in range(0, len(plain), WORDS_AT_ONCE):
            some = plain[at:at + WORDS_AT_ONCE]
            ids = self._ids([" ".join(some)])[0]
            parts = np.cumsum([len(_PLAIN_PARTS.findall(w)) for w in some])
            ends = np.flatnonzero(self.last_of_part[ids]) + 1
            if len(ends) == parts[-1]:
                ends = ends[parts - 1]
                encoded.update((w, ids[a:b].tobytes()) for w, a, b in zip(some, [0, *ends[:-1].tolist()], ends.tolist(), strict=True))
        others = [w for w in words if w not in encoded]
        encoded.update(zip(others, (ids.tobytes() for ids in self._ids(others)), strict=True))
        return encoded

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block of texts, and where each text's begin and the last one's end."""
        solid, starts = word_places(data, bounds)
        letters = data[solid]
        offsets = np.append(0, np.cumsum(np.add.reduceat(solid, starts, dtype=np.int64)))
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.known.update(self._encode([w for w in distinct if w not in self.known]))
        encoded = [self.known[w] for w in distinct]
        if len(self.known) > KNOWN_WORDS:
            self.known = dict(zip(distinct, encoded, strict=True))
        sizes = np.array([len(e) for e in encoded], dtype=np.int64) // 4
        index = words.indices.to_numpy()
        length = sizes[index]
        ends = np.append(0, np.cumsum(length))
        first = (np.cumsum(sizes) - sizes)[index] - ends[:-1]
        ids = np.frombuffer(b"".join(encoded), dtype="<u4")[np.repeat(first, length) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """The encoder of a Python worker, kept between its tasks."""
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """The documents' token ids in pieces of at most ``capacity``, ready to be numbered by length.

    ``part`` and ``place`` name a piece: the task that made it, and its rank among that task's pieces of
    the same length. Tasks hand on their pieces every ``BATCH_TOKENS`` tokens, so they hold few at once.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([DOCUMENT_END], dtype="<u4")
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"] + ["ids"] * with_ids

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types, strict=True)], names=names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = _encoder(definition.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        rows, tokens = [], 0
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, last, data, bounds in blocks(batch.column(1), BLOCK_BYTES):
                every, begins = encode(data, bounds)
                for doc_id, begin, finish in zip(doc_ids[first:last], begins[:-1], begins[1:], strict=True):
                    ids = np.append(every[begin:finish], end)
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start:start + capacity]
                        length = len(own)
                        rows.append((doc_id, piece, start, length, zlib.crc32(own), part, int(seen[length])) + (own.view(np.int32),) * with_ids)
                        seen[length] += 1
                        tokens += length
                        if tokens >= BATCH_TOKENS:
                            yield table(rows)
                            rows, tokens = [], 0
        yield table(rows)
        pa.default_memory_pool().release_unused()

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()] + [pa.list_(pa.int32())] * with_ids
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def fullest_subset(room: int, counts: dict[int, int]) -> list[tuple[int, int]]:
    """``(length, copies)`` of available lengths whose sum comes closest to ``room`` from below.

    Bit ``s`` of the reachable set says that some choice sums to ``s``; adding a length shifts the set.
    Longer lengths come first, and the search ends as soon as the room can be filled exactly.
    """
    reachable, everything, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left:
            copies = min(copies, left)
            more = (reachable | reachable << (length * copies)) & everything
            if more != reachable:
                steps.append((length, copies, reachable))
                reachable = more
            if reachable >> room:
                break
            left -= copies
            copies *= 2
        if reachable >> room:
            break
    total, chosen = reachable.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + copies
            total -= length * copies
    return sorted(chosen.items(), reverse=True)


def fill_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """``(bins, [(length, copies), ...])``: how many bins are filled alike, and with what.

    Each bin takes the longest length left and the fullest combination beside it. The same filling is
    repeated while its lengths last, so the work depends on the distinct lengths alone.
    """
    counts, filled = {n: c for n, c in counts.items() if c}, []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        others = dict(fullest_subset(capacity - longest, {n: c for n, c in counts.items() if c}))
        counts[longest] += 1
        others[longest] = others.get(longest, 0) + 1
        bins = min(counts[n] // copies for n, copies in others.items())
        for n, copies in others.items():
            counts[n] -= bins * copies
            if not counts[n]:
                del counts[n]
        filled.append((bins, sorted(others.items(), reverse=True)))
    return filled


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, with_ids: bool = False) -> DataFrame:
    """Every document's place in training sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece``, ``start`` (its document's ids before it), ``length``,
    ``ids_crc32`` (of the little-endian 32-bit ids), ``sequence_id``, ``offset`` and, if asked for, the
    ``ids``. Only ``doc_id`` and ``text`` are read. A document ends with id 1; a null or empty text is that
    id alone. Only documents longer than a sequence are cut. Rows that repeat an id are packed
    each on their own; an empty table gives no rows.

    The driver sees the number of pieces of each length, at most ``capacity`` numbers however large the
    corpus, and fills bins by length. Pieces of one length are interchangeable: tasks number theirs
    on their own, and running totals over the tasks make the numbers unique.
    """
    prepare(docs.sparkSession)
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, with_ids), "pieces")
    sizes = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("pieces"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored(sizes.withColumn("first", F.coalesce(F.sum("pieces").over(before), F.lit(0))), "piece-numbers")
    counts = {r.length: r.pieces for r in firsts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}

    used, sequence, rows = dict.fromkeys(counts, 0), 0, []
    for bins, filling in fill_bins(counts, capacity):
        offset = 0
        for length, copies in filling:
            rows.append((length, used[length], sequence, copies, offset))
            used[length] += bins * copies
            offset += length * copies
        sequence += bins
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    shift = np.int64(1 << 48)

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        n, i = length.to_numpy(np.int64), number.to_numpy(np.int64)
        at = table[np.searchsorted(table[:, 0] * shift + table[:, 1], n * shift + i, side="right") - 1]
        i = i - at[:, 1]
        return pd.DataFrame({"sequence_id": at[:, 2] + i // at[:, 3], "offset": at[:, 4] + i % at[:, 3] * n})

    numbered = pieces.join(firsts.select("part", "length", "first"), ["part", "length"])
    return numbered.withColumn("at", placed("length", F.col("first") + F.col("place"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset", *["ids"] * with_ids)
