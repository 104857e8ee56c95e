"""Counts the tokens of whole texts, merging the byte pairs of many words at once in numpy arrays."""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entwine.llm.text_arrays import blocks
from entwine.session import prepare

LETTER, NUMBER, SPACE, OTHER = range(4)
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
_NO_RANK = np.int32(2 ** 31 - 1)
# The larger a block, the more often its words repeat.
BLOCK_BYTES = 1 << 21


class Vocabulary(NamedTuple):
    """The merges of a byte-level vocabulary as sorted arrays, its special strings and its classes of characters.

    ``pairs`` holds two symbols as high and low half, ``ranks`` the order of their merge and ``merged`` its symbol.
    """

    first_symbols: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    specials: tuple[bytes, ...]
    classes: np.ndarray


def _byte_characters() -> list[str]:
    """The character that stands for each byte in vocabulary files: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(0x100 + others.index(b)) for b in range(256)]


def character_classes() -> np.ndarray:
    """Letter, number, white space or other, for every character, as the tokenizer's own pattern engine sees it."""
    from tokenizers import Regex
    from tokenizers.pre_tokenizers import Split

    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    patterns = [(number, Split(Regex(p), "removed")) for number, p in ((LETTER, r"[^\p{L}]+"), (NUMBER, r"[^\p{N}]+"), (SPACE, r"[^\s]+"))]
    for block in range(0, len(classes), 1 << 11):
        if not 0xD800 <= block < 0xE000:
            characters = np.arange(block, block + (1 << 11), dtype=np.uint32).tobytes().decode("utf-32-le")
            for number, split in patterns:
                for _, (start, end) in split.pre_tokenize_str(characters):
                    classes[block + start:block + end] = number
    return classes


def read_vocabulary(definition: str) -> Vocabulary:
    """Reads the JSON definition of a byte-level tokenizer without normaliser; others are refused.

    Merging all words side by side is right only if every merge builds on earlier ones, which is checked.
    """
    parts = json.loads(definition)
    model, before = parts["model"], parts["pre_tokenizer"] or {}
    plain = {"dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix"}
    if (model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True)
            or parts["normalizer"] or any(model.get(k) for k in [*plain, "ignore_merges", "byte_fallback"])
            or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in parts["added_tokens"])):
        raise ValueError("only byte-level BPE vocabularies without normaliser are read")
    vocabulary = model["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    ids = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges], dtype=np.uint64).reshape(-1, 3)
    ranks = np.arange(len(ids), dtype=np.int32)
    made = np.full(int(max(vocabulary.values())) + 1, -1, dtype=np.int32)
    made[ids[::-1, 2]] = ranks[::-1]
    if (made[ids[:, :2]].max(axis=1, initial=-1) >= ranks).any():
        raise ValueError("a merge comes before those that it builds on")
    pairs = ids[:, 0] << np.uint64(32) | ids[:, 1]
    order = np.argsort(pairs, kind="stable")
    first = np.array([vocabulary[c] for c in _byte_characters()], dtype=np.uint64)
    specials = tuple(t["content"].encode() for t in parts["added_tokens"])
    return Vocabulary(first, pairs[order], ranks[order], ids[order, 2], specials, character_classes())


def word_starts(codes: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the words begin that are encoded each on its own; together they cover all characters.

    A word is a run of letters, of numbers or of other signs, with one space before it, or a run of white space up to the
    last before a word. An English contraction at the start of a word is one. No word crosses one of the ``bounds``.
    """
    n = len(codes)
    kind = classes[codes]
    edge = np.zeros(n + 1, dtype=bool)
    edge[bounds] = True
    begins = edge[:n].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    solid = begins & (kind != SPACE)
    after_space = np.flatnonzero(solid[1:] & ~edge[1:n] & (kind[:-1] == SPACE)) + 1
    begins[after_space - 1] = True
    joined = after_space[codes[after_space - 1] == 32]
    begins[joined] = False

    padded = np.append(codes, np.zeros(2, dtype=codes.dtype))
    quotes = np.flatnonzero(begins & (codes == ord("'")))
    for letters in CONTRACTIONS:
        found = quotes[np.all([padded[np.minimum(quotes + 1 + i, n)] == ord(c) for i, c in enumerate(letters)], axis=0)]
        found = found[~np.any([edge[np.minimum(found + 1 + i, n)] for i in range(len(letters))], axis=0)]
        begins[found + 1] = False
        ends = found + 1 + len(letters)
        begins[ends[ends < n]] = True
    return np.flatnonzero(begins)


def merged_lengths(words: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """How many symbols are left of each word (large binary, none of them empty) once no pair of neighbours merges.

    All words are merged side by side: each round replaces every word's lowest-ranking pair, wherever it occurs in the
    word, and words without one drop out.
    """
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[words.offset:words.offset + len(words) + 1]
    symbols = vocabulary.first_symbols[np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]]
    lengths = np.diff(offsets)
    left = lengths.copy()
    word = np.arange(len(lengths))

    def look_up(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pairs = first << np.uint64(32) | second
        at = np.minimum(np.searchsorted(vocabulary.pairs, pairs), len(vocabulary.pairs) - 1)
        known = vocabulary.pairs[at] == pairs
        return np.where(known, vocabulary.ranks[at], _NO_RANK), vocabulary.merged[at]

    def ranked(at: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and product of the pairs that begin at some places, unless the place ends its word."""
        rank, product = look_up(symbols[at], symbols[np.minimum(at + 1, len(symbols) - 1)])
        return np.where(last[at], _NO_RANK, rank), product

    if not len(vocabulary.pairs) or not len(lengths):
        return left
    last = np.zeros(len(symbols), dtype=bool)
    last[np.cumsum(lengths) - 1] = True
    rank, product = ranked(np.arange(len(symbols)), last)
    while len(word):
        starts = np.cumsum(lengths) - lengths
        lowest = np.minimum.reduceat(rank, starts)
        if (lowest == _NO_RANK).any():
            going = lowest != _NO_RANK
            stays = np.repeat(going, lengths)
            left[word[~going]] = lengths[~going]
            word, lengths, lowest = word[going], lengths[going], lowest[going]
            symbols, rank, product, last = symbols[stays], rank[stays], product[stays], last[stays]
            if not len(word):
                break
            starts = np.cumsum(lengths) - lengths
        hits = np.flatnonzero(rank == np.repeat(lowest, lengths))
        # In a run of overlapping pairs, as in "aaaa", every other one merges, from the left.
        run = np.append(True, np.diff(hits) > 1)
        hits = hits[(np.arange(len(hits)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
        symbols[hits] = product[hits]
        last[hits] = last[hits + 1]
        kept = np.ones(len(symbols), dtype=bool)
        kept[hits + 1] = False
        lengths = lengths - np.bincount(np.searchsorted(starts, hits, side="right") - 1, minlength=len(lengths))
        symbols, rank, product, last = symbols[kept], rank[kept], product[kept], last[kept]
        hits -= np.arange(len(hits))
        stale = np.zeros(len(symbols), dtype=bool)
        stale[hits] = stale[hits[hits > 0] - 1] = True
        changed = np.flatnonzero(stale)
        rank[changed], product[changed] = ranked(changed, last)
    return left


def _special_bounds(data: bytes, bounds: np.ndarray, specials: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the special strings within single texts, the leftmost (then the longest) first."""
    found = []
    for special in specials:
        at = data.find(special)
        while at >= 0:
            if np.searchsorted(bounds, at, side="right") == np.searchsorted(bounds, at + len(special), side="left"):
                found.append((at, at + len(special)))
            at = data.find(special, at + 1)
    starts, ends, reached = [], [], 0
    for start, end in sorted(found, key=lambda f: (f[0], -f[1])):
        if start >= reached:
            starts.append(start)
            ends.append(end)
            reached = end
    return np.array(starts, dtype=np.int64), np.array(ends, dtype=np.int64)


def token_lengths(data: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The number of tokens of each text of a block."""
    if not len(data):
        return np.zeros(len(bounds) - 1, dtype=np.int64)
    raw = data.tobytes()
    starts, ends = _special_bounds(raw, bounds, vocabulary.specials)
    codes = np.frombuffer(raw.decode().encode("utf-32-le"), dtype=np.uint32)
    heads = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    edges = np.unique(np.concatenate([bounds, starts, ends]))
    begins = heads[word_starts(codes, np.searchsorted(heads, edges), vocabulary.classes)]
    offsets = np.append(begins, len(data)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(raw)])
    distinct = words.dictionary_encode()
    tokens = merged_lengths(distinct.dictionary, vocabulary)[distinct.indices.to_numpy()]
    if len(starts):
        inside = np.searchsorted(starts, begins, side="right") - 1
        within = (inside >= 0) & (begins < ends[np.maximum(inside, 0)])
        tokens = np.where(within, 0, tokens)
        tokens[np.searchsorted(begins, starts)] = 1
    total = np.append(0, np.cumsum(tokens))
    return np.diff(total[np.searchsorted(begins, bounds)])


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more tokens than ``limit``).

    Whole texts are counted as the vocabulary's own library encodes them, special strings in them as one token each and
    nothing added. A null text is empty and has no tokens. Only ``doc_id`` and ``text`` are read; rows that repeat an
    id are counted each, and an empty table gives no rows. Each distinct word of a block is merged once.
    """
    prepare(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(read_vocabulary(f.read())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Vocabulary(*vocabulary.value)
        for batch in batches:
            tokens = [token_lengths(data, bounds, own) for _, _, data, bounds in blocks(batch.column(2), BLOCK_BYTES)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.concatenate(tokens or [[]]), type=pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    counted = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")) \
        .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
