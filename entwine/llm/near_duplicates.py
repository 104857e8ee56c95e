"""Near-duplicate documents by DartMinHash signatures of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entwine.llm.components import connected_components
from entwine.llm.text_arrays import blocks, folded, mix, runs_of, shingle_hashes, word_hashes
from entwine.session import prepare, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 18, 5

# A bucket's texts are compared in a grid of tasks, each with at most so many texts on one side.
CELL_TEXTS = 256

# 64-bit words of a text's parity sketch.
PARITY_WORDS = 8

_STEP = 0xD1B54A32D192ED03
_NEXT = np.uint64(_STEP)


def _steps(n: int) -> np.uint64:
    return np.uint64(n * _STEP % (1 << 64))


def unit_items(shingles: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A shingle of weight ``w`` (it occurs ``w`` times) as ``w`` items of weight one, sorted by text."""
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    layer = runs_of(text, shingles)[1].astype(np.uint64)
    return mix(shingles + layer * _NEXT), text


def _gap(items: np.ndarray, dart: int) -> np.ndarray:
    """Exponential distance in rank from one dart in an item's region to the next."""
    uniform = ((mix(items + _steps(2 * dart + 1)) >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53
    return -np.log(uniform)


def dart_signatures(items: np.ndarray, text: np.ndarray, texts: int, size: int) -> np.ndarray:
    """``size`` coordinates for each text; two texts agree in one with the chance of their weighted Jaccard.

    Darts fall at random on every item's region, a unit of weight wide and endless in rank, always on the
    same spots. A text looks at the darts of its items up to a rank where it expects ``size * (ln size + 2)``
    of them, whatever its length. Each dart names a coordinate, and the earliest one there is kept. Texts
    with a coordinate left empty look twice as far. A text without items gets zeros.
    """
    out = np.zeros((texts, size), dtype=np.uint64)
    weight = np.bincount(text, minlength=texts)
    open_texts = weight > 0
    expected = size * (np.log(size) + 2)
    while open_texts.any():
        reach = np.where(open_texts, expected / np.maximum(weight, 1), -1.0)[text]
        rank, dart = _gap(items, 0), 0
        live = np.flatnonzero(rank <= reach)
        rank = rank[live]
        ranks, names, owners = [], [], []
        while len(live):
            ranks.append(rank)
            names.append(mix(items[live] + _steps(2 * dart + 2)) | np.uint64(1))
            owners.append(text[live])
            dart += 1
            rank = rank + _gap(items[live], dart)
            near = rank <= reach[live]
            live, rank = live[near], rank[near]
        late_first = np.argsort(-np.concatenate(ranks), kind="stable")
        name = np.concatenate(names)[late_first]
        found = np.zeros((texts, size), dtype=np.uint64)
        found[np.concatenate(owners)[late_first], (name >> np.uint64(1)) % np.uint64(size)] = name
        whole = open_texts & (found != 0).all(axis=1)
        out[whole] = found[whole]
        open_texts &= ~whole
        expected *= 2
    return out


def _block_items(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words, _, word_bounds = word_hashes(data, bounds)
    return unit_items(*shingle_hashes(words, word_bounds, SHINGLE_WORDS))


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), pa.array(values.view(np.int64)))


def signed(docs: DataFrame) -> DataFrame:
    """``doc_id``, the two halves of a fingerprint of the document's shingles, and a key for each band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in blocks(batch.column(1)):
                texts = last - first
                items, text = _block_items(data, bounds)
                signature = dart_signatures(items, text, texts, BANDS * BAND_ROWS).reshape(texts, BANDS, BAND_ROWS)
                keys = np.zeros((texts, BANDS), dtype=np.uint64)
                for row in range(BAND_ROWS):
                    keys = mix(keys * _NEXT + signature[:, :, row])
                edges = np.searchsorted(text, np.arange(texts + 1))
                sums = [np.append(np.uint64(0), np.cumsum(mix(items + _steps(i)), dtype=np.uint64))[edges] for i in (1, 2)]
                empty = edges[:-1] == edges[1:]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], *(pa.array(np.diff(x).view(np.int64), mask=empty) for x in sums),
                     _lists(keys.ravel(), np.arange(texts + 1) * BANDS)], names=["doc_id", "print_a", "print_b", "bands"])

    return docs.select(F.col("doc_id").cast("long"), folded(F.col("text")).alias("text")).mapInArrow(
        sign, "doc_id long, print_a long, print_b long, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its distinct unit items, for exact comparison, and their ``parity``.

    Every item flips one bit of the parity, so two texts differ in at least as many items as bits.
    """

    def items_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, bounds in blocks(batch.column(1)):
                items, text = _block_items(data, bounds)
                offsets = np.searchsorted(text, np.arange(last - first + 1))
                parity = np.zeros((last - first, PARITY_WORDS), dtype=np.uint64)
                np.bitwise_xor.at(parity, (text, (items >> np.uint64(6)) % np.uint64(PARITY_WORDS)), np.uint64(1) << (items & np.uint64(63)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], _lists(items, offsets),
                                                  _lists(parity.ravel(), np.arange(last - first + 1) * PARITY_WORDS)],
                                                 names=["doc_id", "items", "parity"])

    return docs.mapInArrow(items_of, "doc_id long, items array<long>, parity array<long>")


def _scored(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(member, leader)`` with the weighted Jaccard similarity of their shingles."""
    both = pairs.join(sets.select(F.col("doc_id").alias("leader"), F.col("items").alias("theirs")), "leader") \
        .join(sets.select(F.col("doc_id").alias("member"), F.col("items").alias("ours")), "member")
    common = F.size(F.array_intersect("ours", "theirs"))
    return both.select("member", "leader", (common / (F.size("ours") + F.size("theirs") - common)).alias("similarity"))


def _apart(members: DataFrame, leaders: DataFrame, groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs that share a bucket, may be similar, and are neither connected by links nor compared yet.

    The bucket's leader in ``leaders`` has been compared with all others there. Texts that differ
    in length or parity by more items than similar ones can are left out.
    """
    labelled = members.join(leaders, ["band", "key"]).where("member != leader").select("band", "key", "member") \
        .join(groups, "member", "left").withColumn("component", F.coalesce("component", "member"))
    divided = labelled.groupBy("band", "key").agg(F.ceil(F.count(F.lit(1)) / CELL_TEXTS).cast("int").alias("cells"),
                                                  F.min("component").alias("least"), F.max("component").alias("most")) \
        .where("least != most").select("band", "key", "cells")
    sketches = sets.select(F.col("doc_id").alias("member"), F.size("items").alias("size"), "parity")
    rows = stored(labelled.join(divided, ["band", "key"]).join(sketches, "member"), "divided")
    ours = rows.withColumn("cell", F.pmod(F.xxhash64("member"), "cells").cast("int"))
    theirs = rows.select("band", "key", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"), F.col("member").alias("leader"),
                         F.col("component").alias("other"), F.col("size").alias("other_size"), F.col("parity").alias("other_parity"))
    most = (1 - similarity) / (1 + similarity) * (F.col("size") + F.col("other_size")) + 1e-6
    bits = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("other_parity")[i])) for i in range(PARITY_WORDS))
    return ours.join(theirs, ["band", "key", "cell"]).where("leader < member and component != other") \
        .where((F.abs(F.col("size") - F.col("other_size")) <= most) & (bits <= most)).select("member", "leader").distinct()


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id`` and ``group_id``, the smallest id among its near-duplicates.

    Documents are linked when the weighted Jaccard similarity of their five-word shingles, each weighted by
    how often it occurs, is at least ``similarity``; groups are what the links connect. Words are split at
    white space, ignoring case.

    Only ``doc_id`` and ``text`` are read. A text of fewer than five words is one shingle. Null, empty and blank
    texts have none and are in a group of their own. Rows that repeat an id are grouped by each of their
    texts. An empty table gives no rows.

    Documents with equal shingles are represented by one of them. Representatives that share a band key are
    first compared with one leader there: the one that shares most keys with most others, as the text does that
    the rest were made from. Those like no leader choose new ones among themselves, as long as that finds
    links. This joins most copies at little cost. Then all that share a key and are not connected yet are
    compared with each other, so every similar pair with a common key is in one group. All comparisons are exact.
    """
    prepare(docs.sparkSession)
    signatures = stored(signed(docs), "signatures")
    distinct = stored(signatures.where("print_a is not null").groupBy("print_a", "print_b")
                      .agg(F.min("doc_id").alias("member"), F.first("bands").alias("bands")), "distinct-texts")
    members = distinct.where("member is not null").select("member", F.posexplode("bands").alias("band", "key"))
    links, sets, everyone, met = None, None, None, None
    while True:
        crowds = stored(members.groupBy("band", "key").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1"), "crowds")
        members = stored(members.join(crowds, ["band", "key"]), "members")
        reach = stored(members.groupBy("member").agg(F.sum("crowd").alias("reach")), "reach")
        leaders = stored(members.join(reach, "member").groupBy("band", "key")
                         .agg(F.max(F.struct("reach", -F.col("member"))).alias("first"))
                         .select("band", "key", (-F.col("first").getField("col2")).alias("leader")), "leaders")
        pairs = stored(members.join(leaders, ["band", "key"]).where("member != leader").select("member", "leader").distinct(), "pairs")
        if sets is None:
            everyone, met = members.drop("crowd"), leaders
            wanted = stored(pairs.select(F.explode(F.array("member", "leader")).alias("doc_id")).distinct(), "compared")
            texts = docs.select(F.col("doc_id").cast("long"), folded(F.col("text")).alias("text")).join(wanted, "doc_id", "left_semi")
            sets = stored(shingle_sets(texts), "shingles")
        similar = stored(_scored(pairs, sets).where(F.col("similarity") >= similarity).select("member", "leader"), "similar")
        if similar.isEmpty():
            break
        links = similar if links is None else links.unionByName(similar)
        linked = similar.select(F.explode(F.array("member", "leader")).alias("member")).distinct()
        members = members.drop("crowd").join(linked, "member", "left_anti")
    links = similar if links is None else links
    component = stored(connected_components(links, "member", "leader").withColumnRenamed("node", "member"), "components")
    apart = stored(_apart(everyone, met, component, sets, similarity), "apart")
    late = _scored(apart, sets).where(F.col("similarity") >= similarity).select("member", "leader")
    component = connected_components(links.unionByName(stored(late, "similar")), "member", "leader").withColumnRenamed("node", "member")
    groups = distinct.drop("bands").join(component, "member", "left") \
        .select("print_a", "print_b", F.coalesce("component", "member").alias("group_id"))
    return signatures.select("doc_id", "print_a", "print_b").join(stored(groups, "groups"), ["print_a", "print_b"], "left") \
        .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
