"""Exact duplicates by sorting contents, without any Python on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entwine.session import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HEAD_CHARACTERS = 32
SLICES = 64


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only; texts without other letters take the faster built-in."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per document: the group of documents whose text is equal but for the case of A-Z.

    Columns: ``doc_id``, ``keep_id`` (the group's ``smallest`` or ``largest`` id), ``group_size``,
    ``kept``, ``text_sha256`` (of the lower-cased text). Only ``doc_id`` and ``text`` are read. A null
    text counts as empty, and empty texts equal each other. A repeated id counts each of its rows in
    ``group_size``, and its rows are kept or dropped together. A null id is kept only if its
    group has no other.

    Contents are range-partitioned between sampled splitters and sorted externally, so equal texts
    become neighbours and are compared in full. The order is: first characters, digest, slice of the
    id, whole text. Splitters so stay short whatever the texts' length, and a text copied into a
    large part of all rows is cut into slices, whose winners are then merged.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    text = ascii_lower(F.coalesce("text", F.lit("")))
    documents = docs.select("doc_id", text.alias("content")).withColumn("text_sha256", F.sha2("content", 256))
    ordered = documents.select(
        "doc_id", "content", "text_sha256", F.substring("content", 1, HEAD_CHARACTERS).alias("head"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice")).repartitionByRange("head", "text_sha256", "slice")
    equal = Window.partitionBy("head", "text_sha256", "slice", "content")
    first = F.col("doc_id").asc_nulls_last() if keep == "smallest" else F.col("doc_id").desc_nulls_last()
    winners = ordered.select("text_sha256", "doc_id", F.row_number().over(equal.orderBy(first)).alias("place"),
                             F.count(F.lit(1)).over(equal).alias("rows")).where("place = 1")
    groups = stored(winners.groupBy("text_sha256").agg(best("doc_id").alias("keep_id"),
                                                       F.sum("rows").alias("group_size")), "equal-texts")
    return documents.drop("content").join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
