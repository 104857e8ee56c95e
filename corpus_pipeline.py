"""From raw documents to packed training sequences: the order in which the corpus is cleaned.

Each stage takes ``(spark, docs, folder)``, works on all that the stage before it kept, and returns documents with
the columns they came with; the last returns the documents' places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.llm.decontamination import benchmark_leaks
from entwine.llm.line_dedup import repeated_lines, without_lines
from entwine.llm.near_duplicates import near_duplicates
from entwine.llm.packing import pack_documents
from entwine.llm.queries import tokenizer_file
from entwine.llm.site_quality import judge_quality
from entwine.session import stored
from entwine.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that their text and site mark as junk."""
    judged = judge_quality(docs, read_table(spark, folder, "labels"))
    return judged.where("judged.kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts lines that an earlier document or line has already, and documents of nothing else."""
    kept = without_lines(docs, repeated_lines(docs))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves the document with the smallest id of each group of near-duplicates."""
    copies = near_duplicates(docs).where("doc_id != group_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that hold a benchmark passage."""
    leaks = benchmark_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the documents' token ids in training sequences of 4096."""
    return pack_documents(docs, tokenizer_file(), capacity=4096, with_ids=True)


STAGES = [
    ("quality", keep_good_documents),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Sends the ``documents`` table of the folder through all stages, each written before the next begins."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
