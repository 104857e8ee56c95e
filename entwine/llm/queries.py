"""The training-data jobs over a folder of tables: ``documents``, ``pages``, ``labels``, ``benchmark``, ``conversations``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.llm.chat import rotate_perspectives
from entwine.llm.decontamination import benchmark_leaks
from entwine.llm.exact_duplicates import exact_duplicates
from entwine.llm.filter_audit import audit_filters
from entwine.llm.licenses import scan_licenses
from entwine.llm.manifest import corpus_manifest
from entwine.llm.near_duplicates import near_duplicates
from entwine.llm.packing import pack_documents
from entwine.llm.site_quality import judge_quality
from entwine.llm.token_counts import count_tokens
from entwine.llm.toxicity import score_toxicity
from entwine.llm.url_rules import Rule, judge_urls
from entwine.tables import read_table

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def tokenizer_file() -> str:
    """The vocabulary that training sequences are packed with, in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by rule or by the fate of its aliases."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to; the latest document stays."""
    return exact_duplicates(read_table(spark, folder, "documents"), keep="largest")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence wording in the documents."""
    return scan_licenses(read_table(spark, folder, "documents"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered from each participant's side, with its loss mask."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file(), capacity=4096)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def documents_with_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage that the documents hold."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, by its text and its site, and whether it is worth keeping."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).select("doc_id", "judged.*")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity and its most offensive sentence.

    One in five documents, by a checksum of the id, is held out: its label is never learned from.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    return score_toxicity(read_table(spark, folder, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "sentence", "sentence_score")


def manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus's root digest, and which documents still lead to it once half of them have lost their line breaks."""
    lost = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    received = F.when(lost, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return corpus_manifest(read_table(spark, folder, "documents"), received).drop("path")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and whether that is more than 1024."""
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes in each language, in all 120 orders."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
