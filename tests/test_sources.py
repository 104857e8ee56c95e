"""Row functions, bulk delivery with retries, and the custom page source."""

import datetime
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from entwine.operators.row_functions import apply_row_function
from entwine.operators.sync import changed_since
from entwine.plans import extraction as X
from entwine.sources.delivery import ClientError, TransientError, deliver
from entwine.sources.relational import slice_predicates


def test_row_function_keeps_keys_exact_and_reports_failures(spark, odd):
    rows = X.custom_row_transformer(spark, odd).collect()
    names = {r.c_custkey: r.c_name for r in spark.read.parquet(odd + "/cust_source.parquet").collect()}
    assert len(rows) == spark.read.parquet(odd + "/cust_source.parquet").count()
    assert {r.c_custkey for r in rows if r.error is None} == {k for k, n in names.items() if n}
    df = spark.createDataFrame([(9007199254740993,), (None,)], "k long")
    out = apply_row_function(df, lambda r: {"k": r["k"]}, df.schema).collect()
    assert {r.k for r in out} == {9007199254740993, None}


def test_slice_predicates_select_every_row_once(spark, odd):
    import duckdb

    source = duckdb.read_parquet(odd + "/order_source.parquet")
    for r in X.sql_slice_predicates(spark, odd).collect():
        assert source.filter(r.predicate).shape[0] == r.rows, r
    assert slice_predicates("k", ["it's", None, datetime.date(2026, 1, 2), 5]) == [
        ("k=it's", "k = 'it''s'"), ("k IS NULL", "k IS NULL"), ("k=2026-01-02", "k = DATE '2026-01-02'"), ("k=5", "k = 5")]


def test_an_unreadable_watermark_is_an_error(spark, odd):
    with pytest.raises(ValueError, match="2026-13-01"):
        changed_since(spark.read.parquet(odd + "/cust_source.parquet"), "2026-13-01")


# The transports below are defined here; ship this module's classes to the workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyTransport:
    """Fails every first call of a chunk with a transient error, then answers."""

    def __init__(self):
        self.seen = set()

    def post(self, rows):
        key = rows[0]["staging_id"]
        if key not in self.seen:
            self.seen.add(key)
            raise TransientError("503")
        return [{"outcome": "accepted"} for _ in rows]


class RefusingTransport:
    def post(self, rows):
        raise ClientError("400 bad request")


def _rows(spark, n):
    return spark.createDataFrame(
        [(i, "customer", "tpch", str(i), f"name-{i % 7}", "{}") for i in range(n)],
        "staging_id long, subtype string, source string, source_ref string, canonical_name string, context string")


def test_delivery_retries_transient_errors(spark):
    out = deliver(_rows(spark, 1200), FlakyTransport, chunk_size=100, backoff_s=0.0).collect()
    assert len(out) == 1200 and {r.staging_id for r in out} == set(range(1200))
    assert all(r.outcome == "accepted" and r.attempts == 2 for r in out)


class DeadTransport:
    def post(self, rows):
        raise TransientError("503")


def test_an_outage_rejects_nothing(spark):
    with pytest.raises(Exception, match="503"):
        deliver(_rows(spark, 5), DeadTransport, backoff_s=0.0).collect()


def test_delivery_client_error_rejects_the_chunk(spark):
    out = deliver(_rows(spark, 50), RefusingTransport, chunk_size=20, backoff_s=0.0).collect()
    assert len(out) == 50
    assert all(r.outcome == "rejected" and "400" in r.error for r in out)


def test_bulk_delivery_answers_every_pending_row(spark, odd):
    from entwine.plans import loading as L

    answered = X.bulk_delivery(spark, odd)
    assert answered.count() == L.drain_batch(spark, odd).count()
    rejected = {r.staging_id for r in answered.where(F.col("outcome") == "rejected").collect()}
    invalid = {r.staging_id for r in L.drain_batch(spark, odd).where(
        F.col("error").isNotNull() & ~F.col("error").contains("context")).collect()}
    assert invalid <= rejected


def test_custom_page_source_reads_every_row(spark, odd):
    from entwine.tables import Tables

    pages = X.scan_custom_source(spark, odd)
    src = Tables(spark, odd).cust_source
    assert pages.count() == src.count()
    assert pages.exceptAll(src).count() == 0


def test_custom_page_source_reads_a_folder_of_files(spark, odd, tmp_path):
    import pyarrow.parquet as pq

    table = pq.read_table(odd + "/cust_source.parquet")
    folder = tmp_path / "cust_source.parquet"
    folder.mkdir()
    for i in range(3):
        pq.write_table(table.slice(i * 300, 300 if i < 2 else None), folder / f"part-{i}.parquet", row_group_size=100)
    for place in (str(tmp_path), f"file://{tmp_path}"):
        pages = X.scan_custom_source(spark, place)
        assert sorted(r.c_custkey for r in pages.collect()) == sorted(table["c_custkey"].to_pylist())
        assert pages.exceptAll(spark.read.parquet(str(folder))).isEmpty()
