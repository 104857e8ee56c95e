"""Extraction jobs: slice planning, relational and custom sources, row functions and delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entwine.operators import mapping as M
from entwine.operators import staging as S
from entwine.operators.row_functions import ACCOUNT_SCHEMA, account_entity, apply_row_function
from entwine.operators.sync import changed_since
from entwine.session import prepare
from entwine.sources import slices
from entwine.sources.delivery import ValidatingTransport, deliver
from entwine.sources.relational import key_predicates, labelled_slices
from entwine.tables import Tables


def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(prepare(spark), folder)


def scan_by_key_values(spark: SparkSession, folder: str, since: str | None = None) -> DataFrame:
    """One extraction slice per distinct nation key, optionally only keys changed after ``since``."""
    return slices.key_value_slices(_tables(spark, folder).cust_source, "c_nationkey", since)


def scan_by_key_ranges(spark: SparkSession, folder: str, n: int = 16) -> DataFrame:
    """At most n half-open ranges of the customer key, with estimates and row counts."""
    return slices.key_range_slices(_tables(spark, folder).cust_source, "c_custkey", n)


def scan_by_time_buckets(spark: SparkSession, folder: str, grain: str = "day",
                         since: str | None = None, max_lookback_buckets: int = 30) -> DataFrame:
    """One slice per UTC day or hour of the change timestamp."""
    return slices.time_bucket_slices(_tables(spark, folder).cust_source, "updated_at", grain, since,
                                     max_lookback_buckets)


def scan_sql_source(spark: SparkSession, folder: str, since: str | None = None) -> DataFrame:
    """Source customers with geography and orders, changed after ``since``, under their slice labels."""
    t = _tables(spark, folder)
    changed = changed_since(t.cust_source, since)
    return labelled_slices(M.customer_candidates(changed, t.order_source, t.src_nation, t.src_region,
                                                 restrict_orders=since is not None), "c_nationkey")


def sql_slice_predicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL conditions that split the orders by priority and by date, rows without a value included."""
    orders = _tables(spark, folder).order_source
    return key_predicates(orders, "o_orderpriority").unionByName(key_predicates(orders, "o_orderdate"))


def scan_custom_source(spark: SparkSession, folder: str) -> DataFrame:
    """The source customers read page by page through a custom data source."""
    from entwine.sources.custom import ParquetPagesSource

    t = _tables(spark, folder)
    spark.dataSource.register(ParquetPagesSource)
    schema = t.cust_source.schema.simpleString()[len("struct<"):-1].replace(":", " ")
    return spark.read.format("parquet_pages").option("path", t.path("cust_source")) \
        .option("schema", schema).load()


def custom_row_transformer(spark: SparkSession, folder: str) -> DataFrame:
    """Entities built by a Python row function; rows whose call fails carry the error."""
    return apply_row_function(_tables(spark, folder).cust_source, account_entity, ACCOUNT_SCHEMA, keep=("c_custkey",))


def bulk_delivery(spark: SparkSession, folder: str, chunk_size: int = 500) -> DataFrame:
    """Pending incremental rows sent in ordered chunks to a receiver, one outcome per row."""
    pending = S.pending_incremental(_tables(spark, folder).stage_rows)
    return deliver(pending, ValidatingTransport, chunk_size=chunk_size)


# ---- SQL statements of the same results, for checking over the same Parquet tables -----------

# One slice per distinct non-null nation key, with its rows.
SCAN_BY_KEY_VALUES_SQL = """
SELECT c_nationkey AS key_value, 'c_nationkey=' || CAST(c_nationkey AS VARCHAR) AS partition_key,
       count(*) AS rows
FROM cust_source WHERE c_nationkey IS NOT NULL GROUP BY c_nationkey
"""

# At most 16 half-open key ranges, rows counted by a direct range test (exact 128-bit arithmetic).
SCAN_BY_KEY_RANGES_SQL = """
WITH s AS (SELECT CAST(min(c_custkey) AS HUGEINT) AS lo, CAST(max(c_custkey) AS HUGEINT) AS hi,
                  count(*) AS total FROM cust_source),
p AS (SELECT lo, hi, total, (hi - lo + 1 + 15) // 16 AS stride FROM s WHERE lo IS NOT NULL),
sl AS (SELECT lo + i * stride AS st, least(lo + i * stride + stride, hi + 1) AS en, total
       FROM p, range(16) t(i) WHERE lo + i * stride <= hi)
SELECT CAST(st AS BIGINT) AS slice_start, CAST(en AS BIGINT) AS slice_end,
       'c_custkey=[' || CAST(st AS VARCHAR) || ',' || CAST(en AS VARCHAR) || ')' AS partition_key,
       CAST((total + 15) // 16 AS BIGINT) AS estimated_rows,
       (SELECT count(*) FROM cust_source c WHERE c.c_custkey >= st AND c.c_custkey < en) AS rows
FROM sl
"""

# The latest 30 UTC days holding changes.
SCAN_BY_TIME_BUCKETS_SQL = """
WITH b AS (SELECT to_timestamp(floor(epoch(updated_at) / 86400) * 86400) AS bucket_start, count(*) AS rows
           FROM cust_source WHERE updated_at IS NOT NULL GROUP BY 1),
m AS (SELECT max(bucket_start) AS newest FROM b)
SELECT bucket_start, bucket_start + INTERVAL 1 DAY AS bucket_end,
       'updated_at=[' || strftime(timezone('UTC', bucket_start), '%Y-%m-%dT%H:%M:%S.%g') || 'Z,'
         || strftime(timezone('UTC', bucket_start + INTERVAL 1 DAY), '%Y-%m-%dT%H:%M:%S.%g') || 'Z)'
         AS partition_key, rows
FROM b, m WHERE bucket_start >= newest - INTERVAL 29 DAY
"""
