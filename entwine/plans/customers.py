"""Jobs over the customer source: profiles, entity mapping, rollups and source checks.

Each function takes a session and the folder holding the tables and returns a DataFrame; nothing
is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.functions.values import number_from_text, watermark_text
from entwine.operators import mapping as M
from entwine.session import prepare
from entwine.tables import Tables


def _candidates(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(prepare(spark), folder)
    return M.customer_candidates(t.cust_source, t.order_source, t.src_nation, t.src_region)


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One flat profile per source customer that has a nation and maps without error."""
    checked = M.with_mapping_check(_candidates(spark, folder))
    ok = checked.where(F.col("error_field").isNull())
    return ok.select(*M.profile_columns(ok))


def map_to_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Entity rows (subtype, source, source_ref, canonical_name, context) per mapped customer."""
    return M.mapped_customers(_candidates(spark, folder)).drop("partition_key")


def split_transform_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates that cannot be mapped, with the first failing field and a message."""
    return M.transform_errors(_candidates(spark, folder))


def serialize_context(spark: SparkSession, folder: str) -> DataFrame:
    """Context JSON that keeps NULL-valued keys, and how many leaves are NULL."""
    checked = M.with_mapping_check(_candidates(spark, folder))
    ok = checked.where(F.col("error_field").isNull())
    ctx = M.context_struct(ok)
    leaves = [F.col(f"ctx.{dim}.{leaf}") for dim, leaf in _context_leaves(ok)]
    null_leaves = sum((F.when(leaf.isNull(), 1).otherwise(0) for leaf in leaves), F.lit(0))
    return (ok.select("c_custkey", ctx.alias("ctx"))
            .select("c_custkey", M.context_json(F.col("ctx")).alias("context_json"),
                    null_leaves.cast("int").alias("null_leaves")))


def _context_leaves(df: DataFrame) -> list[tuple[str, str]]:
    schema = df.select(M.context_struct(df).alias("ctx")).schema["ctx"].dataType
    return [(dim.name, leaf.name) for dim in schema.fields for leaf in dim.dataType.fields]


def tag_batch_lineage(spark: SparkSession, folder: str,
                      batch_id: str = "00000000-0000-4000-8000-000000000001",
                      mode: str = "initial") -> DataFrame:
    """Mapped rows stamped with batch id, key-value slice label and load mode."""
    mapped = M.mapped_customers(_candidates(spark, folder))
    return mapped.select("c_custkey", F.lit(batch_id).alias("batch_id"), "partition_key",
                         F.lit(mode).alias("mode"))


def normalize_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Balance text as a number: NULL and '' give 0, decimal text its value, else an error."""
    src = Tables(prepare(spark), folder).cust_source
    value, is_error = number_from_text(F.col("c_acctbal"))
    return src.select("c_custkey", value.alias("value"), is_error.alias("is_error"))


def enrich_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with nation and region names; null or unknown nations drop out."""
    t = Tables(prepare(spark), folder)
    joined = M.enrich_dimensions(t.cust_source, t.src_nation, t.src_region)
    return joined.select("c_custkey", "n_nationkey", "n_name", "n_regionkey", "r_name")


def child_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Order count, exact total price and latest order date per customer key of the orders."""
    return M.order_rollup(Tables(prepare(spark), folder).order_source)


def denormalize_with_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Every source customer with its order rollup; customers without orders get zeros."""
    t = Tables(prepare(spark), folder)
    joined = M.with_rollup(t.cust_source.select("c_custkey"), M.order_rollup(t.order_source))
    return joined.select("c_custkey", "order_count", "total_orderprice", "last_order_date")


def extract_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted, staged and failed rows per c_nationkey slice, plus a total row.

    Slices are the distinct non-null nation keys of the source (a key with no nation gives a slice
    of zeros); the counts come from one pass over the mapped candidates.
    """
    t = Tables(prepare(spark), folder)
    candidates = M.with_mapping_check(
        M.customer_candidates(t.cust_source, t.order_source, t.src_nation, t.src_region))
    per_key = (candidates.groupBy("c_nationkey")
               .agg(F.count(F.lit(1)).alias("extracted"),
                    F.count_if(F.col("error_field").isNull()).alias("staged"),
                    F.count_if(F.col("error_field").isNotNull()).alias("failed")))
    slices = t.cust_source.where(F.col("c_nationkey").isNotNull()).select("c_nationkey").distinct()
    rows = (slices.join(per_key, "c_nationkey", "left")
            .select(M.slice_label().alias("partition_key"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("extracted", "staged", "failed")]))
    total = rows.agg(*[F.sum(c).cast("bigint").alias(c) for c in ("extracted", "staged", "failed")])
    total = total.select(F.lit(None).cast("string").alias("partition_key"),
                         *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                           for c in ("extracted", "staged", "failed")])
    return rows.unionByName(total)


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose customer key matches no source customer."""
    t = Tables(prepare(spark), folder)
    return (t.order_source.join(t.cust_source.select(F.col("c_custkey").alias("o_custkey")),
                                "o_custkey", "left_anti")
            .select("o_orderkey", "o_custkey", "o_totalprice"))


def duplicate_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Names held by several source customers; the smallest key wins a first load."""
    src = Tables(prepare(spark), folder).cust_source
    named = src.where(F.col("c_name").isNotNull() & (F.col("c_name") != ""))
    grouped = (named.groupBy("c_name")
               .agg(F.count(F.lit(1)).alias("keys"),
                    F.array_sort(F.collect_list("c_custkey")).alias("custkeys"),
                    F.min("c_custkey").alias("winner")))
    return grouped.where(F.col("keys") >= 2)


def stale_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with orders changed after the customer row itself."""
    t = Tables(prepare(spark), folder)
    cust = t.cust_source.where(F.col("updated_at").isNotNull()) \
        .select("c_custkey", F.col("updated_at").alias("customer_updated_at"))
    joined = t.order_source.select("o_custkey", F.col("updated_at").alias("order_updated_at")) \
        .join(cust, F.col("o_custkey") == F.col("c_custkey"), "inner")
    agg = (joined.groupBy("c_custkey", "customer_updated_at")
           .agg(F.max("order_updated_at").alias("latest_order_update"),
                F.count_if(F.col("order_updated_at") > F.col("customer_updated_at"))
                .alias("orders_after")))
    return agg.where(F.col("orders_after") > 0) \
        .select("c_custkey", "customer_updated_at", "latest_order_update", "orders_after")


def vanished_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Customer entities whose source key no longer exists in the source."""
    t = Tables(prepare(spark), folder)
    refs = t.cust_source.select(F.col("c_custkey").cast("string").alias("source_ref"))
    ents = t.entity_store.where((F.col("subtype") == M.CUSTOMER_SUBTYPE)
                                & (F.col("source") == M.CUSTOMER_SOURCE))
    return ents.join(refs, "source_ref", "left_anti").select("object_id", "source_ref",
                                                            "canonical_name")


def source_high_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """The largest change timestamp of the source, and its text form ('' when empty)."""
    src = Tables(prepare(spark), folder).cust_source
    return src.agg(F.max("updated_at").alias("watermark_ts")) \
        .select(watermark_text(F.col("watermark_ts")).alias("watermark"), "watermark_ts")


def changed_since(spark: SparkSession, folder: str,
                  since: str | None = "2026-03-01 00:00:00+00") -> DataFrame:
    """Source rows changed strictly after a watermark given as text; none given keeps all."""
    from entwine.operators.sync import changed_since as keep_changed
    src = Tables(prepare(spark), folder).cust_source
    return keep_changed(src, since).select("c_custkey", "updated_at")


# ---- SQL statements of the same results, for checking over the same Parquet tables -----------

# Customer profiles after a first load (ANSI SQL with DuckDB's regexp and time functions).
CUSTOMER_PROFILES_SQL = r"""
WITH rollup AS (
  SELECT o_custkey, count(*) AS order_count, sum(o_totalprice) AS total, max(o_orderdate) AS last_date
  FROM order_source GROUP BY o_custkey),
cand AS (
  SELECT c.*, n.n_nationkey, n.n_name, g.r_name,
         regexp_replace(c.c_acctbal, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bal
  FROM cust_source c
  JOIN src_nation n ON c.c_nationkey = n.n_nationkey
  JOIN src_region g ON n.n_regionkey = g.r_regionkey)
SELECT c_custkey AS custkey, CAST(c_custkey AS VARCHAR) AS source_ref, c_name AS canonical_name,
       CASE WHEN bal IS NULL OR bal = '' THEN 0.0 ELSE TRY_CAST(bal AS DOUBLE) END AS account_balance_usd,
       CAST(coalesce(r.order_count, 0) AS INTEGER) AS order_count,
       CAST(coalesce(r.total, 0) AS DOUBLE) AS lifetime_spend_usd,
       r.last_date AS last_order_date, n_nationkey AS nation_key, n_name AS nation, r_name AS region,
       c_mktsegment AS market_segment,
       CASE WHEN coalesce(r.order_count, 0) > 0 THEN 'active' ELSE 'prospect' END AS activity_state,
       strftime(timezone('UTC', updated_at), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS source_updated_at
FROM cand LEFT JOIN rollup r ON cand.c_custkey = r.o_custkey
WHERE c_name IS NOT NULL AND c_name <> '' AND updated_at IS NOT NULL
  AND (bal IS NULL OR bal = ''
       OR (regexp_full_match(bal, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(TRY_CAST(bal AS DOUBLE))))
"""

# Order rollup per customer key of the orders.
CHILD_ROLLUP_SQL = """
SELECT o_custkey, CAST(count(*) AS INTEGER) AS order_count, sum(o_totalprice) AS total_orderprice,
       max(o_orderdate) AS last_order_date
FROM order_source GROUP BY o_custkey
"""

# Every source customer with its order rollup, zeros without orders.
DENORMALIZE_WITH_ROLLUP_SQL = """
SELECT c.c_custkey, CAST(coalesce(count(o.o_orderkey), 0) AS INTEGER) AS order_count,
       coalesce(sum(o.o_totalprice), 0) AS total_orderprice, max(o.o_orderdate) AS last_order_date
FROM cust_source c LEFT JOIN order_source o ON o.o_custkey = c.c_custkey
GROUP BY c.c_custkey
"""

# Customers with their nation and region.
ENRICH_DIMENSIONS_SQL = """
SELECT c.c_custkey, n.n_nationkey, n.n_name, n.n_regionkey, g.r_name
FROM cust_source c JOIN src_nation n ON c.c_nationkey = n.n_nationkey
JOIN src_region g ON n.n_regionkey = g.r_regionkey
"""

# Orders naming no source customer.
ORPHAN_ORDERS_SQL = """
SELECT o.o_orderkey, o.o_custkey, o.o_totalprice FROM order_source o
WHERE NOT EXISTS (SELECT 1 FROM cust_source c WHERE c.c_custkey = o.o_custkey)
"""

# Customers whose orders changed after the customer row.
STALE_ROLLUPS_SQL = """
SELECT c.c_custkey, c.updated_at AS customer_updated_at, max(o.updated_at) AS latest_order_update,
       count(*) FILTER (WHERE o.updated_at > c.updated_at) AS orders_after
FROM cust_source c JOIN order_source o ON o.o_custkey = c.c_custkey
WHERE c.updated_at IS NOT NULL
GROUP BY c.c_custkey, c.updated_at
HAVING count(*) FILTER (WHERE o.updated_at > c.updated_at) > 0
"""

# Customer entities whose source key is gone.
VANISHED_SOURCE_ROWS_SQL = """
SELECT e.object_id, e.source_ref, e.canonical_name FROM entity_store e
WHERE e.subtype = 'customer' AND e.source = 'tpch'
  AND NOT EXISTS (SELECT 1 FROM cust_source c WHERE CAST(c.c_custkey AS VARCHAR) = e.source_ref)
"""

# Balance text as a number or an error.
NORMALIZE_NUMBERS_SQL = r"""
WITH t AS (SELECT c_custkey, c_acctbal,
                  regexp_replace(c_acctbal, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bal
           FROM cust_source),
v AS (SELECT c_custkey, bal,
             CASE WHEN regexp_full_match(bal, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(bal AS DOUBLE) END AS parsed
      FROM t)
SELECT c_custkey,
       CASE WHEN bal IS NULL OR bal = '' THEN 0.0
            WHEN parsed IS NOT NULL AND isfinite(parsed) THEN parsed END AS value,
       NOT (bal IS NULL OR bal = '' OR (parsed IS NOT NULL AND isfinite(parsed))) AS is_error
FROM v
"""

# Extraction counts per nation-key slice plus a total row.
EXTRACT_COUNTS_SQL = r"""
WITH cand AS (
  SELECT c.c_nationkey, c.c_name, c.updated_at,
         regexp_replace(c.c_acctbal, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bal
  FROM cust_source c JOIN src_nation n ON c.c_nationkey = n.n_nationkey
  JOIN src_region g ON n.n_regionkey = g.r_regionkey),
chk AS (
  SELECT c_nationkey,
         (c_name IS NOT NULL AND c_name <> '' AND updated_at IS NOT NULL
          AND (bal IS NULL OR bal = ''
               OR (regexp_full_match(bal, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(bal AS DOUBLE))))) AS ok
  FROM cand),
per AS (SELECT k.c_nationkey, count(chk.c_nationkey) AS extracted,
               count(*) FILTER (WHERE chk.ok) AS staged,
               count(*) FILTER (WHERE chk.ok = false) AS failed
        FROM (SELECT DISTINCT c_nationkey FROM cust_source WHERE c_nationkey IS NOT NULL) k
        LEFT JOIN chk ON chk.c_nationkey = k.c_nationkey GROUP BY k.c_nationkey)
SELECT 'c_nationkey=' || CAST(c_nationkey AS VARCHAR) AS partition_key, extracted, staged, failed FROM per
UNION ALL
SELECT NULL, coalesce(sum(extracted), 0), coalesce(sum(staged), 0), coalesce(sum(failed), 0) FROM per
"""

# Names held by several source customers.
DUPLICATE_IDENTITIES_SQL = """
SELECT c_name, count(*) AS keys, list_sort(list(c_custkey)) AS custkeys, min(c_custkey) AS winner
FROM cust_source WHERE c_name IS NOT NULL AND c_name <> ''
GROUP BY c_name HAVING count(*) >= 2
"""

# The source's newest change and its watermark text.
SOURCE_HIGH_WATERMARK_SQL = """
SELECT coalesce(strftime(timezone('UTC', max(updated_at)), '%Y-%m-%d %H:%M:%S.%f') || '+00', '') AS watermark,
       max(updated_at) AS watermark_ts
FROM cust_source
"""

# Source rows changed strictly after 2026-03-01 00:00:00 UTC.
CHANGED_SINCE_SQL = """
SELECT c_custkey, updated_at FROM cust_source WHERE updated_at > TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""

# Mapped rows stamped with the default batch, their nation-key slice and mode.
TAG_BATCH_LINEAGE_SQL = r"""
WITH cand AS (
  SELECT c.c_custkey, c.c_nationkey, c.c_name, c.updated_at,
         regexp_replace(c.c_acctbal, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bal
  FROM cust_source c JOIN src_nation n ON c.c_nationkey = n.n_nationkey
  JOIN src_region g ON n.n_regionkey = g.r_regionkey)
SELECT c_custkey, '00000000-0000-4000-8000-000000000001' AS batch_id,
       'c_nationkey=' || CAST(c_nationkey AS VARCHAR) AS partition_key, 'initial' AS mode
FROM cand
WHERE c_name IS NOT NULL AND c_name <> '' AND updated_at IS NOT NULL
  AND (bal IS NULL OR bal = ''
       OR (regexp_full_match(bal, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(TRY_CAST(bal AS DOUBLE))))
"""
