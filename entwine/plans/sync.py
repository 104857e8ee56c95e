"""Loads of the customer pipeline: backfill, watermark sync, replay, and their bookkeeping.

Initial load: map every source customer, keep the smallest key per identity, insert identities the
entity table lacks. Incremental sync: read customers changed strictly after the saved watermark,
map them (only their own orders are rolled up), and apply them in c_custkey order through the
ordered upsert fold. The saved watermark is a single value read from the ledger before the scan,
so the bound reaches Parquet as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.functions.json_columns import strict_json
from entwine.functions.values import (iso_millis, number_from_text, seconds_between,
                                      timestamp_from_text, watermark_from_text)
from entwine.operators import ledger as LG
from entwine.operators import mapping as M
from entwine.operators import staging as S
from entwine.operators import upsert as U
from entwine.operators.ordered import dense_numbers, largest_before
from entwine.operators.sync import changed_since
from entwine.session import prepare
from entwine.tables import Tables

DEFAULT_AS_OF = "2026-04-01 00:00:00+00"
DEFAULT_REPLAY_SINCE = "2026-03-01 00:00:00+00"
FAILED_OUTCOME = "failed"


def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(prepare(spark), folder)


def _ts(text: str) -> Column:
    return F.lit(text).cast("timestamp")


# ---- initial load --------------------------------------------------------------------------

def initial_entities(t: Tables) -> DataFrame:
    """Entities a first load inserts: smallest key per identity, identities not yet stored."""
    mapped = M.mapped_customers(
        M.customer_candidates(t.cust_source, t.order_source, t.src_nation, t.src_region))
    # min_by keeps the winning row itself, so the mapped rows are computed once; the aggregate
    # combines map-side, so a name shared by many keys costs one partial row per split.
    row = F.struct("c_custkey", "source", "source_ref", "context", "partition_key")
    winners = (mapped.groupBy(*U.IDENTITY).agg(F.min_by(row, F.col("c_custkey")).alias("w"))
               .select(*U.IDENTITY, "w.*"))
    return winners.join(t.entity_store.select(*U.IDENTITY), U.IDENTITY, "left_anti")


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """The entities a backfill inserts into the entity store (reruns insert nothing)."""
    t = _tables(spark, folder)
    return initial_entities(t).select("subtype", "source", "source_ref", "canonical_name",
                                      "context")


def stage_batch(spark: SparkSession, folder: str,
                batch_id: str = "00000000-0000-4000-8000-000000000002",
                mode: str = "initial") -> DataFrame:
    """Mapped customers as staging rows of one batch, with staging ids after the stored ones."""
    t = _tables(spark, folder)
    mapped = M.mapped_customers(
        M.customer_candidates(t.cust_source, t.order_source, t.src_nation, t.src_region))
    top = t.stage_rows.agg(F.max("staging_id")).first()[0]
    numbered = dense_numbers(mapped, ["c_custkey"], F.lit((top if top is not None else -1) + 1),
                             "staging_id")
    return numbered.select("source_ref", "canonical_name", F.lit(batch_id).alias("batch_id"),
                           "partition_key", F.lit(mode).alias("mode"),
                           F.lit(None).cast("timestamp").alias("promoted_at"),
                           F.lit(None).cast("string").alias("last_error"), "staging_id")


# ---- incremental sync ----------------------------------------------------------------------

def sync_outcomes(t: Tables, since: str | None, chunk_width: int = U.DEFAULT_CHUNK_WIDTH,
                  lookback_seconds: int = 0) -> DataFrame:
    """Outcome per source row changed after ``since``: created, updated, unchanged or failed."""
    changed = changed_since(t.cust_source, since, lookback_seconds=lookback_seconds)
    candidates = M.with_mapping_check(
        M.customer_candidates(changed, t.order_source, t.src_nation, t.src_region,
                              restrict_orders=True))
    failed = candidates.where(F.col("error_field").isNotNull()).select(
        "c_custkey", F.col("c_name").alias("canonical_name"), F.lit(FAILED_OUTCOME).alias("outcome"),
        F.array().cast("array<string>").alias("changed_paths"))
    ok = candidates.where(F.col("error_field").isNull())
    rows = ok.select(F.col("c_custkey").alias("order_key"), *M.entity_columns(ok))
    folded = U.fold_in_order(rows, t.entity_store, chunk_width)
    applied = folded.select(
        F.col("order_key").alias("c_custkey"), "canonical_name", "outcome",
        F.when(F.col("outcome") == U.UPDATED, F.array_sort("changed_paths"))
        .otherwise(F.array().cast("array<string>")).alias("changed_paths"))
    return applied.unionByName(failed)


def incremental_sync(spark: SparkSession, folder: str, lookback_seconds: int = 0) -> DataFrame:
    """Customers changed since the saved watermark, applied in key order to the entity store.

    ``lookback_seconds`` (default 0, the strict bound) re-reads a margin below the watermark."""
    t = _tables(spark, folder)
    since = LG.saved_watermark(t.run_ledger, M.PIPELINE_NAME)
    return sync_outcomes(t, since, lookback_seconds=lookback_seconds)


def replay_window(spark: SparkSession, folder: str, since: str = DEFAULT_REPLAY_SINCE) -> DataFrame:
    """The sync re-read from an explicit lower bound instead of the ledger's watermark."""
    return sync_outcomes(_tables(spark, folder), since)


def sync_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """What the next sync would do, per outcome, without writing anything."""
    outcomes = incremental_sync(spark, folder)
    return (outcomes.groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(F.col("outcome") == U.UPDATED, F.size("changed_paths"))
                       .otherwise(0)).cast("bigint").alias("paths")))


def sync_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Time and rows between the saved watermark and the source's newest change."""
    t = _tables(spark, folder)
    saved_text = LG.saved_watermark(t.run_ledger, M.PIPELINE_NAME)
    saved = (watermark_from_text(F.lit(saved_text)) if saved_text is not None
             else F.lit(None).cast("timestamp"))
    after = F.lit(True) if saved_text is None else (F.col("updated_at") > saved)
    stats = t.cust_source.agg(F.max("updated_at").alias("source_high"),
                              F.count_if(after).alias("pending_rows"))
    return stats.select(saved.alias("saved"), "source_high",
                        seconds_between(F.col("source_high"), saved).alias("lag_seconds"),
                        F.col("pending_rows").cast("bigint").alias("pending_rows"))


# ---- ledger --------------------------------------------------------------------------------

def latest_successful_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Per pipeline, the watermark of its most recently started successful run."""
    return LG.latest_succeeded(_tables(spark, folder).run_ledger)


def record_run_finish(spark: SparkSession, folder: str, status: str = LG.SUCCEEDED,
                      finished_at: str = DEFAULT_AS_OF, watermark_set: str | None = None,
                      rows_inserted: int | None = None, rows_rejected: int | None = None,
                      error: str | None = None) -> DataFrame:
    """The latest running customer_sync run after recording its finish."""
    run = LG.latest_running(_tables(spark, folder).run_ledger, M.PIPELINE_NAME)
    return LG.finish(run, status, _ts(finished_at), watermark_set, rows_inserted, rows_rejected,
                     error)


def expire_orphan_runs(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                       max_age_seconds: int = 3600) -> DataFrame:
    """Runs left running for over ``max_age_seconds`` before ``as_of``, to be marked failed."""
    expired = LG.expired_runs(_tables(spark, folder).run_ledger, _ts(as_of), max_age_seconds)
    return expired.select("run_id", "pipeline_name", "started_at",
                          F.lit(LG.FAILED).alias("new_status"))


def expire_runs_in_ledger(ledger: DataFrame, as_of: str = DEFAULT_AS_OF,
                          max_age_seconds: int = 3600) -> DataFrame:
    """The whole ledger with expired runs failed and their error naming the expiry."""
    expired = LG.expired_runs(ledger, _ts(as_of), max_age_seconds)
    changed = expired.withColumn("status", F.lit(LG.FAILED)).withColumn(
        "error", F.lit(f"expired: still running {max_age_seconds} s after start"))
    return LG.replace_runs(ledger, changed)


# ---- change feed ---------------------------------------------------------------------------

def latest_feed_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of each customer in the change feed (largest updated_at, then offset)."""
    feed = _tables(spark, folder).cust_feed
    cols = ["c_custkey", "feed_offset"] + [c for c in feed.columns if c not in ("c_custkey", "feed_offset")]
    latest = feed.groupBy("c_custkey").agg(
        F.max_by(F.struct(*cols), F.struct("updated_at", "feed_offset")).alias("r"))
    return latest.select("r.*")


def feed_lateness_daily(spark: SparkSession, folder: str, late_after_seconds: int = 3600) -> DataFrame:
    """How late change-feed rows arrive, per UTC day of arrival, to size a sync's look-back.

    Redeliveries count once. lag is arrived_at minus updated_at in seconds; late counts rows with
    a lag above ``late_after_seconds``; p50 and p99 are nearest-rank percentiles.
    """
    feed = _tables(spark, folder).cust_feed.dropDuplicates(["feed_offset"])
    lagged = feed.select(F.to_date("arrived_at").alias("day"),
                         seconds_between(F.col("arrived_at"), F.col("updated_at")).alias("lag_s"))
    return lagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("offsets"),
        F.count_if(F.col("lag_s") > late_after_seconds).alias("late"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag_s)").cast("double").alias("p50_lag_s"),
        F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY lag_s)").cast("double").alias("p99_lag_s"),
        F.max("lag_s").alias("max_lag_s"))


def lookup_by_source_ref(spark: SparkSession, folder: str) -> DataFrame:
    """Stored customer entities of the source keys that appear in the change feed."""
    t = _tables(spark, folder)
    refs = t.cust_feed.select(F.col("c_custkey").cast("string").alias("source_ref")).distinct()
    ents = t.entity_store.where((F.col("subtype") == M.CUSTOMER_SUBTYPE)
                                & (F.col("source") == M.CUSTOMER_SOURCE))
    return ents.join(refs, "source_ref", "left_semi").select("object_id", "source_ref",
                                                            "canonical_name")


def missed_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows a strict watermark sync never reads: a run had already saved a watermark at or
    past their updated_at before they arrived.

    Each feed row is matched with the largest watermark of all runs that started before it arrived.
    """
    t = _tables(spark, folder)
    runs = (t.run_ledger
            .where((F.col("pipeline_name") == M.PIPELINE_NAME) & (F.col("status") == LG.SUCCEEDED))
            .select("started_at", watermark_from_text(F.col("watermark_set")).alias("watermark"))
            .where(F.col("watermark").isNotNull()))
    feed = t.cust_feed.select("feed_offset", "c_custkey", "updated_at", "arrived_at").dropDuplicates(["feed_offset"])
    missed = largest_before(feed, "arrived_at", runs, "started_at", "watermark").where(F.col("watermark") >= F.col("updated_at"))
    return missed.select("feed_offset", "c_custkey", "updated_at", "arrived_at", "watermark",
                         seconds_between(F.col("arrived_at"), F.col("updated_at")).alias("lag_seconds"))


# ---- staging gate and retention -------------------------------------------------------------

def staging_gate(spark: SparkSession, folder: str, min_rows: int = 1) -> DataFrame:
    """Staged and rejected rows per batch, whether it passes, and its reasons by count."""
    st = _tables(spark, folder).stage_rows
    totals = st.groupBy("batch_id").agg(F.count(F.lit(1)).alias("staged"),
                                        F.count_if(F.col("last_error").isNotNull()).alias("rejected"))
    reasons = (st.where(F.col("last_error").isNotNull())
               .groupBy("batch_id", "last_error").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("batch_id")
               .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("neg"),
                                                         F.col("last_error").alias("reason"))))
                    .alias("sorted")))
    listed = F.transform(F.coalesce("sorted", F.array().cast("array<struct<neg:bigint,reason:string>>")),
                         lambda x: F.struct(x["reason"].alias("reason"), (-x["neg"]).alias("count")))
    return (totals.join(reasons, "batch_id", "left")
            .select("batch_id", "staged", "rejected", (F.col("staged") >= min_rows).alias("passed"),
                    listed.alias("reasons")))


def retention_candidates(staging: DataFrame, retention_days: int, as_of: Column) -> DataFrame:
    if retention_days <= 0:
        return staging.limit(0)
    cutoff = as_of - F.make_dt_interval(days=F.lit(retention_days))
    return staging.where(F.col("promoted_at").isNotNull() & (F.col("promoted_at") < cutoff))


def staging_retention(spark: SparkSession, folder: str, retention_days: int = 7,
                      as_of: str = DEFAULT_AS_OF, apply: bool = False) -> DataFrame:
    """Rows resolved more than ``retention_days`` before ``as_of``: counted, removed if applied."""
    st = _tables(spark, folder).stage_rows
    n = retention_candidates(st, retention_days, _ts(as_of)).agg(F.count(F.lit(1)).alias("candidates"))
    return n.select("candidates",
                    (F.col("candidates") if apply else F.lit(0)).cast("bigint").alias("deleted"))


# ---- dead letters --------------------------------------------------------------------------

def source_failures(t: Tables) -> DataFrame:
    """Source customers that cannot be mapped, as dead letters with the whole row as payload."""
    candidates = M.with_mapping_check(
        M.customer_candidates(t.cust_source, t.order_source, t.src_nation, t.src_region))
    return candidates.where(F.col("error_field").isNotNull()).select(
        F.lit("source").alias("origin"), F.col("c_custkey").alias("origin_id"),
        F.lit("transform_error").alias("reason_code"),
        F.col("c_custkey").cast("string").alias("source_ref"),
        F.to_json(F.struct(*[F.col(c) for c in t.cust_source.columns]), M.PAYLOAD_JSON_OPTIONS).alias("source_payload"),
        M.mapping_error_message(F.col("error_field")).alias("reason"))


def staging_rejects(rejected: DataFrame) -> DataFrame:
    """Rejected staging rows with their ``error``, as dead letters with the staged entity as payload."""
    return rejected.select(
        F.lit("staging").alias("origin"), F.col("staging_id").alias("origin_id"),
        F.lit("bulk_rejected").alias("reason_code"), "source_ref",
        F.to_json(F.struct("subtype", "source", "source_ref", "canonical_name", "context"),
                  {"ignoreNullFields": "false"}).alias("source_payload"),
        F.col("error").alias("reason"))


def capture_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Transform failures of the source and delivery rejects of the drain, with payloads."""
    t = _tables(spark, folder)
    rejected = S.drain_outcomes(t.stage_rows, t.entity_store).where(F.col("outcome") == U.REJECTED)
    return source_failures(t).unionByName(
        staging_rejects(rejected.select("staging_id", "error").join(t.stage_rows, "staging_id")))


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The updated_at text of each dead letter's payload as UTC ISO text, or an error flag."""
    dl = _tables(spark, folder).dead_letter
    ts = timestamp_from_text(F.get_json_object("source_payload", "$.updated_at"))
    return dl.select("rejection_id", iso_millis(ts).alias("iso"), ts.isNull().alias("is_error"))


def _variant_kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def reprocess_check(dead_letters: DataFrame) -> DataFrame:
    """Whether each dead letter's payload now maps, and the first failing field otherwise."""
    v = F.try_parse_json(strict_json("source_payload"))
    df = dead_letters.withColumn("_v", v)
    payload = F.col("_v")

    def text(path):
        return F.try_variant_get(payload, path, "string")

    def kind(path):
        return _variant_kind(payload, path)

    numeric_kinds = ["BIGINT", "DOUBLE", "INT", "SMALLINT", "TINYINT", "FLOAT"]

    def number_ok(path):
        k = kind(path)
        _, text_error = number_from_text(text(path))
        return (F.coalesce(k, F.lit("VOID")) == "VOID") | k.startswith("DECIMAL") | k.isin(*numeric_kinds) \
            | ((k == "STRING") & ~text_error)

    custkey_ok = F.coalesce(kind("$.c_custkey"), F.lit("VOID")) != "VOID"
    name_ok = (kind("$.c_name") == "STRING") & (text("$.c_name") != "")
    ts_ok = (kind("$.updated_at") == "STRING") & timestamp_from_text(text("$.updated_at")).isNotNull()
    last_kind = F.coalesce(kind("$.last_order_date"), F.lit("VOID"))
    last_ok = (last_kind == "VOID") | ((last_kind == "STRING") & timestamp_from_text(text("$.last_order_date")).isNotNull())
    checks = [("c_custkey", custkey_ok), ("c_name", name_ok), ("c_acctbal", number_ok("$.c_acctbal")),
              ("order_count", number_ok("$.order_count")),
              ("total_orderprice", number_ok("$.total_orderprice")), ("updated_at", ts_ok), ("last_order_date", last_ok)]
    error = None
    for field, ok in checks:
        cond = ~F.coalesce(ok, F.lit(False))
        msg = F.lit(f"{field} is missing or invalid")
        error = F.when(payload.isNull(), F.lit("source_payload is not valid JSON")).when(cond, msg) \
            if error is None else error.when(cond, msg)
    return df.withColumn("error", error).drop("_v")


def payload_rows(dead_letters: DataFrame) -> DataFrame:
    """Dead-letter payloads as denormalised customer rows (text or JSON numbers accepted)."""
    v = F.try_parse_json(strict_json("source_payload"))

    def get(path, kind):
        return F.try_variant_get(v, f"$.{path}", kind)

    return dead_letters.select(
        "rejection_id",
        get("c_custkey", "bigint").alias("c_custkey"), get("c_name", "string").alias("c_name"),
        get("c_address", "string").alias("c_address"), get("c_nationkey", "int").alias("c_nationkey"),
        get("c_phone", "string").alias("c_phone"), get("c_acctbal", "string").alias("c_acctbal"),
        get("c_mktsegment", "string").alias("c_mktsegment"), get("c_comment", "string").alias("c_comment"),
        timestamp_from_text(get("updated_at", "string")).alias("updated_at"),
        F.coalesce(get("order_count", "double"), F.lit(0.0)).cast("int").alias("order_count"),
        F.coalesce(get("total_orderprice", "decimal(22,2)"), F.lit(0).cast("decimal(22,2)"))
        .alias("total_orderprice"),
        F.to_date(get("last_order_date", "string")).alias("last_order_date"))


def reprocess_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Open dead letters retried through the customer mapping rules."""
    dl = _tables(spark, folder).dead_letter.where(F.col("reprocessed_at").isNull())
    return reprocess_check(dl).select("rejection_id", F.col("error").isNull().alias("passed"), "error")


# ---- SQL statements of the same results, for checking over the same Parquet tables -----------

# The watermark of each pipeline's most recently started successful run.
LATEST_SUCCESSFUL_WATERMARK_SQL = """
SELECT pipeline_name, run_id, watermark_set AS watermark FROM (
  SELECT *, row_number() OVER (PARTITION BY pipeline_name ORDER BY started_at DESC, run_id DESC) AS rn
  FROM run_ledger WHERE status = 'succeeded') WHERE rn = 1
"""

# Runs still running an hour before 2026-04-01.
EXPIRE_ORPHAN_RUNS_SQL = """
SELECT run_id, pipeline_name, started_at, 'failed' AS new_status FROM run_ledger
WHERE status = 'running' AND started_at < TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 1 HOUR
"""

# The newest version of each customer in the feed.
LATEST_FEED_VERSIONS_SQL = """
SELECT c_custkey, feed_offset, c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment,
       c_comment, updated_at, arrived_at
FROM (SELECT *, row_number() OVER (PARTITION BY c_custkey ORDER BY updated_at DESC, feed_offset DESC) AS rn
      FROM cust_feed) WHERE rn = 1
"""

# Stored customer entities of the keys in the feed.
LOOKUP_BY_SOURCE_REF_SQL = """
SELECT object_id, source_ref, canonical_name FROM entity_store
WHERE subtype = 'customer' AND source = 'tpch'
  AND source_ref IN (SELECT CAST(c_custkey AS VARCHAR) FROM cust_feed)
"""

# Feed rows a strict watermark sync never reads.
MISSED_LATE_ROWS_SQL = """
WITH runs AS (SELECT started_at, CAST(watermark_set AS TIMESTAMPTZ) AS wm FROM run_ledger
              WHERE pipeline_name = 'customer_sync' AND status = 'succeeded'
                AND watermark_set IS NOT NULL AND watermark_set <> ''),
feed AS (SELECT DISTINCT feed_offset, c_custkey, updated_at, arrived_at FROM cust_feed),
j AS (SELECT f.feed_offset, f.c_custkey, f.updated_at, f.arrived_at,
             (SELECT max(r.wm) FROM runs r WHERE r.started_at < f.arrived_at) AS watermark
      FROM feed f)
SELECT feed_offset, c_custkey, updated_at, arrived_at, watermark,
       (epoch_us(arrived_at) - epoch_us(updated_at)) / 1e6 AS lag_seconds
FROM j WHERE watermark IS NOT NULL AND watermark >= updated_at
"""

# Retention candidates: resolved more than seven days before 2026-04-01.
STAGING_RETENTION_SQL = """
SELECT count(*) AS candidates, CAST(0 AS BIGINT) AS deleted FROM stage_rows
WHERE promoted_at IS NOT NULL AND promoted_at < TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 7 DAY
"""

# Feed lateness per UTC day of arrival (nearest-rank percentiles).
FEED_LATENESS_DAILY_SQL = """
WITH f AS (SELECT DISTINCT feed_offset, updated_at, arrived_at FROM cust_feed),
l AS (SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS day,
             (epoch_us(arrived_at) - epoch_us(updated_at)) / 1e6 AS lag_s FROM f),
r AS (SELECT day, lag_s, row_number() OVER (PARTITION BY day ORDER BY lag_s) AS rn,
             count(*) OVER (PARTITION BY day) AS n FROM l)
SELECT day, count(*) AS offsets, count(*) FILTER (WHERE lag_s > 3600) AS late,
       min(lag_s) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_lag_s,
       min(lag_s) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99_lag_s, max(lag_s) AS max_lag_s
FROM r GROUP BY day
"""

# Staged and rejected rows per batch, with reasons by count.
STAGING_GATE_SQL = """
WITH r AS (SELECT batch_id, last_error AS reason, count(*) AS n FROM stage_rows
           WHERE last_error IS NOT NULL GROUP BY 1, 2)
SELECT s.batch_id, s.staged, s.rejected, s.staged >= 1 AS passed,
       coalesce((SELECT list({'reason': r.reason, 'count': r.n} ORDER BY r.n DESC, r.reason)
                 FROM r WHERE r.batch_id = s.batch_id), []) AS reasons
FROM (SELECT batch_id, count(*) AS staged, count(last_error) AS rejected FROM stage_rows GROUP BY batch_id) s
"""

# Saved watermark, source high and the rows between them.
SYNC_LAG_SQL = """
WITH w AS (SELECT CASE WHEN watermark_set IS NULL OR trim(watermark_set) = '' THEN NULL
                       ELSE CAST(watermark_set AS TIMESTAMPTZ) END AS saved
           FROM (SELECT *, row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS rn
                 FROM run_ledger WHERE pipeline_name = 'customer_sync' AND status = 'succeeded')
           WHERE rn = 1),
s AS (SELECT (SELECT saved FROM w) AS saved)
SELECT s.saved, max(c.updated_at) AS source_high,
       (epoch_us(max(c.updated_at)) - epoch_us(s.saved)) / 1e6 AS lag_seconds,
       count(*) FILTER (WHERE s.saved IS NULL OR c.updated_at > s.saved) AS pending_rows
FROM cust_source c, s GROUP BY s.saved
"""
