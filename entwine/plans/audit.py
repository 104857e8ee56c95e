"""Audit and monitoring reports over the loader's tables.

Top-k reports use ``row_number() <= k`` over a window, which Spark plans with a map-side group
limit, so each task ships at most k rows per group. Percentiles are nearest-rank
(``percentile_disc``), or ``percentile_approx`` where an approximation is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entwine.functions.values import number_from_text, seconds_between
from entwine.operators import ledger as LG
from entwine.operators import upsert as U
from entwine.session import prepare
from entwine.tables import Tables, read_table

WINDOW_SECONDS = 300


def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(prepare(spark), folder)


def nearest_rank(column: str, share: float) -> Column:
    """The smallest value with at least ``share`` of the values at or below it."""
    return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {column})")


def _duration(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("duration_s", seconds_between(F.col("finished_at"), F.col("started_at")))


def _top_k(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .withColumn("rank", F.col("rank").cast("int"))


# ---- staging -------------------------------------------------------------------------------

def rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per rejection reason within each batch, ranked largest first."""
    st = _tables(spark, folder).stage_rows.where(F.col("last_error").isNotNull())
    counts = st.groupBy("batch_id", "last_error").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("batch_id").orderBy(F.desc("rows"), F.asc("last_error"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def batch_states(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and mode: pending, held, accepted and rejected rows, first staged, last resolved."""
    st = _tables(spark, folder).stage_rows
    p, e = F.col("promoted_at").isNull(), F.col("last_error").isNull()
    return st.groupBy("batch_id", "mode").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p & e).alias("pending"), F.count_if(p & ~e).alias("held"),
        F.count_if(~p & e).alias("accepted"), F.count_if(~p & ~e).alias("rejected"),
        F.min("ingested_at").alias("first_ingested"), F.max("promoted_at").alias("last_promoted"))


def load_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Entities per subtype with the staging rejects of that subtype and their first reason."""
    t = _tables(spark, folder)
    ents = t.entity_store.groupBy("subtype").agg(F.count(F.lit(1)).alias("entities"))
    rej = (t.stage_rows.where(F.col("promoted_at").isNotNull() & F.col("last_error").isNotNull())
           .groupBy("subtype").agg(F.count(F.lit(1)).alias("rejects"),
                                   F.min("last_error").alias("first_error")))
    return (ents.join(rej, "subtype", "left")
            .select("subtype", "entities", F.coalesce("rejects", F.lit(0)).cast("bigint").alias("rejects"),
                    "first_error"))


def recent_rejects(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k most recently rejected staging rows."""
    st = _tables(spark, folder).stage_rows.where(
        F.col("last_error").isNotNull() & F.col("promoted_at").isNotNull())
    order = [F.desc("promoted_at"), F.desc("staging_id")]
    top = st.orderBy(*order).limit(k)
    return _top_k(top, [], order, k).select("rank", "staging_id", "batch_id", "canonical_name",
                                            "last_error", "promoted_at")


def hot_identities(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k identities with the most staging rows."""
    st = _tables(spark, folder).stage_rows.where(
        F.col("subtype").isNotNull() & F.col("canonical_name").isNotNull())
    counts = st.groupBy(*U.IDENTITY).agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_if(F.col("promoted_at").isNull()).alias("pending"))
    order = [F.desc("rows"), F.asc("subtype"), F.asc("canonical_name")]
    top = counts.orderBy(*order).limit(k)
    return _top_k(top, [], order, k).select("rank", "subtype", "canonical_name", "rows", "pending")


def approx_distinct_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct identities per batch (HyperLogLog++, 1% relative deviation)."""
    st = _tables(spark, folder).stage_rows
    ident = F.when(F.col("subtype").isNotNull() & F.col("canonical_name").isNotNull(),
                   F.struct(*U.IDENTITY))
    return st.groupBy("batch_id").agg(
        F.approx_count_distinct(ident, rsd=0.01).cast("double").alias("estimate"),
        F.count(F.lit(1)).alias("rows"))


# ---- change log ----------------------------------------------------------------------------

def change_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Changes per UTC day and type, with distinct entities touched."""
    log = _tables(spark, folder).change_log
    return (log.groupBy(F.to_date("created_at").alias("day"), "change_type")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("subject_id").alias("subjects")))


def changed_path_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each context path changes across logged updates, and for how many entities."""
    log = _tables(spark, folder).change_log.where(F.col("change_type") == "updated")
    paths = F.from_json(F.get_json_object("metadata", "$.changed_paths"), "array<string>")
    rows = log.select("log_id", "subject_id", F.explode(F.array_distinct(paths)).alias("path"))
    return rows.where(F.col("path").isNotNull()).groupBy("path").agg(
        F.count(F.lit(1)).alias("updates"), F.count_distinct("subject_id").alias("subjects"))


def recent_load_markers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The latest initial_load markers of every pipeline, fields read from their metadata."""
    log = _tables(spark, folder).change_log.where(F.col("change_type") == "initial_load")
    meta = log.select(
        "log_id", "created_at",
        F.get_json_object("metadata", "$.pipeline_name").alias("pipeline_name"),
        F.get_json_object("metadata", "$.batch_id").alias("batch_id"),
        F.get_json_object("metadata", "$.inserted_count").try_cast("bigint").alias("inserted_count"),
        F.get_json_object("metadata", "$.rejected_count").try_cast("bigint").alias("rejected_count"))
    ranked = _top_k(meta, ["pipeline_name"], [F.desc("created_at"), F.desc("log_id")], k)
    return ranked.select("pipeline_name", "rank", "log_id", "created_at", "batch_id",
                         "inserted_count", "rejected_count")


# ---- dead letters --------------------------------------------------------------------------

def open_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Unresolved dead letters per pipeline and reason code, oldest and newest."""
    dl = _tables(spark, folder).dead_letter.where(F.col("reprocessed_at").isNull())
    return dl.groupBy("pipeline_name", "reason_code").agg(
        F.count(F.lit(1)).alias("open"), F.min("rejected_at").alias("oldest"),
        F.max("rejected_at").alias("newest"))


# ---- run ledger ----------------------------------------------------------------------------

def recent_runs(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k latest runs of every pipeline with status, counts and duration."""
    ledger = _duration(_tables(spark, folder).run_ledger)
    ranked = _top_k(ledger, ["pipeline_name"], [F.desc("started_at"), F.desc("run_id")], k)
    return ranked.select("pipeline_name", "rank", "run_id", "mode", "status", "started_at",
                         "duration_s", "rows_inserted", "rows_rejected")


def run_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Run counts, success rate and nearest-rank duration percentiles per pipeline and mode."""
    ledger = _duration(_tables(spark, folder).run_ledger)
    s = F.col("status")
    agg = ledger.groupBy("pipeline_name", "mode").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(s == LG.SUCCEEDED).alias("succeeded"),
        F.count_if(s == LG.FAILED).alias("failed"), F.count_if(s == LG.RUNNING).alias("running"),
        nearest_rank("duration_s", 0.5).alias("p50_s"), nearest_rank("duration_s", 0.95).alias("p95_s"),
        F.max("duration_s").alias("max_s"))
    done = F.col("succeeded") + F.col("failed")
    return agg.select("pipeline_name", "mode", "runs", "succeeded", "failed", "running",
                      F.when(done > 0, F.col("succeeded") / done).alias("success_rate"),
                      F.col("p50_s").cast("double").alias("p50_s"),
                      F.col("p95_s").cast("double").alias("p95_s"), "max_s")


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile durations per pipeline (rank error 1e-4)."""
    ledger = _duration(_tables(spark, folder).run_ledger).where(F.col("finished_at").isNotNull())
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], 10000)
    agg = ledger.groupBy("pipeline_name").agg(F.count(F.lit(1)).alias("finished"), q.alias("q"))
    return agg.select("pipeline_name", "finished", F.col("q")[0].alias("p50_s"),
                      F.col("q")[1].alias("p90_s"), F.col("q")[2].alias("p99_s"))


def health_windows(ledger: DataFrame) -> DataFrame:
    """Runs, failures and p95 duration per pipeline, mode and epoch-aligned five minutes."""
    start = F.timestamp_seconds(
        F.floor(F.unix_micros("started_at") / F.lit(WINDOW_SECONDS * 1_000_000)) * WINDOW_SECONDS)
    return (_duration(ledger).withColumn("window_start", start)
            .groupBy("pipeline_name", "mode", "window_start")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(F.col("status") == LG.FAILED).alias("failures"),
                 nearest_rank("duration_s", 0.95).cast("double").alias("p95_duration_s")))


def run_health_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Health per five-minute window with the one-in-five and three-in-fifteen failure alarms."""
    windows = health_windows(_tables(spark, folder).run_ledger)
    last_15 = (Window.partitionBy("pipeline_name", "mode")
               .orderBy(F.unix_seconds("window_start"))
               .rangeBetween(-2 * WINDOW_SECONDS, 0))
    return windows.select("pipeline_name", "mode", "window_start", "runs", "failures",
                          "p95_duration_s", (F.col("failures") >= 1).alias("alarm_5m"),
                          (F.sum("failures").over(last_15) >= 3).alias("alarm_15m"))


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Longest and current runs of consecutive failures per pipeline (gaps and islands)."""
    ledger = _tables(spark, folder).run_ledger.where(F.col("status").isin(LG.SUCCEEDED, LG.FAILED))
    order = Window.partitionBy("pipeline_name").orderBy("started_at", "run_id")
    ok = (F.col("status") == LG.SUCCEEDED).cast("int")
    marked = ledger.withColumn("island", F.sum(ok).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    last = ledger.groupBy("pipeline_name").agg(
        F.max_by("status", F.struct("started_at", "run_id")).alias("last_status"),
        F.max(F.when(F.col("status") == LG.SUCCEEDED, F.struct("started_at", "run_id"))).alias("last_ok"))
    streaks = (marked.where(F.col("status") == LG.FAILED)
               .groupBy("pipeline_name", "island")
               .agg(F.count(F.lit(1)).alias("length"), F.max("started_at").alias("latest")))
    per = streaks.groupBy("pipeline_name").agg(
        F.max("length").alias("longest"), F.max_by("length", "island").alias("final_length"),
        F.max("latest").alias("last_failure"))
    return (per.join(last, "pipeline_name")
            .select("pipeline_name", F.col("longest").cast("int").alias("longest"),
                    F.when(F.col("last_status") == LG.FAILED, F.col("final_length")).otherwise(0)
                    .cast("int").alias("current"), "last_failure"))


# ---- source quality ------------------------------------------------------------------------

TEXT_COLUMNS = ("c_name", "c_address", "c_phone", "c_acctbal", "c_mktsegment", "c_comment")
PROFILED_COLUMNS = ("c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal", "c_mktsegment",
                    "c_comment", "updated_at")
WHITE = "[ \\t\\r\\n]"


def source_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, empty, blank, padded and non-ASCII text and invalid values per source column."""
    t = _tables(spark, folder)
    nations = t.src_nation.select(F.col("n_nationkey").alias("c_nationkey"), F.lit(True).alias("_known"))
    src = t.cust_source.join(nations, "c_nationkey", "left")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in PROFILED_COLUMNS:
        v = F.col(c)
        aggs.append(F.count_if(v.isNull()).alias(f"{c}__nulls"))
        if c in TEXT_COLUMNS:
            empty = v == ""
            blank = ~empty & v.rlike(f"^{WHITE}+\\z")
            padded = ~empty & ~blank & v.rlike(f"^{WHITE}|{WHITE}\\z")
            aggs += [F.count_if(empty).alias(f"{c}__empty"), F.count_if(blank).alias(f"{c}__blank"),
                     F.count_if(padded).alias(f"{c}__padded"),
                     F.count_if(v.rlike("[^\\x00-\\x7F]")).alias(f"{c}__non_ascii")]
    _, bal_error = number_from_text(F.col("c_acctbal"))
    aggs.append(F.count_if(bal_error).alias("c_acctbal__invalid"))
    aggs.append(F.count_if(F.col("c_nationkey").isNotNull() & F.col("_known").isNull())
                .alias("c_nationkey__invalid"))
    wide = src.agg(*aggs)
    rows = []
    for c in PROFILED_COLUMNS:
        def metric(m):
            name = f"{c}__{m}"
            return F.col(name) if name in wide.columns else F.lit(0)
        rows.append(F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("rows"),
                             *[metric(m).cast("bigint").alias(m)
                               for m in ("nulls", "empty", "blank", "padded", "non_ascii", "invalid")]))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# ---- stored contexts -----------------------------------------------------------------------

NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _is_number(kind: Column) -> Column:
    return kind.isin(*NUMERIC_KINDS) | kind.startswith("DECIMAL")


def _is_string(kind: Column) -> Column:
    return kind == "STRING"


def extract_context_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Typed business fields read from stored customer contexts by key path."""
    ents = _tables(spark, folder).entity_store.where(F.col("subtype") == "customer")
    v = F.try_parse_json("context")
    df = ents.select("object_id", v.alias("v"))
    doc = F.col("v")

    def typed(path, kinds_ok, target):
        return F.when(kinds_ok(_kind(doc, path)), F.try_variant_get(doc, path, target))

    bal = typed("$.measures.account_balance_usd", _is_number, "double")
    cnt_kind = _kind(doc, "$.measures.order_count")
    # Through a decimal, as a double would round counts beyond 2**53.
    cnt_val = F.try_variant_get(doc, "$.measures.order_count", "decimal(38,10)")
    cnt = F.when(_is_number(cnt_kind) & (cnt_val == F.floor(cnt_val)), cnt_val.try_cast("bigint"))
    return df.select(
        "object_id", bal.alias("account_balance_usd"), cnt.alias("order_count"),
        typed("$.processes.activity_state", _is_string, "string").alias("activity_state"),
        typed("$.locations.nation", _is_string, "string").alias("nation"),
        typed("$.temporals.source_updated_at", _is_string, "string").alias("source_updated_at"),
        F.when(_kind(doc, "$.attributes.tags").isin("ARRAY<STRING>", "ARRAY<VOID>"),
               F.try_variant_get(doc, "$.attributes.tags", "array<string>")).alias("tags"))


def validate_context_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every violation of the declared customer context schema in customer staging rows."""
    from entwine.functions.context_schema import context_violations

    st = _tables(spark, folder).stage_rows.where(
        (F.col("subtype") == "customer") & F.col("context").isNotNull())
    found = st.select("staging_id", F.explode(context_violations("context")).alias("v"))
    return found.select("staging_id", F.col("v.path").alias("path"),
                        F.col("v.check").alias("check")).distinct()


# ---- SQL statements of the same results, for checking over the same Parquet tables -----------

# Rows per rejection reason within each batch, ranked.
REJECTION_REASONS_SQL = """
SELECT batch_id, last_error, count(*) AS rows,
       CAST(row_number() OVER (PARTITION BY batch_id ORDER BY count(*) DESC, last_error) AS INTEGER) AS rank
FROM stage_rows WHERE last_error IS NOT NULL GROUP BY batch_id, last_error
"""

# Row states per batch and mode.
BATCH_STATES_SQL = """
SELECT batch_id, mode, count(*) AS rows,
       count(*) FILTER (WHERE promoted_at IS NULL AND last_error IS NULL) AS pending,
       count(*) FILTER (WHERE promoted_at IS NULL AND last_error IS NOT NULL) AS held,
       count(*) FILTER (WHERE promoted_at IS NOT NULL AND last_error IS NULL) AS accepted,
       count(*) FILTER (WHERE promoted_at IS NOT NULL AND last_error IS NOT NULL) AS rejected,
       min(ingested_at) AS first_ingested, max(promoted_at) AS last_promoted
FROM stage_rows GROUP BY batch_id, mode
"""

# Entities per subtype with staging rejects.
LOAD_VERIFICATION_SQL = """
SELECT e.subtype, e.entities, coalesce(r.rejects, 0) AS rejects, r.first_error
FROM (SELECT subtype, count(*) AS entities FROM entity_store GROUP BY subtype) e
LEFT JOIN (SELECT subtype, count(*) AS rejects, min(last_error) AS first_error FROM stage_rows
           WHERE promoted_at IS NOT NULL AND last_error IS NOT NULL GROUP BY subtype) r
  ON r.subtype = e.subtype
"""

# The twenty newest rejected staging rows.
RECENT_REJECTS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY promoted_at DESC, staging_id DESC) AS INTEGER) AS rank,
         staging_id, batch_id, canonical_name, last_error, promoted_at
  FROM stage_rows WHERE last_error IS NOT NULL AND promoted_at IS NOT NULL) WHERE rank <= 20
"""

# The twenty identities with the most staging rows.
HOT_IDENTITIES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, subtype, canonical_name) AS INTEGER) AS rank,
         subtype, canonical_name, count(*) AS rows, count(*) FILTER (WHERE promoted_at IS NULL) AS pending
  FROM stage_rows WHERE subtype IS NOT NULL AND canonical_name IS NOT NULL
  GROUP BY subtype, canonical_name) WHERE rank <= 20
"""

# Changes per UTC day and type.
CHANGE_ACTIVITY_DAILY_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, change_type, count(*) AS entries,
       count(DISTINCT subject_id) AS subjects
FROM change_log GROUP BY 1, 2
"""

# Unresolved dead letters per pipeline and reason.
OPEN_DEAD_LETTERS_SQL = """
SELECT pipeline_name, reason_code, count(*) AS open, min(rejected_at) AS oldest, max(rejected_at) AS newest
FROM dead_letter WHERE reprocessed_at IS NULL GROUP BY pipeline_name, reason_code
"""

# The five latest runs of every pipeline.
RECENT_RUNS_SQL = """
SELECT * FROM (
  SELECT pipeline_name,
         CAST(row_number() OVER (PARTITION BY pipeline_name ORDER BY started_at DESC, run_id DESC) AS INTEGER) AS rank,
         run_id, mode, status, started_at,
         (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_s, rows_inserted, rows_rejected
  FROM run_ledger) WHERE rank <= 5
"""

# Run counts, success rate and nearest-rank duration percentiles.
RUN_DURATION_STATS_SQL = """
WITH d AS (SELECT pipeline_name, mode, status,
                  (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS dur FROM run_ledger),
r AS (SELECT pipeline_name, mode, dur,
             row_number() OVER (PARTITION BY pipeline_name, mode ORDER BY dur) AS rn,
             count(*) OVER (PARTITION BY pipeline_name, mode) AS n
      FROM d WHERE dur IS NOT NULL),
p AS (SELECT pipeline_name, mode,
             min(dur) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_s,
             min(dur) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_s, max(dur) AS max_s
      FROM r GROUP BY pipeline_name, mode)
SELECT s.pipeline_name, s.mode, s.runs, s.succeeded, s.failed, s.running,
       CASE WHEN s.succeeded + s.failed > 0 THEN s.succeeded / (s.succeeded + s.failed) END AS success_rate,
       p.p50_s, p.p95_s, p.max_s
FROM (SELECT pipeline_name, mode, count(*) AS runs,
             count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
             count(*) FILTER (WHERE status = 'failed') AS failed,
             count(*) FILTER (WHERE status = 'running') AS running
      FROM d GROUP BY pipeline_name, mode) s
LEFT JOIN p ON p.pipeline_name = s.pipeline_name AND p.mode = s.mode
"""

# Longest and current failure streaks per pipeline.
FAILURE_STREAKS_SQL = """
WITH r AS (SELECT pipeline_name, status, started_at, run_id,
                  sum(CASE WHEN status = 'succeeded' THEN 1 ELSE 0 END)
                    OVER (PARTITION BY pipeline_name ORDER BY started_at, run_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island,
                  row_number() OVER (PARTITION BY pipeline_name ORDER BY started_at DESC, run_id DESC) AS back
           FROM run_ledger WHERE status IN ('succeeded', 'failed')),
s AS (SELECT pipeline_name, island, count(*) AS len, max(started_at) AS latest
      FROM r WHERE status = 'failed' GROUP BY 1, 2),
last AS (SELECT pipeline_name, status, island FROM r WHERE back = 1)
SELECT s.pipeline_name, CAST(max(s.len) AS INTEGER) AS longest,
       CAST(coalesce(max(s.len) FILTER (WHERE l.status = 'failed' AND s.island = l.island), 0) AS INTEGER) AS current,
       max(s.latest) AS last_failure
FROM s JOIN last l ON l.pipeline_name = s.pipeline_name GROUP BY s.pipeline_name
"""

# How often each context path changes across logged updates.
CHANGED_PATH_COUNTS_SQL = """
WITH u AS (SELECT log_id, subject_id,
                  list_distinct(CAST(json_extract(metadata, '$.changed_paths') AS VARCHAR[])) AS paths
           FROM change_log WHERE change_type = 'updated'
             AND json_type(json_extract(metadata, '$.changed_paths')) = 'ARRAY'),
e AS (SELECT log_id, subject_id, unnest(paths) AS path FROM u)
SELECT path, count(*) AS updates, count(DISTINCT subject_id) AS subjects
FROM e WHERE path IS NOT NULL GROUP BY path
"""

# The latest initial-load markers per pipeline.
RECENT_LOAD_MARKERS_SQL = """
SELECT * FROM (
  SELECT json_extract_string(metadata, '$.pipeline_name') AS pipeline_name,
         CAST(row_number() OVER (PARTITION BY json_extract_string(metadata, '$.pipeline_name')
                                 ORDER BY created_at DESC, log_id DESC) AS INTEGER) AS rank,
         log_id, created_at, json_extract_string(metadata, '$.batch_id') AS batch_id,
         TRY_CAST(json_extract_string(metadata, '$.inserted_count') AS BIGINT) AS inserted_count,
         TRY_CAST(json_extract_string(metadata, '$.rejected_count') AS BIGINT) AS rejected_count
  FROM change_log WHERE change_type = 'initial_load') WHERE rank <= 10
"""

# Health per five-minute window with both alarms.
RUN_HEALTH_WINDOWS_SQL = """
WITH d AS (SELECT pipeline_name, mode, status,
                  to_timestamp(floor(epoch_us(started_at) / 300000000) * 300) AS window_start,
                  (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS dur FROM run_ledger),
r AS (SELECT *, row_number() OVER (PARTITION BY pipeline_name, mode, window_start ORDER BY dur) AS rn,
             count(dur) OVER (PARTITION BY pipeline_name, mode, window_start) AS n FROM d),
w AS (SELECT pipeline_name, mode, window_start, count(*) AS runs,
             count(*) FILTER (WHERE status = 'failed') AS failures,
             min(dur) FILTER (WHERE dur IS NOT NULL AND rn >= ceil(0.95 * n)) AS p95_duration_s
      FROM r GROUP BY 1, 2, 3)
SELECT pipeline_name, mode, window_start, runs, failures, p95_duration_s, failures >= 1 AS alarm_5m,
       sum(failures) OVER (PARTITION BY pipeline_name, mode ORDER BY epoch(window_start)
                           RANGE BETWEEN 600 PRECEDING AND CURRENT ROW) >= 3 AS alarm_15m
FROM w
"""

# Dirt per source column.
SOURCE_QUALITY_PROFILE_SQL = r"""
WITH src AS (SELECT c.*, n.n_nationkey IS NOT NULL AS known
             FROM cust_source c LEFT JOIN src_nation n ON n.n_nationkey = c.c_nationkey),
t AS (SELECT * FROM (VALUES ('c_name'), ('c_address'), ('c_phone'), ('c_acctbal'), ('c_mktsegment'),
                            ('c_comment')) v(column_name)),
long AS (SELECT t.column_name,
                CASE t.column_name WHEN 'c_name' THEN c_name WHEN 'c_address' THEN c_address
                     WHEN 'c_phone' THEN c_phone WHEN 'c_acctbal' THEN c_acctbal
                     WHEN 'c_mktsegment' THEN c_mktsegment ELSE c_comment END AS v
         FROM src, t),
text_stats AS (
  SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS nulls,
         count(*) FILTER (WHERE v = '') AS empty,
         count(*) FILTER (WHERE v <> '' AND regexp_full_match(v, '[ \t\r\n]+')) AS blank,
         count(*) FILTER (WHERE v <> '' AND NOT regexp_full_match(v, '[ \t\r\n]+')
                          AND regexp_matches(v, '^[ \t\r\n]|[ \t\r\n]$')) AS padded,
         count(*) FILTER (WHERE regexp_matches(v, '[^\x00-\x7F]')) AS non_ascii
  FROM long GROUP BY column_name),
bal AS (SELECT count(*) FILTER (WHERE b IS NOT NULL AND b <> ''
                                AND NOT (regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                         AND coalesce(isfinite(TRY_CAST(b AS DOUBLE)), false))) AS invalid
        FROM (SELECT regexp_replace(c_acctbal, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS b FROM src))
SELECT column_name, rows, nulls, empty, blank, padded, non_ascii,
       CASE WHEN column_name = 'c_acctbal' THEN (SELECT invalid FROM bal) ELSE 0 END AS invalid
FROM text_stats
UNION ALL
SELECT 'c_nationkey', count(*), count(*) FILTER (WHERE c_nationkey IS NULL), 0, 0, 0, 0,
       count(*) FILTER (WHERE c_nationkey IS NOT NULL AND NOT known) FROM src
UNION ALL
SELECT 'updated_at', count(*), count(*) FILTER (WHERE updated_at IS NULL), 0, 0, 0, 0, 0 FROM src
"""


DRAFT_CONTEXT_SCHEMA = """
WITH found AS (
    SELECT e.subtype, d.key AS dimension, f.key AS field, f.value, schema_of_variant(f.value) AS kind
    FROM {entities} e, LATERAL variant_explode(try_parse_json(e.context)) d, LATERAL variant_explode(d.value) f
    WHERE d.key IS NOT NULL AND f.key IS NOT NULL
), judged AS (
    SELECT subtype, dimension, field, CASE
        WHEN kind = 'VOID' THEN NULL
        WHEN kind = 'BIGINT' THEN 'integer'
        WHEN kind = 'DOUBLE' OR kind LIKE 'DECIMAL%' THEN
            if(coalesce(try_variant_get(value, '$', 'decimal(38,18)') % 1 = 0, variant_get(value, '$', 'double') % 1 = 0), 'integer', 'number')
        WHEN kind = 'STRING' THEN
            if(value::string RLIKE r'^\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d\\.\\d{{3}}Z$' AND try_cast(value::string AS timestamp) IS NOT NULL, 'datetime', 'string')
        WHEN kind = 'BOOLEAN' THEN 'boolean'
        WHEN kind LIKE 'ARRAY%' THEN 'array'
        ELSE 'object' END AS type
    FROM found
), fields AS (
    SELECT subtype, dimension, field, collect_set(type) AS types, count_if(type IS NULL) > 0 AS nullable, count(*) AS entities
    FROM judged GROUP BY ALL
)
SELECT f.subtype, dimension, field,
       CASE WHEN size(types) = 0 THEN NULL
            WHEN size(types) = 1 THEN types[0]
            WHEN size(array_except(types, array('integer', 'number'))) = 0 THEN 'number'
            WHEN size(array_except(types, array('datetime', 'string'))) = 0 THEN 'string'
            ELSE 'mixed' END AS type,
       nullable, NOT nullable AND f.entities = s.entities AS required, f.entities
FROM fields f JOIN (SELECT subtype, count(*) AS entities FROM {entities} GROUP BY subtype) s ON f.subtype <=> s.subtype
"""


def draft_context_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The fields that stored contexts hold, per entity type: their type, whether they are ever null or missing, and how often they occur.

    One pass over the documents; per field only the set of its types, at most seven, is kept. Contexts that are no JSON
    object hold no field.
    """
    return prepare(spark).sql(DRAFT_CONTEXT_SCHEMA, entities=read_table(spark, folder, "entity_store"))
