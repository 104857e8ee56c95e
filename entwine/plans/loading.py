"""Jobs over the loader's staging and entity tables: validation, promotion, drain and upsert.

The initial path promotes staged rows set-based: reject rows missing required fields, insert one
row per identity the entity table lacks (smallest staging_id wins), skip the rest. The incremental
path drains pending rows strictly in staging_id order through the ordered upsert fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.functions.json_columns import diff_json, merge_json
from entwine.operators import staging as S
from entwine.operators import upsert as U
from entwine.operators.mapping import PIPELINE_NAME
from entwine.operators.ordered import ordered_positions
from entwine.session import prepare
from entwine.tables import Tables

DEFAULT_AS_OF = "2026-04-01 00:00:00+00"
DEFAULT_CHUNK_SIZE = 500


def as_of_ts(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp")


def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(prepare(spark), folder)


# ---- staging selection and validation ------------------------------------------------------

def pending_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows still waiting: incremental unanswered, or initial unpromoted without error."""
    return S.pending_rows(_tables(spark, folder).stage_rows).select("staging_id", "batch_id", "mode")


def validate_bulk_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first missing or invalid field of each incremental row, in the sync's field order."""
    st = _tables(spark, folder).stage_rows.where(F.col("mode") == S.INCREMENTAL)
    return S.validate_bulk(st).where(F.col("error").isNotNull()).select("staging_id", "error")


def reject_missing_required(spark: SparkSession, folder: str) -> DataFrame:
    """Pending initial rows lacking a required envelope field or a parseable context."""
    st = _tables(spark, folder).stage_rows.where(
        (F.col("mode") == S.INITIAL) & F.col("promoted_at").isNull())
    return (S.with_context_kind(st).where(S.missing_required())
            .select("staging_id", "batch_id", F.lit(S.MISSING_REQUIRED).alias("last_error")))


# ---- identity ------------------------------------------------------------------------------

def match_identity(spark: SparkSession, folder: str) -> DataFrame:
    """The stored entity of each staging row by exact (subtype, canonical_name), or NULL."""
    t = _tables(spark, folder)
    return (t.stage_rows.select("staging_id", *U.IDENTITY)
            .join(t.entity_store.select("object_id", *U.IDENTITY), U.IDENTITY, "left")
            .select("staging_id", "object_id"))


def _pairs(t: Tables) -> DataFrame:
    return (t.stage_rows.select("staging_id", *U.IDENTITY, F.col("context").alias("incoming"))
            .join(t.entity_store.select("object_id", *U.IDENTITY, F.col("context").alias("stored")),
                  U.IDENTITY, "inner"))


def merge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each staging context deep-merged into the stored context of its identity."""
    pairs = _pairs(_tables(spark, folder))
    return pairs.select("staging_id", "object_id", merge_json("stored", "incoming").alias("merged"))


def diff_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Dot paths where each staging context differs from its identity's stored context."""
    pairs = _pairs(_tables(spark, folder))
    return pairs.select("staging_id", "object_id",
                        diff_json("stored", "incoming").alias("changed_paths"))


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """One staging row (smallest staging_id) per valid initial identity the store lacks."""
    t = _tables(spark, folder)
    considered = S.with_context_kind(S.pending_initial(t.stage_rows))
    valid = considered.where(~S.missing_required())
    return S.identity_winners(valid, t.entity_store).select(*U.IDENTITY, "staging_id")


# ---- initial promotion ---------------------------------------------------------------------

def promote_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of promoting the pending initial rows: rejected, held, inserted or skipped."""
    t = _tables(spark, folder)
    return S.promote_outcomes(t.stage_rows, t.entity_store).select("staging_id", "outcome",
                                                                   "last_error")


def load_markers(outcomes: DataFrame, pipeline_name: str = PIPELINE_NAME) -> DataFrame:
    """One initial_load marker per promoted batch, even when it inserts nothing."""
    return (outcomes.groupBy("batch_id")
            .agg(F.count_if(F.col("outcome") == "inserted").alias("inserted_count"),
                 F.count_if(F.col("outcome") == "rejected").alias("rejected_count"))
            .select(F.lit("initial_load").alias("change_type"),
                    F.lit(pipeline_name).alias("pipeline_name"), "batch_id", "inserted_count",
                    "rejected_count", F.lit(None).cast("bigint").alias("subject_id")))


def initial_load_marker(spark: SparkSession, folder: str) -> DataFrame:
    """The change-log marker each promoted initial batch gets, with its counts."""
    t = _tables(spark, folder)
    return load_markers(S.promote_outcomes(t.stage_rows, t.entity_store))


# ---- incremental drain ---------------------------------------------------------------------

def _drain(t: Tables) -> DataFrame:
    return S.drain_outcomes(t.stage_rows, t.entity_store)


def drain_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every pending incremental row resolved in staging order, one outcome per row."""
    return _drain(_tables(spark, folder)).select("staging_id", "outcome", "error", "changed_paths")


def drained_table(t: Tables, outcomes: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    finals = U.touched_finals(outcomes.where(F.col("outcome") != U.REJECTED), "staging_id")
    return U.apply_to_table(t.entity_store, finals, as_of_ts(as_of))


def upsert_entities(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The entity table after the drain: every stored entity plus the created ones."""
    t = _tables(spark, folder)
    table = drained_table(t, _drain(t), as_of)
    return table.select(*U.IDENTITY, "object_id", "source", "source_ref", "context", "touched")


def upsert_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Identities with several valid pending rows, folded in order onto the stored document."""
    t = _tables(spark, folder)
    outcomes = _drain(t).where(F.col("outcome") != U.REJECTED)
    counts = (outcomes.groupBy(*U.IDENTITY)
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.col("outcome") == U.CREATED).alias("created"),
                   F.count_if(F.col("outcome") == U.UPDATED).alias("updated"))
              .where(F.col("rows") >= 2))
    finals = U.touched_finals(outcomes, "staging_id").select(*U.IDENTITY, "context", "source_ref")
    stored = t.entity_store.select(*U.IDENTITY, F.col("context").alias("stored_context"),
                                   F.col("source_ref").alias("stored_source_ref"))
    return (counts.join(finals, U.IDENTITY, "left").join(stored, U.IDENTITY, "left")
            .select(*U.IDENTITY, "rows", "created", "updated",
                    F.coalesce("context", "stored_context").alias("final_context"),
                    F.coalesce("source_ref", "stored_source_ref").alias("final_source_ref")))


def change_log_rows(outcomes: DataFrame, table: DataFrame) -> DataFrame:
    """Change-log rows of a drain: one per created or updated row, in staging order."""
    logged = outcomes.where(F.col("outcome").isin(U.CREATED, U.UPDATED))
    created_meta = F.to_json(F.struct("subtype", "canonical_name", "source", "source_ref"))
    updated_meta = F.to_json(F.struct("subtype", "canonical_name", "changed_paths"))
    if "touched" in table.columns:
        table = table.where(F.col("touched"))
    ids = table.select(*U.IDENTITY, F.col("object_id").alias("subject_id"))
    return (logged.join(ids, U.IDENTITY, "left")
            .select("staging_id", F.col("outcome").alias("change_type"), "canonical_name",
                    F.when(F.col("outcome") == U.CREATED, created_meta)
                    .otherwise(updated_meta).alias("metadata"),
                    "subject_id"))


def entity_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """The change-log rows a drain appends: created and updated outcomes only."""
    t = _tables(spark, folder)
    outcomes = _drain(t)
    return change_log_rows(outcomes, drained_table(t, outcomes)).orderBy("staging_id")


def outcome_totals(spark: SparkSession, folder: str,
                   chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Per batch: rows posted, each outcome's count and delivery calls of ``chunk_size`` rows."""
    outcomes = _drain(_tables(spark, folder))
    agg = (outcomes.groupBy("batch_id")
           .agg(F.count(F.lit(1)).alias("posted"),
                *[F.count_if(F.col("outcome") == o).alias(o)
                  for o in (U.CREATED, U.UPDATED, U.UNCHANGED, U.REJECTED)]))
    calls = F.expr(f"(posted + {chunk_size - 1}) div {chunk_size}").cast("bigint")
    return agg.withColumn("calls", calls)


def write_back_outcomes(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The staging table after a drain: answered rows stamped, accepted cleared, rejected set."""
    t = _tables(spark, folder)
    return S.write_back(t.stage_rows, _drain(t), as_of_ts(as_of)).select(
        "staging_id", "promoted_at", "last_error")


def delivery_chunks(spark: SparkSession, folder: str, size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Pending incremental rows cut into ordered chunks of ``size`` rows per batch."""
    pending = S.pending_incremental(_tables(spark, folder).stage_rows).select("staging_id",
                                                                               "batch_id")
    ranked = ordered_positions(pending, ["batch_id"], "staging_id", "position")
    return ranked.select("staging_id", "batch_id",
                         F.expr(f"position div {int(size)}").cast("int").alias("chunk"),
                         "position")


# ---- SQL statements of the same results, for checking over the same Parquet tables -----------

# Staging rows still waiting to be resolved.
PENDING_ROWS_SQL = """
SELECT staging_id, batch_id, mode FROM stage_rows
WHERE promoted_at IS NULL AND (mode = 'incremental' OR (mode = 'initial' AND last_error IS NULL))
"""

# The stored entity of each staging row by exact identity.
MATCH_IDENTITY_SQL = """
SELECT s.staging_id, e.object_id FROM stage_rows s
LEFT JOIN entity_store e ON e.subtype = s.subtype AND e.canonical_name = s.canonical_name
"""

# Pending incremental rows cut into chunks of 500 per batch.
DELIVERY_CHUNKS_SQL = """
SELECT staging_id, batch_id, CAST((rn - 1) // 500 AS INTEGER) AS chunk, rn - 1 AS position FROM (
  SELECT staging_id, batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY staging_id) AS rn
  FROM stage_rows WHERE mode = 'incremental' AND promoted_at IS NULL)
"""

# Pending initial rows missing a required field or a parseable context.
REJECT_MISSING_REQUIRED_SQL = """
SELECT staging_id, batch_id, 'missing_required_field' AS last_error FROM stage_rows
WHERE mode = 'initial' AND promoted_at IS NULL
  AND (subtype IS NULL OR subtype = '' OR canonical_name IS NULL OR canonical_name = ''
       OR source IS NULL OR source = '' OR source_ref IS NULL OR source_ref = ''
       OR context IS NULL OR NOT coalesce(json_valid(context), false))
"""

# The first missing field of each incremental row, in the sync's order.
VALIDATE_BULK_ROWS_SQL = """
SELECT staging_id,
       CASE WHEN subtype IS NULL OR subtype = '' THEN 'field "subtype" is required'
            WHEN source IS NULL OR source = '' THEN 'field "source" is required'
            WHEN source_ref IS NULL OR source_ref = '' THEN 'field "source_ref" is required'
            WHEN canonical_name IS NULL OR canonical_name = '' THEN 'field "canonical_name" is required'
            ELSE 'field "context" is required' END AS error
FROM stage_rows
WHERE mode = 'incremental'
  AND (subtype IS NULL OR subtype = '' OR source IS NULL OR source = '' OR source_ref IS NULL
       OR source_ref = '' OR canonical_name IS NULL OR canonical_name = '' OR context IS NULL
       OR NOT coalesce(json_valid(context), false)
       OR json_type(CAST(context AS JSON)) NOT IN ('OBJECT', 'ARRAY'))
"""

# One staging row per valid initial identity the entity store lacks.
INSERT_IF_ABSENT_SQL = """
SELECT s.subtype, s.canonical_name, min(s.staging_id) AS staging_id FROM stage_rows s
WHERE s.mode = 'initial' AND s.promoted_at IS NULL AND s.last_error IS NULL
  AND s.subtype <> '' AND s.canonical_name <> '' AND s.source <> '' AND s.source_ref <> ''
  AND s.context IS NOT NULL AND coalesce(json_valid(s.context), false)
  AND NOT EXISTS (SELECT 1 FROM entity_store e
                  WHERE e.subtype = s.subtype AND e.canonical_name = s.canonical_name)
GROUP BY s.subtype, s.canonical_name
"""

# Outcome of promoting every pending initial row.
PROMOTE_INITIAL_SQL = """
WITH c AS (SELECT *, (subtype IS NULL OR subtype = '' OR canonical_name IS NULL OR canonical_name = ''
                      OR source IS NULL OR source = '' OR source_ref IS NULL OR source_ref = ''
                      OR context IS NULL OR NOT coalesce(json_valid(context), false)) AS missing
           FROM stage_rows WHERE mode = 'initial' AND promoted_at IS NULL),
w AS (SELECT min(staging_id) AS staging_id FROM c
      WHERE NOT missing AND last_error IS NULL
        AND NOT EXISTS (SELECT 1 FROM entity_store e
                        WHERE e.subtype = c.subtype AND e.canonical_name = c.canonical_name)
      GROUP BY subtype, canonical_name)
SELECT c.staging_id,
       CASE WHEN missing THEN 'rejected' WHEN last_error IS NOT NULL THEN 'held'
            WHEN c.staging_id IN (SELECT staging_id FROM w) THEN 'inserted' ELSE 'skipped' END AS outcome,
       CASE WHEN missing THEN 'missing_required_field' ELSE last_error END AS last_error
FROM c
"""

# One initial_load marker per promoted batch.
INITIAL_LOAD_MARKER_SQL = """
WITH p AS (""" + PROMOTE_INITIAL_SQL + """),
b AS (SELECT s.batch_id, p.outcome FROM p JOIN stage_rows s ON s.staging_id = p.staging_id)
SELECT 'initial_load' AS change_type, 'customer_sync' AS pipeline_name, batch_id,
       count(*) FILTER (WHERE outcome = 'inserted') AS inserted_count,
       count(*) FILTER (WHERE outcome = 'rejected') AS rejected_count, CAST(NULL AS BIGINT) AS subject_id
FROM b GROUP BY batch_id
"""
