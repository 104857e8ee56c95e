"""The loads as jobs that write: initial backfill and incremental sync into a warehouse.

Both jobs record a ``running`` event first and a ``succeeded`` (or ``failed``) event last. The
source high watermark is captured before the source is read, and saved only with the success
event, so a failed sync is recovered by running it again from the same watermark. The driver
holds only scalars: the watermark, the gate's count and the totals written to the ledger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.functions.values import watermark_text
from entwine.operators import ledger as LG
from entwine.operators import mapping as M
from entwine.operators import staging as S
from entwine.operators import upsert as U
from entwine.operators.key_filter import split_by_keys
from entwine.operators.ordered import dense_numbers
from entwine.operators.sync import changed_since
from entwine.operators.warehouse import Warehouse, ledger_event
from entwine.plans.definition import EntityMapping, EntityPipeline, EntitySource, EntityTarget
from entwine.plans.loading import change_log_rows, load_markers
from entwine.session import materialize, prepare
from entwine.tables import Tables


DEFAULT_AS_OF = "2026-04-01 00:00:00+00"
MAINTENANCE = "maintenance"
# Ledger name of runs that promote, drain or tidy without reading the source.
UPKEEP_PIPELINE = f"{M.PIPELINE_NAME}_upkeep"


CUSTOMERS = EntityPipeline(
    name=M.PIPELINE_NAME,
    source=EntitySource(
        everything=lambda spark, folder: _customer_rows(Tables(spark, folder)),
        changes=lambda spark, folder, since, lookback_seconds: _customer_rows(Tables(spark, folder), since, lookback_seconds),
        order=("c_custkey",), change_order=("c_custkey",), watermark=lambda spark, folder: _source_watermark(Tables(spark, folder).cust_source)),
    mapping=EntityMapping(error=lambda rows: M.mapping_error_message(M.mapping_error_field(rows)), entity=M.entity_columns, key="c_custkey",
                          payload=tuple(M.CUSTOMER_COLUMNS), partition_key=M.slice_label),
    target=EntityTarget(staging="stage_rows"))


class GateFailed(RuntimeError):
    """A staged batch holds fewer rows than the minimum."""


class CountsDiffer(RuntimeError):
    """Staged and failed rows do not add up to the rows read."""


class InjectedFailure(RuntimeError):
    """Raised on request after staging or just before the ledger write, to exercise recovery."""


def _next_ids(df: DataFrame, column: str) -> int:
    top = df.agg(F.max(column)).first()[0]
    return 0 if top is None else top + 1


def _source_watermark(src: DataFrame) -> str:
    return src.agg(watermark_text(F.max("updated_at")).alias("w")).first()["w"]


def _customer_rows(t: Tables, since: str | None = None, lookback_seconds: int = 0) -> DataFrame:
    """Source customers with geography and orders: all of them, or those changed after ``since``."""
    changed = changed_since(t.cust_source, since, lookback_seconds=lookback_seconds)
    return M.customer_candidates(changed, t.order_source, t.src_nation, t.src_region, restrict_orders=since is not None)


def _read_source(wh: Warehouse, run_id: str, rows: DataFrame, pipeline: EntityPipeline) -> DataFrame:
    """The run's source rows, read once, each with the reason why it can't be mapped or null."""
    return wh.write(run_id, "candidates", rows.withColumn("mapping_error", pipeline.mapping.error(rows)))


def _staged_batch(candidates: DataFrame, pipeline: EntityPipeline, order: tuple[str, ...], first_id: int, batch_id: str, mode: str, as_of) -> DataFrame:
    """The staging rows of the candidates that map. They are numbered before they are mapped, while they are still small."""
    rows = dense_numbers(candidates.where(F.col("mapping_error").isNull()), [*order], F.lit(first_id), "_number", from_files=True)
    return _staging_columns(rows.select(F.col("_number").alias("staging_id"), *pipeline.mapping.entity(rows),
                                        pipeline.mapping.partition_key().alias("partition_key")), batch_id, mode, as_of)


def _dead_letters(candidates: DataFrame, pipeline: EntityPipeline, order: tuple[str, ...], batch_id: str, first_id: int, as_of) -> DataFrame:
    bad = candidates.where(F.col("mapping_error").isNotNull())
    return dense_numbers(bad.select(
        *order, F.lit(pipeline.name).alias("pipeline_name"), F.lit(batch_id).alias("batch_id"),
        pipeline.mapping.partition_key().alias("partition_key"), F.col(pipeline.mapping.key).cast("string").alias("source_ref"),
        F.to_json(F.struct(*pipeline.mapping.payload), M.PAYLOAD_JSON_OPTIONS).alias("source_payload"),
        F.lit("transform_error").alias("reason_code"), F.col("mapping_error").alias("reason"), as_of.alias("rejected_at"),
        F.lit(None).cast("timestamp").alias("reprocessed_at")), [*order], F.lit(first_id), "rejection_id")


def _staged_rows(mapped: DataFrame, first_id: int, batch_id: str, mode: str, as_of) -> DataFrame:
    return _staging_columns(dense_numbers(mapped, ["c_custkey"], F.lit(first_id), "staging_id"), batch_id, mode, as_of)


def _staging_columns(numbered: DataFrame, batch_id: str, mode: str, as_of) -> DataFrame:
    return numbered.select("staging_id", "subtype", "source", "source_ref", "canonical_name", "context",
                           F.lit(batch_id).alias("batch_id"), "partition_key", F.lit(mode).alias("mode"),
                           as_of.alias("ingested_at"), F.lit(None).cast("timestamp").alias("promoted_at"),
                           F.lit(None).cast("string").alias("last_error"))


def _log_rows(rows: DataFrame, first_id: int, as_of) -> DataFrame:
    """rows: change_type, subject_id, metadata and an ordering column ``seq``."""
    numbered = dense_numbers(rows, ["seq"], F.lit(first_id), "log_id")
    return numbered.select("log_id", "change_type", F.col("subject_id").cast("bigint").alias("subject_id"),
                           "metadata", as_of.alias("created_at"))


def _batches(rows: DataFrame) -> list[str]:
    """The staging batches ``rows`` belong to (one id per batch reaches the driver)."""
    return [r.batch_id for r in rows.select("batch_id").distinct().collect()]


def _promote(wh: Warehouse, run_id: str, considered: DataFrame, ts,
             new: bool = False, pipeline: str = M.PIPELINE_NAME) -> tuple[int, int]:
    """Promote ``considered``, all pending initial rows of their batches with their ``context_kind``; write staging, entities and markers.

    Identities live in their hash bucket, so only the buckets of the considered rows are read and
    only buckets that gain entities are rewritten; only the batches with answered rows are
    rewritten in staging. ``new`` rows are not yet in the staging table. New object ids follow the staging order, with
    gaps where a row inserts nothing.
    """
    store = wh.entity_table(wh.touched_buckets(considered))
    outcomes = wh.write(run_id, "promote_outcomes", S.promote_outcomes(considered.drop("context"), store))
    answered = F.col("outcome").isin("rejected", "inserted", "skipped")
    # The rows with their contexts meet only the outcomes of those that insert nothing, mostly few.
    idle = outcomes.where(F.col("outcome") != "inserted").select("staging_id", "outcome", F.col("last_error").alias("_error"))
    some, others = split_by_keys(considered, idle, ["staging_id"])
    resolved = some.join(idle, "staging_id", "left").unionByName(others, allowMissingColumns=True) \
        .withColumn("outcome", F.coalesce("outcome", F.lit("inserted"))).withColumn("last_error", F.col("_error"))
    gaining = wh.touched_buckets(outcomes.where(F.col("outcome") == "inserted"))
    if gaining:
        top, first = wh.max_object_id(), outcomes.agg(F.min("staging_id")).first()[0]
        new_id = F.col("staging_id") + F.lit((top if top is not None else -1) + 1 - first)
        wh.write_entities(run_id, wh.entity_table(gaining).unionByName(resolved.where(F.col("outcome") == "inserted").select(
            new_id.alias("object_id"), *U.IDENTITY, "source", "source_ref", "context",
            ts.alias("created_at"), ts.alias("updated_at"))))
    first_rows = outcomes.groupBy("batch_id").agg(F.min("staging_id").alias("first_row"))
    markers = load_markers(outcomes, pipeline).join(first_rows, "batch_id").withColumnRenamed("first_row", "seq")
    log = _log_rows(markers.select(
        "change_type", "subject_id", "seq",
        F.to_json(F.struct("pipeline_name", "batch_id", "inserted_count", "rejected_count"))
        .alias("metadata")), _next_ids(wh.table("change_log"), "log_id"), ts)
    batches = _batches(outcomes.where(answered))
    settled = wh.staging_table(batches)
    if not new:
        settled = settled.where(~F.coalesce(S.unpromoted(), F.lit(False)))
    stamped = resolved.where(F.col("batch_id").isin(batches)).withColumn("promoted_at", F.when(answered, ts))
    wh.write_staging(run_id, settled.unionByName(stamped.select(*settled.columns)))
    wh.write(run_id, "change_log", log)
    counts = outcomes.agg(F.count_if(F.col("outcome") == "inserted").alias("i"),
                          F.count_if(F.col("outcome") == "rejected").alias("r")).first()
    return counts["i"], counts["r"]


def _drain(wh: Warehouse, run_id: str, to_drain: DataFrame, ts) -> tuple[int, int]:
    """Drain the pending incremental rows of ``to_drain``; write entities, staging and log.
    Only the buckets of the drained identities and the batches of the drained rows are read and
    rewritten."""
    outcomes = _apply(wh, run_id, S.pending_incremental(to_drain), ts)
    wh.write_staging(run_id, S.write_back(wh.staging_table(_batches(outcomes)), outcomes, ts))
    return _changed_and_rejected(outcomes)


def _apply(wh: Warehouse, run_id: str, rows: DataFrame, ts, against_merged: bool = False) -> DataFrame:
    """Apply staged rows to the entity table and log the changes; returns the outcomes."""
    touched = wh.touched_buckets(rows)
    # Most entities are not among the rows; they are written again as they are, without a join.
    store, others = split_by_keys(wh.entity_table(touched), rows, U.IDENTITY)
    store = materialize(store)
    outcomes = wh.write(run_id, "drain_outcomes", S.apply_rows(rows, store, against_merged=against_merged))
    finals = U.touched_finals(outcomes.where(F.col("outcome") != U.REJECTED), "staging_id")
    top = wh.max_object_id()
    table = materialize(U.apply_to_table(store, finals, ts, first_new_id=(top if top is not None else -1) + 1))
    if touched:
        wh.write_entities(run_id, table.drop("touched").unionByName(others))
    wh.write(run_id, "change_log", _log_rows(change_log_rows(outcomes, table).withColumn("seq", F.col("staging_id")),
                                             _next_ids(wh.table("change_log"), "log_id"), ts))
    return outcomes


def _changed_and_rejected(outcomes: DataFrame) -> tuple[int, int]:
    totals = outcomes.agg(F.count_if(F.col("outcome").isin(U.CREATED, U.UPDATED)).alias("i"),
                          F.count_if(F.col("outcome") == U.REJECTED).alias("r")).first()
    return totals["i"], totals["r"]


def _run(wh: Warehouse, run_id: str, mode: str, batch_id: str, as_of, body, watermark_used=None,
         pipeline: str = M.PIPELINE_NAME):
    """Record the run's start, run ``body`` and record its success (with the watermark it returns)
    or its failure. Runs that read no source use their own pipeline name, so their empty
    watermark never replaces the one a sync saved."""
    spark = wh.spark
    wh.record(ledger_event(spark, run_id, pipeline, mode, batch_id, as_of, LG.RUNNING,
                           watermark_used=watermark_used))
    try:
        watermark, inserted, rejected = body()
    except Exception as exc:
        wh.record(ledger_event(spark, run_id, pipeline, mode, batch_id, as_of, LG.FAILED,
                               finished_at=F.current_timestamp(), watermark_used=watermark_used,
                               error=f"{type(exc).__name__}: {exc}"))
        raise
    wh.record(ledger_event(spark, run_id, pipeline, mode, batch_id, as_of, LG.SUCCEEDED,
                           finished_at=F.current_timestamp(), watermark_used=watermark_used,
                           watermark_set=watermark, rows_inserted=inserted, rows_rejected=rejected))


def run_initial_load(spark: SparkSession, source: str, wh: Warehouse, run_id: str | None = None,
                     batch_id: str | None = None, min_rows: int | None = None,
                     as_of: str = "2026-04-01 00:00:00+00", pipeline: EntityPipeline = CUSTOMERS) -> str:
    """Backfill: capture the watermark, map and stage one initial batch, gate it, promote it,
    append the load marker and record the run. Returns the run id."""
    prepare(spark)
    wh = wh.staged_in(pipeline.target.staging)
    run_id = run_id or str(uuid.uuid4())
    batch_id = batch_id or str(uuid.uuid4())
    least = pipeline.target.min_rows if min_rows is None else min_rows
    ts = F.lit(as_of).cast("timestamp")

    def body():
        watermark = pipeline.source.watermark(spark, source)
        order = pipeline.source.order
        candidates = _read_source(wh, run_id, pipeline.source.everything(spark, source), pipeline)
        read = candidates.agg(F.count(F.lit(1)).alias("rows"), F.count("mapping_error").alias("failed")).first()
        batch = wh.write(run_id, "staged_batch", S.with_context_kind(
            _staged_batch(candidates, pipeline, order, wh.next_staging_id(), batch_id, S.INITIAL, ts)))
        staged = batch.count()
        if staged + read["failed"] != read["rows"]:
            raise CountsDiffer(f"batch {batch_id}: {staged} rows staged and {read['failed']} failed of {read['rows']}")
        if staged < least:
            raise GateFailed(f"batch {batch_id} staged {staged} rows, below the minimum {least}")
        inserted, rejected = _promote(wh, run_id, batch, ts, new=True, pipeline=pipeline.name)
        return watermark, inserted, rejected

    _run(wh, run_id, S.INITIAL, batch_id, ts, body, pipeline=pipeline.name)
    return run_id


def run_incremental_sync(spark: SparkSession, source: str, wh: Warehouse, run_id: str | None = None,
                         batch_id: str | None = None, since: str | None = None,
                         as_of: str = "2026-04-01 00:00:00+00", fail_before_ledger: bool = False,
                         lookback_seconds: int = 0, pipeline: EntityPipeline = CUSTOMERS, fail_after_staging: bool = False) -> str:
    """Sync the rows changed after the saved watermark (or ``since``): stage them as one
    incremental batch, drain it in key order, write back the staging rows, the entity table, the
    change log and dead letters, and save the captured watermark only on success. The staged batch stays pending
    if the run fails; the next run reads and stages the same changes again."""
    prepare(spark)
    wh = wh.staged_in(pipeline.target.staging)
    run_id = run_id or str(uuid.uuid4())
    batch_id = batch_id or str(uuid.uuid4())
    ts = F.lit(as_of).cast("timestamp")
    bound = since if since is not None else LG.saved_watermark(wh.ledger(), pipeline.name)

    def body():
        watermark = pipeline.source.watermark(spark, source)
        order = pipeline.source.change_order
        candidates = _read_source(wh, run_id, pipeline.source.changes(spark, source, bound, lookback_seconds), pipeline)
        batch = wh.write_staging(run_id, _staged_batch(
            candidates, pipeline, order, wh.next_staging_id(), batch_id, S.INCREMENTAL, ts), pending=True)
        if fail_after_staging:
            raise InjectedFailure("failure injected after staging")
        created_or_updated, rejected = _drain(wh, run_id, batch, ts)
        wh.write_letters(run_id, _dead_letters(candidates, pipeline, order, batch_id, wh.next_rejection_id(), ts))
        if fail_before_ledger:
            raise InjectedFailure("failure injected before the ledger write")
        return watermark, created_or_updated, rejected

    _run(wh, run_id, S.INCREMENTAL, batch_id, ts, body, watermark_used=bound, pipeline=pipeline.name)
    return run_id


# ---- maintenance runs ----------------------------------------------------------------------

def run_promote(spark: SparkSession, wh: Warehouse, run_id: str | None = None,
                as_of: str = DEFAULT_AS_OF) -> str:
    """Promote every pending initial batch of the warehouse's staging table."""
    prepare(spark)
    run_id = run_id or str(uuid.uuid4())
    ts = F.lit(as_of).cast("timestamp")

    def body():
        inserted, rejected = _promote(wh, run_id, materialize(S.with_context_kind(wh.staging_table().where(S.unpromoted()))), ts)
        return None, inserted, rejected

    _run(wh, run_id, S.INITIAL, f"promote-{run_id}", ts, body, pipeline=UPKEEP_PIPELINE)
    return run_id


def run_drain(spark: SparkSession, wh: Warehouse, run_id: str | None = None,
              as_of: str = DEFAULT_AS_OF) -> str:
    """Resolve every pending incremental staging row in staging_id order."""
    prepare(spark)
    run_id = run_id or str(uuid.uuid4())
    ts = F.lit(as_of).cast("timestamp")

    def body():
        changed, rejected = _drain(wh, run_id, wh.staging_table(), ts)
        return None, changed, rejected

    _run(wh, run_id, S.INCREMENTAL, f"drain-{run_id}", ts, body, pipeline=UPKEEP_PIPELINE)
    return run_id


def run_replay(spark: SparkSession, wh: Warehouse, rows: DataFrame, run_id: str | None = None, as_of: str = DEFAULT_AS_OF) -> str:
    """Apply staged rows again, in staging_id order, and leave the staging table as it is.

    A row counts as a change only if merging it changes the stored document, so a second replay changes nothing that
    the first has settled.
    """
    prepare(spark)
    run_id = run_id or str(uuid.uuid4())
    ts = F.lit(as_of).cast("timestamp")

    def body():
        return None, *_changed_and_rejected(_apply(wh, run_id, materialize(rows), ts, against_merged=True))

    _run(wh, run_id, S.INCREMENTAL, f"replay-{run_id}", ts, body, pipeline=UPKEEP_PIPELINE)
    return run_id


def run_retention(spark: SparkSession, wh: Warehouse, retention_days: int = 7,
                  as_of: str = DEFAULT_AS_OF, apply: bool = False, run_id: str | None = None) -> tuple[int, int]:
    """Count staging rows resolved before ``as_of - retention_days``; remove them when applied.
    Returns (candidates, deleted)."""
    from entwine.plans.sync import retention_candidates

    prepare(spark)
    ts = F.lit(as_of).cast("timestamp")
    staging = wh.table("stage_rows")
    doomed = retention_candidates(staging, retention_days, ts)
    candidates = doomed.count()
    if not apply or candidates == 0:
        return candidates, 0
    run_id = run_id or str(uuid.uuid4())

    def body():
        touched = _batches(doomed)
        keep = materialize(wh.staging_table(touched)
                           .join(doomed.select("staging_id"), "staging_id", "left_anti"))
        emptied = sorted(set(touched) - set(_batches(keep)))
        wh.write_staging(run_id, keep, removed=emptied)
        return None, None, None

    _run(wh, run_id, MAINTENANCE, f"retention-{run_id}", ts, body, pipeline=UPKEEP_PIPELINE)
    return candidates, candidates


def run_capture_dead_letters(spark: SparkSession, source: str, wh: Warehouse, run_id: str | None = None,
                             batch_id: str | None = None, as_of: str = DEFAULT_AS_OF) -> str:
    """Append transform failures of the source and the rejects of earlier drains to the dead letters.

    A failure whose payload and reason the table holds already is not appended again.
    """
    from entwine.plans.sync import source_failures, staging_rejects

    prepare(spark)
    run_id = run_id or str(uuid.uuid4())
    batch_id = batch_id or str(uuid.uuid4())
    ts = F.lit(as_of).cast("timestamp")

    def body():
        rejected = wh.staging_table().where((F.col("mode") == S.INCREMENTAL) & F.col("promoted_at").isNotNull()
                                            & F.col("last_error").isNotNull()).withColumn("error", F.col("last_error"))
        known = wh.dead_letter_table().select("source_payload", "reason")
        rows = source_failures(Tables(spark, source)).unionByName(staging_rejects(rejected)) \
            .join(known, ["source_payload", "reason"], "left_anti")
        new = dense_numbers(rows, ["origin", "origin_id"], F.lit(wh.next_rejection_id()),
                            "rejection_id").select(
            "rejection_id", F.lit(M.PIPELINE_NAME).alias("pipeline_name"),
            F.lit(batch_id).alias("batch_id"), F.lit(None).cast("string").alias("partition_key"),
            "source_ref", "source_payload", "reason_code", "reason", ts.alias("rejected_at"),
            F.lit(None).cast("timestamp").alias("reprocessed_at"))
        wh.write_letters(run_id, new)
        return None, None, None

    _run(wh, run_id, MAINTENANCE, batch_id, ts, body, pipeline=UPKEEP_PIPELINE)
    return run_id


def run_reprocess_dead_letters(spark: SparkSession, source: str, wh: Warehouse,
                               run_id: str | None = None, batch_id: str | None = None,
                               as_of: str = DEFAULT_AS_OF) -> str:
    """Retry open dead letters: stamp those that now pass and stage them as an incremental batch;
    failing ones stay open."""
    from entwine.plans.sync import payload_rows, reprocess_check

    prepare(spark)
    run_id = run_id or str(uuid.uuid4())
    batch_id = batch_id or str(uuid.uuid4())
    t = Tables(spark, source)
    ts = F.lit(as_of).cast("timestamp")

    def body():
        checked = wh.write(run_id, "reprocess_check", reprocess_check(
            wh.dead_letter_table().where(F.col("reprocessed_at").isNull())))
        passed = checked.where(F.col("error").isNull())
        rows = payload_rows(passed).drop("order_count", "total_orderprice", "last_order_date")
        rows = M.with_rollup(rows, M.order_rollup(t.order_source, rows.select("c_custkey")))
        geo = t.src_nation.join(t.src_region, F.col("n_regionkey") == F.col("r_regionkey"))
        enriched = rows.join(geo, rows["c_nationkey"] == geo["n_nationkey"], "left")
        mapped = enriched.select("c_custkey", *M.entity_columns(enriched),
                                 M.slice_label().alias("partition_key"))
        batch = _staged_rows(mapped, wh.next_staging_id(), batch_id, S.INCREMENTAL, ts)
        wh.write_staging(run_id, batch)
        touched = wh.dead_letter_table(_batches(passed))
        stamped = (touched.join(passed.select("rejection_id", F.lit(True).alias("_ok")), "rejection_id", "left")
                   .withColumn("reprocessed_at", F.when(F.col("_ok"), ts).otherwise(F.col("reprocessed_at")))
                   .drop("_ok"))
        wh.write_letters(run_id, stamped)
        return None, None, None

    _run(wh, run_id, MAINTENANCE, batch_id, ts, body, pipeline=UPKEEP_PIPELINE)
    return run_id


def expire_orphan_runs(spark: SparkSession, wh: Warehouse, as_of: str = DEFAULT_AS_OF,
                       max_age_seconds: int = 3600) -> int:
    """Fail runs left running over ``max_age_seconds``; one ledger event per expired run."""
    from entwine.plans.sync import expire_runs_in_ledger

    ledger = wh.ledger()
    expired = LG.expired_runs(ledger, F.lit(as_of).cast("timestamp"), max_age_seconds).select("run_id")
    changed = expire_runs_in_ledger(ledger, as_of, max_age_seconds).join(expired, "run_id", "left_semi")
    changed = wh.write("ledger-events", f"expired-{uuid.uuid4().hex}", changed)
    if changed.count():
        wh.record(changed)
    return changed.count()


def record_run_finish(spark: SparkSession, wh: Warehouse, status: str = LG.SUCCEEDED,
                      finished_at: str = DEFAULT_AS_OF, watermark_set: str | None = None,
                      rows_inserted: int | None = None, rows_rejected: int | None = None,
                      error: str | None = None, pipeline: str = M.PIPELINE_NAME) -> DataFrame:
    """Record the finish of the latest running run of ``pipeline``; only that run changes."""
    run = LG.latest_running(wh.ledger(), pipeline)
    done = LG.finish(run, status, F.lit(finished_at).cast("timestamp"), watermark_set, rows_inserted,
                     rows_rejected, error)
    done = wh.write("ledger-events", f"finish-{uuid.uuid4().hex}", done)
    if done.count():
        wh.record(done)
    return done


def write_staged_batch(staged: DataFrame, path: str, batch_id: str) -> int:
    """Append one staging batch, partitioned by batch, and return how many rows it holds.

    A batch already staged under ``path`` is not written again (its count is returned), so
    staging a batch twice never duplicates it and nothing already written is removed. The write
    commits as one job, so every slice lands whole or not at all; the count is observed during the
    write, without a second pass.
    """
    from pyspark.sql import Observation

    from entwine.operators.warehouse import _exists

    escape = staged.sparkSession.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog \
        .ExternalCatalogUtils.escapePathName
    existing = f"{path.rstrip('/')}/batch_id={escape(batch_id)}"
    if _exists(staged.sparkSession, existing):
        return staged.sparkSession.read.parquet(existing).count()
    seen = Observation("staged")
    observed = staged.observe(seen, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("append").partitionBy("batch_id").parquet(path)
    return int(seen.get["rows"])


def run_stage_batch(spark: SparkSession, source: str, path: str,
                    batch_id: str = "00000000-0000-4000-8000-000000000002",
                    mode: str = S.INITIAL) -> int:
    """Map every source customer and write them as one staging batch under ``path``; staging ids
    continue after the largest one already written there."""
    from entwine.operators.warehouse import _exists

    t = Tables(prepare(spark), source)
    mapped = M.mapped_customers(M.customer_candidates(t.cust_source, t.order_source,
                                                      t.src_nation, t.src_region))
    first = 0
    if _exists(spark, path):
        first = _next_ids(spark.read.parquet(path).where(F.col("batch_id") != batch_id), "staging_id")
    return write_staged_batch(_staged_rows(mapped, first, batch_id, mode, F.current_timestamp()), path,
                              batch_id)
