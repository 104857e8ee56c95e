"""The writing jobs: a rerun of the backfill inserts nothing, and a failed sync leaves no trace
and is recovered by running it again."""

import tempfile

import pytest
from pyspark.sql import functions as F

from entwine.operators.warehouse import Warehouse
from entwine.plans import jobs
from entwine.plans import customers as C
from entwine.plans import sync as Y


@pytest.fixture(scope="module")
def loaded(spark, odd):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="entwine-wh-"), odd)
    first = jobs.run_initial_load(spark, odd, wh, run_id="run-initial-1", batch_id="batch-initial-1")
    return wh, first


def test_initial_load_inserts_the_backfill(spark, odd, loaded):
    wh, _ = loaded
    expected = {(r.subtype, r.canonical_name) for r in Y.initial_load(spark, odd).collect()}
    store = wh.table("entity_store")
    seed_ids = {(r.subtype, r.canonical_name) for r in
                spark.read.parquet(f"{odd}/entity_store.parquet").collect()}
    now = {(r.subtype, r.canonical_name) for r in store.collect()}
    assert now - seed_ids == expected
    assert store.select("object_id").distinct().count() == store.count()
    ledger = {r.run_id: r for r in wh.ledger().collect()}
    run = ledger["run-initial-1"]
    assert run.status == "succeeded" and run.rows_inserted == len(expected)
    assert run.watermark_set == C.source_high_watermark(spark, odd).first().watermark
    marker = wh.table("change_log").where(F.col("change_type") == "initial_load") \
        .where(F.get_json_object("metadata", "$.batch_id") == "batch-initial-1").count()
    assert marker == 1
    staged = wh.table("stage_rows").where(F.col("batch_id") == "batch-initial-1")
    assert staged.where(F.col("promoted_at").isNull()).count() == 0


def test_initial_load_rerun_inserts_nothing(spark, odd, loaded):
    wh, _ = loaded
    before = wh.table("entity_store").count()
    jobs.run_initial_load(spark, odd, wh, run_id="run-initial-2", batch_id="batch-initial-2")
    assert wh.table("entity_store").count() == before
    runs = {r.run_id: r for r in wh.ledger().collect()}
    assert runs["run-initial-2"].status == "succeeded"
    assert runs["run-initial-2"].rows_inserted == 0


def test_gate_fails_the_run(spark, odd, loaded):
    wh, _ = loaded
    with pytest.raises(jobs.GateFailed):
        jobs.run_initial_load(spark, odd, wh, run_id="run-gated", min_rows=10 ** 9)
    runs = {r.run_id: r for r in wh.ledger().collect()}
    assert runs["run-gated"].status == "failed"
    assert runs["run-gated"].watermark_set is None


def test_failed_sync_is_invisible_and_a_rerun_converges(spark, odd, loaded):
    wh, _ = loaded
    since = "2026-03-01 00:00:00+00"
    store_before = wh.table("entity_store").count()
    log_before = wh.table("change_log").count()
    with pytest.raises(jobs.InjectedFailure):
        jobs.run_incremental_sync(spark, odd, wh, run_id="sync-failed", since=since,
                                  fail_before_ledger=True)
    assert wh.table("entity_store").count() == store_before
    assert wh.table("change_log").count() == log_before
    runs = {r.run_id: r for r in wh.ledger().collect()}
    assert runs["sync-failed"].status == "failed" and runs["sync-failed"].watermark_set is None

    jobs.run_incremental_sync(spark, odd, wh, run_id="sync-ok", since=since)
    runs = {r.run_id: r for r in wh.ledger().collect()}
    assert runs["sync-ok"].status == "succeeded"
    outcomes = spark.read.parquet(f"{wh.run_dir('sync-ok')}/drain_outcomes")
    created = outcomes.where(F.col("outcome") == "created").count()
    updated = outcomes.where(F.col("outcome") == "updated").count()
    assert runs["sync-ok"].rows_inserted == created + updated
    log = wh.table("change_log")
    assert log.count() == log_before + created + updated
    assert wh.table("entity_store").count() == store_before + created

    # The saved watermark is the source's newest change, so the next sync reads nothing.
    jobs.run_incremental_sync(spark, odd, wh, run_id="sync-idle")
    idle = spark.read.parquet(f"{wh.run_dir('sync-idle')}/drain_outcomes")
    assert idle.count() == 0


def test_drain_and_promote_runs(spark, odd):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="entwine-wh-"), odd)
    from entwine.plans import loading as L

    expected = {r.staging_id: r.outcome for r in L.drain_batch(spark, odd).collect()}
    jobs.run_drain(spark, wh, run_id="drain-1")
    staging = {r.staging_id: r for r in wh.table("stage_rows").collect()}
    for sid, outcome in expected.items():
        assert staging[sid].promoted_at is not None
        assert (staging[sid].last_error is None) == (outcome != "rejected")
    logged = wh.table("change_log").count() - spark.read.parquet(f"{odd}/change_log.parquet").count()
    assert logged == sum(o in ("created", "updated") for o in expected.values())
    again = spark.read.parquet(f"{wh.run_dir('drain-1')}/drain_outcomes").count()
    assert again == len(expected)
    jobs.run_drain(spark, wh, run_id="drain-2")
    assert spark.read.parquet(f"{wh.run_dir('drain-2')}/drain_outcomes").count() == 0

    promoted = {r.staging_id: r.outcome for r in L.promote_initial(spark, odd).collect()}
    jobs.run_promote(spark, wh, run_id="promote-1")
    staging = {r.staging_id: r for r in wh.table("stage_rows").collect()}
    for sid, outcome in promoted.items():
        assert (staging[sid].promoted_at is None) == (outcome == "held")
    jobs.run_promote(spark, wh, run_id="promote-2")
    second = spark.read.parquet(f"{wh.run_dir('promote-2')}/promote_outcomes")
    assert second.where(F.col("outcome") == "inserted").count() == 0
    # Upkeep runs never replace the watermark a sync saved.
    saved = Y.latest_successful_watermark(spark, odd).where(F.col("pipeline_name") == "customer_sync").first()
    from entwine.operators.ledger import saved_watermark
    assert saved_watermark(wh.ledger(), "customer_sync") == saved.watermark


def test_retention_dead_letters_and_ledger_upkeep(spark, odd):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="entwine-wh-"), odd)
    before = wh.table("stage_rows").count()
    candidates, deleted = jobs.run_retention(spark, wh, apply=False)
    assert deleted == 0 and wh.table("stage_rows").count() == before
    candidates, deleted = jobs.run_retention(spark, wh, apply=True)
    assert deleted == candidates and wh.table("stage_rows").count() == before - candidates
    assert jobs.run_retention(spark, wh, retention_days=0, apply=True) == (0, 0)

    letters = wh.table("dead_letter").count()
    failures = Y.capture_dead_letters(spark, odd).where("origin = 'source'").count()
    rejects = wh.table("stage_rows").where(
        "mode = 'incremental' AND promoted_at IS NOT NULL AND last_error IS NOT NULL").count()
    for _ in range(2):  # the second run finds nothing new
        jobs.run_capture_dead_letters(spark, odd, wh)
        assert wh.table("dead_letter").count() == letters + failures + rejects

    passed = Y.reprocess_dead_letters(spark, odd).where("passed").count()
    staged_before = wh.table("stage_rows").count()
    jobs.run_reprocess_dead_letters(spark, odd, wh)
    assert wh.table("stage_rows").count() == staged_before + passed
    open_after = wh.table("dead_letter").where(F.col("reprocessed_at").isNull()).count()
    assert open_after == wh.table("dead_letter").count() - (
        spark.read.parquet(f"{odd}/dead_letter.parquet").where("reprocessed_at IS NOT NULL").count() + passed)

    expired = Y.expire_orphan_runs(spark, odd).count()
    assert jobs.expire_orphan_runs(spark, wh) == expired
    assert Y.expire_orphan_runs(spark, odd).count() == expired
    ledger = wh.ledger()
    assert ledger.count() == spark.read.parquet(f"{odd}/run_ledger.parquet").count() + 4
    assert jobs.expire_orphan_runs(spark, wh) == 0


def test_stage_batch_write_is_idempotent(spark, odd):
    path = tempfile.mkdtemp(prefix="entwine-stage-") + "/stage_rows"
    n = jobs.run_stage_batch(spark, odd, path, batch_id="b-1")
    assert n == C.map_to_entities(spark, odd).count()
    assert jobs.run_stage_batch(spark, odd, path, batch_id="b-1") == n
    assert jobs.run_stage_batch(spark, odd, path, batch_id="b-2") == n
    written = spark.read.parquet(path)
    assert written.count() == 2 * n
    assert written.where(F.col("batch_id") == "b-1").count() == n


def test_runs_rewrite_only_touched_batches_and_buckets(spark, odd):
    import os

    from entwine.operators import staging as S
    from entwine.tables import Tables

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="entwine-wh-"), odd)
    jobs.run_drain(spark, wh, run_id="drain-touch")
    epoch = wh.run_epoch("drain-touch")
    staged = spark.read.parquet(f"{wh.root}/staging_epochs/stage_rows").where("run_id = 'drain-touch'").first().epoch
    written = {n.split("=", 1)[1] for n in os.listdir(f"{wh.root}/staging/stage_rows/epoch={staged}")
               if n.startswith("batch_id=")}
    t = Tables(spark, odd)
    pending = {r.batch_id for r in S.pending_incremental(t.stage_rows).select("batch_id").distinct().collect()}
    everything = {r.batch_id for r in t.stage_rows.select("batch_id").distinct().collect()}
    assert written == pending and written < everything
    buckets = [n for n in os.listdir(f"{wh.root}/entity_buckets/epoch={epoch}") if n.startswith("bucket=")]
    assert 0 < len(buckets) <= 64
    assert wh.table("stage_rows").count() == t.stage_rows.count()
