"""Run-ledger operators: saved watermarks, run finishes and orphaned runs.

The ledger holds one row per run (run_id, pipeline_name, mode, batch_id, started_at,
finished_at, watermark_used, watermark_set, status, error, rows_inserted, rows_rejected). It grows
with runs, not with data, but every operator here is still an aggregate or a filter, never a
driver loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


LEDGER_COLUMNS = ("run_id", "pipeline_name", "mode", "batch_id", "started_at", "finished_at",
                  "watermark_used", "watermark_set", "status", "error", "rows_inserted",
                  "rows_rejected")
SUCCEEDED, FAILED, RUNNING = "succeeded", "failed", "running"


def latest_succeeded(ledger: DataFrame) -> DataFrame:
    """Per pipeline, the succeeded run with the latest started_at (ties: larger run_id).

    ``max_by`` on a (started_at, run_id) struct aggregates with a map-side combine; no sort.
    """
    ok = ledger.where(F.col("status") == SUCCEEDED)
    latest = ok.groupBy("pipeline_name").agg(
        F.max_by(F.struct("run_id", "watermark_set"), F.struct("started_at", "run_id")).alias("r"))
    return latest.select("pipeline_name", F.col("r.run_id").alias("run_id"),
                         F.col("r.watermark_set").alias("watermark"))


def saved_watermark(ledger: DataFrame, pipeline: str) -> str | None:
    """The watermark the next sync of ``pipeline`` reads from; None means read everything.

    One value reaches the driver, so that the read can push the bound down to the scan.
    """
    row = latest_succeeded(ledger.where(F.col("pipeline_name") == pipeline)).first()
    if row is None or row.watermark is None or row.watermark.strip() == "":
        return None
    return row.watermark


def latest_running(ledger: DataFrame, pipeline: str) -> DataFrame:
    """The running run of ``pipeline`` with the latest started_at (ties: larger run_id)."""
    running = ledger.where((F.col("pipeline_name") == pipeline) & (F.col("status") == RUNNING))
    picked = running.agg(F.max_by(F.struct(*LEDGER_COLUMNS), F.struct("started_at", "run_id"))
                         .alias("r"))
    return picked.where(F.col("r").isNotNull()).select("r.*")


def finish(run: DataFrame, status: str, finished_at: Column, watermark_set: str | None,
           rows_inserted: int | None, rows_rejected: int | None, error: str | None) -> DataFrame:
    """A run after its finish: NULL watermark or counts keep the stored values; error always set."""
    return run.select(
        "run_id", "pipeline_name", "mode", "batch_id", "started_at",
        finished_at.alias("finished_at"), "watermark_used",
        F.coalesce(F.lit(watermark_set).cast("string"), F.col("watermark_set")).alias("watermark_set"),
        F.lit(status).alias("status"), F.lit(error).cast("string").alias("error"),
        F.coalesce(F.lit(rows_inserted).cast("int"), F.col("rows_inserted")).alias("rows_inserted"),
        F.coalesce(F.lit(rows_rejected).cast("int"), F.col("rows_rejected")).alias("rows_rejected"))


def replace_runs(ledger: DataFrame, changed: DataFrame) -> DataFrame:
    """The ledger with the changed runs swapped in by run_id, every other row unchanged."""
    keep = ledger.join(changed.select("run_id"), "run_id", "left_anti")
    return keep.select(*LEDGER_COLUMNS).unionByName(changed.select(*LEDGER_COLUMNS))


def expired_runs(ledger: DataFrame, as_of: Column, max_age_seconds: int) -> DataFrame:
    """Runs still running that started before ``as_of - max_age``."""
    limit = as_of - F.make_dt_interval(secs=F.lit(max_age_seconds))
    return ledger.where((F.col("status") == RUNNING) & (F.col("started_at") < limit))
