"""Ledger rules on small ledgers built by the test."""

import datetime as dt

from pyspark.sql import functions as F

from entwine.operators import ledger as LG

UTC = dt.timezone.utc
SCHEMA = ("run_id string, pipeline_name string, mode string, batch_id string, started_at timestamp, "
          "finished_at timestamp, watermark_used string, watermark_set string, status string, "
          "error string, rows_inserted int, rows_rejected int")


def _ts(day, hour=0):
    return dt.datetime(2026, 3, day, hour, tzinfo=UTC)


def _ledger(spark, rows):
    # Made-up runs for the test.
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_success_without_fallback(spark):
    rows = [
        ("r1", "customer_sync", "incremental", "b", _ts(1), _ts(1, 1), None, "2026-03-01 00:00:00+00",
         "succeeded", None, 1, 0),
        ("r2", "customer_sync", "incremental", "b", _ts(2), _ts(2, 1), None, None, "succeeded", None, 1, 0),
        ("r3", "customer_sync", "incremental", "b", _ts(3), None, None, "2026-03-03 00:00:00+00",
         "failed", "boom", None, None),
    ]
    ledger = _ledger(spark, rows)
    latest = {r.pipeline_name: r for r in LG.latest_succeeded(ledger).collect()}
    assert latest["customer_sync"].run_id == "r2" and latest["customer_sync"].watermark is None
    assert LG.saved_watermark(ledger, "customer_sync") is None
    ties = _ledger(spark, [r[:4] + (_ts(5),) + r[5:8] + ("succeeded",) + r[9:] for r in rows[:2]])
    assert LG.latest_succeeded(ties).first().run_id == "r2"


def test_finish_keeps_watermark_and_counts_but_overwrites_error(spark):
    rows = [
        ("old", "customer_sync", "incremental", "b", _ts(1), None, None, "2026-02-01 00:00:00+00",
         "running", "earlier error", 5, 1),
        ("new", "customer_sync", "incremental", "b", _ts(2), None, None, None, "running", "x", None, None),
        ("other", "supplier_sync", "incremental", "b", _ts(3), None, None, None, "running", None, None, None),
    ]
    ledger = _ledger(spark, rows)
    run = LG.latest_running(ledger, "customer_sync")
    assert run.first().run_id == "new"
    done = LG.finish(run, "succeeded", F.lit(_ts(4)), None, 7, None, None).first()
    assert done.status == "succeeded" and done.rows_inserted == 7 and done.rows_rejected is None
    assert done.error is None and done.watermark_set is None
    first = LG.finish(ledger.where("run_id = 'old'"), "failed", F.lit(_ts(4)), None, None, None, "late").first()
    assert first.watermark_set == "2026-02-01 00:00:00+00" and first.rows_inserted == 5
    assert first.error == "late"
    replaced = LG.replace_runs(ledger, LG.finish(run, "succeeded", F.lit(_ts(4)), None, None, None, None))
    by_id = {r.run_id: r for r in replaced.collect()}
    assert len(by_id) == 3 and by_id["new"].status == "succeeded" and by_id["old"].status == "running"


def test_expired_runs(spark):
    rows = [
        ("a", "p", "incremental", "b", _ts(31, 22), None, None, None, "running", None, None, None),
        ("b", "p", "incremental", "b", _ts(31, 23), None, None, None, "running", None, None, None),
        ("c", "p", "incremental", "b", _ts(1), None, None, None, "succeeded", None, None, None),
    ]
    ledger = _ledger(spark, rows)
    as_of = F.lit(dt.datetime(2026, 4, 1, tzinfo=UTC))
    assert {r.run_id for r in LG.expired_runs(ledger, as_of, 3600).collect()} == {"a"}
