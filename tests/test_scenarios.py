"""End-to-end load scenarios over small tables built by the test."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from entwine.operators.warehouse import Warehouse
from entwine.plans import customers as C
from entwine.plans import extraction as X
from entwine.plans import jobs

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)

CUSTOMER = ("c_custkey bigint, c_name string, c_address string, c_nationkey int, c_phone string, "
            "c_acctbal string, c_mktsegment string, c_comment string, updated_at timestamp")


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet"))


def _customers(changed=()):
    # Made-up customers for the test: ten ordinary rows, one large key and one with an empty name.
    rows = []
    for k in range(10):
        bal = f"{100 + k}.50"
        ts = T0 + dt.timedelta(days=k)
        if k in changed:
            bal, ts = f"{101 + k}.50", dt.datetime(2024, 2, 1, tzinfo=UTC)
        rows.append((k, f"Customer#{k:09d}", None, k % 3, None, bal, "RETAIL", None, ts))
    rows.append((9007199254740993, "Customer#big", "1 Road", 1, "11-111", " 7 ", None, "note", T0))
    rows.append((20, "", None, 1, None, "1", None, None, T0))
    return rows


@pytest.fixture(scope="module")
def folder(spark):
    base = tempfile.mkdtemp(prefix="entwine-scenario-")
    _write(spark, base, "src_region", [(0, "North"), (1, "South")], "r_regionkey int, r_name string")
    _write(spark, base, "src_nation", [(0, "Aland", 0), (1, "Bergia", 1), (2, "Corin", 1)],
           "n_nationkey int, n_name string, n_regionkey int")
    _write(spark, base, "cust_source", _customers(), CUSTOMER)
    orders = [(i, i % 7, "F", Decimal("10.25"), dt.date(2023, 1, 1 + i % 28), None, T0) for i in range(40)]
    _write(spark, base, "order_source", orders,
           "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice decimal(12,2), "
           "o_orderdate date, o_orderpriority string, updated_at timestamp")
    empty = {
        "stage_rows": "staging_id bigint, subtype string, source string, source_ref string, "
                      "canonical_name string, context string, batch_id string, partition_key string, "
                      "mode string, ingested_at timestamp, promoted_at timestamp, last_error string",
        "entity_store": "object_id bigint, subtype string, source string, source_ref string, "
                        "canonical_name string, context string, created_at timestamp, updated_at timestamp",
        "change_log": "log_id bigint, change_type string, subject_id bigint, metadata string, "
                      "created_at timestamp",
        "dead_letter": "rejection_id bigint, pipeline_name string, batch_id string, partition_key string, "
                       "source_ref string, source_payload string, reason_code string, reason string, "
                       "rejected_at timestamp, reprocessed_at timestamp",
        "run_ledger": "run_id string, pipeline_name string, mode string, batch_id string, "
                      "started_at timestamp, finished_at timestamp, watermark_used string, "
                      "watermark_set string, status string, error string, rows_inserted int, "
                      "rows_rejected int",
    }
    for name, schema in empty.items():
        _write(spark, base, name, [], schema)
    return base


def test_profiles_of_the_small_source(spark, folder):
    rows = {r.custkey: r for r in C.customer_profiles(spark, folder).collect()}
    assert set(rows) == set(range(10)) | {9007199254740993}
    big = rows[9007199254740993]
    assert big.source_ref == "9007199254740993" and big.account_balance_usd == 7.0
    assert rows[0].activity_state == "active" and rows[7].activity_state == "prospect"
    assert rows[7].order_count == 0 and rows[7].lifetime_spend_usd == 0.0
    assert rows[3].source_updated_at == "2024-01-04T00:00:00.000Z"
    errors = {r.c_custkey: r.error_field for r in C.split_transform_errors(spark, folder).collect()}
    assert errors == {20: "c_name"}
    counts = {r.partition_key: r for r in C.extract_counts(spark, folder).collect()}
    total = counts[None]
    assert total.extracted == total.staged + total.failed == 12


def test_load_change_and_sync(spark, folder):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="entwine-scenario-wh-"), folder)
    jobs.run_initial_load(spark, folder, wh, run_id="initial")
    assert wh.table("entity_store").count() == 11
    jobs.run_initial_load(spark, folder, wh, run_id="initial-again")
    assert wh.table("entity_store").count() == 11

    # Five balances change in the source; the sync applies exactly those five.
    _write(spark, folder, "cust_source", _customers(changed={1, 3, 5, 7, 9}), CUSTOMER)
    jobs.run_incremental_sync(spark, folder, wh, run_id="sync")
    out = spark.read.parquet(f"{wh.run_dir('sync')}/drain_outcomes").collect()
    assert len(out) == 5 and {r.outcome for r in out} == {"updated"}
    for r in out:
        assert "measures.account_balance_usd" in r.changed_paths
        assert "temporals.source_updated_at" in r.changed_paths
    ledger = {r.run_id: r for r in wh.ledger().collect()}
    assert ledger["sync"].rows_inserted == 5

    # Nothing changed since: the next sync reads and posts nothing.
    jobs.run_incremental_sync(spark, folder, wh, run_id="idle")
    assert spark.read.parquet(f"{wh.run_dir('idle')}/drain_outcomes").count() == 0

    # Replaying a window gives no created rows and leaves applied rows unchanged.
    jobs.run_incremental_sync(spark, folder, wh, run_id="replay", since="2024-01-31 00:00:00+00")
    replay = spark.read.parquet(f"{wh.run_dir('replay')}/drain_outcomes").collect()
    assert len(replay) == 5 and {r.outcome for r in replay} == {"unchanged"}


def test_slices_of_the_small_source(spark, folder):
    values = {r.key_value: r.rows for r in X.scan_by_key_values(spark, folder).collect()}
    assert sum(values.values()) == 12
    assert X.scan_by_key_values(spark, folder, since="2030-01-01 00:00:00+00").count() == 0
    ranges = X.scan_by_key_ranges(spark, folder, n=4).collect()
    assert sum(r.rows for r in ranges) == 12
    assert max(r.slice_end for r in ranges) == 9007199254740994
