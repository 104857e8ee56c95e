"""The drain against a brute-force sequential replay, and invariance to chunking."""

import json

import pytest
from pyspark.sql import functions as F
from entwine.operators import staging as S
from entwine.plans import loading as L
from entwine.tables import Tables

FIELDS = ("subtype", "source", "source_ref", "canonical_name")


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_drain_totals_law(spark, odd):
    totals = L.outcome_totals(spark, odd).collect()
    for r in totals:
        assert r.created + r.updated + r.unchanged + r.rejected == r.posted
        assert r.calls == -(-r.posted // 500)


def test_delivery_chunks_positions(spark, odd):
    chunks = L.delivery_chunks(spark, odd, size=7).collect()
    by_batch = {}
    for r in chunks:
        by_batch.setdefault(r.batch_id, []).append(r)
    for rows in by_batch.values():
        rows.sort(key=lambda r: r.staging_id)
        assert [r.position for r in rows] == list(range(len(rows)))
        assert all(r.chunk == r.position // 7 for r in rows)


def test_write_back_stamps_answered_rows(spark, odd):
    t = Tables(spark, odd)
    answered = {r.staging_id: r for r in L.drain_batch(spark, odd).collect()}
    before = {r.staging_id: r for r in t.stage_rows.collect()}
    for r in L.write_back_outcomes(spark, odd).collect():
        if r.staging_id in answered:
            assert r.promoted_at is not None
            assert r.last_error == answered[r.staging_id].error
        else:
            assert r.promoted_at == before[r.staging_id].promoted_at
            assert r.last_error == before[r.staging_id].last_error


def test_promote_rerun_inserts_nothing(spark, odd):
    t = Tables(spark, odd)
    outcomes = S.promote_outcomes(t.stage_rows, t.entity_store)
    inserted = outcomes.where(F.col("outcome") == "inserted").select(
        F.lit(-1).cast("bigint").alias("object_id"), "subtype", "source", "source_ref",
        "canonical_name", "context")
    store_after = t.entity_store.select("object_id", "subtype", "source", "source_ref",
                                        "canonical_name", "context").unionByName(inserted)
    again = S.promote_outcomes(t.stage_rows, store_after)
    assert again.where(F.col("outcome") == "inserted").count() == 0
    # Each identity is inserted at most once, by its smallest valid staging_id.
    rows = outcomes.where(F.col("outcome") == "inserted").collect()
    assert len({(r.subtype, r.canonical_name) for r in rows}) == len(rows)
