"""Queries compared with SQL statements of the same results, run by DuckDB over the same Parquet."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from entwine.plans import audit as A
from entwine.plans import customers as C
from entwine.plans import extraction as X
from entwine.plans import identity as I
from entwine.plans import loading as L
from entwine.plans import sync as Y
from entwine.tables import LOADER_TABLES, SOURCE_TABLES, table_path

PAIRS = [
    (C.customer_profiles, C.CUSTOMER_PROFILES_SQL),
    (C.child_rollup, C.CHILD_ROLLUP_SQL),
    (C.denormalize_with_rollup, C.DENORMALIZE_WITH_ROLLUP_SQL),
    (C.enrich_dimensions, C.ENRICH_DIMENSIONS_SQL),
    (C.orphan_orders, C.ORPHAN_ORDERS_SQL),
    (C.stale_rollups, C.STALE_ROLLUPS_SQL),
    (C.vanished_source_rows, C.VANISHED_SOURCE_ROWS_SQL),
    (C.normalize_numbers, C.NORMALIZE_NUMBERS_SQL),
    (L.pending_rows, L.PENDING_ROWS_SQL),
    (L.match_identity, L.MATCH_IDENTITY_SQL),
    (A.rejection_reasons, A.REJECTION_REASONS_SQL),
    (A.batch_states, A.BATCH_STATES_SQL),
    (A.load_verification, A.LOAD_VERIFICATION_SQL),
    (A.recent_rejects, A.RECENT_REJECTS_SQL),
    (A.hot_identities, A.HOT_IDENTITIES_SQL),
    (A.change_activity_daily, A.CHANGE_ACTIVITY_DAILY_SQL),
    (A.open_dead_letters, A.OPEN_DEAD_LETTERS_SQL),
    (A.recent_runs, A.RECENT_RUNS_SQL),
    (A.run_duration_stats, A.RUN_DURATION_STATS_SQL),
    (Y.latest_successful_watermark, Y.LATEST_SUCCESSFUL_WATERMARK_SQL),
    (Y.expire_orphan_runs, Y.EXPIRE_ORPHAN_RUNS_SQL),
    (Y.latest_feed_versions, Y.LATEST_FEED_VERSIONS_SQL),
    (Y.lookup_by_source_ref, Y.LOOKUP_BY_SOURCE_REF_SQL),
    (Y.missed_late_rows, Y.MISSED_LATE_ROWS_SQL),
    (Y.staging_retention, Y.STAGING_RETENTION_SQL),
    (Y.feed_lateness_daily, Y.FEED_LATENESS_DAILY_SQL),
    (C.extract_counts, C.EXTRACT_COUNTS_SQL),
    (C.duplicate_identities, C.DUPLICATE_IDENTITIES_SQL),
    (C.source_high_watermark, C.SOURCE_HIGH_WATERMARK_SQL),
    (C.changed_since, C.CHANGED_SINCE_SQL),
    (Y.staging_gate, Y.STAGING_GATE_SQL),
    (Y.sync_lag, Y.SYNC_LAG_SQL),
    (A.failure_streaks, A.FAILURE_STREAKS_SQL),
    (A.changed_path_counts, A.CHANGED_PATH_COUNTS_SQL),
    (A.recent_load_markers, A.RECENT_LOAD_MARKERS_SQL),
    (A.run_health_windows, A.RUN_HEALTH_WINDOWS_SQL),
    (L.delivery_chunks, L.DELIVERY_CHUNKS_SQL),
    (X.scan_by_key_values, X.SCAN_BY_KEY_VALUES_SQL),
    (X.scan_by_key_ranges, X.SCAN_BY_KEY_RANGES_SQL),
    (X.scan_by_time_buckets, X.SCAN_BY_TIME_BUCKETS_SQL),
    (L.reject_missing_required, L.REJECT_MISSING_REQUIRED_SQL),
    (L.validate_bulk_rows, L.VALIDATE_BULK_ROWS_SQL),
    (L.insert_if_absent, L.INSERT_IF_ABSENT_SQL),
    (L.promote_initial, L.PROMOTE_INITIAL_SQL),
    (L.initial_load_marker, L.INITIAL_LOAD_MARKER_SQL),
    (C.tag_batch_lineage, C.TAG_BATCH_LINEAGE_SQL),
    (A.source_quality_profile, A.SOURCE_QUALITY_PROFILE_SQL),
    (I.source_ref_conflicts, I.SOURCE_REF_CONFLICTS_SQL),
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SOURCE_TABLES + LOADER_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_query_matches_sql(spark, which, query, sql):
    from conftest import data_dir

    folder = data_dir(which)
    got = [tuple(r) for r in query(spark, folder).collect()]
    want = duck_rows(folder, sql)
    assert _sorted(got) == _sorted(want)
