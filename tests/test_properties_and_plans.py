"""Properties (input order never matters, slices cover every key once) and physical-plan checks."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from entwine.operators import staging as S
from entwine.plans import customers as C
from entwine.plans import loading as L
from entwine.plans import sync as Y
from entwine.sources.slices import key_range_slices
from entwine.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_drain_ignores_input_order(spark, odd):
    t = Tables(spark, odd)
    base = {r.staging_id: (r.outcome, tuple(r.changed_paths))
            for r in S.drain_outcomes(t.stage_rows, t.entity_store).collect()}
    shuffled = t.stage_rows.repartition(7, F.rand(seed=11)).sortWithinPartitions(F.rand(seed=5))
    again = {r.staging_id: (r.outcome, tuple(r.changed_paths))
             for r in S.drain_outcomes(shuffled, t.entity_store.repartition(3)).collect()}
    assert again == base


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.sets(st.one_of(st.integers(-50, 50), st.integers(2 ** 53 - 5, 2 ** 53 + 5),
                              st.integers(2 ** 62, 2 ** 62 + 3)), min_size=1, max_size=12),
       n=st.integers(1, 7))
def test_key_ranges_cover_each_key_once(spark, keys, n):
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    slices = key_range_slices(df, "k", n).collect()
    assert len(slices) <= n
    assert sum(s.rows for s in slices) == len(keys)
    for k in keys:
        assert sum(1 for s in slices if s.slice_start <= k < s.slice_end) == 1


def test_watermark_filter_reaches_the_scan(spark, odd):
    plan = _plan(C.changed_since(spark, odd, "2026-03-01 00:00:00+00"))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at," in plan


def test_profiles_read_only_needed_columns_and_stay_native(spark, odd):
    plan = _plan(C.customer_profiles(spark, odd))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "MapInPandas" not in plan
    order_scan = [line for line in plan.splitlines() if "order_source" in line and "FileScan" in line]
    assert order_scan and all("updated_at" not in line and "o_orderstatus" not in line
                              for line in order_scan)


def test_positions_avoid_single_partition_exchanges(spark, odd):
    assert "SinglePartition" not in _plan(L.delivery_chunks(spark, odd))
    # Numbering gathers only one row per partition (its size) into a single partition.
    lines = _plan(Y.stage_batch(spark, odd)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[_groupingexpression" in lines[i + 1] and "min(_at" in lines[i + 1], lines[i + 1]


def test_extraction_laws(spark, odd):
    rows = C.extract_counts(spark, odd).collect()
    total = [r for r in rows if r.partition_key is None][0]
    slices = [r for r in rows if r.partition_key is not None]
    assert all(r.extracted == r.staged + r.failed for r in rows)
    for col in ("extracted", "staged", "failed"):
        assert sum(getattr(r, col) for r in slices) == getattr(total, col)
