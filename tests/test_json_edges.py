"""JSON texts at the edge of what the standard allows."""

import pytest
from pyspark.sql import functions as F
from entwine.functions.context_schema import is_real_time
from entwine.functions.values import iso_millis, timestamp_from_text
from entwine.plans.sync import reprocess_check


@pytest.mark.parametrize("text, real", [("2026-02-28", True), ("2026-02-28T10:00:00.123Z", True), ("2026-02-28 10:00", True),
                                        ("2026-99-99", False), ("２０２６-02-28", False), ("2026-02-28\n", False), ("2026-02-28T25:00", False),
                                        ("2026-02-28T10:00:00+99:99", False), ("2026-02-28T10:00:00+05:30", True)])
def test_only_real_times_count(text, real):
    assert is_real_time(text) is real


def test_times_without_seconds(spark):
    expected = {"2026-03-01T10:00Z": "10:00", "2026-03-01T10:00-05": "15:00", "2026-03-01 10:00": "10:00", "2026-03-01T10:00:00+02:00": "08:00",
                "2026-03-01": "00:00", "2026-03-01T10:60Z": None, "2026-02-30T10:00Z": None, "2026-03-01T10Z": None}
    rows = spark.createDataFrame([(t,) for t in expected], "t string").select("t", iso_millis(timestamp_from_text(F.col("t"))))
    assert dict(map(tuple, rows.collect())) == {t: e and f"2026-03-01T{e}:00.000Z" for t, e in expected.items()}


def test_payloads_are_read_as_strict_json(spark):
    # Made-up rejected rows.
    good = '"c_name": "Account#1", "updated_at": "2026-03-01T10:00Z"}'
    rows = [(1, '{"c_custkey": 1, ' + good), (2, '{"c_custkey": 1, ' + good + " trailing"), (3, '{"c_custkey": null, "c_custkey": 3, ' + good)]
    letters = spark.createDataFrame([(i, p, None) for i, p in rows], "rejection_id long, source_payload string, reprocessed_at timestamp")
    found = {r.rejection_id: r.error for r in reprocess_check(letters).collect()}
    assert found == {1: None, 2: "source_payload is not valid JSON", 3: None}
