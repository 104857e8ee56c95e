"""Timestamp text, dead-letter payloads, the context schema and typed field reads."""

import datetime as dt
import json
import re

from entwine.functions.context_schema import violations
from entwine.plans import audit as A
from entwine.plans import sync as Y
from entwine.tables import Tables

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}(:\d{2})?)?$")
NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def parse_instant(text):
    """Plain-Python reading of ISO date-time text; None when it is no real instant."""
    if not isinstance(text, str):
        return None
    m = ISO.match(text.strip())
    if not m:
        return None
    y, mo, d, h, mi, s = (int(x) for x in m.groups()[:6])
    frac = (m.group(7) or ".0")[1:]
    micros = int((frac + "000000")[:6])
    try:
        value = dt.datetime(y, mo, d, h, mi, s, micros, tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    zone = m.group(8)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hours = int(zone[1:3])
        minutes = int(zone[4:6]) if len(zone) > 3 else 0
        value -= sign * dt.timedelta(hours=hours, minutes=minutes)
    return value


def test_normalize_timestamps_against_python(spark, odd):
    letters = {r.rejection_id: r for r in Tables(spark, odd).dead_letter.collect()}
    for r in Y.normalize_timestamps(spark, odd).collect():
        try:
            raw = json.loads(letters[r.rejection_id].source_payload).get("updated_at")
        except ValueError:
            raw = None
        want = parse_instant(raw)
        assert r.is_error == (want is None), (raw, r)
        if want is not None:
            assert r.iso == want.strftime("%Y-%m-%dT%H:%M:%S.") + f"{want.microsecond // 1000:03d}Z"


def _number_ok(value):
    if value is None or (isinstance(value, (int, float)) and not isinstance(value, bool)):
        return True
    if isinstance(value, str):
        text = value.strip(" \t\n\x0b\f\r")
        if text == "":
            return True
        return bool(NUMBER.match(text)) and abs(float(text)) != float("inf")
    return False


def test_reprocess_against_python(spark, odd):
    letters = {r.rejection_id: r for r in Tables(spark, odd).dead_letter.collect()}
    for r in Y.reprocess_dead_letters(spark, odd).collect():
        payload = json.loads(letters[r.rejection_id].source_payload)
        checks = [
            ("c_custkey", payload.get("c_custkey") is not None),
            ("c_name", isinstance(payload.get("c_name"), str) and payload.get("c_name") != ""),
            ("c_acctbal", _number_ok(payload.get("c_acctbal"))),
            ("total_orderprice", _number_ok(payload.get("total_orderprice"))),
            ("order_count", _number_ok(payload.get("order_count"))),
            ("updated_at", parse_instant(payload.get("updated_at")) is not None),
        ]
        first = next((name for name, ok in checks if not ok), None)
        assert r.passed == (first is None), (payload, r)
        if first is not None:
            assert first in r.error


def test_context_schema_checks():
    # Made-up contexts for the test.
    good = {"attributes": {"custkey": "1", "phone": None},
            "measures": {"account_balance_usd": 1.5, "order_count": 27.0, "lifetime_spend_usd": 0},
            "actors": {"customer_name": "A"},
            "temporals": {"source_updated_at": "2026-01-01T00:00:00.000Z", "last_order_at": None},
            "locations": {"nation_key": 3, "nation": "N", "region": "R"},
            "intents": {"market_segment": None},
            "processes": {"activity_state": "active", "order_count": 2}}
    assert violations(good) == []
    bad = json.loads(json.dumps(good))
    bad["measures"]["order_count"] = "27"
    bad["processes"]["activity_state"] = "dormant"
    bad["actors"]["customer_name"] = None
    bad["locations"]["nation"] = None
    bad["attributes"]["tags"] = ["vip"]
    bad["extra"] = {}
    bad["intents"] = 5
    assert sorted(violations(bad)) == sorted([
        ("measures.order_count", "type"), ("processes.activity_state", "enum"),
        ("actors.customer_name", "required"), ("locations.nation", "nullable"),
        ("attributes.tags", "undeclared"), ("extra", "undeclared"), ("intents", "type")])
    assert violations([1, 2]) == [("$", "type")]
    missing = {k: v for k, v in good.items() if k != "temporals"}
    assert violations(missing) == [("temporals.source_updated_at", "required")]


def test_extract_context_fields_types(spark, tmp_path):
    # Made-up entity rows for the test: right types, wrong types and missing paths.
    rows = [
        (1, '{"measures": {"account_balance_usd": 12.5, "order_count": 3}, '
            '"processes": {"activity_state": "active"}, "locations": {"nation": "N"}, '
            '"temporals": {"source_updated_at": "2026-01-01T00:00:00.000Z"}, '
            '"attributes": {"tags": ["a", "b"]}}'),
        (2, '{"measures": {"account_balance_usd": "12.5", "order_count": 3.0}, '
            '"processes": {"activity_state": 7}, "locations": {"nation": null}}'),
        (3, '{"measures": {"order_count": 2.5}}'),
    ]
    folder = str(tmp_path)
    spark.createDataFrame(
        [(k, "customer", "tpch", str(k), f"n{k}", ctx) for k, ctx in rows],
        "object_id long, subtype string, source string, source_ref string, canonical_name string, "
        "context string").write.parquet(f"{folder}/entity_store.parquet")
    got = {r.object_id: r for r in A.extract_context_fields(spark, folder).collect()}
    assert got[1].account_balance_usd == 12.5 and got[1].order_count == 3
    assert got[1].activity_state == "active" and got[1].tags == ["a", "b"]
    assert got[2].account_balance_usd is None and got[2].order_count == 3
    assert got[2].activity_state is None and got[2].nation is None
    assert got[3].order_count is None and got[3].tags is None
