"""Jobs that write: two backfills, a failed sync and its rerun, replays, and orders as a second kind of entity."""

import json
import re
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from entwine.operators.warehouse import Warehouse
from entwine.plans import audit, jobs, job_runs, orders, sync
from entwine.plans.definition import EntityPipeline
from entwine.session import new_work_dir
from entwine.tables import read_table


def test_orders_load_and_sync_like_customers(spark, odd):
    warehouse = Warehouse(spark, new_work_dir(spark, "orders-test"))
    orders.load_and_sync_orders(spark, odd, warehouse)
    found = {r.source_ref: (json.loads(r.context), r.loaded_by, r.updates) for r in orders.stored_orders(warehouse).collect()}

    def document(r):
        iso = r.updated_at.strftime("%Y-%m-%dT%H:%M:%S.") + f"{r.updated_at.microsecond // 1000:03d}Z"
        return {"attributes": {"orderkey": str(r.o_orderkey), "priority": r.o_orderpriority}, "measures": {"total_price_usd": float(r.o_totalprice)},
                "actors": {"custkey": str(r.o_custkey)}, "temporals": {"ordered_at": f"{r.o_orderdate}T00:00:00.000Z", "source_updated_at": iso},
                "locations": {}, "intents": {}, "processes": {"status": r.o_orderstatus}}

    expected = {str(r.o_orderkey): [document(r), "initial", 0] for r in read_table(spark, odd, "order_source").collect()}
    feed = {r.feed_offset: r for r in read_table(spark, odd, "order_feed").collect()}
    for _, r in sorted(feed.items()):
        now = document(r)
        before = expected.setdefault(str(r.o_orderkey), [now, "incremental", 0])
        before[2] += before[0] != now
        before[0] = now
    assert found == {k: tuple(v) for k, v in expected.items()}

    runs = {(r.pipeline_name, r.mode): r.status for r in warehouse.ledger().collect()}
    assert runs == {("order_sync", "initial"): "succeeded", ("order_sync", "incremental"): "succeeded"}
    staged = warehouse.staged_in(orders.ORDERS.target.staging).staging_table()
    assert staged.where("promoted_at is null").count() == 0 and warehouse.staging_table().count() == 0
    again = jobs.run_initial_load(spark, odd, warehouse, pipeline=orders.ORDERS)
    assert warehouse.ledger().where(F.col("run_id") == again).first().rows_inserted == 0


def test_bad_definitions_are_refused():
    whole = orders.ORDERS
    with pytest.raises(ValueError, match="name"):
        EntityPipeline("Orders", whole.source, whole.mapping, whole.target)
    with pytest.raises(ValueError, match="mapping, target"):
        EntityPipeline("orders", whole.source)


def test_second_backfill_adds_nothing(spark, odd):
    rows = job_runs.initial_load_job(spark, odd).collect()
    loaded = {(r.subtype, r.canonical_name) for r in rows if r.loaded_by_run == 1}
    assert loaded == {(r.subtype, r.canonical_name) for r in sync.initial_load(spark, odd).collect()}
    assert {r.loaded_by_run for r in rows} == {1, None} and len(rows) == len(loaded) + read_table(spark, odd, "entity_store").count()


def test_failed_sync_leaves_pending_rows_and_loses_nothing(spark, odd):
    rows = job_runs.incremental_sync_job(spark, odd).collect()
    first, second = ([r for r in rows if r.attempt == n] for n in (1, 2))
    assert {r.c_custkey for r in first} == {r.c_custkey for r in second}
    assert {(r.promoted, r.change_type, len(r.changed_paths)) for r in first} == {(False, None, 0)} and all(r.promoted for r in second)
    outcomes = {r.c_custkey: (r.outcome, r.changed_paths) for r in sync.incremental_sync(spark, odd).where("outcome != 'failed'").collect()}
    assert {r.c_custkey: (r.change_type or "unchanged", r.changed_paths) for r in second} == outcomes


def plain_type(value):
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int | float):
        return "integer" if value == int(value) else "number"
    if isinstance(value, str):
        try:
            return "datetime" if re.fullmatch(r"\d{4}(-\d\d){2}T\d\d(:\d\d){2}\.\d{3}Z", value) and datetime.fromisoformat(value) else "string"
        except ValueError:
            return "string"
    return "array" if isinstance(value, list) else "object"


def test_drafted_schema_is_that_of_the_documents(spark, odd):
    values, entities = defaultdict(list), defaultdict(int)
    for r in read_table(spark, odd, "entity_store").collect():
        entities[r.subtype] += 1
        context = json.loads(r.context)
        for dimension, held in context.items() if isinstance(context, dict) else ():
            for field, value in held.items() if isinstance(held, dict) else ():
                values[r.subtype, dimension, field].append(value)
    merged = [({"integer", "number"}, "number"), ({"datetime", "string"}, "string")]
    expected = set()
    for key, found in values.items():
        types = {plain_type(v) for v in found if v is not None}
        kind = next(iter(types), None) if len(types) < 2 else next((name for some, name in merged if types <= some), "mixed")
        expected.add((*key, kind, None in found, None not in found and len(found) == entities[key[0]], len(found)))
    assert set(map(tuple, audit.draft_context_schema(spark, odd).collect())) == expected
