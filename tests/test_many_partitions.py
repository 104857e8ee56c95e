"""Loads over shuffled joins and many small partitions: no row may be lost or numbered twice."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from entwine.operators.ordered import dense_numbers, places_in_order
from entwine.plans import customers, loading, sync

SPREAD = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1000",
    "spark.sql.files.maxPartitionBytes": "20000",
}


@pytest.fixture
def spread(spark):
    before = {k: spark.conf.get(k) for k in SPREAD}
    for k, v in SPREAD.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def test_numbers_follow_the_order_over_many_partitions(spread):
    keys = (F.col("id") * 7919 % 5000).alias("k")
    rows = spread.range(0, 5000, 1, 8).select(keys, F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("v"), F.repeat(F.lit("x"), 50).alias("t"))
    with_many = {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spread.conf.get(k) for k in with_many}
    for k, v in with_many.items():
        spread.conf.set(k, v)
    try:
        assert {r.k: r.n for r in dense_numbers(rows, ["k"], F.lit(10), "n").collect()} == {k: k + 10 for k in range(5000)}
        places = defaultdict(list)
        for r in places_in_order(rows, ["k"], "n", ["v"]).collect():
            places[r.v].append((r.k, r.n))
    finally:
        for k, v in before.items():
            spread.conf.set(k, v)
    assert set(places) == {None, 1, 2}
    assert all([n for _, n in sorted(found)] == list(range(len(found))) for found in places.values())
    assert dense_numbers(rows.limit(0), ["k"], F.lit(10), "n").count() == 0


def test_staging_and_upsert_keep_every_row(spread, odd):
    staged = sync.stage_batch(spread, odd)
    ids = [r.staging_id for r in staged.collect()]
    assert len(ids) == len(set(ids)) == customers.map_to_entities(spread, odd).count()
    entities = [r.object_id for r in loading.upsert_entities(spread, odd).collect()]
    stored = spread.read.parquet(odd + "/entity_store.parquet").count()
    created = loading.drain_batch(spread, odd).where("outcome = 'created'").count()
    assert len(entities) == len(set(entities)) == stored + created
