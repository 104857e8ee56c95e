"""Streaming jobs give the batch result, and a restart neither loses nor repeats offsets."""

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from entwine.plans import streams as ST
from entwine.streaming import feeds
from entwine.tables import Tables


def test_stage_feed_stages_each_mapped_offset_once(spark, odd):
    staged = ST.streaming_stage_feed(spark, odd).collect()
    offsets = [r.feed_offset for r in staged]
    assert len(offsets) == len(set(offsets))
    assert all(r.mode == "incremental" for r in staged)


def test_run_health_stream_equals_batch(spark, odd):
    from entwine.plans import audit

    stream = {(r.pipeline_name, r.mode, r.window_start): (r.runs, r.failures)
              for r in ST.streaming_run_health(spark, odd).collect()}
    batch = {(r.pipeline_name, r.mode, r.window_start): (r.runs, r.failures)
             for r in audit.run_health_windows(spark, odd).collect()}
    assert stream == batch


def test_sync_stream_restart_over_split_feed(spark, odd):
    """The feed split into three files, applied one file per micro-batch across two runs."""
    t = Tables(spark, odd)
    table = pq.read_table(t.path("cust_feed")).sort_by("feed_offset")
    work = tempfile.mkdtemp(prefix="entwine-feed-test-")
    feed_dir = os.path.join(work, "feed")
    os.makedirs(feed_dir)
    n = table.num_rows
    parts = [table.slice(0, n // 3), table.slice(n // 3, n // 3), table.slice(2 * (n // 3))]
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    pq.write_table(parts[0], os.path.join(feed_dir, "part-0.parquet"))
    q = feeds.start_sync_feed(spark, feeds.stream_table(spark, feed_dir), out, ckpt, t.entity_store,
                              t.order_source, t.src_nation, t.src_region)
    q.awaitTermination()
    for i in (1, 2):
        pq.write_table(parts[i], os.path.join(feed_dir, f"part-{i}.parquet"))
    q = feeds.start_sync_feed(spark, feeds.stream_table(spark, feed_dir), out, ckpt, t.entity_store,
                              t.order_source, t.src_nation, t.src_region)
    q.awaitTermination()
    outcomes = spark.read.parquet(os.path.join(out, "outcomes")).collect()
    offsets = [r.feed_offset for r in outcomes]
    assert len(offsets) == len(set(offsets))
    assert set(offsets) == set(table.column("feed_offset").to_pylist())
    one_batch = {r.feed_offset: (r.outcome, list(r.changed_paths))
                 for r in ST.streaming_sync(spark, odd).collect()}
    split = {r.feed_offset: (r.outcome, list(r.changed_paths)) for r in outcomes}
    assert split == one_batch
    letters = spark.read.parquet(os.path.join(out, "dead_letter")).collect()
    assert {r.feed_offset for r in letters} == {o for o, (outcome, _) in split.items() if outcome == "failed"}
    keys = {r["feed_offset"]: r["c_custkey"] for r in table.to_pylist()}
    assert letters and all(r.reason and json.loads(r.source_payload)["c_custkey"] == keys[r.feed_offset] for r in letters)


def test_sync_stream_does_not_depend_on_the_order_of_files(spark, odd):
    """The feed in four files, the newest offsets first, and one of them mixed from old and new."""
    t = Tables(spark, odd)
    table = pq.read_table(t.path("cust_feed")).sort_by("feed_offset")
    n = table.num_rows // 4
    oldest, second, third, newest = table.slice(0, n), table.slice(n, n), table.slice(2 * n, n), table.slice(3 * n)
    results = []
    for files in ([table], [newest, pa.concat_tables([oldest, third.slice(0, n // 2)]), third, second]):
        work = tempfile.mkdtemp(prefix="entwine-order-test-")
        feed_dir, out = os.path.join(work, "feed"), os.path.join(work, "out")
        os.makedirs(feed_dir)
        for i, part in enumerate(files):
            pq.write_table(part, os.path.join(feed_dir, f"part-{i}.parquet"))
            feeds.start_sync_feed(spark, feeds.stream_table(spark, feed_dir), out, os.path.join(work, "ckpt"), t.entity_store,
                                  t.order_source, t.src_nation, t.src_region).awaitTermination()
        outcomes = {r.feed_offset: (r.outcome, tuple(r.changed_paths)) for r in feeds.current_outcomes(spark, out).collect()}
        entities = {(r.subtype, r.canonical_name): (r.source, r.source_ref, r.context and json.loads(r.context))
                    for r in feeds.current_entities(spark, out, t.entity_store).collect()}
        log = sorted((r.feed_offset, r.change_type) for r in feeds.current_change_log(spark, out).collect())
        results.append((outcomes, entities, log))
    assert results[0] == results[1]
    assert {"created", "updated", "failed"} <= {outcome for outcome, _ in results[0][0].values()}


def test_sync_stream_rewrites_only_touched_buckets(spark, odd):
    from pyspark.sql import functions as F

    from entwine.operators.partitions import identity_buckets

    t = Tables(spark, odd)
    table = pq.read_table(t.path("cust_feed")).sort_by("feed_offset")
    work = tempfile.mkdtemp(prefix="entwine-bucket-test-")
    feed_dir = os.path.join(work, "feed")
    os.makedirs(feed_dir)
    pq.write_table(table.slice(0, 5), os.path.join(feed_dir, "part-0.parquet"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    q = feeds.start_sync_feed(spark, feeds.stream_table(spark, feed_dir), out, ckpt, t.entity_store,
                              t.order_source, t.src_nation, t.src_region)
    q.awaitTermination()
    written = [n for n in os.listdir(os.path.join(out, "entities", "epoch=0")) if n.startswith("bucket=")]
    assert 0 < len(written) <= 5
    entities = feeds.current_entities(spark, out, t.entity_store)
    seed = t.entity_store.count()
    created = spark.read.parquet(os.path.join(out, "outcomes")).where(F.col("outcome") == "created").count()
    assert entities.count() == seed + created
    assert entities.select("object_id").distinct().count() == entities.count()
    assert identity_buckets(spark, os.path.join(out, "entities")).max_id([-1, 0]) == \
        entities.agg(F.max("object_id")).first()[0]


def test_small_files_share_a_micro_batch(spark, odd, tmp_path):
    for name in ("order_source", "src_nation", "src_region"):
        os.symlink(f"{odd}/{name}.parquet", tmp_path / f"{name}.parquet")
    table = pq.read_table(f"{odd}/cust_feed.parquet")
    (tmp_path / "cust_feed.parquet").mkdir()
    for i in range(4):
        pq.write_table(table.slice(i * 100, 100), tmp_path / "cust_feed.parquet" / f"part-{i}.parquet")
    staged = ST.streaming_stage_feed(spark, str(tmp_path)).collect()
    assert len({r.batch_id for r in staged}) == 1
    assert {r.feed_offset for r in staged} <= set(table["feed_offset"].to_pylist()[:400])
