"""Streaming jobs over the standard tables, run to completion and read back.

Each job streams a table of the folder through a file source (``BATCH_BYTES`` bounds a
micro-batch), keeps its checkpoint and output in a fresh folder under the session's checkpoint
folder, runs with ``availableNow`` and returns its final output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entwine.session import new_work_dir, prepare
from entwine.streaming import feeds, order_totals
from entwine.tables import Tables


# What a micro-batch reads at most. Each one also reads the tables that the stream is joined with, so there are few.
BATCH_BYTES = 256 << 20


def _stream(spark: SparkSession, t: Tables, name: str) -> DataFrame:
    return feeds.stream_table(spark, t.path(name), bytes_per_trigger=BATCH_BYTES)


def streaming_stage_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed staged as incremental rows, one staging batch per micro-batch."""
    t = Tables(prepare(spark), folder)
    work = new_work_dir(spark, "stage-feed")
    query = feeds.start_stage_feed(spark, _stream(spark, t, "cust_feed"), f"{work}/out",
                                   f"{work}/checkpoint", t.order_source, t.src_nation, t.src_region)
    query.awaitTermination()
    staged = spark.read.parquet(f"{work}/out/stage_rows")
    return staged.select("feed_offset", "source_ref", "canonical_name", "mode", "batch_id")


def streaming_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed applied by micro-batch to the entity store, with the result of offset order however it arrives."""
    t = Tables(prepare(spark), folder)
    work = new_work_dir(spark, "sync-feed")
    query = feeds.start_sync_feed(spark, _stream(spark, t, "cust_feed"), f"{work}/out",
                                  f"{work}/checkpoint", t.entity_store, t.order_source,
                                  t.src_nation, t.src_region)
    query.awaitTermination()
    return feeds.current_outcomes(spark, f"{work}/out").select(*feeds.OUTCOME_COLUMNS)


def streaming_run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Run and failure counts per five-minute window, maintained as ledger rows arrive."""
    t = Tables(prepare(spark), folder)
    work = new_work_dir(spark, "run-health")
    query = feeds.start_run_health(spark, _stream(spark, t, "run_ledger"), f"{work}/out",
                                   f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/out")


def streaming_order_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The stored customers whose orders changed in the order feed, with their figures now and the values that were out of date."""
    t = Tables(prepare(spark), folder)
    work = new_work_dir(spark, "order-totals")
    order_totals.start_order_changes(_stream(spark, t, "order_feed"), f"{work}/out", f"{work}/checkpoint", t.order_source).awaitTermination()
    return order_totals.refresh_customers(spark, f"{work}/out", t.order_source, t.entity_store)
