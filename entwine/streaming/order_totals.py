"""Customers' order figures kept current from a stream of order changes.

An order's versions arrive in any order, and a change may move it to another customer. So each micro-batch writes
what it takes from one customer's day of orders and adds to another's. These amounts add up to the same figures however
the stream is cut. Everything a micro-batch writes lies in folders of its epoch; a replay after a crash replaces them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.functions.json_columns import merge_json, unlike_paths
from entwine.functions.values import iso_midnight
from entwine.session import discard, stored

VERSION = ("o_custkey", "o_orderdate", "o_totalprice")
STATE = {
    "versions": "o_orderkey bigint, current struct<updated_at:timestamp,feed_offset:bigint,o_custkey:bigint,o_orderdate:date,o_totalprice:decimal(12,2)>",
    "shifts": "o_custkey bigint, o_orderdate date, orders bigint, spend decimal(22,2)",
}


def _version(offset: Column) -> Column:
    """A version that compares as its age does: by change time, then feed rows over the source's, then by offset."""
    return F.struct("updated_at", offset.cast("bigint").alias("feed_offset"), *VERSION)


def _written(spark: SparkSession, out: str, name: str, before: int | None = None) -> DataFrame:
    from entwine.streaming.feeds import child_names

    if not child_names(spark, f"{out}/{name}"):
        return spark.createDataFrame([], STATE[name] + ", epoch bigint")
    rows = spark.read.schema(STATE[name] + ", epoch bigint").parquet(f"{out}/{name}")
    return rows if before is None else rows.where(F.col("epoch") < before)


def apply_order_changes(batch: DataFrame, epoch: int, out: str, orders: DataFrame) -> None:
    """Write one micro-batch's newest version of each order, and how it shifts the customers' days."""
    spark = batch.sparkSession
    arrived = stored(batch.select("o_orderkey", _version(F.col("feed_offset")).alias("version")), "order-changes")
    keys = arrived.select("o_orderkey").distinct()
    known = _written(spark, out, "versions", before=epoch).select("o_orderkey", F.col("current").alias("version")) \
        .unionByName(orders.select("o_orderkey", _version(F.lit(-1)).alias("version"))).join(keys, "o_orderkey", "left_semi")
    versions = known.withColumn("known", F.lit(True)).unionByName(arrived.withColumn("known", F.lit(False)))
    changes = stored(versions.groupBy("o_orderkey").agg(
        F.max(F.when(F.col("known"), F.col("version"))).alias("old"), F.max("version").alias("current")), "order-versions")
    changes.select("o_orderkey", "current").write.mode("overwrite").parquet(f"{out}/versions/epoch={epoch}")

    def side(version: str, sign: int) -> Column:
        return F.struct(F.col(f"{version}.o_custkey").alias("o_custkey"), F.col(f"{version}.o_orderdate").alias("o_orderdate"),
                        F.lit(sign).cast("bigint").alias("orders"), (F.col(f"{version}.o_totalprice") * sign).cast("decimal(22,2)").alias("spend"))

    moved = changes.select(F.inline(F.array(side("old", -1), side("current", 1)))).where("o_custkey is not null")
    # A late version changes no figure, but it names a customer to look at.
    named = arrived.select("version.o_custkey", "version.o_orderdate", F.lit(0).cast("bigint").alias("orders"), F.lit(0).cast("decimal(22,2)").alias("spend"))
    moved.unionByName(named).groupBy("o_custkey", "o_orderdate").agg(
        F.sum("orders").alias("orders"), F.sum("spend").cast("decimal(22,2)").alias("spend")) \
        .write.mode("overwrite").parquet(f"{out}/shifts/epoch={epoch}")
    discard(arrived, changes)


def start_order_changes(feed: DataFrame, out: str, checkpoint: str, orders: DataFrame):
    """Start following a stream of order changes until its present end; returns the query."""
    return feed.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True) \
        .foreachBatch(lambda batch, epoch: apply_order_changes(batch, epoch, out, orders)).start()


def customer_figures(spark: SparkSession, out: str, orders: DataFrame) -> DataFrame:
    """Order count, spend and latest order date of each customer that the changes so far name.

    Days are summed before anything is joined, so a customer with many orders is no hot key.
    """
    shifts = _written(spark, out, "shifts").select("o_custkey", "o_orderdate", "orders", "spend")
    named = shifts.select("o_custkey").distinct()
    first = orders.join(named, "o_custkey", "left_semi").select(
        "o_custkey", "o_orderdate", F.lit(1).cast("bigint").alias("orders"), F.col("o_totalprice").cast("decimal(22,2)").alias("spend"))
    days = first.unionByName(shifts).groupBy("o_custkey", "o_orderdate").agg(F.sum("orders").alias("orders"), F.sum("spend").alias("spend"))
    return days.groupBy("o_custkey").agg(
        F.sum("orders").alias("order_count"), F.sum("spend").cast("decimal(22,2)").alias("lifetime_spend_usd"),
        F.max(F.when(F.col("orders") > 0, F.col("o_orderdate"))).alias("last_order_date")) \
        .withColumn("activity_state", F.when(F.col("order_count") > 0, "active").otherwise("prospect"))


def refresh_customers(spark: SparkSession, out: str, orders: DataFrame, entities: DataFrame) -> DataFrame:
    """Put the figures into the stored customers' contexts.

    Writes the entity table to ``out/entity_store`` and an ``updated`` row for each changed entity to ``out/change_log``.
    Returns every customer that the changes name, with its figures and the ``changed_paths``; other keys stay as they are.
    """
    customer = (F.col("subtype") == "customer") & (F.col("source") == "tpch")
    figures = customer_figures(spark, out, orders)
    count = F.col("order_count")
    wanted = F.to_json(F.struct(
        F.struct("order_count", F.col("lifetime_spend_usd").cast("double").alias("lifetime_spend_usd")).alias("measures"),
        F.struct(iso_midnight(F.col("last_order_date")).alias("last_order_at")).alias("temporals"),
        F.struct("activity_state", count.alias("order_count")).alias("processes")), {"ignoreNullFields": "false"})
    named = entities.where(customer).join(figures, F.col("source_ref") == F.col("o_custkey").cast("string")).withColumn("wanted", wanted)
    found = stored(named.withColumn("changed_paths", F.array_sort(unlike_paths("context", "wanted"))), "customer-figures")

    changed = found.where(F.size("changed_paths") > 0)
    merged = changed.select("object_id", merge_json("context", "wanted").alias("merged"))
    table = entities.join(merged, "object_id", "left")
    table.select(*[F.coalesce("merged", "context").alias(c) if c == "context" else
                   F.when(F.col("merged").isNotNull(), F.current_timestamp()).otherwise(F.col(c)).alias(c) if c == "updated_at" else F.col(c)
                   for c in entities.columns]).write.parquet(f"{out}/entity_store")
    changed.select(F.lit("updated").alias("change_type"), F.col("object_id").alias("subject_id"),
                   F.to_json(F.struct("subtype", "canonical_name", "changed_paths")).alias("metadata"), F.current_timestamp().alias("created_at")) \
        .write.parquet(f"{out}/change_log")
    return found.select("object_id", "o_custkey", "order_count", "lifetime_spend_usd", "last_order_date", "activity_state", "changed_paths")
