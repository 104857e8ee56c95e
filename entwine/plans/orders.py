"""Orders as entities: a second kind, loaded and kept current by the same jobs as customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.functions.values import iso_midnight, iso_millis, watermark_text
from entwine.operators.key_filter import split_by_keys
from entwine.operators.mapping import context_json
from entwine.operators.warehouse import Warehouse
from entwine.plans import jobs
from entwine.plans.definition import EntityMapping, EntityPipeline, EntitySource, EntityTarget
from entwine.session import new_work_dir, prepare
from entwine.tables import read_table

SUBTYPE = "order"
COLUMNS = ("o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority", "updated_at")


def order_changes(spark: SparkSession, folder: str, since: str | None = None, lookback_seconds: int = 0) -> DataFrame:
    """Each delivery of the order feed once. The feed itself says what is new, so no watermark filters it."""
    return read_table(spark, folder, "order_feed").dropDuplicates(["feed_offset"])


def order_watermark(spark: SparkSession, folder: str) -> str:
    times = read_table(spark, folder, "order_source").select("updated_at").unionByName(read_table(spark, folder, "order_feed").select("updated_at"))
    return times.agg(watermark_text(F.max("updated_at")).alias("w")).first()["w"]


def order_error(rows: DataFrame) -> Column:
    """The first column without which an order can't be mapped."""
    needed = ("o_orderkey", "o_custkey", "o_orderdate", "updated_at")
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"source row is missing {c}")) for c in needed])


def order_entity(rows: DataFrame) -> list[Column]:
    key, nothing = F.col("o_orderkey").cast("string"), F.create_map().cast("map<string,string>")
    context = F.struct(
        F.struct(key.alias("orderkey"), F.col("o_orderpriority").alias("priority")).alias("attributes"),
        F.struct(F.col("o_totalprice").cast("double").alias("total_price_usd")).alias("measures"),
        F.struct(F.col("o_custkey").cast("string").alias("custkey")).alias("actors"),
        F.struct(iso_midnight(F.col("o_orderdate")).alias("ordered_at"), iso_millis(F.col("updated_at")).alias("source_updated_at"))
        .alias("temporals"),
        nothing.alias("locations"), nothing.alias("intents"), F.struct(F.col("o_orderstatus").alias("status")).alias("processes"))
    return [F.lit(SUBTYPE).alias("subtype"), F.lit("tpch").alias("source"), key.alias("source_ref"),
            F.concat(F.lit("Order#"), key).alias("canonical_name"), context_json(context).alias("context")]


ORDERS = EntityPipeline(
    name="order_sync",
    source=EntitySource(everything=lambda spark, folder: read_table(spark, folder, "order_source"), changes=order_changes,
                        order=("o_orderkey",), change_order=("feed_offset",), watermark=order_watermark),
    mapping=EntityMapping(error=order_error, entity=order_entity, key="o_orderkey", payload=COLUMNS,
                          partition_key=lambda: F.date_format("o_orderdate", "'o_orderdate='yyyy-MM")),
    target=EntityTarget(staging="order_stage_rows"))


def load_and_sync_orders(spark: SparkSession, folder: str, warehouse: Warehouse) -> None:
    """A backfill of all orders, then a sync of the order feed."""
    jobs.run_initial_load(spark, folder, warehouse, pipeline=ORDERS)
    jobs.run_incremental_sync(spark, folder, warehouse, pipeline=ORDERS)


def stored_orders(warehouse: Warehouse) -> DataFrame:
    """Each order of the warehouse with its document, the mode of the run that created it and how often it was updated."""
    log = warehouse.table("change_log").where(F.col("subject_id").isNotNull()).groupBy("subject_id").agg(
        F.count_if(F.col("change_type") == "created").alias("created"), F.count_if(F.col("change_type") == "updated").alias("updates"))
    log = log.withColumnRenamed("subject_id", "object_id")
    logged, others = split_by_keys(warehouse.entity_table().where(F.col("subtype") == SUBTYPE), log, ["object_id"])
    return logged.join(log, "object_id", "left").unionByName(others, allowMissingColumns=True).select(
        "source_ref", "canonical_name", "context", F.when(F.col("created") > 0, "incremental").otherwise("initial").alias("loaded_by"),
        F.coalesce("updates", F.lit(0).cast("bigint")).alias("updates"))


def order_entities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every order as an entity, after a backfill into an empty warehouse and a sync of the order feed."""
    warehouse = Warehouse(prepare(spark), new_work_dir(spark, "order-warehouse"))
    load_and_sync_orders(spark, folder, warehouse)
    return stored_orders(warehouse)
