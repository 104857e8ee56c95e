"""Mapping source customers to entity rows.

A source customer is joined to its nation and region (inner joins: customers without a known
nation are not candidates), left-joined to the rollup of its orders (customers without orders
stay, as prospects), checked for mapping errors, and turned into an entity row whose context has
seven dimensions. Everything is native Spark: the order rollup is a hash aggregate with map-side
combine, so a customer holding a large share of all orders costs one partial row per input split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entwine.functions.values import iso_midnight, iso_millis, number_from_text

CUSTOMER_SUBTYPE = "customer"
CUSTOMER_SOURCE = "tpch"
PIPELINE_NAME = "customer_sync"

# JSON options for source-row payloads: NULL columns kept as JSON null, times to the microsecond.
PAYLOAD_JSON_OPTIONS = {"ignoreNullFields": "false",
                        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Source columns of a customer row, in table order.
CUSTOMER_COLUMNS = ("c_custkey", "c_name", "c_address", "c_nationkey", "c_phone", "c_acctbal",
                    "c_mktsegment", "c_comment", "updated_at")


def order_rollup(orders: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Order count, exact total price and latest order date per customer key of the orders.

    With ``keys`` (a one-column frame of ``o_custkey`` values) only those customers' orders are
    aggregated, which is what a sync of a few changed customers needs.
    """
    if keys is not None:
        orders = orders.join(keys.select(F.col(keys.columns[0]).alias("o_custkey")).distinct(),
                             "o_custkey", "left_semi")
    return (orders.groupBy("o_custkey")
            .agg(F.count(F.lit(1)).cast("int").alias("order_count"),
                 F.sum("o_totalprice").alias("total_orderprice"),
                 F.max("o_orderdate").alias("last_order_date")))


def enrich_dimensions(customers: DataFrame, nations: DataFrame, regions: DataFrame) -> DataFrame:
    """Customers with their nation and region; unknown or null nations drop out (inner joins)."""
    geo = (nations.select("n_nationkey", "n_name", "n_regionkey")
           .join(regions.select("r_regionkey", "r_name"),
                 F.col("n_regionkey") == F.col("r_regionkey"), "inner")
           .drop("r_regionkey"))
    return customers.join(geo, customers["c_nationkey"] == geo["n_nationkey"], "inner")


def with_rollup(customers: DataFrame, rollup: DataFrame) -> DataFrame:
    """Left join of customers to their order rollup; childless customers get 0, 0 and NULL."""
    joined = customers.join(rollup, customers["c_custkey"] == rollup["o_custkey"], "left")
    return (joined.drop("o_custkey")
            .withColumn("order_count", F.coalesce("order_count", F.lit(0)))
            .withColumn("total_orderprice",
                        F.coalesce("total_orderprice", F.lit(0).cast("decimal(22,2)"))))


def customer_candidates(customers: DataFrame, orders: DataFrame, nations: DataFrame,
                        regions: DataFrame, restrict_orders: bool = False) -> DataFrame:
    """Denormalised customer rows: geography and order rollup attached."""
    enriched = enrich_dimensions(customers, nations, regions)
    keys = enriched.select("c_custkey") if restrict_orders else None
    return with_rollup(enriched, order_rollup(orders, keys))


def balance(df: DataFrame) -> tuple[Column, Column]:
    return number_from_text(F.col("c_acctbal"))


def mapping_error_field(df: DataFrame) -> Column:
    """The first column that stops a row from mapping: c_name, c_acctbal, updated_at; else NULL."""
    _, balance_error = balance(df)
    name = F.col("c_name")
    return (F.when(name.isNull() | (name == F.lit("")), F.lit("c_name"))
            .when(balance_error, F.lit("c_acctbal"))
            .when(F.col("updated_at").isNull(), F.lit("updated_at")))


def mapping_error_message(field: Column) -> Column:
    return (F.when(field == "c_name", F.lit("source row is missing c_name"))
            .when(field == "c_acctbal",
                  F.concat(F.lit('c_acctbal is not a number: "'),
                           F.coalesce(F.col("c_acctbal"), F.lit("")), F.lit('"')))
            .when(field == "updated_at", F.lit("source row is missing updated_at")))


def with_mapping_check(df: DataFrame) -> DataFrame:
    """Adds ``error_field`` (NULL when the row maps) to denormalised customer rows."""
    return df.withColumn("error_field", mapping_error_field(df))


def profile_columns(df: DataFrame) -> list[Column]:
    """The flat customer profile of a row that maps."""
    value, _ = balance(df)
    return [
        F.col("c_custkey").alias("custkey"),
        F.col("c_custkey").cast("string").alias("source_ref"),
        F.col("c_name").alias("canonical_name"),
        value.alias("account_balance_usd"),
        F.col("order_count").cast("int").alias("order_count"),
        F.col("total_orderprice").cast("double").alias("lifetime_spend_usd"),
        F.col("last_order_date").alias("last_order_date"),
        F.col("n_nationkey").alias("nation_key"),
        F.col("n_name").alias("nation"),
        F.col("r_name").alias("region"),
        F.col("c_mktsegment").alias("market_segment"),
        F.when(F.col("order_count") > 0, F.lit("active")).otherwise(F.lit("prospect"))
        .alias("activity_state"),
        iso_millis(F.col("updated_at")).alias("source_updated_at"),
    ]


def context_struct(df: DataFrame) -> Column:
    """The seven-dimension customer context as a struct (every leaf present, NULL or not)."""
    value, _ = balance(df)
    key_text = F.col("c_custkey").cast("string")
    order_count = F.col("order_count").cast("int")
    state = F.when(F.col("order_count") > 0, F.lit("active")).otherwise(F.lit("prospect"))
    return F.struct(
        F.struct(key_text.alias("custkey"), F.col("c_phone").alias("phone"),
                 F.col("c_address").alias("street_address"),
                 F.col("c_comment").alias("comment")).alias("attributes"),
        F.struct(value.alias("account_balance_usd"), order_count.alias("order_count"),
                 F.col("total_orderprice").cast("double").alias("lifetime_spend_usd"))
        .alias("measures"),
        F.struct(F.col("c_name").alias("customer_name")).alias("actors"),
        F.struct(iso_millis(F.col("updated_at")).alias("source_updated_at"),
                 iso_midnight(F.col("last_order_date")).alias("last_order_at")).alias("temporals"),
        F.struct(F.col("n_nationkey").alias("nation_key"), F.col("n_name").alias("nation"),
                 F.col("r_name").alias("region")).alias("locations"),
        F.struct(F.col("c_mktsegment").alias("market_segment")).alias("intents"),
        F.struct(state.alias("activity_state"), order_count.alias("order_count"))
        .alias("processes"),
    )


def context_json(ctx: Column) -> Column:
    """JSON text of a context that keeps keys whose values are NULL."""
    return F.to_json(ctx, {"ignoreNullFields": "false"})


def entity_columns(df: DataFrame) -> list[Column]:
    return [
        F.lit(CUSTOMER_SUBTYPE).alias("subtype"),
        F.lit(CUSTOMER_SOURCE).alias("source"),
        F.col("c_custkey").cast("string").alias("source_ref"),
        F.col("c_name").alias("canonical_name"),
        context_json(context_struct(df)).alias("context"),
    ]


def slice_label(column: str = "c_nationkey") -> Column:
    """The label of the key-value slice a row is read in."""
    return F.concat(F.lit(f"{column}="), F.col(column).cast("string"))


def mapped_customers(candidates: DataFrame) -> DataFrame:
    """Entity rows of the candidates that map, with their key and slice label kept."""
    checked = with_mapping_check(candidates)
    ok = checked.where(F.col("error_field").isNull())
    return ok.select(F.col("c_custkey"), *entity_columns(ok),
                     slice_label().alias("partition_key"))


def transform_errors(candidates: DataFrame) -> DataFrame:
    """Candidates that do not map, with the first failing field and a message naming it."""
    checked = with_mapping_check(candidates).where(F.col("error_field").isNotNull())
    return checked.select("c_custkey", "error_field",
                          mapping_error_message(F.col("error_field")).alias("message"))
