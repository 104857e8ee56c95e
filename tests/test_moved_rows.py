"""Loads move their rows no more often than they must, and leave few files."""

import glob

from pyspark.sql import functions as F

from entwine.operators.key_filter import split_by_keys
from entwine.operators.ordered import dense_numbers
from entwine.operators.warehouse import EMPTY_TABLES, Warehouse
from entwine.plans.orders import ORDERS
from entwine.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_numbered_rows_are_not_shuffled_again(spark):
    rows = spark.range(1000).select("id", F.repeat(F.lit("x"), 50).alias("text"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in _plan(dense_numbers(rows, ["id"], F.lit(0), "n"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_split_by_keys_loses_no_match(spark):
    keys = spark.range(0, 9000, 7).select("id", F.col("id").cast("string").alias("name"))
    rows = spark.range(6000).select("id", F.when(F.col("id") != 14, F.col("id").cast("string")).alias("name"))
    some, others = split_by_keys(rows, keys, ["id", "name"])
    assert sorted(r.id for r in some.unionByName(others).collect()) == list(range(6000))
    assert others.join(keys, ["id", "name"]).isEmpty()
    assert some.count() < 1000
    assert split_by_keys(rows, keys.limit(0), ["id", "name"])[0].isEmpty()


def test_a_backfill_keeps_documents_out_of_its_outcomes(spark, tmp_path):
    # Orders made up for the test.
    orders = spark.range(50).selectExpr(
        "id AS o_orderkey", "id % 7 AS o_custkey", "'O' AS o_orderstatus", "CAST(id AS DECIMAL(12,2)) AS o_totalprice", "DATE'2024-01-01' AS o_orderdate",
        "'1-URGENT' AS o_orderpriority", "TIMESTAMP'2024-01-02 00:00:00' AS updated_at")
    orders.write.parquet(f"{tmp_path}/order_source.parquet")
    orders.limit(0).write.parquet(f"{tmp_path}/order_feed.parquet")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first, again = [jobs.run_initial_load(spark, str(tmp_path), wh, pipeline=ORDERS) for _ in range(2)]
    assert "context" not in wh.run_table(first, "promote_outcomes").columns
    assert {r.outcome for r in wh.run_table(again, "promote_outcomes").collect()} == {"skipped"}
    entities = wh.entity_table().collect()
    assert len(entities) == len({e.object_id for e in entities}) == 50
    assert all(e.context.startswith('{"attributes":{"orderkey":"' + e.source_ref + '"') for e in entities)


def test_a_seeded_batch_is_one_file_however_many_files_the_seed_has(spark, tmp_path):
    for name in ("entity_store", "dead_letter"):
        spark.createDataFrame([], EMPTY_TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    # Staging rows made up for the test: every file has rows of each batch.
    numbers = spark.range(600).select(F.col("id").alias("staging_id"), F.concat(F.lit("batch "), F.col("id") % 5).alias("batch_id"))
    rows = spark.createDataFrame([], EMPTY_TABLES["stage_rows"]).unionByName(numbers, allowMissingColumns=True)
    rows.repartition(6).write.parquet(f"{tmp_path}/stage_rows.parquet")
    wh = Warehouse(spark, str(tmp_path / "wh"), str(tmp_path))
    assert wh.staging_table().count() == 600
    assert wh.staging_table(["batch 3", "none"]).select("batch_id").distinct().collect() == [("batch 3",)]
    assert len(glob.glob(f"{tmp_path}/wh/staging/stage_rows/epoch=-1/*/*.parquet")) == 5
