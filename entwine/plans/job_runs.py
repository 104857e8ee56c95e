"""The writing jobs run in a warehouse of their own, and what they leave in its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.operators import mapping as M
from entwine.operators import upsert as U
from entwine.operators.staging import INCREMENTAL
from entwine.operators.warehouse import Warehouse
from entwine.plans import jobs
from entwine.session import new_work_dir, prepare


def _fresh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(prepare(spark), new_work_dir(spark, "warehouse"), folder)


def entities_by_run(warehouse: Warehouse, run_ids: list[str]) -> DataFrame:
    """The entity table, with the number (from 1) of the backfill that inserted each entity, or null."""
    inserted = None
    for number, run_id in enumerate(run_ids, 1):
        rows = warehouse.run_table(run_id, "promote_outcomes").where("outcome = 'inserted'").select(*U.IDENTITY, F.lit(number).alias("loaded_by_run"))
        inserted = rows if inserted is None else inserted.unionByName(rows)
    return warehouse.entity_table().join(inserted, U.IDENTITY, "left").select(*U.IDENTITY, "source", "source_ref", "context", "loaded_by_run")


def initial_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The entity table after two backfills of one source; the second has nothing to add."""
    warehouse = _fresh(spark, folder)
    return entities_by_run(warehouse, [jobs.run_initial_load(spark, folder, warehouse) for _ in range(2)])


def staged_attempts(warehouse: Warehouse, batches: list[str], succeeded: str) -> DataFrame:
    """Every customer staged by each attempt of a sync: whether its row is answered, what was logged and what is stored now."""
    attempts = F.array_position(F.array(*map(F.lit, batches)), F.col("batch_id")).cast("int")
    logged = warehouse.run_table(succeeded, "drain_outcomes").where(F.col("outcome").isin(U.CREATED, U.UPDATED)).select(
        "staging_id", F.col("outcome").alias("change_type"), "changed_paths")
    stored = warehouse.entity_table().where(F.col("subtype") == M.CUSTOMER_SUBTYPE).select("canonical_name", "context")
    staged = warehouse.staging_table(batches).select(attempts.alias("attempt"), "staging_id", F.col("source_ref").cast("bigint").alias("c_custkey"),
                                                     "canonical_name", F.col("promoted_at").isNotNull().alias("promoted"))
    return staged.join(logged, "staging_id", "left").join(stored, "canonical_name", "left").select(
        "attempt", "c_custkey", "canonical_name", "promoted", "change_type",
        F.coalesce("changed_paths", F.array().cast("array<string>")).alias("changed_paths"), "context")


def incremental_sync_job(spark: SparkSession, folder: str) -> DataFrame:
    """What a sync that fails after staging leaves behind, and its rerun, which loses no change."""
    warehouse = _fresh(spark, folder)
    batches = ["attempt-1", "attempt-2"]
    try:
        jobs.run_incremental_sync(spark, folder, warehouse, batch_id=batches[0], fail_after_staging=True)
    except jobs.InjectedFailure:
        succeeded = jobs.run_incremental_sync(spark, folder, warehouse, batch_id=batches[1])
    return staged_attempts(warehouse, batches, succeeded)


def replay_accepted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted sync rows applied once more, in staging order, to the entity table; rows that add nothing are unchanged."""
    warehouse = _fresh(spark, folder)
    accepted = warehouse.staging_table().where(
        (F.col("mode") == INCREMENTAL) & F.col("promoted_at").isNotNull() & F.col("last_error").isNull())
    run_id = jobs.run_replay(spark, warehouse, accepted)
    return warehouse.run_table(run_id, "drain_outcomes").select("staging_id", "outcome", "error", "changed_paths")
