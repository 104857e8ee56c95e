"""Where jobs write: plain Parquet per run, and a ledger that readers follow.

A warehouse starts from a seed folder holding the loader's tables. Every run writes what it
produces under ``runs/<run_id>/`` (its outcomes and the rows it appends to the change log). The
entity table lives in identity-hash buckets, and the staging and dead-letter tables in batches, all
as ``VersionedPartitions``: a run rewrites only the buckets and batches it touches, under its
epoch (the time of its start event) and appends events to ``run_ledger/``: one when it
starts and one when it finishes, the finish written last. A run's output counts only once its
``succeeded`` event is in the ledger, so a run that fails half-way changes no entity and a
rerun starts from the same state. Only the batch that a sync has staged stays, pending. This assumes one writer per warehouse.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.operators.partitions import VersionedPartitions, identity_buckets
from entwine.operators.ledger import LEDGER_COLUMNS, SUCCEEDED
from entwine.tables import read_table

APPENDED_TABLES = ("change_log",)
LETTER_COLUMNS = ["rejection_id", "pipeline_name", "batch_id", "partition_key", "source_ref",
                  "source_payload", "reason_code", "reason", "rejected_at", "reprocessed_at"]
STAGING_COLUMNS = ["staging_id", "subtype", "source", "source_ref", "canonical_name", "context",
                   "batch_id", "partition_key", "mode", "ingested_at", "promoted_at", "last_error"]
ENTITY_COLUMNS = ["object_id", "subtype", "source", "source_ref", "canonical_name", "context",
                  "created_at", "updated_at"]
SEED_EPOCH = -1
STAGING = "stage_rows"
# What a loader table looks like where no seed has it yet.
EMPTY_TABLES = {
    "stage_rows": "staging_id bigint, subtype string, source string, source_ref string, canonical_name string, context string, "
                  "batch_id string, partition_key string, mode string, ingested_at timestamp, promoted_at timestamp, last_error string",
    "entity_store": "object_id bigint, subtype string, source string, source_ref string, canonical_name string, context string, "
                    "created_at timestamp, updated_at timestamp",
    "change_log": "log_id bigint, change_type string, subject_id bigint, metadata string, created_at timestamp",
    "dead_letter": "rejection_id bigint, pipeline_name string, batch_id string, partition_key string, source_ref string, "
                   "source_payload string, reason_code string, reason string, rejected_at timestamp, reprocessed_at timestamp",
    "run_ledger": "run_id string, pipeline_name string, mode string, batch_id string, started_at timestamp, finished_at timestamp, "
                  "watermark_used string, watermark_set string, status string, error string, rows_inserted int, rows_rejected int",
}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


class Warehouse:
    """Loader tables under ``root``. They start as those of the folder ``seed``, or empty.

    Each kind of entity is staged in a table of its own, ``staging``; the other tables are shared.
    """

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None, buckets: int = 64, staging: str = STAGING):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        self.buckets = buckets
        self.staging_name = staging
        self.entities = identity_buckets(spark, f"{self.root}/entity_buckets", buckets)
        self.staging = VersionedPartitions(spark, f"{self.root}/staging/{staging}", "batch_id",
                                           id_column="staging_id")
        self.letters = VersionedPartitions(spark, f"{self.root}/dead_letters", "batch_id",
                                           id_column="rejection_id")

    def staged_in(self, staging: str) -> Warehouse:
        """The same warehouse, seen by the runs that stage in another table."""
        return self if staging == self.staging_name else Warehouse(self.spark, self.root, self.seed, self.buckets, staging)

    def _seed_table(self, name: str) -> DataFrame:
        if self.seed is not None and name in EMPTY_TABLES:
            return read_table(self.spark, self.seed, name)
        return self.spark.createDataFrame([], EMPTY_TABLES.get(name, EMPTY_TABLES[STAGING]))

    # ---- ledger ------------------------------------------------------------------------------

    def _events(self) -> DataFrame | None:
        path = f"{self.root}/run_ledger"
        return self.spark.read.parquet(path) if _exists(self.spark, path) else None

    def ledger(self) -> DataFrame:
        """The run ledger: seed rows, replaced by each run's latest event."""
        seed = self._seed_table("run_ledger").select(*LEDGER_COLUMNS)
        events = self._events()
        if events is None:
            return seed
        latest = events.groupBy("run_id").agg(
            F.max_by(F.struct(*LEDGER_COLUMNS), "event_seq").alias("e")).select("e.*")
        return seed.join(latest.select("run_id"), "run_id", "left_anti").unionByName(latest)

    def run_epoch(self, run_id: str) -> int:
        """A run's epoch: the sequence number of its start event."""
        events = self._events()
        return events.where(F.col("run_id") == run_id).agg(F.min("event_seq")).first()[0]

    def committed_epochs(self) -> list[int]:
        """Entity-table epochs that count: the seed and every succeeded run."""
        events = self._events()
        if events is None:
            return [SEED_EPOCH]
        ok = events.where(F.col("status") == SUCCEEDED).select("run_id").distinct()
        starts = events.groupBy("run_id").agg(F.min("event_seq").alias("epoch"))
        return [SEED_EPOCH] + sorted(r.epoch for r in starts.join(ok, "run_id").collect())

    def _schema(self, name: str, columns: list[str]):
        return self._seed_table(name).select(*columns).schema

    def _seeded(self) -> None:
        """Bucket the seed's entities and partition its staging rows and dead letters once (epoch -1).

        The rows of a batch are brought together first: else every task writes a file for every batch, and both grow with the tables.
        """
        if not self.entities.written(SEED_EPOCH):
            seed = self._seed_table("entity_store").select(*ENTITY_COLUMNS)
            self.entities.write_tracked(seed, SEED_EPOCH, [], seed.schema)
        if not self.staging.written(SEED_EPOCH):
            seed = self._seed_table(self.staging_name).select(*STAGING_COLUMNS)
            self.staging.write_tracked(seed.hint("rebalance", "batch_id"), SEED_EPOCH, [], seed.schema)
        if not self.letters.written(SEED_EPOCH):
            seed = self._seed_table("dead_letter").select(*LETTER_COLUMNS)
            self.letters.write_tracked(seed.hint("rebalance", "batch_id"), SEED_EPOCH, [], seed.schema)

    def entity_table(self, buckets: list[int] | None = None) -> DataFrame:
        """The current entity table, or only the given buckets of it."""
        self._seeded()
        return self.entities.read(self.committed_epochs(), self._schema("entity_store", ENTITY_COLUMNS),
                                  buckets)

    def touched_buckets(self, rows: DataFrame) -> list[int]:
        """The buckets the identities of ``rows`` fall in (at most the bucket count)."""
        return self.entities.touched(rows)

    def max_object_id(self) -> int | None:
        self._seeded()
        return self.entities.max_id(self.committed_epochs())

    def write_entities(self, run_id: str, table: DataFrame) -> DataFrame:
        """Write whole buckets as this run's version of them, and the new largest object id."""
        return self.entities.write_tracked(table.select(*ENTITY_COLUMNS), self.run_epoch(run_id),
                                           self.committed_epochs(),
                                           self._schema("entity_store", ENTITY_COLUMNS))

    def _staging_epochs(self) -> list[int]:
        """Staging epochs that count: the seed, pending batches as soon as they are staged, and what succeeded runs wrote."""
        path = f"{self.root}/staging_epochs/{self.staging_name}"
        if not _exists(self.spark, path):
            return [SEED_EPOCH]
        written = self.spark.read.parquet(path)
        succeeded = self._events().where(F.col("status") == SUCCEEDED).select("run_id").distinct()
        counted = written.where("pending").unionByName(written.where("not pending").join(succeeded, "run_id", "left_semi"))
        return [SEED_EPOCH] + sorted(r.epoch for r in counted.select("epoch").collect())

    def staging_table(self, batches: list[str] | None = None) -> DataFrame:
        """The current staging table, or only the given batches of it."""
        self._seeded()
        return self.staging.read(self._staging_epochs(), self._schema(STAGING, STAGING_COLUMNS), batches)

    def next_staging_id(self) -> int:
        self._seeded()
        top = self.staging.max_id(self._staging_epochs())
        return 0 if top is None else top + 1

    def write_staging(self, run_id: str, rows: DataFrame, removed: list[str] | None = None, pending: bool = False) -> DataFrame:
        """Write whole batches as this run's version of them; ``removed`` batches vanish.

        A ``pending`` batch counts from now on, whatever becomes of the run; other versions count once the run succeeds.
        """
        epoch = time.time_ns()
        written = self.staging.write_tracked(rows.select(*STAGING_COLUMNS), epoch, self._staging_epochs(),
                                             self._schema(STAGING, STAGING_COLUMNS), removed)
        self.spark.createDataFrame([(run_id, epoch, pending)], "run_id string, epoch bigint, pending boolean").coalesce(1) \
            .write.mode("append").parquet(f"{self.root}/staging_epochs/{self.staging_name}")
        return written

    def dead_letter_table(self, batches: list[str] | None = None) -> DataFrame:
        """The current dead letters, or only those of the given batches."""
        self._seeded()
        return self.letters.read(self.committed_epochs(), self._schema("dead_letter", LETTER_COLUMNS),
                                 batches)

    def next_rejection_id(self) -> int:
        self._seeded()
        top = self.letters.max_id(self.committed_epochs())
        return 0 if top is None else top + 1

    def write_letters(self, run_id: str, rows: DataFrame) -> DataFrame:
        """Write whole dead-letter batches as this run's version of them."""
        return self.letters.write_tracked(rows.select(*LETTER_COLUMNS), self.run_epoch(run_id),
                                          self.committed_epochs(),
                                          self._schema("dead_letter", LETTER_COLUMNS))

    def succeeded_runs(self) -> list[str]:
        """Runs of this warehouse that succeeded, oldest finish first (a short list of ids)."""
        events = self._events()
        if events is None:
            return []
        done = events.where(F.col("status") == SUCCEEDED).orderBy("event_seq").select("run_id")
        return [r.run_id for r in done.collect()]

    def record(self, event: DataFrame) -> None:
        """Append one ledger event (all ledger columns); written as its own file, last."""
        seq = F.lit(time.time_ns())
        event.select(*LEDGER_COLUMNS).withColumn("event_seq", seq) \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/run_ledger")

    # ---- tables ------------------------------------------------------------------------------

    def run_dir(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def table(self, name: str) -> DataFrame:
        """The current version of a loader table, following the ledger."""
        if name == "entity_store":
            return self.entity_table()
        if name == self.staging_name:
            return self.staging_table()
        if name == "dead_letter":
            return self.dead_letter_table()
        runs = self.succeeded_runs()
        if name in APPENDED_TABLES:
            base = self._seed_table(name)
            for run_id in runs:
                path = f"{self.run_dir(run_id)}/{name}"
                if _exists(self.spark, path):
                    base = base.unionByName(self.spark.read.parquet(path))
            return base
        if name == "run_ledger":
            return self.ledger()
        return self._seed_table(name)

    def run_table(self, run_id: str, name: str) -> DataFrame:
        """What a run wrote under ``name``."""
        return self.spark.read.parquet(f"{self.run_dir(run_id)}/{name}")

    def write(self, run_id: str, name: str, df: DataFrame) -> DataFrame:
        """Write a run's version of a table and read it back (which also cuts the lineage).
        Each run writes each of its tables once; an existing folder is never replaced."""
        path = f"{self.run_dir(run_id)}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)


def ledger_event(spark: SparkSession, run_id: str, pipeline: str, mode: str, batch_id: str,
                 started_at: Column, status: str, finished_at: Column | None = None,
                 watermark_used: str | None = None, watermark_set: str | None = None,
                 error: str | None = None, rows_inserted: int | None = None,
                 rows_rejected: int | None = None) -> DataFrame:
    one = spark.range(1)
    return one.select(
        F.lit(run_id).alias("run_id"), F.lit(pipeline).alias("pipeline_name"), F.lit(mode).alias("mode"),
        F.lit(batch_id).alias("batch_id"), started_at.cast("timestamp").alias("started_at"),
        (finished_at if finished_at is not None else F.lit(None)).cast("timestamp").alias("finished_at"),
        F.lit(watermark_used).cast("string").alias("watermark_used"),
        F.lit(watermark_set).cast("string").alias("watermark_set"), F.lit(status).alias("status"),
        F.lit(error).cast("string").alias("error"), F.lit(rows_inserted).cast("int").alias("rows_inserted"),
        F.lit(rows_rejected).cast("int").alias("rows_rejected"))
