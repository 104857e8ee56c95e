"""Structured Streaming forms of staging, sync and run monitoring.

Every job reads its input as a file stream, does its work per micro-batch in ``foreachBatch`` and
keeps a checkpoint, so a stop and restart resumes where it left off. Output of a micro-batch goes
to folders named after its epoch, inside the output folder the stream owns. A micro-batch whose
commit marker is present is skipped; one replayed after a crash before its commit replaces the
epoch folders it wrote itself. Replays therefore neither lose nor duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entwine.operators import mapping as M
from entwine.operators import upsert as U
from entwine.operators.partitions import identity_buckets
from entwine.plans.audit import WINDOW_SECONDS
from entwine.session import materialize

OUTCOME_COLUMNS = ["feed_offset", "c_custkey", "outcome", "changed_paths"]


# ---- file-system helpers (any Hadoop file system) ------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def _epochs(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in child_names(spark, path) if n.startswith("epoch="))


def _committed(spark: SparkSession, path: str, epoch: int) -> bool:
    return path_exists(spark, f"{path}/epoch={epoch}/_SUCCESS")


def _read_or_empty(spark: SparkSession, path: str, schema: str, epoch: int | None = None) -> DataFrame:
    """A folder of epoch partitions, without the partition of ``epoch`` (being rewritten)."""
    if not child_names(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    if epoch is not None and "epoch" in df.columns:
        df = df.where(F.col("epoch") != epoch)
    return df


# ---- staging the change feed ---------------------------------------------------------------

def feed_dead_letters(rows: DataFrame, reason, batch_id: str) -> DataFrame:
    """Open dead letters of feed rows that could not be mapped, with the whole source row and why."""
    return rows.select("feed_offset", F.lit(M.PIPELINE_NAME).alias("pipeline_name"),
                       F.lit(batch_id).alias("batch_id"), M.slice_label().alias("partition_key"),
                       F.col("c_custkey").cast("string").alias("source_ref"),
                       F.to_json(F.struct(*[F.col(c) for c in M.CUSTOMER_COLUMNS]),
                                 M.PAYLOAD_JSON_OPTIONS).alias("source_payload"),
                       F.lit("transform_error").alias("reason_code"), reason.alias("reason"),
                       F.current_timestamp().alias("rejected_at"),
                       F.lit(None).cast("timestamp").alias("reprocessed_at"))


def stage_feed_batch(batch: DataFrame, epoch: int, out: str, orders: DataFrame, nations: DataFrame,
                     regions: DataFrame, run_tag: str) -> None:
    """Stage one micro-batch of the feed: new offsets only, mapped rows staged, failures to dead
    letters; the batch's folders are overwritten whole."""
    spark = batch.sparkSession
    staged_path, dead_path = f"{out}/stage_rows", f"{out}/dead_letter"
    if _committed(spark, staged_path, epoch):
        return
    seen = (_read_or_empty(spark, staged_path, "feed_offset bigint", epoch).select("feed_offset")
            .unionByName(_read_or_empty(spark, dead_path, "feed_offset bigint", epoch).select("feed_offset")))
    fresh = batch.dropDuplicates(["feed_offset"]).join(seen, "feed_offset", "left_anti")
    candidates = M.with_mapping_check(M.customer_candidates(fresh, orders, nations, regions,
                                                            restrict_orders=True))
    batch_id = f"{run_tag}-{epoch:010d}"
    ok = candidates.where(F.col("error_field").isNull())
    staged = ok.select(F.col("feed_offset").alias("staging_id"), "feed_offset", *M.entity_columns(ok),
                       F.lit(batch_id).alias("batch_id"), M.slice_label().alias("partition_key"),
                       F.lit("incremental").alias("mode"), F.current_timestamp().alias("ingested_at"),
                       F.lit(None).cast("timestamp").alias("promoted_at"),
                       F.lit(None).cast("string").alias("last_error"))
    bad = candidates.where(F.col("error_field").isNotNull())
    dead = feed_dead_letters(bad, M.mapping_error_message(F.col("error_field")), batch_id)
    dead.write.mode("overwrite").parquet(f"{dead_path}/epoch={epoch}")
    staged.write.mode("overwrite").parquet(f"{staged_path}/epoch={epoch}")


def start_stage_feed(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str,
                     orders: DataFrame, nations: DataFrame, regions: DataFrame,
                     run_tag: str = "feed", available_now: bool = True):
    """Start staging a streaming feed; returns the StreamingQuery."""
    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, epoch: stage_feed_batch(df, epoch, out, orders, nations, regions, run_tag))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---- applying the change feed to the entity table ------------------------------------------

ENTITY_COLUMNS = ["object_id", "subtype", "source", "source_ref", "canonical_name", "context",
                  "created_at", "updated_at"]
SEED_EPOCH = -1


HISTORY = ("order_key bigint, subtype string, canonical_name string, source string, source_ref string, "
           "context string, tag string")
SNAPSHOTS = "subtype string, canonical_name string, first_key bigint, last_key bigint, context string"


def _earlier(spark: SparkSession, path: str, schema: str, epoch: int, buckets: list[int]) -> DataFrame:
    """What micro-batches before ``epoch`` wrote about the identities of some buckets."""
    schema = f"{schema}, epoch int, bucket int"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where((F.col("epoch") < epoch) & F.col("bucket").isin(buckets))


def replay_input(rows: DataFrame, history: DataFrame, snapshots: DataFrame, seed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, store)`` for :func:`fold_in_order`, so that rows which arrive late still take their place.

    An identity starts from its last snapshot before its earliest new row, or from ``seed``, and all its rows in
    ``history`` since then are applied again with the new ones. A snapshot counts as long as no later fold began
    before its last row. Rows that arrive in order start from the newest snapshot and find no rows since.
    """
    firsts = rows.groupBy(*U.IDENTITY).agg(F.min("order_key").alias("from_key"))
    newer = Window.partitionBy(*U.IDENTITY).orderBy(F.desc("epoch")).rowsBetween(Window.unboundedPreceding, -1)
    standing = (snapshots.join(firsts, U.IDENTITY).withColumn("refolded_from", F.min("first_key").over(newer))
                .where("last_key < from_key AND (refolded_from IS NULL OR refolded_from > last_key)")
                .groupBy(*U.IDENTITY).agg(F.max_by("context", "epoch").alias("context"), F.max("last_key").alias("last_key")))
    since = firsts.join(standing.select(*U.IDENTITY, "last_key"), U.IDENTITY, "left")
    again = history.join(since, U.IDENTITY).where("last_key IS NULL OR order_key > last_key").select(rows.columns)
    standing = standing.drop("last_key")
    untouched = seed.select(*U.IDENTITY, "context").join(standing, U.IDENTITY, "left_anti")
    return rows.unionByName(again), standing.unionByName(untouched)


def sync_feed_batch(batch: DataFrame, epoch: int, out: str, store0: DataFrame, orders: DataFrame,
                    nations: DataFrame, regions: DataFrame) -> None:
    """Apply one micro-batch of the feed to the entity table, as if all rows so far had come in offset order.

    A row that arrives after later rows of its identity is put in its place and those are applied again
    (:func:`replay_input`), so their outcomes are written anew; :func:`current_outcomes` and
    :func:`current_change_log` read the latest ones. History, snapshots and the entity table are kept in identity-hash
    buckets, and a micro-batch reads only the buckets its identities fall in. All it writes lies under its epoch, the
    outcomes last, as the commit marker; a committed epoch is skipped on replay, and an uncommitted one is invisible
    to readers.
    """
    spark = batch.sparkSession
    outcomes_path = f"{out}/outcomes"
    if _committed(spark, outcomes_path, epoch):
        return
    table_root = identity_buckets(spark, f"{out}/entities")
    schema = store0.select(*ENTITY_COLUMNS).schema
    if not table_root.written(SEED_EPOCH):
        table_root.write_tracked(store0.select(*ENTITY_COLUMNS), SEED_EPOCH, [], schema, replace=True)
    done = [e for e in _epochs(spark, outcomes_path) if e < epoch and _committed(spark, outcomes_path, e)]
    committed = [SEED_EPOCH] + done
    applied = _read_or_empty(spark, outcomes_path, "feed_offset bigint", epoch).select("feed_offset")
    fresh = batch.dropDuplicates(["feed_offset"]).join(applied, "feed_offset", "left_anti")
    geo = M.enrich_dimensions(fresh, nations, regions)
    no_nation = fresh.join(geo.select("feed_offset"), "feed_offset", "left_anti")
    candidates = materialize(M.with_mapping_check(M.with_rollup(
        geo, M.order_rollup(orders, geo.select("c_custkey")))))
    ok = candidates.where(F.col("error_field").isNull())
    rows = ok.select(F.col("feed_offset").alias("order_key"), *M.entity_columns(ok),
                     F.col("c_custkey").cast("string").alias("tag"))
    rows = materialize(rows.select("order_key", *U.IDENTITY, "source", "source_ref", "context", "tag"))
    touched = table_root.touched(rows)
    bucket = table_root.partition_key().alias("bucket")
    history_path, snapshots_path = f"{out}/history", f"{out}/snapshots"
    replayed, starts = replay_input(rows, _earlier(spark, history_path, HISTORY, epoch, touched),
                                    _earlier(spark, snapshots_path, SNAPSHOTS, epoch, touched),
                                    table_root.read([SEED_EPOCH], schema, touched))
    folded = materialize(U.fold_in_order(replayed, starts))
    as_of = F.current_timestamp()
    store = table_root.read(committed, schema, touched)
    if touched:
        top = table_root.max_id(committed)
        # An identity that an earlier micro-batch created is in the table already, though its first row is applied again.
        stored = store.select(*U.IDENTITY, F.lit(False).alias("created"))
        finals = U.touched_finals(folded).drop("created").join(stored, U.IDENTITY, "left").fillna({"created": True})
        table = U.apply_to_table(store, finals, as_of,
                                 first_new_id=(top if top is not None else -1) + 1).drop("touched")
        written = table_root.write_tracked(table.select(*ENTITY_COLUMNS), epoch, committed, schema,
                                           replace=True)
        last_document = F.max_by("end_context", F.when(F.col("end_context").isNotNull(), F.col("order_key")))
        snapshots = folded.groupBy(*U.IDENTITY).agg(F.min("order_key").alias("first_key"), F.max("order_key").alias("last_key"),
                                                    last_document.alias("context"))
        for path, table in ((history_path, rows), (snapshots_path, snapshots)):
            table.select("*", bucket).write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/epoch={epoch}")
    else:
        written = store
    batch_id = f"sync-{epoch:010d}"
    unmapped = candidates.where(F.col("error_field").isNotNull())
    failed = feed_dead_letters(unmapped, M.mapping_error_message(F.col("error_field")), batch_id).unionByName(
        feed_dead_letters(no_nation, F.lit("c_nationkey names no known nation"), batch_id))
    outcomes = (folded.select(F.col("order_key").alias("feed_offset"),
                              F.col("tag").cast("bigint").alias("c_custkey"), "outcome",
                              F.when(F.col("outcome") == U.UPDATED, F.array_sort("changed_paths"))
                              .otherwise(F.array().cast("array<string>")).alias("changed_paths"))
                .unionByName(failed.select("feed_offset", F.col("source_ref").cast("bigint").alias("c_custkey"),
                                           F.lit("failed").alias("outcome"),
                                           F.array().cast("array<string>").alias("changed_paths"))))
    logged = folded.where(F.col("outcome").isin(U.CREATED, U.UPDATED)).join(
        written.select(*U.IDENTITY, F.col("object_id").alias("subject_id")), U.IDENTITY)
    log = logged.select(F.col("order_key").alias("feed_offset"), F.col("outcome").alias("change_type"),
                        "subject_id",
                        F.when(F.col("outcome") == U.CREATED,
                               F.to_json(F.struct("subtype", "canonical_name", "source", "source_ref")))
                        .otherwise(F.to_json(F.struct("subtype", "canonical_name",
                                                      F.array_sort("changed_paths").alias("changed_paths"))))
                        .alias("metadata"), as_of.alias("created_at"))
    log.write.mode("overwrite").parquet(f"{out}/change_log/epoch={epoch}")
    failed.write.mode("overwrite").parquet(f"{out}/dead_letter/epoch={epoch}")
    outcomes.write.mode("overwrite").parquet(f"{outcomes_path}/epoch={epoch}")


def current_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """The outcome of every offset applied so far, with the epoch that settled it."""
    outcomes = spark.read.parquet(f"{out}/outcomes")
    latest = F.max_by(F.struct("c_custkey", "outcome", "changed_paths", "epoch"), "epoch").alias("latest")
    return outcomes.groupBy("feed_offset").agg(latest).select("feed_offset", "latest.*")


def current_change_log(spark: SparkSession, out: str) -> DataFrame:
    """The created and updated rows so far, without entries that a late row has overturned."""
    settled = current_outcomes(spark, out).select("feed_offset", "epoch")
    return spark.read.parquet(f"{out}/change_log").join(settled, ["feed_offset", "epoch"], "left_semi")


def current_entities(spark: SparkSession, out: str, store0: DataFrame) -> DataFrame:
    """The entity table a sync stream has produced so far (committed epochs only)."""
    outcomes_path = f"{out}/outcomes"
    done = [e for e in _epochs(spark, outcomes_path) if _committed(spark, outcomes_path, e)]
    schema = store0.select(*ENTITY_COLUMNS).schema
    return identity_buckets(spark, f"{out}/entities").read([SEED_EPOCH] + done, schema)


def start_sync_feed(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str, store: DataFrame,
                    orders: DataFrame, nations: DataFrame, regions: DataFrame,
                    available_now: bool = True):
    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, epoch: sync_feed_batch(df, epoch, out, store, orders, nations, regions))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---- run health ----------------------------------------------------------------------------

def health_counts(ledger_stream: DataFrame) -> DataFrame:
    start = F.timestamp_seconds(
        F.floor(F.unix_micros("started_at") / F.lit(WINDOW_SECONDS * 1_000_000)) * WINDOW_SECONDS)
    return (ledger_stream.groupBy("pipeline_name", "mode", start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.sum(F.when(F.col("status") == "failed", 1).otherwise(0)).cast("bigint").alias("failures"))
            .withColumn("alarm_5m", F.col("failures") >= 1))


def start_run_health(spark: SparkSession, ledger_stream: DataFrame, out: str, checkpoint: str,
                     available_now: bool = True):
    """Counts per five-minute window kept in streaming state; every micro-batch rewrites the
    complete result. Late rows update their own window."""
    def write(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(out)

    writer = (health_counts(ledger_stream).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    return spark.read.parquet(path).schema


def stream_table(spark: SparkSession, path: str, files_per_trigger: int = 1,
                 bytes_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a file stream: a folder is streamed as it is; a single file is streamed
    through its parent folder, filtered to its name.

    A micro-batch takes ``files_per_trigger`` files or, if given, as many as ``bytes_per_trigger``
    allows, so that a table of many small files costs no more micro-batches than one of few large files.
    """
    schema = table_schema(spark, path)
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    reader = spark.readStream.schema(schema).option(*limit)
    fs, p = _fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)
