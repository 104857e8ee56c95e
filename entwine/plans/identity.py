"""Identity diagnostics: colliding names, similar names and clusters of similar names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entwine.functions.names import normal_name_column, trigram_set
from entwine.operators.similarity import connected_components, similar_pairs
from entwine.session import discard, materialize, prepare
from entwine.tables import Tables

DEFAULT_THRESHOLD = 0.8


def _tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(prepare(spark), folder)


def normalized_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct names that become equal once case, edge white space, zero-width characters and
    Unicode compatibility forms are ignored."""
    src = _tables(spark, folder).cust_source.where(F.col("c_name").isNotNull())
    named = src.select("c_name", normal_name_column("c_name").alias("normal_name"))
    groups = (named.where(F.col("normal_name") != "")
              .groupBy("normal_name")
              .agg(F.array_sort(F.collect_set("c_name")).alias("variants"),
                   F.count(F.lit(1)).alias("keys")))
    return groups.where(F.size("variants") >= 2).select("normal_name", "variants", "keys")


def source_ref_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows whose identity matches a stored entity of another source record.

    The identity is (subtype, canonical_name), so a staged row with the same name but a different
    (source, source_ref) would be merged into an entity that describes a different source record.
    Rows without a source or source_ref are left out: validation rejects them, so they never merge.
    These rows need review before they are loaded. An equi-join on the identity, with no all-pairs
    step: each staged row meets at most one entity.
    """
    t = _tables(spark, folder)
    present = (F.col("source").isNotNull() & (F.col("source") != "")
               & F.col("source_ref").isNotNull() & (F.col("source_ref") != ""))
    staged = t.stage_rows.where(present).select("staging_id", "batch_id", "subtype", "canonical_name",
                                 F.col("source").alias("staged_source"),
                                 F.col("source_ref").alias("staged_source_ref"))
    stored = t.entity_store.select("object_id", "subtype", "canonical_name",
                                   F.col("source").alias("stored_source"),
                                   F.col("source_ref").alias("stored_source_ref"))
    joined = staged.join(stored, ["subtype", "canonical_name"], "inner")
    differs = (~F.col("staged_source").eqNullSafe(F.col("stored_source"))
               | ~F.col("staged_source_ref").eqNullSafe(F.col("stored_source_ref")))
    return joined.where(differs).select("staging_id", "batch_id", "object_id", "canonical_name",
                                        "staged_source", "staged_source_ref", "stored_source",
                                        "stored_source_ref")


def fuzzy_identity_candidates(spark: SparkSession, folder: str,
                              threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Pending staging rows paired with stored entities of the same subtype whose names are
    similar (trigram Jaccard >= threshold) but not identical.

    Each staged name is compared once, however many rows carry it.
    """
    t = _tables(spark, folder)
    pending = (t.stage_rows.where(F.col("promoted_at").isNull() & F.col("subtype").isNotNull()
                                  & F.col("canonical_name").isNotNull() & (F.col("canonical_name") != ""))
               .select("staging_id", "subtype", "canonical_name"))
    names = materialize(pending.groupBy("subtype", "canonical_name").agg(F.min("staging_id").alias("left_id")))
    stored = t.entity_store.select("object_id", "subtype", "canonical_name")
    pairs = similar_pairs(_records(names, "left_id"), _records(stored, "object_id"), threshold)
    entities = stored.select(F.col("object_id").alias("right_id"), F.col("canonical_name").alias("stored_name"))
    alike = (pairs.join(names, "left_id").join(entities, "right_id")
             .where(F.col("canonical_name") != F.col("stored_name")))
    return (pending.join(alike, ["subtype", "canonical_name"])
            .select("staging_id", F.col("right_id").alias("object_id"), "similarity"))


def _records(names: DataFrame, key: str) -> DataFrame:
    return names.select(F.col(key).alias("id"), F.col("subtype").alias("block"),
                        trigram_set(F.col("canonical_name")).alias("tokens"))


def identity_clusters(spark: SparkSession, folder: str,
                      threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Source names grouped into clusters of transitively similar names (two or more names).

    Names with the same trigrams are always in one cluster, so each set of trigrams is compared once.
    """
    src = _tables(spark, folder).cust_source
    names = materialize(src.where(F.col("c_name").isNotNull() & (F.col("c_name") != "")).select("c_name").distinct()
                        .withColumn("tokens", F.array_sort(trigram_set(F.col("c_name")))).where(F.size("tokens") > 0))
    sets = materialize(names.select("tokens").distinct().withColumn("id", F.monotonically_increasing_id()))
    records = sets.withColumn("block", F.lit(0))
    pairs = similar_pairs(records, records, threshold, once=True)
    labels = connected_components(pairs.select(F.col("left_id").alias("a"), F.col("right_id").alias("b")))
    clustered = materialize(names.join(sets, "tokens").join(labels, F.col("id") == F.col("node"), "left")
                            .select("c_name", F.coalesce("label", "id").alias("cluster")))
    discard(names, sets, labels)
    clusters = clustered.groupBy("cluster").agg(F.min("c_name").alias("cluster_id"),
                                                F.count(F.lit(1)).alias("cluster_size")).where("cluster_size > 1")
    return clustered.join(clusters, "cluster").select("c_name", "cluster_id", "cluster_size")


# Staged rows whose identity names a stored entity of another source record.
SOURCE_REF_CONFLICTS_SQL = """
SELECT s.staging_id, s.batch_id, e.object_id, s.canonical_name, s.source AS staged_source,
       s.source_ref AS staged_source_ref, e.source AS stored_source, e.source_ref AS stored_source_ref
FROM stage_rows s JOIN entity_store e ON e.subtype = s.subtype AND e.canonical_name = s.canonical_name
WHERE s.source <> '' AND s.source_ref <> ''
  AND (s.source IS DISTINCT FROM e.source OR s.source_ref IS DISTINCT FROM e.source_ref)
"""
