"""Staging-table operators: pending rows, validation, initial promotion and the drain.

Staging rows carry the entity envelope (subtype, source, source_ref, canonical_name, context)
plus ``staging_id`` (unique, orders rows within the table), ``batch_id``, ``partition_key``,
``mode`` (initial or incremental), ``ingested_at``, ``promoted_at`` (NULL while pending) and
``last_error``. A row is pending, accepted (stamped, no error) or rejected (stamped, with error).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entwine.functions.json_columns import json_kind
from entwine.operators import upsert as U
from entwine.session import materialize

ENVELOPE = ("subtype", "source", "source_ref", "canonical_name")
MISSING_REQUIRED = "missing_required_field"
INITIAL, INCREMENTAL = "initial", "incremental"


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def pending_incremental(staging: DataFrame) -> DataFrame:
    """Incremental rows not yet answered, whatever ``last_error`` holds."""
    return staging.where((F.col("mode") == INCREMENTAL) & F.col("promoted_at").isNull())


def pending_initial(staging: DataFrame) -> DataFrame:
    """Initial rows not yet promoted and not held by an earlier error."""
    return staging.where((F.col("mode") == INITIAL) & F.col("promoted_at").isNull()
                         & F.col("last_error").isNull())


def pending_rows(staging: DataFrame) -> DataFrame:
    return pending_incremental(staging).unionByName(pending_initial(staging))


def bulk_validation_error(kind_col: str = "context_kind") -> Column:
    """'field "NAME" is required' for the first missing field, in the sync's fixed order.

    ``kind_col`` holds the JSON kind of the context; only objects and arrays are accepted.
    """
    expr = None
    for name in ENVELOPE:
        cond = _blank(name)
        msg = F.lit(f'field "{name}" is required')
        expr = F.when(cond, msg) if expr is None else expr.when(cond, msg)
    return expr.when(~F.coalesce(F.col(kind_col).isin("object", "array"), F.lit(False)),
                     F.lit('field "context" is required'))


def with_context_kind(staging: DataFrame) -> DataFrame:
    return staging.withColumn("context_kind", json_kind(F.col("context")))


def validate_bulk(staging: DataFrame) -> DataFrame:
    """Adds ``error`` (NULL for valid rows) to staging rows."""
    return with_context_kind(staging).withColumn("error", bulk_validation_error())


def missing_required(kind_col: str = "context_kind") -> Column:
    """Initial-mode rule: a blank envelope string, or a NULL or unparseable context."""
    cond = F.lit(False)
    for name in ("subtype", "canonical_name", "source", "source_ref"):
        cond = cond | _blank(name)
    return cond | F.col(kind_col).isNull()


def identity_winners(valid: DataFrame, store: DataFrame) -> DataFrame:
    """For each identity absent from the store, the valid row with the smallest staging_id.

    ``min`` aggregates with a map-side combine, so an identity holding many rows costs one
    partial row per input split.
    """
    first = valid.groupBy(*U.IDENTITY).agg(F.min("staging_id").alias("staging_id"))
    return first.join(store.select(*U.IDENTITY), U.IDENTITY, "left_anti")


def unpromoted() -> Column:
    """Whether a staging row is an initial one that no promotion has answered."""
    return (F.col("mode") == INITIAL) & F.col("promoted_at").isNull()


def promote_outcomes(staging: DataFrame, store: DataFrame) -> DataFrame:
    """Outcome of promoting every pending initial row: rejected, held, inserted or skipped.

    Rows that have their ``context_kind`` need no ``context``.
    """
    considered = staging.where(unpromoted())
    if "context_kind" not in staging.columns:
        considered = with_context_kind(considered)
    considered = considered.withColumn("_missing", missing_required())
    valid = considered.where(~F.col("_missing") & F.col("last_error").isNull())
    winners = identity_winners(valid, store).select("staging_id", F.lit(True).alias("_wins"))
    joined = considered.join(winners, "staging_id", "left")
    outcome = (F.when(F.col("_missing"), F.lit("rejected"))
               .when(F.col("last_error").isNotNull(), F.lit("held"))
               .when(F.col("_wins").isNotNull(), F.lit("inserted"))
               .otherwise(F.lit("skipped")))
    last_error = (F.when(F.col("_missing"), F.lit(MISSING_REQUIRED))
                  .when(F.col("last_error").isNotNull(), F.col("last_error")))
    return joined.select("staging_id", "batch_id", *ENVELOPE, *[c for c in staging.columns if c == "context"],
                         outcome.alias("outcome"), last_error.alias("last_error"))


def drain_outcomes(staging: DataFrame, store: DataFrame,
                   chunk_width: int = U.DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Outcome of every pending incremental row, applied in numeric staging_id order; see :func:`apply_rows`."""
    return apply_rows(pending_incremental(staging), store, chunk_width)


def apply_rows(rows: DataFrame, store: DataFrame, chunk_width: int = U.DEFAULT_CHUNK_WIDTH, against_merged: bool = False) -> DataFrame:
    """Outcome of every staged row, applied in numeric staging_id order.

    Returns staging_id, batch_id, the envelope, outcome, error, changed_paths (sorted, empty unless
    updated), and the fold's per-chunk end documents for building the new entity table.
    """
    pending = materialize(validate_bulk(rows))
    rejected = pending.where(F.col("error").isNotNull()).select(
        "staging_id", "batch_id", *ENVELOPE, F.lit(U.REJECTED).alias("outcome"), "error",
        F.array().cast("array<string>").alias("changed_paths"),
        F.lit(None).cast("bigint").alias("chunk"), F.lit(None).cast("string").alias("end_context"))
    valid = pending.where(F.col("error").isNull()).select(
        F.col("staging_id").alias("order_key"), *U.IDENTITY, "source", "source_ref", "context",
        F.col("batch_id").alias("tag"))
    folded = U.fold_in_order(valid, store, chunk_width, against_merged)
    accepted = folded.select(
        F.col("order_key").alias("staging_id"), F.col("tag").alias("batch_id"), *ENVELOPE, "outcome",
        F.lit(None).cast("string").alias("error"),
        F.when(F.col("outcome") == U.UPDATED, F.array_sort("changed_paths"))
        .otherwise(F.array().cast("array<string>")).alias("changed_paths"),
        "chunk", "end_context")
    return accepted.unionByName(rejected)


def write_back(staging: DataFrame, outcomes: DataFrame, as_of: Column) -> DataFrame:
    """The staging table after a drain: answered rows stamped, errors cleared or set."""
    answered = outcomes.select("staging_id", F.col("outcome").alias("_outcome"),
                               F.col("error").alias("_error"))
    joined = staging.join(answered, "staging_id", "left")
    hit = F.col("_outcome").isNotNull()
    return (joined
            .withColumn("promoted_at", F.when(hit, as_of).otherwise(F.col("promoted_at")))
            .withColumn("last_error", F.when(hit, F.col("_error")).otherwise(F.col("last_error")))
            .drop("_outcome", "_error"))
