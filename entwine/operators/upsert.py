"""Applying incoming entity rows to an entity table strictly in order.

Each incoming row, in order of its ``order_key``, is compared with the document its identity holds
at that moment: an absent identity gives ``created``; no changed paths give ``unchanged``;
otherwise ``updated``, and the stored document becomes the deep merge. Identities are independent,
but rows of one identity are not: the merge is not associative as a fold of documents.

To keep every task bounded even when one identity holds a large share of all rows, the rows of an
identity are cut into chunks of consecutive ``order_key`` ranges (``order_key div chunk_width``;
keys are unique, so a chunk holds at most ``chunk_width`` rows):

1. identities whose rows all fall in one chunk start from their stored document directly;
2. for the others, each chunk is summarised as one associative patch, and the patches are applied
   in chunk order to the stored document to give each chunk its starting document;
3. every chunk is folded row by row from its starting document.

Only step 2 looks at a whole identity, and it sees one short patch per chunk, not its rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entwine.functions import documents as D
from entwine.operators.ordered import dense_numbers, none_if_nan, scan_sorted_groups
from entwine.session import materialize

IDENTITY = ["subtype", "canonical_name"]
DEFAULT_CHUNK_WIDTH = 65536
# Order value of the header row that leads each group; integer columns stay free of NULLs so that
# pandas keeps them as exact 64-bit integers.
HEADER_KEY = -(2 ** 63)

CREATED, UPDATED, UNCHANGED, REJECTED = "created", "updated", "unchanged", "rejected"

_START_SCHEMA = T.StructType([
    T.StructField("subtype", T.StringType()),
    T.StructField("canonical_name", T.StringType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("start_context", T.StringType()),
    T.StructField("start_exists", T.BooleanType()),
])

_PATCH_SCHEMA = T.StructType([
    T.StructField("subtype", T.StringType()),
    T.StructField("canonical_name", T.StringType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("patch", T.StringType()),
])

_OUTCOME_SCHEMA = T.StructType([
    T.StructField("order_key", T.LongType()),
    T.StructField("subtype", T.StringType()),
    T.StructField("canonical_name", T.StringType()),
    T.StructField("chunk", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("source_ref", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("changed_paths", T.ArrayType(T.StringType())),
    T.StructField("end_context", T.StringType()),
])


def _chunk_patch(key: tuple, rows: list[dict]):
    patch = None
    for row in rows:
        patch = D.compose(patch, D.to_patch(D.parse(row["context"])))
    yield {"subtype": key[0], "canonical_name": key[1], "chunk": key[2],
           "patch": D.patch_to_json(patch)}


def _chunk_starts(key: tuple, rows: list[dict]):
    # The stored document sorts first (chunk NULL, kind 0), then one patch per chunk in order.
    state, exists = D.MISSING, False
    for row in rows:
        if row["kind"] == 0:
            stored = none_if_nan(row["payload"])
            if stored is not None:
                state, exists = D.parse(stored), True
            continue
        yield {"subtype": key[0], "canonical_name": key[1], "chunk": int(row["chunk"]),
               "start_context": D.dumps(state) if exists else None, "start_exists": exists}
        state = D.apply_patch(state, D.patch_from_json(row["payload"]))
        exists = True


def _fold_chunk(key: tuple, rows: list[dict], against_merged: bool = False):
    # The chunk's starting document sorts first (kind 0), then its rows in order.
    state, exists = D.MISSING, False
    body = []
    for row in rows:
        if row["kind"] == 0:
            if bool(row["start_exists"]):
                state, exists = D.parse(none_if_nan(row["context"])), True
            continue
        body.append(row)
    for i, row in enumerate(body):
        incoming = D.parse(row["context"])
        if not exists:
            outcome, paths, state, exists = CREATED, [], incoming, True
        else:
            merged = D.merge(state, incoming)
            paths = [D.escaped(p) for p in D.changed_paths(state, merged if against_merged else incoming)]
            if paths:
                outcome, state = UPDATED, merged
            else:
                outcome = UNCHANGED
        last = i == len(body) - 1
        yield {"order_key": int(row["order_key"]), "subtype": key[0], "canonical_name": key[1],
               "chunk": key[2], "source": none_if_nan(row["source"]),
               "source_ref": none_if_nan(row["source_ref"]), "tag": none_if_nan(row["tag"]),
               "outcome": outcome,
               "changed_paths": paths, "end_context": D.dumps(state) if last else None}


def fold_in_order(rows: DataFrame, store: DataFrame,
                  chunk_width: int = DEFAULT_CHUNK_WIDTH, against_merged: bool = False) -> DataFrame:
    """Outcome of every row applied in ``order_key`` order against the stored documents.

    A row changes what it holds otherwise than the stored document, keys that it lacks included. With ``against_merged``
    only what the merge changes counts, so a partial row whose values are stored already is unchanged.

    ``rows``: order_key (unique bigint), subtype, canonical_name, source, source_ref and context
    (JSON text of an object or array), and optionally ``tag``, a string passed through unchanged.
    ``store``: subtype, canonical_name, context.
    Returns one row per input row with ``outcome``, ``changed_paths`` in visiting order, the row's
    own ``source`` and ``source_ref``, its ``chunk``, and on the last row of each chunk the
    document after it (``end_context``).
    """
    tag = F.col("tag").cast("string") if "tag" in rows.columns else F.lit(None).cast("string")
    keyed = rows.select(F.col("order_key").cast("bigint").alias("order_key"), *IDENTITY,
                        "source", "source_ref", "context", tag.alias("tag"),
                        F.expr(f"order_key div {int(chunk_width)}").cast("bigint").alias("chunk"))
    keyed = materialize(keyed)
    stored = store.select(*IDENTITY, F.col("context").alias("stored_context"))

    spans = keyed.groupBy(*IDENTITY).agg(F.min("chunk").alias("c0"), F.max("chunk").alias("c1"))
    single = (spans.where(F.col("c0") == F.col("c1"))
              .join(stored, IDENTITY, "left")
              .select(*IDENTITY, F.col("c0").alias("chunk"),
                      F.col("stored_context").alias("start_context"),
                      F.col("stored_context").isNotNull().alias("start_exists")))

    multi_ids = spans.where(F.col("c0") != F.col("c1")).select(*IDENTITY)
    multi_rows = keyed.join(multi_ids, IDENTITY, "left_semi")
    patches = scan_sorted_groups(multi_rows, IDENTITY + ["chunk"], ["order_key"], _chunk_patch,
                                 _PATCH_SCHEMA)
    start_input = (patches.select(*IDENTITY, "chunk", F.lit(1).alias("kind"),
                                  F.col("patch").alias("payload"))
                   .unionByName(stored.join(multi_ids, IDENTITY, "left_semi")
                                .select(*IDENTITY, F.lit(HEADER_KEY).cast("bigint").alias("chunk"),
                                        F.lit(0).alias("kind"),
                                        F.col("stored_context").alias("payload"))))
    multi = scan_sorted_groups(start_input, IDENTITY, ["kind", "chunk"], _chunk_starts,
                               _START_SCHEMA)
    starts = single.unionByName(multi)
    fold_input = (keyed.select("order_key", *IDENTITY, "chunk", "source", "source_ref", "tag",
                               "context", F.lit(1).alias("kind"),
                               F.lit(None).cast("boolean").alias("start_exists"))
                  .unionByName(starts.select(F.lit(HEADER_KEY).cast("bigint").alias("order_key"), *IDENTITY,
                                             "chunk", F.lit(None).cast("string").alias("source"),
                                             F.lit(None).cast("string").alias("source_ref"),
                                             F.lit(None).cast("string").alias("tag"),
                                             F.col("start_context").alias("context"),
                                             F.lit(0).alias("kind"), "start_exists")))
    return scan_sorted_groups(fold_input, IDENTITY + ["chunk"], ["kind", "order_key"],
                              partial(_fold_chunk, against_merged=against_merged), _OUTCOME_SCHEMA)


def touched_finals(outcomes: DataFrame, order_key: str = "order_key") -> DataFrame:
    """Per identity with a created or updated row: final document, last source pair, created flag.

    Plain aggregates (``max_by`` with map-side combine), so a hot identity is no hot task.
    """
    touched = F.col("outcome").isin(CREATED, UPDATED)
    return (outcomes.groupBy(*IDENTITY)
            .agg(F.max_by("end_context", F.when(F.col("end_context").isNotNull(), F.col("chunk")))
                 .alias("context"),
                 F.max_by(F.struct("source", "source_ref"), F.when(touched, F.col(order_key)))
                 .alias("last_source"),
                 F.max(F.col("outcome") == CREATED).alias("created"),
                 F.max(touched).alias("touched"))
            .where(F.col("touched"))
            .select(*IDENTITY, "context", F.col("last_source.source").alias("source"),
                    F.col("last_source.source_ref").alias("source_ref"), "created"))


def apply_to_table(store: DataFrame, finals: DataFrame, as_of: Column,
                   first_new_id: int | None = None) -> DataFrame:
    """The entity table after the finals: untouched rows as stored, updated rows merged, new rows
    appended with fresh object ids above the largest stored one.

    The fold already knows which identities were absent (``created``), so the stored table is
    only left-joined to the updated identities, a side that adaptive execution can broadcast when
    it is small; the table itself is never shuffled for a full outer join. ``first_new_id``
    (when the caller tracks the largest id, as for a bucketed table) saves a scan for it.
    """
    updates = finals.where(~F.col("created")).select(
        *IDENTITY, F.col("context").alias("_context"), F.col("source").alias("_source"),
        F.col("source_ref").alias("_source_ref"))
    hit = F.col("_context").isNotNull()
    kept_or_updated = store.join(updates, IDENTITY, "left").select(
        "object_id", *IDENTITY,
        F.coalesce("_source", "source").alias("source"),
        F.coalesce("_source_ref", "source_ref").alias("source_ref"),
        F.coalesce("_context", "context").alias("context"),
        "created_at", F.when(hit, as_of).otherwise(F.col("updated_at")).alias("updated_at"),
        hit.alias("touched"))
    new = finals.where(F.col("created")).select(*IDENTITY, "source", "source_ref", "context")
    if first_new_id is None:
        top = store.agg(F.max("object_id")).first()[0]
        first_new_id = (top if top is not None else -1) + 1
    start = F.lit(first_new_id).cast("bigint")
    numbered = dense_numbers(new, IDENTITY, start, "object_id").select(
        "object_id", *IDENTITY, "source", "source_ref", "context",
        as_of.alias("created_at"), as_of.alias("updated_at"), F.lit(True).alias("touched"))
    return kept_or_updated.unionByName(numbered)
