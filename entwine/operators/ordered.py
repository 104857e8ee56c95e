"""Sequential per-group scans over sorted partitions, and distributed dense numbering.

``scan_sorted_groups`` is the secondary-sort pattern: hash-partition on the group key, sort each
partition by key and order, then stream the partition through one Python function in Arrow
batches, carrying the current group across batch boundaries. No group becomes a frame of its own,
so millions of tiny groups cost no per-group overhead, and memory holds one group at a time
(callers bound group sizes).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entwine.session import stored

OUTPUT_BATCH_ROWS = 8192


def _groups(batches: Iterable, keys: list[str]) -> Iterator[tuple[tuple, list[dict]]]:
    current_key: tuple | None = None
    current: list[dict] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        for row in batch.to_pylist():
            key = tuple(row[k] for k in keys)
            if current_key is not None and key != current_key:
                yield current_key, current
                current = []
            current_key = key
            current.append(row)
    if current_key is not None:
        yield current_key, current


def scan_sorted_groups(df: DataFrame, keys: list[str], order: list[str],
                       step: Callable[[tuple, list[dict]], Iterable[dict]],
                       schema: T.StructType) -> DataFrame:
    """Run ``step(key, rows)`` once per group, rows sorted by ``order``; step yields output rows.

    Rows travel as Arrow record batches and reach ``step`` as plain dicts, so NULL stays ``None``
    and 64-bit integers stay exact.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator) -> Iterator:
        out: list[dict] = []
        for key, rows in _groups(batches, keys):
            out.extend(step(key, rows))
            if len(out) >= OUTPUT_BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    arranged = df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys, *order)
    return arranged.mapInArrow(run, schema)


def none_if_nan(value: Any) -> Any:
    """pandas turns NULL into NaN in float and object columns; map it back to None."""
    if value is None:
        return None
    if isinstance(value, float) and value != value:
        return None
    return value


# ``monotonically_increasing_id`` counts rows in its low bits and partitions in its high ones.
_ROW_BITS = 33


def places_in_order(df: DataFrame, order: list[str], name: str, group: list[str] | None = None, from_files: bool = False) -> DataFrame:
    """The 0-based place of each row within its group, or within the whole table, by the ``order`` columns.

    Rows are range-partitioned and sorted by group and order, so one large group spreads over many tasks.
    A row's place is its position in its partition plus the group's rows in the partitions before. Rows that
    agree in every order column get different places. The rows are stored before and after the sort: they are
    computed once, and later passes see the same positions. Rows that come straight ``from_files`` are stored only after it.
    """
    group = group or []
    ranged = (df if from_files else stored(df, "unnumbered")).repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    positions = stored(ranged.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_at", _ROW_BITS)
    spans = positions.groupBy(part.alias("_part"), *group).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(F.col("_part").alias("_span"), *[F.col(g).alias(f"_of_{g}") for g in group],
                           (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = part == F.col("_span")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    if not group:
        # One row per partition, so the numbered rows need not be shuffled to meet it.
        offsets = F.broadcast(offsets)
    return positions.join(offsets, same).withColumn(name, F.col("_at") + F.col("_shift")) \
        .drop("_at", "_span", "_shift", *[f"_of_{g}" for g in group])


def dense_numbers(df: DataFrame, order: list[str], start: Column, name: str, from_files: bool = False) -> DataFrame:
    """Numbers rows ``start, start + 1, ...`` in the order of the given columns, however many rows there are."""
    return places_in_order(df, order, name, from_files=from_files).withColumn(name, (start + F.col(name)).cast("bigint"))


def ordered_positions(df: DataFrame, group: list[str], order: str, name: str,
                      bucket_width: int = 1 << 16) -> DataFrame:
    """0-based rank of each row within its group by a unique integer ``order`` column.

    A plain window would sort a whole group in one task. Instead rows are cut into buckets of
    ``order div bucket_width`` (at most ``bucket_width`` rows each, as ``order`` is unique), the
    bucket sizes are counted, each bucket's offset is the running total of the buckets before it
    in its group (a window over one row per bucket), and rows are ranked inside their bucket.
    """
    bucketed = df.withColumn("_bucket", F.expr(f"{order} div {int(bucket_width)}"))
    sizes = bucketed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = Window.partitionBy(*group, "_bucket").orderBy(order)
    ranked = bucketed.withColumn("_rn", F.row_number().over(inside))
    return (ranked.join(offsets, [*group, "_bucket"])
            .withColumn(name, (F.col("_off") + F.col("_rn") - 1).cast("bigint"))
            .drop("_bucket", "_off", "_rn"))


def largest_before(rows: DataFrame, time: str, steps: DataFrame, at: str, value: str) -> DataFrame:
    """The rows with the largest ``value`` of all ``steps`` whose ``at`` lies strictly before the row's ``time``.

    ``value`` is null where there is none. Rows and steps are sorted together by time over many tasks. A row takes the
    running maximum within its task, or that of the tasks before, so no row is joined with several steps, and a
    time that many rows share spreads over tasks.
    """
    kind = steps.schema[value].dataType
    events = rows.select(F.col(time).alias("_time"), F.lit(0).alias("_step"), F.lit(None).cast(kind).alias("_value"), F.struct("*").alias("_row"))
    events = events.unionByName(steps.where(F.col(at).isNotNull()).select(
        F.col(at).alias("_time"), F.lit(1).alias("_step"), F.col(value).alias("_value"), F.lit(None).alias("_row")))
    ranged = events.repartitionByRange("_time", "_step", F.xxhash64("_row"))
    parts = stored(ranged.withColumn("_part", F.spark_partition_id()), "in-time-order")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.groupBy("_part").agg(F.max("_value").alias("_top")).select("_part", F.max("_top").over(before).alias("_carried"))
    so_far = Window.partitionBy("_part").orderBy("_time", "_step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = parts.withColumn("_here", F.max("_value").over(so_far)).where("_step = 0").join(carried, "_part")
    return found.select("_row.*", F.greatest("_carried", "_here").alias(value))
