"""Planning extraction slices: by key value, by key range and by time bucket.

A slice is a predicate plus a label (``partition_key``). Every planner is one aggregate over the
source column, so the plan stays small and the rows are counted where they lie.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entwine.functions.values import ISO_MILLIS_FORMAT

_GRAIN_SECONDS = {"day": 86400, "hour": 3600}


def key_value_slices(rows: DataFrame, column: str, since: str | None = None,
                     changed_column: str = "updated_at") -> DataFrame:
    """One slice per distinct non-null value; with ``since``, only values with a later change."""
    if since is not None:
        rows = rows.where(F.col(changed_column) > F.lit(since).cast("timestamp"))
    counted = rows.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("rows"))
    return counted.select(F.col(column).alias("key_value"),
                          F.concat(F.lit(f"{column}="), F.col(column).cast("string")).alias("partition_key"),
                          "rows")


def key_range_slices(rows: DataFrame, column: str, n: int) -> DataFrame:
    """At most ``n`` half-open ranges over [min, max] of an integer key, with row counts.

    stride = ceil((hi - lo + 1) / n) in exact integer arithmetic; ranges starting after hi are
    dropped; each range's estimate is ceil(total / n). Only lo, hi and the count reach the driver.
    """
    exact = "decimal(38,0)"
    stats = rows.agg(F.min(column).alias("lo"), F.max(column).alias("hi"),
                     F.count(F.lit(1)).alias("total")).first()
    spark = rows.sparkSession
    if stats is None or stats["lo"] is None:
        return spark.createDataFrame([], "slice_start bigint, slice_end bigint, partition_key string, "
                                         "estimated_rows bigint, rows bigint")
    lo, hi, total = int(stats["lo"]), int(stats["hi"]), int(stats["total"])
    stride = -(-(hi - lo + 1) // n)
    estimate = -(-total // n)
    plan = [(lo + i * stride, min(lo + i * stride + stride, hi + 1)) for i in range(n)
            if lo + i * stride <= hi]
    slices = spark.createDataFrame([(i, Decimal(a), Decimal(b)) for i, (a, b) in enumerate(plan)],
                                   f"i int, start {exact}, end {exact}")
    # Integral division on exact decimals: a rounded quotient could name a slice past the last.
    offset = F.col(column).cast(exact) - F.lit(lo).cast(exact)
    index = F.expr(f"(_offset div CAST({stride} AS DECIMAL(38,0)))").cast("int")
    counts = (rows.where(F.col(column).isNotNull()).select(offset.alias("_offset"))
              .groupBy(index.alias("i"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return (slices.join(counts, "i", "left")
            .select(F.col("start").cast("bigint").alias("slice_start"),
                    F.col("end").cast("bigint").alias("slice_end"),
                    F.concat(F.lit(f"{column}=["), F.col("start").cast("string"), F.lit(","),
                             F.col("end").cast("string"), F.lit(")")).alias("partition_key"),
                    F.lit(estimate).cast("bigint").alias("estimated_rows"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def bucket_start(ts: Column, grain: str) -> Column:
    seconds = _GRAIN_SECONDS[grain]
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def time_bucket_slices(rows: DataFrame, column: str, grain: str = "day", since: str | None = None,
                       max_lookback_buckets: int = 30) -> DataFrame:
    """One slice per UTC day or hour holding rows; without ``since`` only the latest buckets."""
    seconds = _GRAIN_SECONDS[grain]
    present = rows.where(F.col(column).isNotNull())
    if since is not None:
        present = present.where(F.col(column) > F.lit(since).cast("timestamp"))
    buckets = present.groupBy(bucket_start(F.col(column), grain).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("rows"))
    if since is None:
        newest = present.agg(F.max(column)).first()[0]
        if newest is not None:
            floor_ts = (bucket_start(F.lit(newest), grain)
                        - F.make_dt_interval(secs=F.lit(seconds * (max_lookback_buckets - 1))))
            buckets = buckets.where(F.col("bucket_start") >= floor_ts)
    end = F.col("bucket_start") + F.make_dt_interval(secs=F.lit(seconds))
    label = F.concat(F.lit(f"{column}=["), F.date_format("bucket_start", ISO_MILLIS_FORMAT), F.lit(","),
                     F.date_format(end, ISO_MILLIS_FORMAT), F.lit(")"))
    return buckets.select("bucket_start", end.alias("bucket_end"), label.alias("partition_key"), "rows")
