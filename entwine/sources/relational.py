"""Reading a relational source once per slice, with slice and ``since`` predicates applied.

Against a database, ``read_jdbc_slices`` hands Spark one predicate per slice, so each slice is one
task that fetches in chunks of ``fetch_size`` rows. Rows that Spark reads by itself get the same
slice labels from ``labelled_slices``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

def sql_literal(value) -> str:
    """A value as a standard SQL literal."""
    if isinstance(value, datetime.datetime):
        return f"TIMESTAMP '{value}'"
    if isinstance(value, datetime.date):
        return f"DATE '{value}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def slice_predicates(column: str, values: list, since_column: str | None = None,
                     since: str | None = None) -> list[tuple[str, str]]:
    """(label, predicate) per key-value slice, each with the ``since`` bound when given.

    ``None`` among the values stands for the rows without a key.
    """
    out = []
    for value in values:
        label, pred = (f"{column} IS NULL",) * 2 if value is None else (f"{column}={value}", f"{column} = {sql_literal(value)}")
        if since_column and since:
            pred += f" AND {since_column} > {sql_literal(since)}"
        out.append((label, pred))
    return out


def key_predicates(rows: DataFrame, column: str) -> DataFrame:
    """The slices of a text or date column: ``column_name``, ``partition_key``, ``predicate`` and ``rows``.

    The same labels and predicates as :func:`slice_predicates` writes, built where the values are counted.
    """
    value = F.col(column).cast("string")
    date = "DATE " if rows.schema[column].dataType == T.DateType() else ""
    quoted = F.concat(F.lit(f"{column} = {date}'"), F.replace(value, F.lit("'"), F.lit("''")), F.lit("'"))
    none = F.lit(f"{column} IS NULL")
    return rows.groupBy(column).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(column).alias("column_name"), F.coalesce(F.concat(F.lit(f"{column}="), value), none).alias("partition_key"),
        F.coalesce(quoted, none).alias("predicate"), "rows")


def read_jdbc_slices(spark: SparkSession, url: str, query: str, predicates: list[tuple[str, str]],
                     fetch_size: int = 1000, properties: dict[str, str] | None = None) -> DataFrame:
    """One partition per slice predicate, read over JDBC with a bounded fetch size."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    return spark.read.jdbc(url, f"({query}) q", predicates=[p for _, p in predicates],
                           properties=props)


def labelled_slices(rows: DataFrame, column: str) -> DataFrame:
    """The rows with the label of their slice; those without a key are labelled too, so no row is lost."""
    label = F.concat(F.lit(f"{column}="), F.col(column).cast("string"))
    return rows.withColumn("partition_key", F.coalesce(label, F.lit(f"{column} IS NULL")))
