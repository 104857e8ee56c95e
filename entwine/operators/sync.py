"""Watermark handling for incremental reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entwine.functions.values import watermark_from_text


def changed_since(rows: DataFrame, since: str | None, column: str = "updated_at",
                  lookback_seconds: int = 0) -> DataFrame:
    """Rows changed strictly after ``since`` (watermark text); NULL or '' keeps every row.

    Text that is no timestamp raises ``ValueError``: reading nothing would skip changes for good.

    ``lookback_seconds`` moves the bound back, so rows committed late at or below the saved
    watermark are read again; rows already applied come out unchanged, so re-reading is safe.
    The bound is a literal, so the comparison reaches the Parquet scan as a pushed filter.
    """
    if since is None or since.strip() == "":
        return rows
    bound = watermark_from_text(F.lit(since))
    if rows.sparkSession.sql("SELECT 1").select(bound.isNull()).first()[0]:
        raise ValueError(f"not a watermark: {since!r}")
    if lookback_seconds:
        bound = bound - F.make_dt_interval(secs=F.lit(int(lookback_seconds)))
    return rows.where(F.col(column) > bound)

