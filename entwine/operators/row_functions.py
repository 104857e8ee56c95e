"""Running a user's one-to-one Python row function over a DataFrame.

The function takes a row as a dict and returns the output row as a dict; it must be pure (no I/O,
clock or randomness). Any exception skips that row: it comes out with NULL values and an
``error`` naming the exception, so callers can count and route failures. Rows travel in Arrow
batches, so 64-bit keys stay exact beside nulls.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def apply_row_function(df: DataFrame, fn: Callable[[dict], dict], schema: T.StructType,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """``fn`` applied to every row; output columns of ``schema`` plus ``error`` (NULL when OK).

    Columns named in ``keep`` (present in both the input and ``schema``) are copied from the
    input row when the call fails, so failed rows can still be routed by key.
    """
    out_schema = T.StructType(list(schema.fields) + [T.StructField("error", T.StringType())])
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                try:
                    # Converted here, so that a value of the wrong type fails its own row.
                    result = pa.RecordBatch.from_pylist([{**fn(row), "error": None}], schema=arrow_schema).to_pylist()[0]
                except Exception as exc:
                    result = {**{k: row.get(k) for k in keep}, "error": f"{type(exc).__name__}: {exc}"}
                out.append(result)
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


def account_entity(row: dict) -> dict:
    """An example of a row function: the customer's account as an entity with its segment and phone."""
    if not row["c_name"]:
        raise ValueError("c_name is empty")
    context = {"segment": row["c_mktsegment"], "phone": row["c_phone"]}
    return {"c_custkey": row["c_custkey"], "subtype": "account", "canonical_name": row["c_name"],
            "context": json.dumps(context, ensure_ascii=False)}


ACCOUNT_SCHEMA = T.StructType([
    T.StructField("c_custkey", T.LongType()),
    T.StructField("subtype", T.StringType()),
    T.StructField("canonical_name", T.StringType()),
    T.StructField("context", T.StringType()),
])
