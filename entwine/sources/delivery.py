"""Bulk delivery of staged rows to an external merge service, one outcome per row.

Rows are hash-partitioned by identity (so one identity's rows stay in order in one task), sorted
by staging_id, and sent in chunks of ``chunk_size`` through a transport built on the executor.
Server and network errors are retried (3 attempts in total, backing off from 200 ms); a client
error or a wrong number of results fails the chunk at once, its rows marked rejected with the
reason. A task may be rerun by Spark, so delivery is at least once and the receiver must be
idempotent.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

OUTCOME_SCHEMA = T.StructType([
    T.StructField("staging_id", T.LongType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("object_id", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("call", T.LongType()),
    T.StructField("attempts", T.IntegerType()),
])


class TransientError(Exception):
    """A server or network failure worth retrying."""


class ClientError(Exception):
    """A request the service refuses; retrying cannot help."""


def _send(transport, chunk: list[dict], attempts: int, backoff_s: float) -> tuple[list[dict], int]:
    delay = backoff_s
    for attempt in range(1, attempts + 1):
        try:
            results = transport.post(chunk)
            if len(results) != len(chunk):
                raise ClientError(f"expected {len(chunk)} results, got {len(results)}")
            return results, attempt
        except TransientError:
            if attempt == attempts:
                raise
            time.sleep(delay)
            delay *= 2
    raise AssertionError("unreachable")


def deliver(rows: DataFrame, make_transport: Callable[[], object], chunk_size: int = 500,
            attempts: int = 3, backoff_s: float = 0.2, partitions: int | None = None) -> DataFrame:
    """Send rows (staging_id, subtype, source, source_ref, canonical_name, context) in chunks.

    ``make_transport`` is called once per task and must return an object whose ``post(rows)``
    returns one dict per row with ``outcome`` and optionally ``object_id`` and ``error``. A refused chunk is
    rejected; an outage that outlasts ``attempts`` ends the task, so its rows stay pending.
    """
    cols = ["staging_id", "subtype", "source", "source_ref", "canonical_name", "context"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make_transport()
        pending: list[dict] = []
        calls = 0

        def flush(chunk):
            nonlocal calls
            calls += 1
            try:
                results, used = _send(transport, chunk, attempts, backoff_s)
                out = [{"staging_id": int(r["staging_id"]), "outcome": res.get("outcome"),
                        "object_id": res.get("object_id"), "error": res.get("error"),
                        "call": calls, "attempts": used} for r, res in zip(chunk, results)]
            except ClientError as exc:
                out = [{"staging_id": int(r["staging_id"]), "outcome": "rejected", "object_id": None,
                        "error": str(exc) or "rejected by bulk endpoint", "call": calls,
                        "attempts": attempts} for r in chunk]
            return pd.DataFrame(out, columns=OUTCOME_SCHEMA.fieldNames())

        for pdf in batches:
            pending.extend(pdf[cols].to_dict("records"))
            while len(pending) >= chunk_size:
                yield flush(pending[:chunk_size])
                pending = pending[chunk_size:]
        if pending:
            yield flush(pending)

    lanes = partitions or rows.sparkSession.sparkContext.defaultParallelism
    arranged = (rows.select(*cols).repartition(lanes, "subtype", "canonical_name")
                .sortWithinPartitions("staging_id"))
    return arranged.mapInPandas(run, OUTCOME_SCHEMA)


class ValidatingTransport:
    """An in-process receiver that answers each row by the envelope rules of the merge service:
    the first missing field rejects the row, anything else is accepted. It merges nothing, so it
    is idempotent."""

    FIELDS = ("subtype", "source", "source_ref", "canonical_name", "context")

    def post(self, rows: list[dict]) -> list[dict]:
        out = []
        for r in rows:
            missing = next((f for f in self.FIELDS if r.get(f) is None or r.get(f) == ""), None)
            if missing:
                out.append({"outcome": "rejected", "error": f'field "{missing}" is required'})
            else:
                out.append({"outcome": "accepted", "object_id": None, "error": None})
        return out
