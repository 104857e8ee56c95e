"""Renders dialogues for chat training, once from each participant's side."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entwine.session import prepare

START, END = "<|im_start|>", "<|im_end|>"


def _header(role: Column, speaker: Column) -> Column:
    """``assistant`` for the speaker, ``system`` as it is, and anyone else as a named user."""
    who = F.when(role == speaker, F.lit("assistant")).when(role == "system", role) \
        .otherwise(F.concat(F.lit("user name="), F.coalesce(role, F.lit("unknown"))))
    return F.concat(F.lit(START), who, F.lit("\n"))


def _own_spans(messages: pa.Array) -> pa.Array:
    """Where the speaker's own messages begin and end in each text, from the sizes of its messages' ``header`` and ``body``."""
    bounds, sizes = messages.offsets.to_numpy() - messages.offsets[0].as_py(), messages.flatten()
    header, body, own = (sizes.field(i).to_numpy(zero_copy_only=False) for i in range(3))
    ends = np.append(0, np.cumsum(header + body + 1, dtype=np.int64))
    start = ends[:-1] - np.repeat(ends[bounds[:-1]], np.diff(bounds)) + header
    spans = pa.StructArray.from_arrays([pa.array(x[own].astype(np.int32)) for x in (start, start + body)], names=["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(own))[bounds], type=pa.int32()), spans)


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """One row for each conversation and each of its participants, with the whole dialogue.

    Input columns: ``conv_id``, ``turn``, ``role`` (the participant), ``text``; others are not read. Output:
    ``conv_id``, ``speaker``, ``turns``, ``text`` and ``trained``, the character spans (``start``, ``end``)
    that count for the loss: the speaker's own words and their end marks.

    ``system`` is an instruction, not a participant; a conversation without participants gives no row. A
    null role is rendered as user ``unknown`` and gets no perspective. A null text is empty. Turns without a number come
    first. Rows that are equal, number included, are one turn; without a number they are a turn each. Different rows with
    one number are ordered by role and text. A null ``conv_id`` is a conversation. Start and end
    marks inside a text are broken up, so a text cannot pose as another turn.

    A dialogue is gathered once, before its rotation, so the shuffle carries every text once. A task holds whole
    dialogues, as each row of the result does.
    """
    prepare(turns.sparkSession)
    said = F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    dialogues = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", said.alias("said")))).alias("every"))
    lines = dialogues.select("conv_id", F.filter("every", lambda x, i: (
        (i == 0) | x["turn"].isNull() | ~x.eqNullSafe(F.get("every", i - 1)))).alias("lines"))
    speakers = F.array_distinct(F.filter(F.col("lines.role"), lambda r: r != "system"))
    messages = F.transform("lines", lambda x: F.struct(
        _header(x["role"], F.col("speaker")).alias("header"), F.concat(x["said"], F.lit(END)).alias("body"),
        F.coalesce(x["role"] == F.col("speaker"), F.lit(False)).alias("own")))
    rotated = lines.select("conv_id", "lines", F.explode(speakers).alias("speaker")).select(
        "conv_id", "speaker", F.size("lines").alias("turns"), messages.alias("messages"))
    sizes = F.transform("messages", lambda m: F.struct(F.length(m["header"]).alias("header"), F.length(m["body"]).alias("body"), m["own"]))
    return rotated.select(
        "conv_id", "speaker", "turns",
        F.array_join(F.transform("messages", lambda m: F.concat(m["header"], m["body"], F.lit("\n"))), "").alias("text"),
        F.arrow_udf(_own_spans, "array<struct<start:int,end:int>>")(sizes).alias("trained"))
