"""Bounded samples of labelled documents, for training small models on the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, documents: int, longest: int) -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels of at most so many documents, picked by a hash of their id.

    Texts of over ``longest`` bytes are not picked, which bounds what the driver receives.
    """
    picked = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")).dropna().distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(documents)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")) \
        .where(F.octet_length("text") <= longest)
    rows = texts.join(picked, "doc_id").orderBy(F.xxhash64("doc_id"), "text", "label").select("text", "label").toArrow()
    return rows["text"].combine_chunks(), rows["label"].to_numpy().astype(np.float64)
