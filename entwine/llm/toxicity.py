"""Finds toxic documents and their offending sentences, learning from document labels alone."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entwine.llm.labelled import labelled_sample
from entwine.llm.text_arrays import blocks, feature_hashes, folded, runs_of
from entwine.session import prepare

SLOTS = 1 << 20
STEMS = (4, 5, 6, 7, 8)
SAMPLE_DOCUMENTS = 8000
SAMPLE_BYTES = 20_000
LEAST_DOCUMENTS = 4
ROUNDS = 200


class Model(NamedTuple):
    """Evidence of each hashed word or stem, and of a sentence without any."""

    weights: np.ndarray
    bias: float


def sentence_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(slots, sentence, sentence_bounds)``: a row of slots for each word, and the sentence it is in.

    Sentences end at ``.``, ``!``, ``?`` and line breaks, and are numbered within the block; those without
    words are not numbered. The sentences of text ``i`` are ``sentence_bounds[i]:sentence_bounds[i + 1]``.
    """
    hashes, starts, word_bounds = feature_hashes(data, bounds, STEMS)
    slots = np.where(hashes != 0, hashes % np.uint64(SLOTS - 1) + np.uint64(1), np.uint64(0)).astype(np.int64)
    stops = np.flatnonzero((data == 46) | (data == 33) | (data == 63) | (data == 10))
    text = np.searchsorted(bounds, starts, side="right")
    new, _ = runs_of(text, np.searchsorted(stops, starts))
    sentence = np.cumsum(new) - 1
    ends = np.append(sentence, sentence[-1] + 1 if len(sentence) else 0)
    return slots, sentence, ends[word_bounds]


def sentence_scores(model: Model, slots: np.ndarray, sentence: np.ndarray) -> np.ndarray:
    """The chance that each sentence is toxic: its words' evidence through a logistic function."""
    evidence = np.bincount(sentence, weights=model.weights[slots].sum(axis=1))
    return 1 / (1 + np.exp(-np.clip(evidence + model.bias, -30, 30)))


def train(texts: pa.Array, labels: np.ndarray) -> Model:
    """Fits the sentence scores so that their noisy-or, one or more sentences being toxic, gives the labels.

    Only words and stems are weighed that occur in several texts and more often in toxic ones than
    chance explains. If all labels agree, or there are none, every sentence gets the same score.
    """
    weights, bias = np.zeros(SLOTS, dtype=np.float32), -8.0
    if not 0 < labels.sum() < len(labels):
        return Model(weights, 30.0 if labels.sum() else -30.0)
    seen, toxic = np.zeros(SLOTS), np.zeros(SLOTS)
    for first, last, data, bounds in blocks(texts):
        slots, sentence, sentence_bounds = sentence_features(data, bounds)
        text = np.searchsorted(sentence_bounds, sentence, side="right") - 1
        text, slot = np.divmod(np.unique(text[:, None] * SLOTS + slots), SLOTS)
        seen += np.bincount(slot, minlength=SLOTS)
        toxic += np.bincount(slot, weights=labels[first:last][text], minlength=SLOTS)
    share = labels.mean()
    telling = (toxic - share * seen) / np.sqrt(share * (1 - share) * np.maximum(seen, 1)) > 3
    telling &= seen >= LEAST_DOCUMENTS
    telling[0] = False

    columns, owners, bags, plain = [], [], [], np.zeros(len(labels))
    for first, last, data, bounds in blocks(texts):
        slots, sentence, sentence_bounds = sentence_features(data, bounds)
        row, column = np.nonzero(telling[slots])
        columns.append(slots[row, column])
        bags.append(sentence[row])
        owners.append(first + np.searchsorted(sentence_bounds, sentence[row], side="right") - 1)
        plain[first:last] = np.diff(sentence_bounds)
    owner = np.concatenate(owners)
    slot, feature = np.unique(np.concatenate(columns), return_inverse=True)
    # Sentences without any telling word all score alike, so that only their number matters.
    new, _ = runs_of(owner, np.concatenate(bags))
    bag, bag_owner = np.cumsum(new) - 1, owner[new]
    plain -= np.bincount(bag_owner, minlength=len(labels))
    values = np.append(np.zeros(len(slot)), bias)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, ROUNDS + 1):
        p = 1 / (1 + np.exp(-(np.bincount(bag, weights=values[feature], minlength=len(bag_owner)) + values[-1])))
        p0 = 1 / (1 + np.exp(-values[-1]))
        clean = np.exp(np.bincount(bag_owner, weights=np.log1p(-np.minimum(p, 1 - 1e-9)), minlength=len(labels))
                       + plain * np.log1p(-p0))
        pull = np.where(labels == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        by_bag = pull[bag_owner] * p
        gradient = np.append(np.bincount(feature, weights=by_bag[bag], minlength=len(slot)),
                             by_bag.sum() + (pull * plain).sum() * p0) + 0.02 * np.append(values[:-1], 0)
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        values -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    weights[slot] = values[:-1]
    return Model(weights, float(values[-1]))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1), ``sentence`` and ``sentence_score``.

    ``labels`` (``doc_id``, ``toxic``) says of some documents whether they are toxic, not where. Each sentence
    is scored by its words and their stems. A document is as toxic as the noisy-or of its sentences: the
    chance that one or more are. ``sentence`` (from 0, sentences without words left out) is the likeliest culprit,
    the first of equals.

    Only ``doc_id`` and ``text`` are read, and whole texts are scored. A text without words, null included,
    scores 0 and has no sentence. Repeated rows are scored alike; rows of ``labels`` with nulls are passed over, and
    without labels nothing is toxic. At most ``sample`` labelled documents are learned from.
    """
    prepare(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(
        tuple(train(*labelled_sample(
            docs.select("doc_id", folded(F.col("text")).alias("text")), labels, "toxic", sample, SAMPLE_BYTES))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = Model(*model.value)
        for batch in batches:
            for first, last, data, bounds in blocks(batch.column(1)):
                slots, sentence, sentence_bounds = sentence_features(data, bounds)
                each = sentence_scores(fitted, slots, sentence)
                clean = np.append(0, np.cumsum(np.log1p(-np.minimum(each, 1 - 1e-12))))
                total = 1 - np.exp(clean[sentence_bounds[1:]] - clean[sentence_bounds[:-1]])
                text = np.repeat(np.arange(last - first), np.diff(sentence_bounds))
                order = np.lexsort((-each, text))
                worst = order[np.minimum(sentence_bounds[:-1], len(order) - 1)] if len(order) else np.zeros(last - first, dtype=int)
                none = sentence_bounds[1:] == sentence_bounds[:-1]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:last], pa.array(np.clip(total, 0, 1)),
                    pa.array((worst - sentence_bounds[:-1]).astype(np.int32), mask=none),
                    pa.array(np.append(each, 0)[worst], mask=none)], names=["doc_id", "score", "sentence", "sentence_score"])

    return docs.select(F.col("doc_id").cast("long"), folded(F.col("text")).alias("text")).mapInArrow(
        score, "doc_id long, score double, sentence int, sentence_score double")
