"""Judges document quality by the text and by the record of the site it comes from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entwine.llm.labelled import labelled_sample
from entwine.llm.text_arrays import blocks, word_hashes
from entwine.session import prepare, stored

SAMPLE_DOCUMENTS = 8000
SAMPLE_BYTES = 20_000
SMOOTHING_BYTES = 200
SMOOTHING_WORDS = 20
ROUNDS = 300


def text_profile(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text of a block: how often each byte occurs, and ``(words, words equal to the one before)``."""
    texts = len(bounds) - 1
    text = np.repeat(np.arange(texts), np.diff(bounds))
    bytes_ = np.bincount(text * 256 + data, minlength=256 * texts).reshape(texts, 256)
    words, _, word_bounds = word_hashes(data, bounds)
    again = np.append(0, np.cumsum(np.append(False, words[1:] == words[:-1])[:len(words)]))
    inner = np.minimum(word_bounds[:-1] + 1, word_bounds[1:])
    return bytes_, np.stack([np.diff(word_bounds), again[word_bounds[1:]] - again[inner]], axis=1)


class TextClassifier:
    """Logistic regression on a text's mix of bytes and its share of repeated words.

    Short texts say little about either, so their shares are drawn towards the average text.
    """

    def __init__(self, texts: pa.Array, labels: np.ndarray):
        profiles = [text_profile(data, bounds) for _, _, data, bounds in blocks(texts)]
        self.prior = float((labels.sum() + 1) / (len(labels) + 2))
        if not 0 < labels.sum() < len(labels):
            self.weights = None
            return
        bytes_, words = (np.concatenate(x) for x in zip(*profiles, strict=True))
        self.usual = bytes_.sum(axis=0) / max(bytes_.sum(), 1)
        self.usual_repeats = words[:, 1].sum() / max(words[:, 0].sum(), 1)
        features = self._features(bytes_, words)
        self.centre, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        x = np.hstack([(features - self.centre) / self.scale, np.ones((len(labels), 1))])
        weights = np.zeros(x.shape[1])
        mean, spread = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, ROUNDS + 1):
            gradient = x.T @ (1 / (1 + np.exp(-x @ weights)) - labels) / len(labels) + 1e-3 * weights
            mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
            weights -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        self.weights = weights

    def _features(self, bytes_: np.ndarray, words: np.ndarray) -> np.ndarray:
        shares = (bytes_ + SMOOTHING_BYTES * self.usual) / (bytes_.sum(axis=1, keepdims=True) + SMOOTHING_BYTES)
        repeats = (words[:, 1] + SMOOTHING_WORDS * self.usual_repeats) / (words[:, 0] + SMOOTHING_WORDS)
        return np.hstack([np.sqrt(shares), np.sqrt(repeats)[:, None]])

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text is good, judged by itself."""
        out = np.full(len(texts), self.prior)
        if self.weights is not None:
            for first, last, data, bounds in blocks(texts):
                x = (self._features(*text_profile(data, bounds)) - self.centre) / self.scale
                out[first:last] = 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -15, 15)))
        return out


def _prior_strength(rates: DataFrame, rate: float) -> float:
    """How many documents the prior weighs as much as, by the method of moments over sites.

    The more the sites' means differ beyond chance, the sooner a site's own record counts.
    """
    row = rates.where("documents > 1").agg(
        F.count(F.lit(1)).alias("sites"), F.avg((F.col("good") / F.col("documents") - rate) ** 2).alias("spread"),
        F.avg(1 / F.col("documents")).alias("noise")).first()
    whole = rate * (1 - rate)
    if row["sites"] < 2 or row["spread"] <= whole * row["noise"]:
        return 1e6
    return max((whole - row["spread"]) / (row["spread"] - whole * row["noise"]), 1.0)


def _odds(p: Column) -> Column:
    return p / (1 - p)


def judge_quality(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang",
                  sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """The documents with one more column, ``judged``: ``evidence``, ``site_rate``, ``quality`` and ``kept``.

    ``evidence`` is a text classifier's chance that the text is good, learned from ``labels`` (``doc_id``,
    ``quality``; at most ``sample`` of them, of texts up to ``SAMPLE_BYTES``). ``site_rate`` is the share of good documents in the document's section,
    this document left out. Sections with few documents are drawn towards their site, and sites
    towards all documents, as far as sections and sites differ in truth. ``quality`` joins both by Bayes' rule;
    documents of 0.5 or more are kept.

    Null sites and sections are a site and a section of their own. A null text counts as empty and
    is judged by its site. Every row is judged, repeated ones alike; a column ``judged`` of the input is
    replaced. If labels are absent or all agree, all rows share one verdict.

    Sites are summed with partial aggregation. Texts are read twice instead of being shuffled, unless the table
    of sections is too large to be sent to every task.
    """
    prepare(docs.sparkSession)
    fitted = TextClassifier(*labelled_sample(docs, labels, "quality", sample, SAMPLE_BYTES))
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    @F.arrow_udf("double")
    def evidence(text: pa.Array) -> pa.Array:
        return pa.array(shared.value(text))

    # Spark repeats a deterministic function in filters derived from its use, and then judges each text twice, in two Python workers.
    own = evidence.asNondeterministic()("text")
    sections = stored(docs.select(F.col(site).alias("site"), F.col(section).alias("section"), own.alias("evidence"))
                      .groupBy("site", "section").agg(F.sum("evidence").alias("good"), F.count(F.lit(1)).alias("documents")),
                      "sections")
    sites = sections.groupBy("site").agg(F.sum("good").alias("good"), F.sum("documents").alias("documents"))
    total = sites.agg(F.sum("good").alias("good"), F.sum("documents").alias("documents")).first()
    rate = min(max((total["good"] or 0) / (total["documents"] or 1), 0.001), 0.999)
    site_strength, section_strength = _prior_strength(sites, rate), _prior_strength(sections, rate)

    record = stored(sections.alias("s").join(sites.alias("h"), F.expr("s.site <=> h.site")).select(
        "s.site", "s.section", "s.good", "s.documents", F.col("h.good").alias("site_good"),
        F.col("h.documents").alias("site_documents")), "site-record")
    # The document travels whole in one column, so its own column names cannot clash with these.
    joined = docs.select(F.struct("*").alias("doc"), own.alias("own")).join(
        record, F.col("doc")[site].eqNullSafe(F.col("site")) & F.col("doc")[section].eqNullSafe(F.col("section")))
    site_rate = (F.col("site_good") - F.col("own") + site_strength * rate) / (F.col("site_documents") - 1 + site_strength)
    section_rate = (F.col("good") - F.col("own") + section_strength * site_rate) / (F.col("documents") - 1 + section_strength)
    section_rate = F.greatest(F.least(section_rate, F.lit(0.999)), F.lit(0.001))
    odds = _odds(F.col("own")) * _odds(section_rate) / (rate / (1 - rate))
    quality = odds / (1 + odds)
    judged = F.struct(F.col("own").alias("evidence"), section_rate.alias("site_rate"), quality.alias("quality"),
                      (quality >= 0.5).alias("kept"))
    return joined.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "judged"], judged.alias("judged"))
