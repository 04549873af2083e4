"""Toxicity scores from a linear classifier over character n-grams.

A text's features are the character n-grams it holds, hashed. Each is scaled by its naive Bayes
log-count ratio, the log of how much more often it stands in toxic training texts than in others, and
a logistic regression weighs the scaled features. Whole texts are read, at training and at scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanes.llm.common import text_or_empty, text_slices

SIZES = (3, 5, 7)  # characters of an n-gram
BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
SMOOTHING = 50.0   # texts that every n-gram is taken to stand in besides those counted, toxic ones at their usual share
LEAST_RATIO = 0.5  # n-grams whose log-count ratio is nearer to 0 tell nothing and are left out


def ngram_buckets(text: bytes) -> np.ndarray:
    """Sorted distinct hash buckets of a text's n-grams, in lower case; blanks surround the text."""
    codes = np.frombuffer(f" {text.decode('utf-8', 'replace').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint32(1)
    rolling, found = np.zeros(len(codes), np.uint32), []
    seen = np.zeros(BUCKETS, bool) if len(codes) > BUCKETS >> 4 else None  # very long texts: no list of all n-grams
    for n in range(1, max(SIZES) + 1):
        rolling = rolling[: max(len(codes) - n + 1, 0)] * np.uint32(16777619) + codes[n - 1 :]
        if n in SIZES:
            buckets = ((rolling + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
            if seen is None:
                found.append(buckets)
            else:
                seen[buckets] = True
    return (np.unique(np.concatenate(found)) if seen is None else np.flatnonzero(seen)).astype(np.int32)


def _scale(buckets: np.ndarray) -> float:
    """Long texts hold more n-grams by chance, but a few toxic words must still count in them."""
    return float(1 / np.log2(len(buckets) + 2))


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each bucket and the intercept; a text's sum is divided by the logarithm of its bucket count."""

    weights: np.ndarray
    intercept: float

    @property
    def informed(self) -> bool:
        """Whether it learnt from labels of both kinds; otherwise all texts score alike."""
        return bool(self.weights.any())

    def scores(self, texts: list[bytes]) -> np.ndarray:
        sums = np.zeros(len(texts))
        for k, text in enumerate(texts):
            buckets = ngram_buckets(text)
            sums[k] = self.weights[buckets].sum(dtype=np.float64) * _scale(buckets)
        return 1 / (1 + np.exp(-np.clip(sums + self.intercept, -500, 500)))


def fit(features: list[np.ndarray], toxic: np.ndarray, steps: int = 80) -> ToxicityModel:
    """Fits the classifier and leaves only telling n-grams in `features`; with labels of one kind or none, every text gets the smoothed share of toxic labels."""
    prior = (toxic.sum() + 0.5) / (len(toxic) + 1)
    intercept, weights = float(np.log(prior / (1 - prior))), np.zeros(BUCKETS)
    if toxic.min(initial=1) >= toxic.max(initial=0):
        return ToxicityModel(weights.astype(np.float32), intercept)
    counts = np.zeros((2, BUCKETS))
    for buckets, kind in zip(features, toxic.astype(int), strict=True):
        counts[kind, buckets] += 1  # a text's buckets are distinct
    # With the usual share of toxic texts added to both, an n-gram that hardly occurs has a ratio near 0.
    usual = np.array([len(toxic) - toxic.sum(), toxic.sum()]) / len(toxic)
    shares = (counts + SMOOTHING * usual[:, None]) / (usual * (len(toxic) + SMOOTHING))[:, None]
    ratio = np.log(shares[1]) - np.log(shares[0])
    scale = np.array([_scale(f) for f in features])
    telling = np.abs(ratio) >= LEAST_RATIO
    ratio = ratio * telling
    for k, f in enumerate(features):
        features[k] = f[telling[f]]  # in place, which sets the others free
    kept = features
    row, buckets = np.repeat(np.arange(len(kept)), [len(f) for f in kept]), np.concatenate(kept)
    moment, power = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, steps + 1):  # Adam on the mean log loss
        sums = np.bincount(row, (weights * ratio)[buckets], len(kept)) * scale + intercept
        error = (1 / (1 + np.exp(-np.clip(sums, -500, 500))) - toxic) / len(toxic)
        slope = np.bincount(buckets, (error * scale)[row], BUCKETS) * ratio + 1e-6 * weights
        slope = np.append(slope, error.sum())
        moment, power = 0.9 * moment + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        move = 0.3 * 0.95 ** (step // 2) * (moment / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
        weights, intercept = weights - move[:-1], intercept - float(move[-1])
    return ToxicityModel((weights * ratio).astype(np.float32), intercept)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 8192) -> ToxicityModel:
    """Trains on the texts of at most `sample_rows` labelled documents, drawn by a hash of their id.

    `labels` has doc_id and toxic (0 or 1); null labels are left out, and a document with several labels
    counts as toxic if one says so. Features are gathered in one task, which the bound on rows keeps small.
    """
    drawn = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("_toxic"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["text"]):
                grams = pa.array([ngram_buckets(t).tobytes() for t in texts], pa.binary())
                yield pa.record_batch([batch["_toxic"][first : first + len(texts)], grams], names=["toxic", "grams"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, grams = [], []
        for batch in batches:
            toxic += batch["toxic"].to_pylist()
            grams += [np.frombuffer(g.as_buffer(), np.int32) for g in batch["grams"]]  # no copies
        model = fit(grams, np.array(toxic, float))
        yield pa.record_batch([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.intercept])], names=["weights", "intercept"])

    texts = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(drawn), "doc_id")
    texts = texts.groupBy("doc_id", "_toxic").agg(F.min("text").alias("text"))  # one row of an id that is repeated
    sample = texts.mapInArrow(features, "toxic int, grams binary").repartition(1)
    row = sample.mapInArrow(fitted, "weights binary, intercept double").first()
    if row is None:
        return fit([], np.zeros(0))
    return ToxicityModel(np.frombuffer(row["weights"], np.float32), row["intercept"])


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Score of a text from 0 to 1, higher where it is likelier toxic. Null texts count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores([t.encode("utf-8", "surrogatepass") for t in texts]))

    return score(F.coalesce(text.cast("string"), F.lit("")))
