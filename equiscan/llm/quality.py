"""Text quality from trusted good documents and the whole corpus.

A logistic model is fitted by positive-unlabelled learning: the risk of calling
bad text good is estimated from all text, whatever its label, less the share that good text
contributes to it, and never allowed below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiscan.llm.work import staged, texts_in

# Groups of bytes whose shares describe how a text is written.
BYTE_GROUPS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r", b"\n", b".", b",;:", b"!?",
    b"|", b"#$%&*+=<>@^_~\\/", b"()[]{}", b"'\"`-", bytes(range(128, 256)),
)
STEPS = 25
RIDGE = 1e-3


def features(text: bytes | None) -> np.ndarray:
    """Log shares of byte groups, of repeated neighbours among words and of word ends in symbols; then a constant."""
    text = text or b""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    shares = [counts[list(group)].sum() / max(len(text), 1) for group in BYTE_GROUPS]
    shares += [repeats / max(len(words), 1), len(words) / max(len(text), 1)]
    return np.append(np.log(np.array(shares) + 0.003) / 2 + 2, 1.0)


@dataclass
class QualityModel:
    weights: list[float]
    prior: float

    def score(self, column):
        """Probability in 0..1 that each text of a string column is good; null and empty texts get one too."""
        weights = np.array(self.weights)

        def rate(texts):
            rows = np.array([features(None if t is None else t.encode()) for t in texts]).reshape(-1, len(weights))
            return pd.Series(_sigmoid(rows @ weights))

        rate.__annotations__ = {"texts": pd.Series, "return": pd.Series}
        return F.pandas_udf(rate, "double")(column)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(t).tolist() for t in texts_in(batch)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "x"])


def _sums(rows: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over good and over all rows: count, two losses, x, gradient and curvature of the loss as bad text."""
    size = len(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 3 + 2 * size + size * size))
        for batch in batches:
            x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            good = batch["good"].to_numpy(zero_copy_only=False).astype(bool)
            for kind, own in enumerate((x[~good], x[good])):
                g = own @ weights
                p = _sigmoid(g)
                totals[kind] += np.concatenate([
                    [len(own), np.logaddexp(0, g).sum(), np.logaddexp(0, -g).sum()], own.sum(0), p @ own,
                    ((own * (p * (1 - p))[:, None]).T @ own).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], names=["at", "v"])

    total = np.zeros(2 * (3 + 2 * size + size * size))
    for row in rows.mapInArrow(add, "at bigint, v double").groupBy("at").agg(F.sum("v").alias("v")).collect():
        total[row["at"]] = row["v"]
    others, good = total.reshape(2, -1)
    return good, good + others


def fit(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> QualityModel:
    """Fit on all ``docs(doc_id, text)``: those ``labels(doc_id, quality)`` calls good against the whole.

    ``prior`` is the share of good text among all documents; by default
    that among the labelled ones.  A doc_id with differing labels is not trusted.
    Without good documents every text gets the prior.
    """
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    if prior is None:
        prior = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
        prior = min(0.99, max(0.01, 0.5 if prior is None else prior))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    rows = texts.mapInArrow(_extract, "doc_id bigint, x array<double>").join(labels, "doc_id", "left")
    rows = staged(rows.select("x", F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good")))

    size = len(features(b""))
    weights = np.zeros(size)

    def risk(good: np.ndarray, everything: np.ndarray, at: np.ndarray) -> tuple[float, float]:
        bad = everything[1] / everything[0] - prior * good[1] / good[0]
        return prior * good[2] / good[0] + max(0.0, bad) + RIDGE / 2 * at @ at, bad

    good, everything = _sums(rows, weights)
    if not good[0]:
        return QualityModel([0.0] * (size - 1) + [float(np.log(prior / (1 - prior)))], prior)
    now, bad = risk(good, everything, weights)
    x, slope, curve = slice(3, 3 + size), slice(3 + size, 3 + 2 * size), slice(3 + 2 * size, None)
    for _ in range(STEPS):
        # Where the estimated risk on bad text is used up, only that on good text counts.
        gradient = prior * (good[slope] - good[x]) / good[0] + RIDGE * weights
        bend = prior * good[curve] / good[0]
        if bad > 0:
            gradient = gradient + everything[slope] / everything[0] - prior * good[slope] / good[0]
            bend = everything[curve] / everything[0]
        step = np.linalg.solve(bend.reshape(size, size) + RIDGE * np.eye(size), gradient)
        while True:
            new = weights - step
            sums = _sums(rows, new)
            value, new_bad = risk(*sums, new)
            if value < now or np.abs(step).max() < 0.05:
                break
            step = step / 4
        if value >= now - 1e-5:
            break
        weights, now, bad, (good, everything) = new, value, new_bad, sums
    return QualityModel(weights.tolist(), prior)
