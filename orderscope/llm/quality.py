"""Quality classifier: a factorisation machine over hashed words and the structure of a text.

The machine adds to a linear score one for every pair of features, whose
weight is the product of two low-rank vectors.  As the pairs' sum equals half
of (sum of vectors) squared minus the sum of squares, scoring is linear in the
number of features.  It thus learns, say, that capitals are fine in a short
text but not beside many repeated words.

Null and empty texts have all features at zero and get a score like any
other.  Without labelled rows every score is 0.5.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderscope.llm import text as words_of
from orderscope.llm.sampling import labelled_docs

WORD_BUCKETS = 256
STRUCTURE = ("capitals", "digits", "symbols", "blanks", "repeated neighbours", "distinct words",
             "word length", "words", "bytes")

# Labelled documents that the classifier is fitted on, at most.
TRAINING_ROWS = 20_000

SYMBOL = ~words_of.ALPHANUMERIC & words_of.NOT_SPACE


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: structure statistics and size, then the shares of hashed words."""
    found = words_of.words(texts, words_of.NOT_SPACE)
    n, offsets = len(texts), found.offsets
    size = np.diff(offsets)

    def share(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(kind[found.data])))
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(size, 1)

    count = np.bincount(found.doc, minlength=n)
    some = np.maximum(count, 1)
    again = (found.hash[1:] == found.hash[:-1]) & (found.doc[1:] == found.doc[:-1])
    _, first = np.unique(found.hash ^ words_of.mix(found.doc.astype(np.uint64)), return_index=True)
    structure = np.stack([
        share(words_of.UPPER), share(words_of.DIGIT), share(SYMBOL), share(~words_of.NOT_SPACE),
        np.bincount(found.doc[1:], again, minlength=n) / some,
        np.bincount(found.doc[first], minlength=n) / some,
        np.bincount(found.doc, found.end - found.start, minlength=n) / some,
        np.log1p(count), np.log1p(size)], axis=1)
    bucket = found.doc * WORD_BUCKETS + (found.hash % np.uint64(WORD_BUCKETS)).astype(np.int64)
    shares = np.bincount(bucket, minlength=n * WORD_BUCKETS).reshape(n, WORD_BUCKETS) / some[:, None]
    return np.hstack([structure, np.sqrt(shares)]).astype(np.float32)


class FactorisationMachine(NamedTuple):
    """Fitted weights; features are centred, scaled and kept within 5 deviations."""

    mean: np.ndarray
    scale: np.ndarray
    bias: np.ndarray
    linear: np.ndarray
    factors: np.ndarray

    def scaled(self, x: np.ndarray) -> np.ndarray:
        # Hashed words count less, so that the structure is learnt first.
        weight = np.where(np.arange(x.shape[1]) < len(STRUCTURE), 1.0, 0.3)
        return ((x - self.mean) / self.scale).clip(-5, 5) * weight

    def margin(self, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score of scaled rows before the logistic function, and their sums of factors."""
        sums = z @ self.factors
        pairs = 0.5 * (sums ** 2 - z ** 2 @ self.factors ** 2).sum(axis=1)
        return self.bias + z @ self.linear + pairs, sums

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(self.scaled(x))[0].clip(-50, 50)))


def fit(x: np.ndarray, label: np.ndarray, rank: int = 4, epochs: int = 30, batch: int = 256,
        decay: float = 1e-3, rate: float = 0.02) -> FactorisationMachine:
    """Minimise the logistic loss with Adam; the result depends on the rows' order only by rounding."""
    random = np.random.default_rng(1)
    width = x.shape[1]
    weights = [np.zeros(1), np.zeros(width), random.normal(0, 0.01, (width, rank))]
    if not len(x):
        return FactorisationMachine(np.zeros(width), np.ones(width), weights[0], weights[1], np.zeros((width, rank)))
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    z = FactorisationMachine(mean, scale, *weights).scaled(x)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(max(epochs, 2_000 * batch // len(x) // 8)):
        order = random.permutation(len(x))
        for at in range(0, len(x), batch):
            part = z[order[at:at + batch]]
            margin, sums = FactorisationMachine(mean, scale, *weights).margin(part)
            error = (1 / (1 + np.exp(-margin.clip(-50, 50))) - label[order[at:at + batch]]) / len(part)
            slopes = [error.sum(keepdims=True), part.T @ error + decay * weights[1],
                      part.T @ (error[:, None] * sums) - (part.T ** 2 @ error)[:, None] * weights[2] + decay * weights[2]]
            step += 1
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope ** 2
                weights[k] = weights[k] - rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return FactorisationMachine(mean, scale, *weights)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text",
                doc_id: str = "doc_id", rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on at most ``rows`` documents of ``labels`` (``doc_id``, 1 for good and 0 for bad)."""
    sample = words_of.per_text(labelled_docs(docs, labels, label, rows, text, doc_id),
                               lambda texts: [pa.array([x.tobytes() for x in features(texts)], pa.binary())],
                               "features binary", keep=["label"])
    found = sorted((bytes(row.features), row.label) for row in sample.select("row.label", "features").collect())
    x = np.frombuffer(b"".join(f for f, _ in found), np.float32).reshape(len(found), len(STRUCTURE) + WORD_BUCKETS)
    return fit(x, np.array([y for _, y in found], float))


def score_quality(docs: DataFrame, model: FactorisationMachine, text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Each document as ``row`` with its ``score``: the probability that it is good."""
    return words_of.per_text(docs, lambda texts: [pa.array(model.score(features(texts)).astype(float))],
                             "score double", text, keep)
