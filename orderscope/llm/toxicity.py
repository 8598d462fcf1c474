"""Toxicity classifier by weak supervision.

Many simple voters say "toxic" or nothing.  A lexicon voter fires when a text
holds a word, a pattern voter when enough of its words begin alike.  Labelled
documents serve to find them and to guess how often each fires on toxic and on
clean texts; no label votes.  A generative label model then looks at the votes
on all documents, labelled or not.  By expectation maximisation it estimates
those rates, the share of toxic texts and how strongly voters are correlated
beyond the class, so that ten voters for one word don't count ten times.  A
linear classifier is trained on its posterior labels.  It also sees marks that
aren't voters, so that a text on which no voter fires can still be toxic.

Null and empty texts hold no mark and get the score of a text without any.
Without labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.llm import text as words_of
from orderscope.llm.sampling import labelled_docs
from orderscope.session import shared_dir

# Bytes of a word's beginning that pattern voters look at; 0 stands for the whole word.
BEGINNINGS = (5, 7, 9, 0)

# A voter asks for so many words at least.
LEVELS = (1, 2, 3, 5)

# Labelled documents for mining voters, at most, and about as many others for the classifier.
TRAINING_ROWS = 10_000

# Marks considered as voters, those kept, and those that the classifier sees beside them.
CANDIDATES = 3_000
VOTERS = 64
OTHER_MARKS = 448

# Rows of votes that become numbers at once; the others stay at one byte a vote.
ROWS_AT_ONCE = 1_000

# Weight of the rates found on labelled documents in the label model's rates.
TRUST = 0.3


def marks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All (text, mark) pairs: a mark is a word or beginning that occurs at a level or above."""
    found = words_of.words(texts)
    docs, hashes = [], []
    for size in BEGINNINGS:
        doc, start = words_of.beginnings(found, size)
        first = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1])))[:len(doc)])
        count = np.diff(np.append(first, len(doc)))
        for level in LEVELS:
            enough = first[count >= level]
            docs.append(doc[enough])
            hashes.append(words_of.mix(start[enough] + np.uint64(16 * size + level)))
    return np.concatenate(docs), np.concatenate(hashes)


def votes(texts: pa.Array, voters: np.ndarray) -> np.ndarray:
    """Whether each of ``voters`` (sorted marks) fires, one row per text."""
    out = np.zeros((len(texts), len(voters)), bool)
    if len(voters):
        doc, mark = marks(texts)
        place = np.minimum(np.searchsorted(voters, mark), len(voters) - 1)
        known = voters[place] == mark
        out[doc[known], place[known]] = True
    return out


class ToxicityModel(NamedTuple):
    voters: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        margin = votes(texts, self.voters) @ self.weights + self.bias
        return 1 / (1 + np.exp(-margin.clip(-50, 50)))


def choose_voters(fired: np.ndarray, toxic: np.ndarray) -> list[int]:
    """Voters that together reach the toxic texts, each new one chiefly those that few others reach."""
    clean = np.flatnonzero(~toxic)
    cost = 3.0 * toxic.sum() / max(1, len(clean)) * sum(fired[clean[at:at + ROWS_AT_ONCE]].sum(axis=0) for at in range(0, max(1, len(clean)), ROWS_AT_ONCE))
    reached = fired[toxic]
    worth = np.ones(len(reached))
    chosen: list[int] = []
    while len(chosen) < min(VOTERS, fired.shape[1]):
        gain = sum(worth[at:at + ROWS_AT_ONCE] @ reached[at:at + ROWS_AT_ONCE] for at in range(0, len(reached), ROWS_AT_ONCE)) - cost
        gain[chosen] = 0
        best = int(gain.argmax())
        if gain[best] < max(1.0, 0.002 * len(reached)):
            break
        chosen.append(best)
        worth = np.where(reached[:, best], worth / 2, worth)
    return chosen


class LabelModel(NamedTuple):
    """How often texts are toxic, how often each voter fires on either kind, and how voters correlate."""

    prior: float
    on_toxic: np.ndarray
    on_clean: np.ndarray
    together: np.ndarray

    def posterior(self, fired: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic.  Correlated voters that agree on a text share one vote."""
        odds = np.log(self.prior / (1 - self.prior))
        for votes_, toxic, clean in ((fired, self.on_toxic, self.on_clean), (1 - fired, 1 - self.on_toxic, 1 - self.on_clean)):
            odds = odds + votes_ / np.maximum(votes_ @ self.together, 1) @ np.log(toxic / clean)
        return 1 / (1 + np.exp(-odds.clip(-20, 20)))


def packed(fired: np.ndarray) -> pa.Array:
    return pa.array([x.tobytes() for x in np.packbits(fired, axis=1)], pa.binary())


def unpacked(rows: list[bytes], voters: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1), axis=1, count=voters).view(bool)


def vote_sums(patterns: DataFrame, model: LabelModel) -> tuple[np.ndarray, np.ndarray]:
    """How many toxic and how many clean texts each two voters fire on together; number 0 always fires."""
    size = len(model.together) + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = np.zeros((size, size)), np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                fired = unpacked(batch.column(0).to_pylist(), size - 1).astype(float)
                belief, n = model.posterior(fired), batch.column(1).to_numpy()
                fired = np.hstack([np.ones((len(fired), 1)), fired])
                toxic += fired.T @ (fired * (n * belief)[:, None])
                clean += fired.T @ (fired * (n * (1 - belief))[:, None])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(toxic.ravel()), pa.array(clean.ravel())],
                                         names=["pair", "toxic", "clean"])

    sums = (patterns.mapInArrow(add_up, "pair long, toxic double, clean double").groupBy("pair")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).orderBy("pair").toArrow())
    return tuple(sums[c].to_numpy().reshape(size, size) for c in ("toxic", "clean"))


def correlations(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """How strongly each two voters fire together beyond the class; weak ties count as none."""
    rest = sum(x[1:, 1:] - np.outer(x[0, 1:], x[0, 1:]) / max(x[0, 0], 1e-9) for x in (toxic, clean))
    spread = np.sqrt(np.maximum(rest.diagonal(), 1e-9))
    together = np.abs(rest / np.outer(spread, spread))
    np.fill_diagonal(together, 1)
    return np.where(together > 0.3, together, 0)


def fit_label_model(patterns: DataFrame, start: LabelModel, rounds: int = 8) -> LabelModel:
    """Fit to ``patterns`` (votes, n): all different votes, and how many texts got them.

    Only sums per pair of voters reach the driver.
    """
    model = start
    for _ in range(rounds):
        toxic, clean = vote_sums(patterns, model)
        rates = [TRUST * given + (1 - TRUST) * (x[0, 1:] + given) / (x[0, 0] + 1)
                 for x, given in ((toxic, start.on_toxic), (clean, start.on_clean))]
        prior = (toxic[0, 0] + start.prior) / (toxic[0, 0] + clean[0, 0] + 1)
        model = LabelModel(prior, *rates, correlations(toxic, clean))
    return model


def fit_linear(x: np.ndarray, target: np.ndarray, decay: float = 1e-4, rounds: int = 25) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last weight is the bias."""
    weights = np.zeros(x.shape[1] + 1)
    for _ in range(rounds):
        slope, curve = decay * weights, decay * np.eye(len(weights))
        for at in range(0, len(x), ROWS_AT_ONCE):
            part = np.hstack([x[at:at + ROWS_AT_ONCE], np.ones((len(x[at:at + ROWS_AT_ONCE]), 1))])
            guess = 1 / (1 + np.exp(-(part @ weights).clip(-30, 30)))
            slope += part.T @ (guess - target[at:at + ROWS_AT_ONCE]) / len(x)
            curve += (part * (guess * (1 - guess))[:, None]).T @ part / len(x)
        weights -= np.linalg.solve(curve, slope)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text",
                 doc_id: str = "doc_id", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Mine voters on at most ``rows`` documents of ``labels`` (1: toxic), and fit the label model to all ``docs``.

    The classifier is trained on the posterior labels of those documents and about ``rows`` others.
    """
    sample = labelled_docs(docs, labels, label, rows, text, doc_id)

    def marks_of(texts: pa.Array) -> list[pa.Array]:
        doc, mark = marks(texts)
        order = np.argsort(doc, kind="stable")
        ends = np.searchsorted(doc[order], np.arange(len(texts) + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), words_of.signed(mark[order]))]

    total = sample.agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).first()
    toxic_rows, clean_rows = total.toxic or 0, total.n - (total.toxic or 0)
    if not toxic_rows or not clean_rows:
        return ToxicityModel(np.empty(0, np.uint64), np.zeros(0), 0.0 if not total.n else 5.0 if toxic_rows else -5.0)
    seen = (words_of.per_text(sample, marks_of, "marks array<long>", keep=["label"])
            .select("row.label", F.explode("marks").alias("mark"))
            .groupBy("mark").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
            .where("toxic > 1"))
    odds = F.log((F.col("toxic") + 0.5) / (toxic_rows + 1)) - F.log((F.col("clean") + 0.5) / (clean_rows + 1))
    best = seen.orderBy(F.desc(F.col("toxic") * odds), "mark").limit(CANDIDATES).collect()
    candidates = np.array([row.mark for row in best], np.int64).view(np.uint64)

    def votes_on(texts: DataFrame, voters: np.ndarray, keep: list[str]) -> DataFrame:
        order = np.argsort(voters)
        back = np.argsort(order)
        return words_of.per_text(texts, lambda t: [packed(votes(t, voters[order])[:, back])], "votes binary", keep=keep)

    found = votes_on(sample, candidates, ["label"]).select("row.label", "votes").orderBy("votes", "label").collect()
    fired = unpacked([row.votes for row in found], len(candidates))
    toxic = np.array([row.label == 1 for row in found])
    chosen = choose_voters(fired, toxic)
    if not chosen:
        return ToxicityModel(np.empty(0, np.uint64), np.zeros(0), float(np.log(toxic_rows / clean_rows)))
    rates = [(fired[:, chosen][kind].sum(axis=0) + few) / (kind.sum() + 1) for kind, few in ((toxic, 0.5), (~toxic, 0.05))]
    start = LabelModel(toxic_rows / total.n, *rates, np.eye(len(chosen)))
    every = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    shared_dir(docs.sparkSession)
    patterns = votes_on(every, candidates[chosen], ["id"]).groupBy("votes").agg(F.count("*").alias("n")).checkpoint()
    model = fit_label_model(patterns, start)

    # Voters first, then the best other marks.
    seen_marks = [*chosen, *[k for k in range(len(candidates)) if k not in set(chosen)][:OTHER_MARKS]]
    part = rows / max(1, patterns.agg(F.sum("n")).first()[0] or 0)
    others = every.where(F.pmod(F.xxhash64("id", "text"), F.lit(1_000_000_007)) < part * 1_000_000_007)
    more = votes_on(others, candidates[seen_marks], ["id"]).select("votes").orderBy("votes").collect()
    x = np.vstack([fired[:, seen_marks], *([unpacked([row.votes for row in more], len(seen_marks))] if more else [])])
    weights = fit_linear(x, model.posterior(x[:, :len(chosen)].astype(float)))
    order = np.argsort(candidates[seen_marks])
    return ToxicityModel(candidates[seen_marks][order], weights[:-1][order], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each document as ``row`` with its ``score``: the probability that it is toxic."""
    return words_of.per_text(docs, lambda texts: [pa.array(model.score(texts))], "score double", text, keep)
